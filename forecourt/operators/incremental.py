"""Incremental tables: arrival batches, a progress log and merge-on-read upserts.

A job that consumes arrival batches records each merged batch in a progress
log (one marker file per batch, written through the cluster file system after
the batch's data is stored).  A restarted job skips the batches already in
the log but for the latest, which may have been merged before all its rows had
arrived; a batch that failed half-way is simply merged again, and because a
batch always overwrites exactly its own storage, merging it twice changes
nothing.

``MergeOnReadTable`` stores each batch's winning rows in a partition of its
own and resolves the latest version of every key when read, the way
merge-on-read table formats do: a merge writes only the batch, never the
whole table, so its cost follows the batch and not the table.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .versions import latest_rows


class ProgressLog:
    """Markers of merged batches under ``path``, one empty file per batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.path).getFileSystem(conf)

    def done(self) -> list[str]:
        root = self._Path(self.path)
        if not self._fs.exists(root):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(root)]
        return sorted(n[: -len(".done")] for n in names if n.endswith(".done"))

    def mark(self, batch_id: str) -> None:
        out = self._fs.create(self._Path(f"{self.path}/{batch_id}.done"), True)
        out.close()

    def remove(self, path: str) -> None:
        """Delete a stored folder; callers pass only what they wrote in the same run."""
        self._fs.delete(self._Path(path), True)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def last(self) -> str | None:
        done = self.done()
        return done[-1] if done else None


def arrival_days(*frames_and_cols: tuple[DataFrame, str]) -> list[date]:
    """Distinct calendar days of the given timestamp columns, in order.

    Only the day values reach the driver: one per day, whatever the volume.
    """
    days = None
    for df, col in frames_and_cols:
        d = df.select(F.to_date(col).alias("day")).where(F.col("day").isNotNull()).distinct()
        days = d if days is None else days.union(d)
    return sorted({r["day"] for r in days.distinct().collect()})


def day_batch(df: DataFrame, col: str, day: date, last: date | None = None) -> DataFrame:
    """Rows whose ``col`` falls on ``day``, or on the days up to ``last``, as a range predicate the Parquet scan can use."""
    start, end = (F.lit(d).cast("timestamp_ntz") for d in (day, last or day))
    return df.where((F.col(col) >= start) & (F.col(col) < end + F.expr("INTERVAL 1 DAY")))


def batch_id(day: date) -> str:
    return day.isoformat()


class MergeOnReadTable:
    """An upserted table keyed by ``key``: a key's row is replaced only by a later ``order_col``.

    Every ``compact_every`` merges the current rows are written as a new base
    snapshot, which records the batches it covers; readers then take the latest
    base plus all other batches, whatever their names.  The latest batch stays
    out of it, so that it can be merged again once it is complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | list[str],
        order_col: str,
        schema: T.StructType,
        compact_every: int = 32,
    ):
        self.schema = schema
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order_col = order_col
        self.compact_every = compact_every
        self.log = ProgressLog(spark, f"{self.path}/_progress")
        self.bases = ProgressLog(spark, f"{self.path}/_bases")

    def merge(self, batch: DataFrame, batch_key: str) -> None:
        """Store the batch's latest row per key, then record the batch as merged."""
        self._store(latest_rows(batch, self.key, self.order_col).withColumn("lote", F.lit(batch_key)))
        self.log.mark(batch_key)
        self.compact_if_due()

    def merge_together(self, rows: DataFrame, batch_keys: list[str]) -> None:
        """Merge several batches, told apart by ``lote``, reading ``rows`` once.

        Each is stored as by :meth:`merge`, and they are recorded in the given order.
        """
        keys = [self.key] if isinstance(self.key, str) else list(self.key)
        self._store(latest_rows(rows, ["lote", *keys], self.order_col).hint("rebalance", F.col("lote")))
        for batch_key in batch_keys:
            self.log.mark(batch_key)

    def _store(self, rows: DataFrame) -> None:
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("lote")
            .parquet(f"{self.path}/rows")
        )

    def compact_if_due(self) -> None:
        if self.compact_every and len(self._pending()) > self.compact_every:
            self.compact()

    def _covered(self) -> ProgressLog | None:
        """The batches that the latest base holds."""
        base = self.bases.last()
        return ProgressLog(self.spark, f"{self.path}/_covered/v={base}") if base else None

    def _pending(self) -> list[str]:
        covered = self._covered()
        held = set(covered.done()) if covered else set()
        return [b for b in self.log.done() if b not in held]

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("lote", T.StringType())])).parquet(path)

    def current(self, columns: Iterable[str] | None = None) -> DataFrame:
        """The table as of the last merged batch: each key's row with the greatest ``order_col``."""
        if not self.log.done():
            raise ValueError(f"no batch merged into {self.path}")
        return self._rows_of(self._pending(), list(columns or self.schema.fieldNames()))

    def _rows_of(self, batches: list[str], columns: list[str]) -> DataFrame:
        rows = self._read(f"{self.path}/rows").where(F.col("lote").isin(batches)).select(*columns)
        base = self.bases.last()
        if base:
            rows = self._read(f"{self.path}/base/v={base}").select(*columns).unionByName(rows)
        elif len(batches) == 1:
            return rows  # a batch is stored with one row per key
        return latest_rows(rows, self.key, self.order_col).select(*columns)

    def compact(self) -> None:
        """Write the rows of all batches but the latest as a new base snapshot."""
        ready = self._pending()
        ready = [b for b in ready if b != self.log.last()]
        if not ready:
            return
        covered = self._covered()
        version = f"{len(self.bases.done()) + 1:08d}"
        self._rows_of(ready, self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/base/v={version}")
        holds = ProgressLog(self.spark, f"{self.path}/_covered/v={version}")
        for batch in [*(covered.done() if covered else []), *ready]:
            holds.mark(batch)
        self.bases.mark(version)


# A run that breaks off repeats so many days at most; each such group reads the source once.
DAYS_TOGETHER = 32


def merge_in_batches(
    source: DataFrame,
    table: MergeOnReadTable,
    arrival_col: str,
    stop_after: int | None = None,
) -> list[str]:
    """Merge the source by days in arrival order, skipping days already merged.

    The latest merged day is merged again, as more of its rows may have arrived.
    Each day is a batch of its own; neighbouring ones are read and stored together.

    ``stop_after`` ends the run after that many batches (to resume later).
    Returns the ids of the batches merged by this run.
    """
    done = set(table.log.done()[:-1])
    days = [day for day in arrival_days((source, arrival_col)) if batch_id(day) not in done][:stop_after]
    for k in range(0, len(days), DAYS_TOGETHER):
        group = days[k : k + DAYS_TOGETHER]
        rows = day_batch(source, arrival_col, group[0], group[-1]).withColumn("lote", F.to_date(arrival_col).cast("string"))
        ids = [batch_id(day) for day in group]
        table.merge_together(rows.where(F.col("lote").isin(ids)), ids)
    table.compact_if_due()
    return [batch_id(day) for day in days]
