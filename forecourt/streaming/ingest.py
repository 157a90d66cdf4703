"""Streaming ingestion of sale lines and receipt versions.

Each job is a Structured Streaming query with a checkpoint: restarting from
the checkpoint resumes at the last committed micro-batch.  Replayed sale
lines are dropped by streaming deduplication on the line id (state kept per
id, so a copy is dropped however late it arrives).  Sinks written from
``foreachBatch`` overwrite exactly the micro-batch's own partition, so a
micro-batch that is run again after a failure writes the same rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.incremental import MergeOnReadTable
from ..params import ACTIVE_FLAG, CANCELLED_FLAG, ReportParams
from ..sources import SCHEMAS, PosTables
from ..plans.lines import products_in_scope
from .sources import read_stream

LINE_COLUMNS = tuple(SCHEMAS["item_venda_cf"].fieldNames())


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("lote", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("lote")
        .parquet(path)
    )


def ingest_sale_lines(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Append each sale line once to ``target``, dropping replays across micro-batches."""
    lines = read_stream(spark, source_dir, "item_venda_cf", max_files_per_trigger)
    writer = (
        lines.dropDuplicates(["id_item_venda_cf"])
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    _run(writer, available_now)
    return spark.read.schema(SCHEMAS["item_venda_cf"]).parquet(target).select(*LINE_COLUMNS)


def late_line_quarantine(
    spark: SparkSession,
    source_dir: str,
    main: str,
    late: str,
    checkpoint: str,
    max_hours: int = 48,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Route lines more than ``max_hours`` late (or without sale time) to a late table."""
    lines = read_stream(spark, source_dir, "item_venda_cf", max_files_per_trigger).dropDuplicates(
        ["id_item_venda_cf"]
    )
    is_late = F.col("data_venda").isNull() | (
        F.col("data_alteracao") > F.col("data_venda") + F.expr(f"INTERVAL {int(max_hours)} HOURS")
    )
    hours = F.floor(
        F.timestamp_diff("MICROSECOND", F.col("data_venda"), F.col("data_alteracao")) / F.lit(3_600_000_000)
    ).cast("bigint")

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch_partition(batch.where(~is_late), main, batch_id)
        _write_batch_partition(
            batch.where(is_late).select(
                "id_item_venda_cf", "data_venda", "data_alteracao", hours.alias("atraso_horas")
            ),
            late,
            batch_id,
        )
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    _run(writer)
    stored = "id_item_venda_cf BIGINT, data_venda TIMESTAMP_NTZ, data_alteracao TIMESTAMP_NTZ, atraso_horas BIGINT"
    return spark.read.schema(stored).parquet(late).select("id_item_venda_cf", "data_venda", "data_alteracao", "atraso_horas")


def _upsert_aggregates(target: MergeOnReadTable):
    """A foreachBatch sink that upserts updated aggregate rows, the latest micro-batch winning."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        target.merge(batch.withColumn("_lote", F.lit(int(batch_id))), f"{int(batch_id):012d}")

    return sink


def receipt_cancellations(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Receipts cancelled by a version later than an earlier non-cancelled one.

    A streaming aggregation per receipt keeps its first change time, the
    earliest non-cancelled version and the change times of its cancelled
    versions (a receipt has only a few), so versions may arrive in any order.
    """
    receipts = read_stream(spark, source_dir, "venda_cf", max_files_per_trigger)
    cancelled = F.col("cancelada") == CANCELLED_FLAG
    per = receipts.groupBy("id_venda_cf").agg(
        F.min("data_alteracao").alias("emitido"),
        F.min(F.when(~F.coalesce(cancelled, F.lit(False)), F.col("data_alteracao"))).alias("_ativa_em"),
        F.collect_set(F.when(cancelled, F.col("data_alteracao"))).alias("_canceladas"),
    )
    table = MergeOnReadTable(spark, target, "id_venda_cf", "_lote", T.StructType([*per.schema.fields, T.StructField("_lote", T.IntegerType())]))
    writer = per.writeStream.outputMode("update").foreachBatch(_upsert_aggregates(table)).option(
        "checkpointLocation", checkpoint
    )
    _run(writer)
    state = table.current(["id_venda_cf", "emitido", "_ativa_em", "_canceladas", "_lote"])
    later = F.filter("_canceladas", lambda x: x > F.col("_ativa_em"))
    return (
        state.withColumn("cancelado_em", F.array_min(later))
        .where(F.col("cancelado_em").isNotNull())
        .select("id_venda_cf", "emitido", "cancelado_em")
    )


def hourly_fuel_volume(
    spark: SparkSession,
    source_dir: str,
    t: PosTables,
    target: str,
    checkpoint: str,
    params: ReportParams = ReportParams(),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fuel volume per product in hourly event-time windows, late lines included.

    No watermark is set, because a line counts whatever its delay; the state
    holds one row per (hour, product).
    """
    products = F.broadcast(products_in_scope(t, params).select("id_item"))
    lines = (
        read_stream(spark, source_dir, "item_venda_cf", max_files_per_trigger)
        .dropDuplicates(["id_item_venda_cf"])
        .where((F.col("cancelado") == ACTIVE_FLAG) & F.col("data_venda").isNotNull())
        .join(products, "id_item", "left_semi")
    )
    per = lines.groupBy(F.window("data_venda", "1 hour").alias("w"), "id_item").agg(
        F.count(F.lit(1)).alias("linhas"), F.sum("quantidade").alias("quantidade")
    ).select(F.col("w.start").alias("janela"), "id_item", "linhas", "quantidade")
    table = MergeOnReadTable(spark, target, ["janela", "id_item"], "_lote", T.StructType([*per.schema.fields, T.StructField("_lote", T.IntegerType())]))
    writer = per.writeStream.outputMode("update").foreachBatch(_upsert_aggregates(table)).option(
        "checkpointLocation", checkpoint
    )
    _run(writer)
    return table.current(["janela", "id_item", "linhas", "quantidade", "_lote"]).select(
        "janela", "id_item", "linhas", F.col("quantidade").cast("decimal(18,3)").alias("quantidade")
    )
