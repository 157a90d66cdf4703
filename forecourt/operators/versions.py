"""Replayed rows and versioned rows.

Exports replay rows verbatim and write a new row for every version of a
record.  These operators reduce such tables to one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_replays(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where rows sharing the key are verbatim copies.

    Implemented as an aggregation on the key, so Spark combines copies on the
    map side, reuses an existing hash partitioning on a prefix of the keys
    (for example after a join on that prefix) and prunes columns nobody reads.
    """
    return df.dropDuplicates(list(keys))


def left_join_spread(rows: DataFrame, other: DataFrame, key: str, row_id: str, copies: int = 1) -> DataFrame:
    """A left join on ``key`` in which rows without a key don't meet in one task.

    They are dealt out by ``row_id``.  With ``copies``, so are the rows of every key, and
    ``other``, which should be small then, is repeated for each share.
    """
    share = F.xxhash64(row_id)
    if copies > 1:
        rows = rows.withColumn("_share", F.pmod(share, F.lit(copies)))
        other = other.withColumn("_share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(copies - 1).cast("bigint"))))
    else:
        # Not a constant for the other rows: Spark would no longer deal them out by it.
        of_key = F.xxhash64(F.col(key).cast("string"))
        rows = rows.withColumn("_share", F.when(F.col(key).isNull(), share).otherwise(of_key))
        other = other.withColumn("_share", of_key)
    return rows.join(other, [key, "_share"], "left").drop("_share")


def latest_values(
    df: DataFrame,
    key: str,
    order_col: str,
    values: dict[str, Column],
) -> DataFrame:
    """Per key, the given expressions evaluated on the row with the greatest ``order_col``.

    Rows tied on the greatest ``order_col`` must be identical copies.  Each
    value is a ``max_by`` aggregate, so with fixed-width values the state is
    combined on the map side in a hash aggregate.
    """
    return df.groupBy(key).agg(
        *[F.max_by(expr, F.col(order_col)).alias(name) for name, expr in values.items()],
        F.max(order_col).alias(order_col),
    )


def latest_rows(df: DataFrame, key: str | Sequence[str], order_col: str, count_as: str | None = None) -> DataFrame:
    """Per key, the whole row with the greatest ``order_col``.

    With ``count_as``, adds the number of distinct ``order_col`` values of the
    key (its number of versions).  One shuffle on the key, then a sort within
    each partition; a key holds only its own few versions, so no task grows
    with the table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    out = df.withColumn("_pos", F.row_number().over(w))
    if count_as:
        out = out.withColumn("_rank", F.dense_rank().over(w)).withColumn(
            count_as, F.max("_rank").over(Window.partitionBy(*keys)).cast("bigint")
        )
    return out.where(F.col("_pos") == 1).drop("_pos", "_rank")
