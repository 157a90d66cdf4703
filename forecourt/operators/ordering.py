"""Numbering rows in a global order, spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir


def number_in_order(df: DataFrame, order) -> DataFrame:
    """Add ``ordem``, the 1-based position in ``order``, without a single-partition window.

    Rows are range-partitioned and sorted, then stored once under the shared
    checkpoint folder so that the per-partition counts and the numbering read
    the same partitions; each partition's offset is the row count of the
    partitions before it.
    """
    shared_dir(df.sparkSession)
    with_pos = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = with_pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per partition of the sorted data.
    return (
        with_pos.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
        .withColumn("ordem", (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("bigint"))
        .drop("_part", "_local", "_offset", "_first")
    )
