"""Intermediate tables of these operators, stored in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.session import scratch_path
from forecourt.storage import store


def keep(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` once and return a reading of it, so that later steps don't
    repeat the work and a lost executor costs no recomputation from the sources."""
    return store(df, scratch_path(df.sparkSession, name))


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of some megabytes, so that workers stay small."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def partitions(df: DataFrame, factor: int = 1) -> int:
    """The session's shuffle width, which a cluster sets by the size of its input."""
    return factor * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
