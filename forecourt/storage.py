"""Stored tables: Parquet folders written whole or by partition.

Results that a job must keep are written here and read back, so that callers
receive a plan over stored files, with no lineage back to the sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame reading the stored copy."""
    write_table(df, path, partition_by)
    stored = read_table(df.sparkSession, path)
    return stored.select(*df.columns)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format("parquet")
        .partitionBy(*partition_by)
        .save(path)
    )
