"""Streaming reads of the point-of-sale tables with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..sources import SCHEMAS, conform


def table_stream_path(spark: SparkSession, source_dir: str, table: str) -> str:
    """Where new files of ``table`` arrive: a folder ``<table>`` or ``<table>.parquet``.

    A single exported file is matched through a one-file glob, since a file
    stream watches folders or patterns.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in (table, f"{table}.parquet"):
        path = jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{name}")
        fs = path.getFileSystem(conf)
        if fs.exists(path) and fs.getFileStatus(path).isDirectory():
            return str(path)
    return f"{source_dir.rstrip('/')}/{table}.parque[t]"


def read_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """An unbounded stream of ``table``'s rows, conformed to the declared schema.

    The stored schema is checked first: a stream fills columns that its files lack with NULL.
    """
    path = table_stream_path(spark, source_dir, table)
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # no file has arrived yet
            raise
    else:
        conform(stored, table)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(path), table)
