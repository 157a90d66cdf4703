"""Tasks keep their size when tables grow or many rows lack a key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forecourt import session
from forecourt.operators.versions import left_join_spread


@pytest.fixture
def settings(spark):
    """Sets Spark settings for one test."""
    before = {}

    def change(key, value):
        before.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield change
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_larger_tables_get_more_partitions(spark, settings, tmp_path, monkeypatch):
    size, number = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    settings(number, "8")
    settings(size, "64m")
    path = str(tmp_path / "lines")
    spark.range(100_000).write.parquet(path)
    session.fit_tasks(spark, path)
    assert spark.conf.get(size) == str(session.TASK_BYTES)
    assert spark.conf.get(number) == spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(session, "TASK_BYTES", 2000)
    session.fit_tasks(spark, path)
    assert int(spark.conf.get(number)) > 100
    settings(size, "1000")  # smaller tasks than ours are kept
    session.fit_tasks(spark, path)
    assert spark.conf.get(size) == "1000"


@pytest.mark.parametrize("copies", [1, 4])
def test_rows_without_a_key_are_dealt_out(spark, settings, copies):
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = spark.range(1000).select(F.col("id").alias("line"), F.when(F.col("id") % 5 == 0, F.col("id") % 3).alias("k"))
    other = spark.createDataFrame([(0, "a"), (0, "b"), (1, "c"), (None, "d")], "k long, name string")
    found = left_join_spread(rows, other, "k", "line", copies)
    assert sorted(map(str, found.select("line", "k", "name").collect())) == sorted(map(str, rows.join(other, "k", "left").select("line", "k", "name").collect()))
    assert found.where("k IS NULL").select(F.spark_partition_id()).distinct().count() > 2
