"""The nightly run: in parts, after a stop, and against reports rebuilt in full."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from forecourt.operators.incremental import ProgressLog
from forecourt.plans.batch import commission_report_partitions, read_backfill
from forecourt.plans.nightly import nightly_run
from forecourt.sources import load_tables
from support import data_dir, spark_rows


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def whole(t, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("nightly"))
    return target, spark_rows(nightly_run(t, target))


def seen(t, stop):
    """The export as it stood at a moment."""
    early = F.col("data_alteracao") < F.lit(stop).cast("timestamp_ntz")
    return t.replace(item_venda_cf=t.item_venda_cf.where(early), venda_cf=t.venda_cf.where(early))


def test_stored_reports_equal_a_rebuild(spark, t, whole):
    assert spark_rows(read_backfill(spark, f"{whole[0]}/reports")) == spark_rows(commission_report_partitions(t))


def test_lines_and_versions_are_stored_once(spark, t, whole):
    for name in ("item_venda_cf", "venda_cf"):
        assert spark.read.parquet(f"{whole[0]}/{name}").count() == getattr(t, name).distinct().count()


def test_nights_in_parts_and_after_a_stop(spark, t, whole, tmp_path, monkeypatch):
    """Runs end in the middle of a day, break off before their last step, and find nothing new."""
    target = str(tmp_path / "parts")
    nightly_run(seen(t, datetime(2024, 2, 1, 12)), target)
    with monkeypatch.context() as broken:
        broken.setattr(ProgressLog, "mark", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            nightly_run(seen(t, datetime(2024, 3, 3, 15)), target)
    for _ in range(2):
        log = spark_rows(nightly_run(t, target))
        assert log == whole[1]
    assert spark_rows(read_backfill(spark, f"{target}/reports")) == spark_rows(read_backfill(spark, f"{whole[0]}/reports"))


def test_no_sales(t, tmp_path):
    none = t.replace(item_venda_cf=t.item_venda_cf.where("false"), venda_cf=t.venda_cf.where("false"))
    assert nightly_run(none, str(tmp_path / "none")).collect() == []
