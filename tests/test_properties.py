"""Laws of the report: input order, cancelled lines and higher targets."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.params import ReportParams
from forecourt.plans import report as R
from forecourt.sources import load_tables
from support import data_dir, spark_rows


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, data_dir("sf0.001"))


def marks(report) -> set[tuple]:
    out = set()
    for r in report.collect():
        for name in ("ger", "car", "comb"):
            for d, cell in enumerate(r[name], start=1):
                if cell is not None:
                    out.add((r["atendente"], name, d))
    return out


def test_row_order_and_partitioning_change_nothing(t):
    shuffled = t.replace(
        item_venda_cf=t.item_venda_cf.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5)),
        venda_cf=t.venda_cf.repartition(5, F.rand(11)),
    )
    assert spark_rows(R.commission_report(shuffled)) == spark_rows(R.commission_report(t))
    assert spark_rows(R.daily_totals(shuffled)) == spark_rows(R.daily_totals(t))


def test_cancelled_lines_change_nothing(t):
    # Made-up copies of every line under new ids, flagged as cancelled.
    extra = t.item_venda_cf.withColumn("id_item_venda_cf", F.col("id_item_venda_cf") + F.lit(10**12)).withColumn(
        "cancelado", F.lit("S")
    )
    more = t.replace(item_venda_cf=t.item_venda_cf.unionByName(extra))
    assert spark_rows(R.daily_totals(more)) == spark_rows(R.daily_totals(t))


@pytest.mark.parametrize("field", ["total_target", "fuel_target", "fill_target"])
def test_raising_a_target_never_adds_a_mark(t, field):
    base = R.commission_report(t)
    low = marks(base)
    value = getattr(ReportParams(), field)
    higher = ReportParams().with_(**{field: value * 2 if isinstance(value, int) else value * Decimal(2)})
    assert marks(R.commission_report(t, higher)) <= low


def test_replayed_lines_count_once(t):
    doubled = t.replace(item_venda_cf=t.item_venda_cf.unionByName(t.item_venda_cf))
    assert spark_rows(R.sale_lines(doubled)) == spark_rows(R.sale_lines(t))
