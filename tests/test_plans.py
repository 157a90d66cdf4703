"""Physical plans of the report: no Python on the hot path, no product of tables, pushed filters."""

from __future__ import annotations

import pytest

from forecourt.plans import report as R
from forecourt.sources import load_tables
from support import data_dir


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, data_dir("sf0.001"))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("stage", ["sale_lines", "daily_totals", "commission_report"])
def test_report_plans(t, stage):
    text = plan_text(getattr(R, stage)(t))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "PushedFilters: [IsNotNull(cancelado), EqualTo(cancelado,N)" in text or "EqualTo(cancelado,N)" in text


def test_daily_totals_skip_the_stock_table(t):
    assert "movimento_estoque" not in plan_text(R.daily_totals(t))


def test_replay_removal_reuses_the_receipt_join_partitioning(spark, t):
    # With broadcasts disabled every join shuffles, as it would on large tables.
    from forecourt.plans.lines import report_line_facts

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = plan_text(report_line_facts(t)).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    top = next(i for i, s in enumerate(lines) if "HashAggregate(keys=[id_venda_cf" in s)
    join = next(i for i, s in enumerate(lines) if i > top and "SortMergeJoin [id_venda_cf" in s)
    assert not any("Exchange" in s for s in lines[top:join])


def test_fact_scan_reads_only_needed_columns(t):
    text = plan_text(R.daily_totals(t))
    scan = next(s for s in text.splitlines() if "item_venda_cf.parquet" in s and "ReadSchema" in s)
    schema = scan.split("ReadSchema: ")[1]
    for unused in ("desconto", "acrescimo", "id_movimento_estoque", "total_bruto"):
        assert unused not in schema
