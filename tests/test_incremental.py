"""Incremental jobs: a stopped run resumes to the same table; rerunning changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.plans import batch as B
from forecourt.plans import quality as Q
from forecourt.plans import report as R
from forecourt.params import QUARTER, ReportParams
from forecourt.sources import load_tables
from support import counted, data_dir, spark_rows
from test_changes import export


VERSIONS = T.StructType().add("id", "long").add("alt", "long").add("flag", "string")


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, data_dir("sf0.001"))


def test_merge_sale_lines_resumes(spark, t, tmp_path):
    target = str(tmp_path / "lines")
    B.merge_sale_lines_incremental(t, target, stop_after=5)
    final = B.merge_sale_lines_incremental(t, target)
    assert spark_rows(final) == spark_rows(Q.dedupe_sale_lines(t))
    again = B.merge_sale_lines_incremental(t, target)
    assert spark_rows(again) == spark_rows(final)


def test_merge_receipts_latest_version_wins(spark, t, tmp_path):
    target = str(tmp_path / "receipts")
    B.merge_receipts_incremental(t, target, stop_after=3)
    final = B.merge_receipts_incremental(t, target)
    want = Q.receipt_current_state(t).drop("versoes")
    assert spark_rows(final) == spark_rows(want)


def test_merge_ignores_an_older_version_arriving_later(spark, tmp_path):
    from forecourt.operators.incremental import MergeOnReadTable

    # Made-up versions of one receipt: the newer one arrives first.
    table = MergeOnReadTable(spark, str(tmp_path / "t"), "id", "alt", VERSIONS)
    table.merge(spark.createDataFrame([(1, 20, "S")], "id bigint, alt bigint, flag string"), "a")
    table.merge(spark.createDataFrame([(1, 10, "N")], "id bigint, alt bigint, flag string"), "b")
    assert [tuple(r) for r in table.current(["id", "alt", "flag"]).collect()] == [(1, 20, "S")]


def test_a_single_batch_is_read_without_sorting_it_again(spark, tmp_path):
    from forecourt.operators.incremental import MergeOnReadTable

    # Made-up versions of two receipts, all in the first batch; one changes in the second.
    table = MergeOnReadTable(spark, str(tmp_path / "t"), "id", "alt", VERSIONS)
    table.merge(spark.createDataFrame([(1, 10, "N"), (1, 20, "S"), (2, 5, "N"), (2, 5, "N")], VERSIONS), "a")
    first = table.current()
    assert sorted(tuple(r) for r in first.collect()) == [(1, 20, "S"), (2, 5, "N")]
    assert "Exchange" not in first._jdf.queryExecution().executedPlan().toString()
    table.merge(spark.createDataFrame([(2, 6, "S")], VERSIONS), "b")
    assert sorted(tuple(r) for r in table.current().collect()) == [(1, 20, "S"), (2, 6, "S")]


def test_refresh_daily_totals_equals_full_recomputation(spark, t, tmp_path):
    store = str(tmp_path / "totals")
    B.refresh_daily_totals(t, store, stop_after=10)
    final = B.refresh_daily_totals(t, store)
    params = ReportParams(start_date=QUARTER[0], end_date=QUARTER[1])
    want = R.attendant_day_totals(t, params, by_month=True)
    assert spark_rows(final.select(*want.columns)) == spark_rows(want)


def test_backfill_rerun_replaces_partitions(spark, t, tmp_path):
    out = str(tmp_path / "backfill")
    first = spark_rows(B.commission_report_backfill(t, out))
    again = spark_rows(B.commission_report_backfill(t, out, stations=[1]))
    assert first == again
    station_one = {r for r in first if r[0] == 1}
    single = R.commission_report(t, ReportParams(company_id=1, start_date=QUARTER[0], end_date=QUARTER[0].replace(day=31)))
    jan = {r[2:] for r in station_one if str(r[1]) == "2024-01-01"}
    assert jan == {r for r in spark_rows(single)}


def test_compaction_keeps_the_latest_version(spark, tmp_path):
    from forecourt.operators.incremental import MergeOnReadTable

    # Made-up versions of three keys, merged in small batches with frequent compaction.
    schema = "id bigint, alt bigint, flag string"
    table = MergeOnReadTable(spark, str(tmp_path / "t"), "id", "alt", VERSIONS, compact_every=2)
    batches = [
        [(1, 10, "N"), (2, 10, "N")],
        [(1, 30, "S")],
        [(3, 5, "N"), (2, 20, "S")],
        [(1, 20, "N")],
        [(3, 1, "S")],
    ]
    for i, rows in enumerate(batches):
        table.merge(spark.createDataFrame(rows, schema), f"b{i}")
    assert table.bases.last() is not None
    got = sorted(tuple(r) for r in table.current(["id", "alt", "flag"]).collect())
    assert got == [(1, 30, "S"), (2, 20, "S"), (3, 5, "N")]
    table.merge(spark.createDataFrame(batches[3], schema), "b3")
    assert sorted(tuple(r) for r in table.current(["id", "alt", "flag"]).collect()) == got


def test_backfill_rebuild_clears_a_station_month_without_lines(spark, t, tmp_path):
    out = str(tmp_path / "backfill")
    first = spark_rows(B.commission_report_backfill(t, out))
    stations = {r[0] for r in first}
    assert stations
    gone = sorted(stations)[0]
    # The same export with that station's sessions removed.
    without = t.replace(movimento_venda_terminal=t.movimento_venda_terminal.where(F.col("id_empresa") != gone))
    again = spark_rows(B.commission_report_backfill(without, out, stations=[gone]))
    assert {r[0] for r in again} == stations - {gone}
    assert again == [r for r in first if r[0] != gone]


def test_a_day_merged_half_way_is_completed_later(spark, t, tmp_path):
    target, store = str(tmp_path / "half"), str(tmp_path / "half_totals")
    noon = F.lit("2024-01-20 12:00:00").cast("timestamp_ntz")
    early = t.replace(
        item_venda_cf=t.item_venda_cf.where(F.col("data_alteracao") < noon), venda_cf=t.venda_cf.where(F.col("data_alteracao") < noon)
    )
    part = t.replace(
        item_venda_cf=t.item_venda_cf.where(F.col("data_alteracao") < noon + F.expr("INTERVAL 2 DAYS")),
        venda_cf=t.venda_cf.where(F.col("data_alteracao") < noon + F.expr("INTERVAL 2 DAYS")),
    )
    B.merge_sale_lines_incremental(early, target)
    assert spark_rows(B.merge_sale_lines_incremental(part, target)) == spark_rows(Q.dedupe_sale_lines(part))
    B.refresh_daily_totals(early, store)
    want = R.attendant_day_totals(part, ReportParams(start_date=QUARTER[0], end_date=QUARTER[1]), by_month=True)
    assert spark_rows(B.refresh_daily_totals(part, store).select(*want.columns)) == spark_rows(want)


def test_an_older_batch_after_compaction_is_kept(spark, tmp_path):
    from forecourt.operators.incremental import MergeOnReadTable

    # Made-up rows: batch "a" arrives after a base was written from "b" and "c".
    table = MergeOnReadTable(spark, str(tmp_path / "late"), "id", "alt", VERSIONS, compact_every=2)
    for k, batch in enumerate("bcda"):
        table.merge(spark.createDataFrame([(k, 1, batch)], VERSIONS), batch)
    assert table.bases.done()
    assert sorted(r.flag for r in table.current().collect()) == list("abcd")


def test_registered_jobs_resume(spark):
    from forecourt import jobs
    from forecourt.operators.incremental import ProgressLog
    from forecourt.session import job_path

    source = data_dir("sf0.001")
    target = job_path(spark, "receipts_merged", source)
    B.merge_receipts_incremental(load_tables(spark, source), target, stop_after=3)
    before = len(ProgressLog(spark, f"{target}/_progress").done())
    final = jobs.merge_receipts_incremental(spark, source)
    assert before == 3 and len(ProgressLog(spark, f"{target}/_progress").done()) > 3
    assert spark_rows(final) == spark_rows(Q.receipt_current_state(load_tables(spark, source)).drop("versoes"))


def test_refresh_reads_sales_once_for_all_days(spark, t, tmp_path):
    lines = spark.sparkContext.accumulator(0)
    seen = t.replace(item_venda_cf=counted(t.item_venda_cf, lines))
    B.refresh_daily_totals(seen, str(tmp_path / "totals"), stop_after=12)
    assert 0 < lines.value <= 3 * t.item_venda_cf.count()


def test_refresh_withdraws_a_sale_when_its_latest_day_is_completed(spark, tmp_path):
    # Made-up receipt: sold in the morning; the cancellation of that evening arrives after a first run.
    made = export(spark)
    whole = made.replace(venda_cf=made.venda_cf.where("id_venda_cf = 1").unionByName(
        made.venda_cf.where("id_venda_cf = 1").withColumns({"cancelada": F.lit("S"), "data_alteracao": F.col("data_alteracao") + F.expr("INTERVAL 8 HOURS")})
    ), item_venda_cf=made.item_venda_cf.where("id_venda_cf = 1"))
    morning = whole.replace(venda_cf=whole.venda_cf.where("cancelada = 'N'"))
    store = str(tmp_path / "totals")
    assert B.refresh_daily_totals(morning, store).count() == 1
    assert B.refresh_daily_totals(whole, store).count() == 0


def test_neighbouring_days_are_merged_in_one_reading(spark, t, tmp_path):
    lines = spark.sparkContext.accumulator(0)
    seen = t.replace(item_venda_cf=counted(t.item_venda_cf, lines))
    merged = B.merge_sale_lines_incremental(seen, str(tmp_path / "lines"))
    assert lines.value <= 6 * t.item_venda_cf.count()
    assert spark_rows(merged) == spark_rows(Q.dedupe_sale_lines(t))
