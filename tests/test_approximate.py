"""Jobs whose result is approximate or random, checked against exact brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from forecourt import jobs
from forecourt.operators.sampling import stratified_sample
from forecourt.plans.lines import active_lines, products_in_scope
from forecourt.plans import report as R
from forecourt.params import ReportParams
from forecourt.sources import load_tables
from support import data_dir


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, data_dir("sf0.01"))


def test_distinct_receipts_within_tolerance(spark, t):
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_receipts(spark, data_dir("sf0.01")).collect()}
    lines = active_lines(t).where(F.col("data_movimento").isNotNull())
    exact = {
        (r[0], r[1]): r[2]
        for r in lines.groupBy("id_empresa", F.trunc("data_movimento", "month"))
        .agg(F.count_distinct("id_venda_cf"))
        .collect()
    }
    assert set(approx) == set(exact)
    for key, n in exact.items():
        tol = 1 if n < 20 else 0.05 * n
        assert abs(approx[key] - n) <= tol, (key, approx[key], n)


def _check_ranks(values_by_group, picks, probs):
    for group, values in values_by_group.items():
        values = sorted(values)
        n = len(values)
        for p, v in zip(probs, picks[group]):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (group, v)
            best = min(abs(r - target) for r in ranks)
            assert best <= 0.01 * n + 1, (group, p, v)


def test_fill_volume_quantiles_ranks(spark, t):
    got = {r["id_item"]: (r["linhas"], (r["p50"], r["p90"], r["p99"])) for r in jobs.fill_volume_quantiles(spark, data_dir("sf0.01")).collect()}
    lines = (
        active_lines(t, ("id_item", "quantidade"), session_cols=())
        .where(F.col("quantidade") > 0)
        .join(products_in_scope(t, ReportParams()).select("id_item"), "id_item", "left_semi")
    )
    values = {}
    for r in lines.select("id_item", "quantidade").collect():
        values.setdefault(r[0], []).append(r[1])
    assert {k: len(v) for k, v in values.items()} == {k: v[0] for k, v in got.items()}
    _check_ranks(values, {k: v[1] for k, v in got.items()}, (0.5, 0.9, 0.99))


def test_daily_volume_percentiles_ranks(spark, t):
    got = {r["nome_empresa"]: (r["dias"], (r["p50"], r["p75"], r["p90"])) for r in jobs.daily_volume_percentiles(spark, data_dir("sf0.01")).collect()}
    totals = R.daily_totals(t, ReportParams(company_id=None)).where(F.col("total_geral").isNotNull())
    values = {}
    for r in totals.select("nome_empresa", "total_geral").collect():
        values.setdefault(r[0], []).append(r[1])
    assert {k: len(v) for k, v in values.items()} == {k: v[0] for k, v in got.items()}
    _check_ranks(values, {k: v[1] for k, v in got.items()}, (0.5, 0.75, 0.9))


def test_audit_sample_sizes_and_reproducibility(spark, t):
    first = jobs.audit_sample_lines(spark, data_dir("sf0.01"))
    rows = first.collect()
    ids = [r["id_item_venda_cf"] for r in rows]
    assert len(ids) == len(set(ids))
    sizes = {}
    for r in active_lines(t).select("id_empresa", "data_movimento").collect():
        sizes[(r[0], r[1])] = sizes.get((r[0], r[1]), 0) + 1
    drawn = {}
    for r in rows:
        drawn[(r[1], r[2])] = drawn.get((r[1], r[2]), 0) + 1
    assert drawn == {k: math.ceil(0.01 * n) for k, n in sizes.items()}
    again = {r["id_item_venda_cf"] for r in jobs.audit_sample_lines(spark, data_dir("sf0.01")).collect()}
    assert again == set(ids)


def test_stratified_sample_with_a_hot_stratum(spark):
    # Made-up rows: one stratum holds most rows, another is NULL, a third has one row.
    rows = [(i, "hot" if i % 10 else None) for i in range(1, 20001)] + [(30001, "tiny")]
    df = spark.createDataFrame(rows, "id bigint, s string")
    got = stratified_sample(df, ["s"], "id", 0.01, 7).collect()
    counts = {}
    for r in got:
        counts[r["s"]] = counts.get(r["s"], 0) + 1
    assert counts == {"hot": 180, None: 20, "tiny": 1}
