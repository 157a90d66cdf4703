"""Streaming jobs fed file by file equal their batch counterparts, also after a restart."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from forecourt.plans import quality as Q
from forecourt.plans import report as R
from forecourt.plans import sales as S
from forecourt.sources import load_tables
from forecourt.streaming import ingest as SI
from forecourt.streaming import report_stream as SR
from support import counted, data_dir, spark_rows


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def arrivals(spark, t, tmp_path_factory):
    """The export's lines and receipt versions split into files by arrival week, shuffled in order."""
    root = tmp_path_factory.mktemp("arrivals")
    for table in ("item_venda_cf", "venda_cf"):
        df = getattr(t, table).withColumn("_week", F.weekofyear("data_alteracao"))
        weeks = sorted(r[0] for r in df.select("_week").distinct().collect())
        # Later weeks first for receipts, so cancelling versions can precede the originals.
        order = weeks if table == "item_venda_cf" else list(reversed(weeks))
        (root / table).mkdir()
        for i, week in enumerate(order):
            part = df.where(F.col("_week") == week).drop("_week")
            stage = root / "stage" / table / f"part-{i:03d}"
            part.coalesce(1).write.parquet(str(stage))
            (written,) = [f for f in os.listdir(stage) if f.endswith(".parquet")]
            shutil.copy(stage / written, root / table / f"part-{i:03d}.parquet")
    return str(root)


def test_ingest_drops_replays(spark, t, arrivals, tmp_path):
    got = SI.ingest_sale_lines(spark, arrivals, str(tmp_path / "out"), str(tmp_path / "ck"), max_files_per_trigger=2)
    assert spark_rows(got) == spark_rows(Q.dedupe_sale_lines(t))


def test_stream_report_equals_batch_and_survives_restart(spark, t, arrivals, tmp_path):
    root = str(tmp_path / "report")
    m = SR.run_report_stream(t, arrivals, root, max_files_per_trigger=3)
    # A second start from the same checkpoint finds nothing new and keeps the result.
    m = SR.run_report_stream(t, arrivals, root, max_files_per_trigger=3)
    assert len(m.log.done()) > 1
    assert spark_rows(m.latest("totals")) == spark_rows(R.daily_totals(t))
    assert spark_rows(m.latest("report")) == spark_rows(R.commission_report(t))
    awards = R.daily_awards(t)
    want = []
    for r in awards.collect():
        for meta, col in (("carro", "comissao_carro"), ("comb", "comissao_comb"), ("geral", "comissao_geral")):
            if r[col] > 0:
                want.append((r["atendente"], r["nome_empresa"], r["dia"], meta))
    assert sorted(map(tuple, m.latest("alerts").collect()), key=str) == sorted(want, key=str)


def test_stream_totals_sales_once_per_micro_batch(spark, t, tmp_path):
    people = spark.sparkContext.accumulator(0)
    seen = t.replace(pessoa=counted(t.pessoa, people))
    m = SR.run_report_stream(seen, data_dir("sf0.001"), str(tmp_path / "report"))
    assert spark_rows(m.latest("totals")) == spark_rows(R.daily_totals(t))
    # Names are looked up once for the totals, which everything else follows from.
    assert people.value == len(m.log.done()) * t.pessoa.count()


def test_stream_keeps_what_the_totals_read(spark, t, tmp_path):
    root = tmp_path / "report"
    m = SR.run_report_stream(t, data_dir("sf0.001"), str(root))
    assert spark_rows(m.latest("totals")) == spark_rows(R.daily_totals(t))
    kept = set(spark.read.parquet(str(root / "lines" / "rows")).columns)
    assert "quantidade" in kept and not kept & {"desconto", "acrescimo", "id_movimento_estoque"}


def test_receipt_cancellations(spark, t, arrivals, tmp_path):
    got = SI.receipt_cancellations(spark, arrivals, str(tmp_path / "s"), str(tmp_path / "ck"), max_files_per_trigger=2)
    rows = {}
    for r in t.venda_cf.distinct().collect():
        rows.setdefault(r["id_venda_cf"], []).append((r["data_alteracao"], r["cancelada"]))
    want = []
    for rid, versions in rows.items():
        first = min(v[0] for v in versions)
        active = [v[0] for v in versions if v[1] != "S"]
        later = [v[0] for v in versions if v[1] == "S" and active and v[0] > min(active)]
        if later:
            want.append((rid, first, min(later)))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_late_line_quarantine(spark, t, arrivals, tmp_path):
    got = SI.late_line_quarantine(
        spark, arrivals, str(tmp_path / "main"), str(tmp_path / "late"), str(tmp_path / "ck"), max_files_per_trigger=2
    )
    lines = Q.dedupe_sale_lines(t)
    late = lines.where(
        F.col("data_venda").isNull() | (F.col("data_alteracao") > F.col("data_venda") + F.expr("INTERVAL 48 HOURS"))
    )
    assert {r[0] for r in got.collect()} == {r[0] for r in late.select("id_item_venda_cf").collect()}
    main = spark.read.parquet(str(tmp_path / "main"))
    assert main.count() + got.count() == lines.count()


def test_hourly_fuel_volume(spark, t, arrivals, tmp_path):
    got = SI.hourly_fuel_volume(spark, arrivals, t, str(tmp_path / "s"), str(tmp_path / "ck"), max_files_per_trigger=2)
    from forecourt.params import ReportParams
    from forecourt.plans.lines import products_in_scope

    lines = (
        Q.dedupe_sale_lines(t)
        .where((F.col("cancelado") == "N") & F.col("data_venda").isNotNull())
        .join(products_in_scope(t, ReportParams()).select("id_item"), "id_item", "left_semi")
    )
    want = lines.groupBy(F.date_trunc("hour", "data_venda").cast("timestamp_ntz").alias("janela"), "id_item").agg(
        F.count(F.lit(1)), F.sum("quantidade").cast("decimal(18,3)")
    )
    assert spark_rows(got) == spark_rows(want)


def test_streams_survive_odd_input(spark, tmp_path):
    """Made-up exports: no late line, no line that qualifies, and a file without a column."""
    from pyspark.sql import functions as F

    from forecourt.sources import SCHEMAS, load_tables
    from forecourt.sources.tables import SchemaMismatch
    from forecourt.streaming import ingest

    t = load_tables(spark, data_dir("sf0.001"))
    lines = t.item_venda_cf.select(*SCHEMAS["item_venda_cf"].fieldNames()).limit(50)
    source = tmp_path / "plain"
    lines.withColumns({"data_alteracao": F.coalesce("data_venda", F.col("data_alteracao")), "data_venda": F.coalesce("data_venda", F.col("data_alteracao")), "cancelado": F.lit("S")}).write.parquet(str(source / "item_venda_cf"))
    late = ingest.late_line_quarantine(spark, str(source), str(tmp_path / "main"), str(tmp_path / "late"), str(tmp_path / "c1"))
    assert late.count() == 0
    assert ingest.hourly_fuel_volume(spark, str(source), t, str(tmp_path / "hours"), str(tmp_path / "c2")).count() == 0
    lines.drop("quantidade").write.parquet(str(tmp_path / "short" / "item_venda_cf"))
    with pytest.raises(SchemaMismatch):
        ingest.hourly_fuel_volume(spark, str(tmp_path / "short"), t, str(tmp_path / "x"), str(tmp_path / "c3"))
