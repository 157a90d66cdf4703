"""Totals over time: runs in parts, repeated runs, and a hand-made ledger."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.params import RETURN_LINK_TYPE, ReportParams
from forecourt.plans.changes import changes_since_closing, publish_daily_changes, settle_closings
from forecourt.sources import load_tables
from support import canonical_rows, data_dir, spark_rows
from test_staffing import rows

PARAMS = ReportParams(company_id=None, fuel_target=Decimal(60), total_target=Decimal(100), fill_target=2)
SOLD = date(2024, 1, 10)


def export(spark):
    """Made-up sales of person 5: two fills, one late, one receipt cancelled later, one line returned later."""
    line = lambda k, litres, arrived, item=12578: {
        "id_item_venda_cf": k, "id_venda_cf": k, "id_item": item, "id_atendente": 5, "cancelado": "N", "data_venda": datetime(2024, 1, 10, 9),
        "quantidade": Decimal(litres), "total_bruto": Decimal(5 * litres), "data_alteracao": arrived,
    }
    receipt = lambda k, arrived, state="N": {"id_venda_cf": k, "id_movimento_venda_terminal": 1, "data_cupom": datetime(2024, 1, 10, 9), "cancelada": state, "data_alteracao": arrived}
    soon = datetime(2024, 1, 10, 10)
    tables = load_tables(spark, data_dir("sf0.001"))
    return tables.replace(
        item_venda_cf=rows(spark, "item_venda_cf", [line(1, 50, soon), line(1, 50, soon), line(2, 40, soon, 12579), line(3, 30, datetime(2024, 2, 1), 12577)]),
        venda_cf=rows(spark, "venda_cf", [receipt(1, soon), receipt(2, soon), receipt(2, datetime(2024, 3, 5), "S"), receipt(3, soon)]),
        movimento_venda_terminal=rows(spark, "movimento_venda_terminal", [{"id_movimento_venda_terminal": 1, "id_empresa": 1, "data_movimento": SOLD}]),
        pessoa=rows(spark, "pessoa", [{"id_pessoa": 5, "nome": "ANA"}]),
        sis_referencia_registro=rows(spark, "sis_referencia_registro", [{"id_chave_registro_a": 1, "id_chave_registro_b": 9, "tipo_referencia": RETURN_LINK_TYPE}]),
        item_nfe=rows(spark, "item_nfe", [{"id_item_nfe": 9, "quantidade": Decimal(45), "total_produto": Decimal(225)}]),
    )


@pytest.fixture(scope="module")
def issued(spark):
    return spark.createDataFrame([(9, date(2024, 4, 1))], "id_item_nfe bigint, data_emissao date")


def test_late_sales_cancellations_and_returns_are_corrected(spark, issued, tmp_path):
    """By closing: 90 litres in two fills; 120 in three; 80 in two; and 35 in one after a return."""
    t = export(spark)
    ledger = settle_closings(t, issued, f"{tmp_path}/ledger", params=PARAMS)
    got = sorted((r.fechamento, r.meta, int(r.valor)) for r in ledger.collect())
    assert got == [
        (date(2024, 2, 1), "carro", 3), (date(2024, 3, 1), "geral", 3), (date(2024, 4, 1), "geral", -3), (date(2024, 5, 1), "carro", -3),
    ]


def test_a_closing_is_booked_once(spark, issued, tmp_path):
    t, closings = export(spark), [date(2024, m, 1) for m in range(2, 6)]
    whole = spark_rows(settle_closings(t, issued, f"{tmp_path}/whole", closings, PARAMS))
    steps = [spark_rows(settle_closings(t, issued, f"{tmp_path}/steps", closings[: k + 1], PARAMS)) for k in (0, 0, 2, 3, 3)]
    assert steps[0] == steps[1] and set(steps[0]) < set(steps[2]) < set(steps[3])
    assert steps[3] == steps[4] == whole


def test_sales_that_vanish_are_paid_back(spark, issued, tmp_path):
    t = export(spark)
    settle_closings(t, issued, f"{tmp_path}/ledger", [date(2024, 2, 1)], PARAMS)
    none = t.replace(item_venda_cf=t.item_venda_cf.where("false"))
    ledger = settle_closings(none, issued, f"{tmp_path}/ledger", [date(2024, 2, 1), date(2024, 3, 1)], PARAMS)
    assert [tuple(r) for r in ledger.groupBy("meta").agg(F.sum("valor")).collect()] == [("carro", Decimal(0))]


def test_changes_published_in_parts_equal_one_run(spark, tmp_path):
    t = load_tables(spark, data_dir("sf0.01"))
    whole = spark_rows(publish_daily_changes(t, f"{tmp_path}/whole"))
    for stop in (datetime(2024, 2, 1, 12), datetime(2024, 3, 3), datetime(2025, 1, 1), datetime(2025, 1, 1)):
        seen = F.col("data_alteracao") < F.lit(stop).cast("timestamp_ntz")
        parts = publish_daily_changes(t.replace(item_venda_cf=t.item_venda_cf.where(seen), venda_cf=t.venda_cf.where(seen)), f"{tmp_path}/parts")
    assert spark_rows(parts) == whole


def test_changes_since_a_closing(spark, issued):
    found = changes_since_closing(export(spark), issued, [date(2024, 2, 1)], PARAMS).collect()
    got = canonical_rows([(r.id_item_venda_cf, r.mudanca, r.colunas, r.quantidade_antes, r.quantidade_depois) for r in found])
    # The made-up rows have no discounts or costs, which are 0 once a line was returned.
    columns = ["acrescimo", "custo", "desconto", "preco_unit", "quantidade", "total_bruto"]
    assert got == canonical_rows([(1, "alterada", columns, Decimal(50), Decimal(5)), (2, "retirada", [], Decimal(40), None), (3, "nova", [], None, Decimal(30))])
