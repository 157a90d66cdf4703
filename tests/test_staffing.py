"""Rosters and return times on small made-up tables."""

from __future__ import annotations

from datetime import date, datetime

from forecourt.plans.staffing import return_lag_by_product, roster_reconciliation
from forecourt.params import RETURN_LINK_TYPE
from forecourt.sources import SCHEMAS, load_tables
from support import data_dir


def rows(spark, table, values):
    """Made-up rows of a table; columns that are not given are NULL."""
    fields = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(v.get(f) for f in fields) for v in values], SCHEMAS[table])


def export(spark):
    line = lambda k, receipt, who, item=7: {"id_item_venda_cf": k, "id_venda_cf": receipt, "id_item": item, "id_atendente": who, "cancelado": "N", "data_venda": datetime(2024, 1, 10, 23, 50)}
    receipt = lambda k, session: {"id_venda_cf": k, "id_movimento_venda_terminal": session, "cancelada": "N", "data_alteracao": datetime(2024, 1, 11)}
    session = lambda k, station, day: {"id_movimento_venda_terminal": k, "id_empresa": station, "data_movimento": day}
    link = lambda a, b, kind=RETURN_LINK_TYPE: {"id_chave_registro_a": a, "id_chave_registro_b": b, "tipo_referencia": kind}
    return load_tables(spark, data_dir("sf0.001")).replace(
        item_venda_cf=rows(spark, "item_venda_cf", [line(1, 1, 5), line(1, 1, 5), line(2, 2, 5), line(3, 3, 6), line(4, 3, None, 8)]),
        venda_cf=rows(spark, "venda_cf", [receipt(1, 1), receipt(2, 2), receipt(3, 3)]),
        movimento_venda_terminal=rows(spark, "movimento_venda_terminal", [session(1, 1, date(2024, 1, 10)), session(2, 1, date(2024, 1, 25)), session(3, 2, date(2024, 2, 1))]),
        sis_referencia_registro=rows(spark, "sis_referencia_registro", [link(1, 1), link(1, 1), link(1, 2), link(2, 3), link(3, 4), link(4, 9), link(1, 5, "other")]),
    )


def test_days_off_the_roster(spark):
    assigned = [(5, 1, date(2023, 12, 1), date(2024, 1, 12)), (5, 1, date(2024, 1, 10), date(2024, 1, 15)), (7, 3, date(2024, 3, 30), None), (7, 3, date(2024, 2, 2), date(2024, 2, 1))]
    assigned = spark.createDataFrame(assigned, "id_pessoa bigint, id_empresa bigint, data_inicio date, data_fim date")
    found = {tuple(r) for r in roster_reconciliation(export(spark), assigned).collect()}
    assert found == {(5, 1, date(2024, 1, 1), 15, 2, 1), (6, 2, date(2024, 2, 1), 0, 1, 1), (7, 3, date(2024, 3, 1), 2, 0, 0)}


def test_days_until_a_return(spark):
    dates = [(1, date(2024, 1, 10)), (2, date(2024, 1, 15)), (3, date(2024, 1, 9)), (4, None)]
    dates = spark.createDataFrame(dates, "id_item_nfe bigint, data_emissao date")
    found = {tuple(r) for r in return_lag_by_product(export(spark), dates).collect()}
    assert found == {(7, 4, 1, -1, 4 / 3, 0.0, 5), (8, 1, 1, None, None, None, None)}
