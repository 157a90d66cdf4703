"""Payroll calendar, excluded lines and product affinity."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from math import isclose

from forecourt.params import FUEL_ROOT_CATEGORY
from forecourt.plans.baskets import fuel_shop_affinity
from forecourt.plans.lines import valid_sale_lines
from forecourt.plans.payroll import NETWORK_QUARTER, excluded_fuel_lines, payroll_report
from forecourt.sources import SCHEMAS, load_tables
from support import data_dir

FUEL, OTHER_FUEL, NO_UNIT, MISSING, SHOP = 12577, 12578, 12579, 12580, 20001


def rows(spark, table, values):
    """Made-up rows of a table; columns that are not given are NULL."""
    fields = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(v.get(f) for f in fields) for v in values], SCHEMAS[table])


def export(spark):
    day = datetime(2024, 2, 10, 12)
    line = lambda k, receipt, item=FUEL, who=5, flag="N", sold=day, litres=300: {
        "id_item_venda_cf": k, "id_venda_cf": receipt, "id_item": item, "id_atendente": who, "cancelado": flag, "data_venda": sold, "quantidade": Decimal(litres), "total_bruto": Decimal(1)}
    receipt = lambda k, session, flag="N", printed=day: {"id_venda_cf": k, "id_movimento_venda_terminal": session, "cancelada": flag, "data_cupom": printed, "data_alteracao": day}
    session = lambda k, station, on=date(2024, 2, 10): {"id_movimento_venda_terminal": k, "id_empresa": station, "data_movimento": on}
    item = lambda k, category, unit=1: {"id_item": k, "id_categoria_item": category, "id_unidade_medida": unit, "codigo": "x", "denominacao": "x"}
    lines = [
        line(1, 1), line(1, 1), line(2, 1, OTHER_FUEL), line(3, 1, SHOP), line(4, 2, flag="n"), line(5, 3, who=None), line(6, 9, sold=None),
        line(7, 4), line(8, 5), line(9, 6, NO_UNIT), line(10, 6, MISSING), line(11, 6, SHOP), line(12, 7, SHOP), line(13, 7, SHOP),
    ]
    return load_tables(spark, data_dir("sf0.001")).replace(
        item_venda_cf=rows(spark, "item_venda_cf", lines),
        venda_cf=rows(spark, "venda_cf", [receipt(1, 1), receipt(2, 1), receipt(3, 1, "S"), receipt(4, 8), receipt(5, 2, printed=datetime(2024, 4, 1)), receipt(6, 3), receipt(7, 1)]),
        movimento_venda_terminal=rows(spark, "movimento_venda_terminal", [session(1, 1), session(2, 777), session(3, 1, None)]),
        sis_empresa=rows(spark, "sis_empresa", [{"id_empresa": 1, "nome": "made-up station"}]),
        pessoa=rows(spark, "pessoa", [{"id_pessoa": 5}]),
        unidade_medida=rows(spark, "unidade_medida", [{"id_unidade_medida": 1, "sigla": "L"}]),
        categoria_item=rows(spark, "categoria_item", [{"id_categoria_item": FUEL_ROOT_CATEGORY, "denominacao": "fuel"}, {"id_categoria_item": 1, "denominacao": "shop"}]),
        item=rows(spark, "item", [item(FUEL, FUEL_ROOT_CATEGORY), item(OTHER_FUEL, FUEL_ROOT_CATEGORY), item(NO_UNIT, None, 2), item(SHOP, 1)]),
    )


def test_every_reason_is_given(spark):
    found = {r.id_item_venda_cf: r.motivos for r in excluded_fuel_lines(export(spark)).collect()}
    assert found == {
        4: ["linha_cancelada"],
        5: ["atendente_ausente", "cupom_cancelado"],
        6: ["cupom_ausente", "venda_fora"],
        7: ["sessao_ausente"],
        8: ["cupom_fora", "empresa_ausente"],
        9: ["categoria_fora", "sessao_fora", "unidade_ausente"],
        10: ["item_ausente", "sessao_fora"],
    }


def test_a_fuel_line_is_either_valid_or_excluded(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    valid = [r[0] for r in valid_sale_lines(t, NETWORK_QUARTER).select("id_item_venda_cf").collect()]
    excluded = [r[0] for r in excluded_fuel_lines(t).select("id_item_venda_cf").collect()]
    considered = t.item_venda_cf.where(t.item_venda_cf.id_item.isin(list(NETWORK_QUARTER.product_ids)))
    assert sorted(valid + excluded) == sorted(r[0] for r in considered.select("id_item_venda_cf").distinct().collect())
    assert valid and excluded


def test_payroll_calendar_marks_every_award(spark):
    (row,) = payroll_report(export(spark)).collect()
    assert (row.id_empresa, row.id_pessoa, row.mes, row.atendente) == (1, 5, date(2024, 2, 1), None)
    marked = [None] * 9 + ["X"] + [None] * 21
    assert (row.ger, row.comb, row.car) == (marked, marked, [None] * 31)


def test_affinity_counts_receipts_not_lines(spark):
    # Receipts with active lines: 1 (two fuels and a shop product), 5, 6 (two other products, one shop product) and 7.
    found = {(r.id_combustivel, r.id_item): r for r in fuel_shop_affinity(export(spark)).collect()}
    assert set(found) == {(FUEL, SHOP), (OTHER_FUEL, SHOP)}
    first, second = found[FUEL, SHOP], found[OTHER_FUEL, SHOP]
    assert (first.cupons, first.confianca, second.cupons, second.confianca) == (1, 0.5, 1, 1.0)
    assert isclose(first.lift, 0.5 / (3 / 4)) and isclose(second.lift, 1 / (3 / 4))
