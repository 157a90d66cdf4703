"""The report on a hand-made export, checked stage by stage against values derived by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from forecourt.params import RETURN_LINK_TYPE
from forecourt.plans import lines as L
from forecourt.plans import report as R
from golden import GOLDEN_PARAMS, golden_rows, golden_tables

D = Decimal


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def by_line(df, *cols):
    return {r["id_item_venda_cf"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_subtree(t):
    rows = {tuple(r) for r in L.category_subtree(t, 399).collect()}
    assert rows == {(399, 398, 1), (401, 399, 2), (402, 401, 3)}


def test_valid_lines(t):
    ids = sorted(r["id_item_venda_cf"] for r in L.valid_sale_lines(t, GOLDEN_PARAMS).collect())
    assert ids == list(range(1, 11))


def test_sale_line_measures(t):
    got = by_line(
        R.sale_lines(t, GOLDEN_PARAMS), "preco_unit", "quantidade", "total_bruto", "desconto", "acrescimo", "custo"
    )
    expected = {
        1: ("5.880", "50", "300.00", "6.30", "0.31", "250.00"),
        2: (None, "30", "150.00", None, "0", None),
        3: ("4.002", "20", "80.03", "0", "0", None),
        4: ("5.000", "40", "200.00", "0", "0", None),
        5: ("6.000", "90", "540.00", "0", "0", None),
        6: ("0", "45", "225.00", "0", "0", "0"),
        7: ("0", "65", "260.00", "0", "0", "0"),
        8: ("4.000", "19.999", "80.00", "0", "0", None),
        9: ("0", None, None, "0", "0", "0"),
        10: ("0", "0", "0", "0", "0", "0"),
    }
    for line, values in expected.items():
        assert got[line] == tuple(None if v is None else D(v) for v in values), line


def test_daily_totals_and_awards(t):
    got = {
        (r["atendente"], r["dia"]): (
            r["contador"], r["total_gca"], r["total_gc"], r["total_et"], r["total_geral"],
            r["comissao_carro"], r["comissao_comb"], r["comissao_geral"],
        )
        for r in R.daily_totals(t, GOLDEN_PARAMS)
        .join(R.daily_awards(t, GOLDEN_PARAMS), ["atendente", "dia", "nome_empresa", "contador"])
        .collect()
    }

    def n(v):
        return None if v is None else D(v)

    expected = {
        ("Ana", 1): (2, "50", "30", "0", "80", 3, 3, 3),
        ("Ana", 2): (2, "0", "40", "20", "60", 3, 0, 0),
        ("Bruno", 1): (1, "0", "0", "0", "90", 0, 0, 3),
        ("Bruno", 2): (1, "0", "45", "0", "45", 0, 0, 0),
        ("Bruno", 31): (1, "0", "0", "65", "65", 0, 3, 0),
        ("Carla", 1): (0, "0", "0", "19.999", "19.999", 0, 0, 0),
        ("Carla", 2): (0, None, "0", "0", None, 0, 0, 0),
        ("Carla", 31): (0, "0", "0", "0", "0", 0, 0, 0),
    }
    assert set(got) == set(expected)
    for key, (c, gca, gc, et, total, car, comb, ger) in expected.items():
        assert got[key] == (c, n(gca), n(gc), n(et), n(total), D(car), D(comb), D(ger)), key


def marked(report) -> dict[str, set[str]]:
    out = {}
    for r in report.collect():
        cells = set()
        for name in ("ger", "car", "comb"):
            for d, cell in enumerate(r[name], start=1):
                if cell is not None:
                    assert cell == "X"
                    cells.add(f"{name}{d:02d}")
        out[r["atendente"]] = cells
    return out


def test_report_grid(t):
    assert marked(R.commission_report(t, GOLDEN_PARAMS)) == {
        "Ana": {"ger01", "car01", "car02", "comb01"},
        "Bruno": {"ger01", "comb31"},
        "Carla": set(),
    }


def test_award_other_than_three_marks_nothing(t):
    report = marked(R.commission_report(t, GOLDEN_PARAMS.with_(award=D("5"))))
    assert report == {"Ana": set(), "Bruno": set(), "Carla": set()}


def test_longer_period_merges_equal_day_numbers(t):
    report = marked(R.commission_report(t, GOLDEN_PARAMS.with_(end_date=date(2024, 2, 29))))
    assert report == {
        "Ana": {"ger01", "car01", "car02", "comb01"},
        "Bruno": {"ger01", "comb31"},
        "Carla": {"ger01", "comb01"},
        "Davi": {"ger01", "ger31", "car31", "comb01", "comb31"},
    }


def test_by_month_keeps_months_apart(t):
    report = R.commission_report(t, GOLDEN_PARAMS.with_(end_date=date(2024, 2, 29)), by_month=True)
    rows = {(r["atendente"], r["mes"]) for r in report.collect()}
    assert ("Carla", date(2024, 2, 1)) in rows and ("Carla", date(2024, 1, 1)) in rows


def test_by_attendant_id_splits_namesakes(t):
    rows = {r["id_pessoa"]: r["atendente"] for r in R.commission_report(t, GOLDEN_PARAMS, attendant_key="id").collect()}
    assert rows == {1: "Ana", 2: "Bruno", 3: "Carla", 4: "Ana"}


def test_zero_quantity_gives_null_price(spark):
    rows = golden_rows()
    lines = [list(r) for r in rows["item_venda_cf"]]
    lines[4][7] = D("0")
    t = golden_tables(spark, {"item_venda_cf": [tuple(r) for r in lines]})
    assert by_line(R.line_pricing(t, GOLDEN_PARAMS), "preco_unit")[5] == (None,)


def test_dangling_extra_link_is_skipped(spark):
    rows = golden_rows()
    links = rows["sis_referencia_registro"] + [(6, 99, RETURN_LINK_TYPE)]
    t = golden_tables(spark, {"sis_referencia_registro": links})
    assert by_line(R.net_of_returns(t, GOLDEN_PARAMS), "quantidade")[6] == (D("45"),)


def test_over_return_goes_negative(spark):
    rows = golden_rows()
    nfe = [r if r[0] != 4 else (4, D("12"), D("50.00")) for r in rows["item_nfe"]]
    t = golden_tables(spark, {"item_nfe": nfe})
    assert by_line(R.net_of_returns(t, GOLDEN_PARAMS), "quantidade")[10] == (D("-2"),)


def test_unknown_unit_drops_line(spark):
    rows = golden_rows()
    items = [r if r[0] != 12579 else (12579, "DS", "Diesel", 399, 9) for r in rows["item"]]
    t = golden_tables(spark, {"item": items})
    ids = {r["id_item_venda_cf"] for r in R.sale_lines(t, GOLDEN_PARAMS).collect()}
    assert 5 not in ids and 1 in ids


@pytest.mark.parametrize(
    "change",
    ["no_root", "no_products", "reversed_dates"],
)
def test_empty_runs_keep_the_shape(spark, change):
    rows = golden_rows()
    params = GOLDEN_PARAMS
    if change == "no_root":
        rows = golden_rows({"categoria_item": [r for r in rows["categoria_item"] if r[0] != 399]})
    elif change == "no_products":
        params = params.with_(product_ids=())
    else:
        params = params.with_(start_date=date(2024, 1, 31), end_date=date(2024, 1, 1))
    report = R.commission_report(golden_tables(spark, rows if change == "no_root" else None), params)
    assert report.count() == 0
    assert report.columns == ["atendente", "ger", "car", "comb"]


def test_cycle_under_root_fails(spark):
    rows = golden_rows()
    cats = [r if r[0] != 399 else (399, 402, "Fuel") for r in rows["categoria_item"]]
    with pytest.raises(Exception, match="cycle"):
        R.commission_report(golden_tables(spark, {"categoria_item": cats}), GOLDEN_PARAMS).collect()


def test_calendar_cell_rendering(spark):
    from pyspark.sql import functions as F

    from forecourt.functions import calendar_cell

    df = spark.createDataFrame([(1,), (2,), (10,), (0,)], "n bigint")
    got = [r[0] for r in df.select(calendar_cell(F.col("n"))).collect()]
    assert got == ["X", "2", "X", None]
