"""The commission report: sale lines, daily totals, awards and calendars.

Stages, each a public function returning a lazy DataFrame:

``net_of_returns`` → ``line_pricing`` / ``line_cost`` → ``sale_lines`` →
``daily_totals`` → ``daily_awards`` → ``commission_report``.

The daily totals never materialise labelled sale lines: net quantities are
totalled per (attendant id, station id, day) right after the line join, and
names are looked up on those few rows before the final totals by name.  Only
``line_cost`` and ``sale_lines`` join the stock-movement table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.money import as_money, as_price, component_total, exact_ratio
from ..operators.grid import calendar_grid
from ..operators.ordering import number_in_order
from ..operators.returns import net_of_returns as _net, return_summary
from ..operators.targets import apply_awards, line_measures, retotal, totals_columns
from ..params import ReportParams
from ..sources import DISCOUNT_COLUMNS, SURCHARGE_COLUMNS, PosTables
from .lines import (
    BROADCAST_PRODUCT_LIMIT,
    attendant_names,
    products_in_scope,
    report_line_facts,
    station_names,
)

CALENDARS = {"ger": "comissao_geral", "car": "comissao_carro", "comb": "comissao_comb"}


def valid_line_facts(t: PosTables, params: ReportParams, line_cols: Sequence[str]) -> DataFrame:
    """Report lines whose attendant exists, before names are attached."""
    facts = report_line_facts(t, params, line_cols)
    people = t.pessoa.select(F.col("id_pessoa").alias("id_atendente"))
    return facts.join(people, "id_atendente", "left_semi")


def _netted(facts: DataFrame, t: PosTables, fan_out: bool = True, summary: DataFrame | None = None) -> DataFrame:
    if summary is None:
        summary = return_summary(t.sis_referencia_registro, t.item_nfe, distinct_links=not fan_out)
    return _net(facts, summary, fan_out)


def net_of_returns(t: PosTables, params: ReportParams = ReportParams(), fan_out: bool = True) -> DataFrame:
    """Each valid line's quantity and gross net of its return-invoice lines.

    ``fan_out`` keeps the report's rule (k links count the line k times);
    without it each distinct return is subtracted once.
    """
    facts = valid_line_facts(t, params, ("quantidade", "total_bruto"))
    return _netted(facts, t, fan_out).select(
        "id_item_venda_cf",
        "devolvida",
        "vinculos",
        F.col("quantidade_liquida").alias("quantidade"),
        F.col("total_bruto_liquido").alias("total_bruto"),
    )


def _pricing_columns() -> list:
    discount = component_total(DISCOUNT_COLUMNS)
    surcharge = component_total(SURCHARGE_COLUMNS)
    price = exact_ratio(F.col("total_bruto") - discount + surcharge, F.col("quantidade"), 3)
    returned = F.col("devolvida")
    return [
        as_price(F.when(returned, F.lit(0)).otherwise(price)).alias("preco_unit"),
        as_money(F.when(returned, F.lit(0)).otherwise(discount)).alias("desconto"),
        as_money(F.when(returned, F.lit(0)).otherwise(surcharge)).alias("acrescimo"),
    ]


def line_pricing(t: PosTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Net unit price, total discount and total surcharge; zero for returned lines."""
    facts = valid_line_facts(
        t, params, ("quantidade", "total_bruto", *DISCOUNT_COLUMNS, *SURCHARGE_COLUMNS)
    )
    return _netted(facts, t).select("id_item_venda_cf", *_pricing_columns())


def _with_stock(df: DataFrame, t: PosTables) -> DataFrame:
    stock = t.movimento_estoque.select("id_movimento_estoque", "valor")
    return df.join(stock, "id_movimento_estoque", "left")


def _cost_column():
    return as_money(F.when(F.col("devolvida"), F.lit(0)).otherwise(F.col("valor"))).alias("custo")


def line_cost(t: PosTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Cost of each valid line from its stock movement; zero for returned lines."""
    facts = valid_line_facts(t, params, ("quantidade", "total_bruto", "id_movimento_estoque"))
    return _with_stock(_netted(facts, t), t).select("id_item_venda_cf", _cost_column())


SALE_LINE_COLUMNS = (
    "id_item_venda_cf",
    "nome_empresa",
    "categoria_produto",
    "id_item",
    "cod_produto",
    "denominacao_produto",
    "unidade",
    "atendente",
    "id_pessoa",
    "data_movimento",
    "preco_unit",
    "quantidade",
    "total_bruto",
    "desconto",
    "acrescimo",
    "custo",
)


def sale_lines(t: PosTables, params: ReportParams = ReportParams()) -> DataFrame:
    """One labelled row per valid line: net quantity and gross, price, discount, surcharge, cost."""
    facts = report_line_facts(
        t,
        params,
        ("quantidade", "total_bruto", "id_movimento_estoque", *DISCOUNT_COLUMNS, *SURCHARGE_COLUMNS),
    )
    products = products_in_scope(t, params)
    if len(params.product_ids) <= BROADCAST_PRODUCT_LIMIT:
        products = F.broadcast(products)
    priced = _with_stock(_netted(facts, t), t).select(
        "id_item_venda_cf",
        "id_item",
        "id_atendente",
        "id_empresa",
        "data_movimento",
        *_pricing_columns(),
        F.col("quantidade_liquida").alias("quantidade"),
        F.col("total_bruto_liquido").alias("total_bruto"),
        _cost_column(),
    )
    return (
        priced.join(attendant_names(t), "id_atendente")
        .join(station_names(t, params), "id_empresa")
        .join(products, "id_item")
        .withColumnRenamed("id_atendente", "id_pessoa")
        .select(*SALE_LINE_COLUMNS)
    )


def sorted_sale_lines(t: PosTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Sale lines in reading order (station, attendant, category, product), numbered by ``ordem``.

    Text compares by code point and NULLs sort last; the line id breaks ties.
    The numbering is a global sort; Spark range-partitions it, so no single
    task holds the whole result.
    """
    keys = ["nome_empresa", "atendente", "categoria_produto", "denominacao_produto"]
    lines = sale_lines(t, params).select("id_item_venda_cf", *keys)
    return number_in_order(
        lines,
        [F.col(k).asc_nulls_last() for k in keys] + [F.col("id_item_venda_cf").asc()],
    ).select("ordem", "id_item_venda_cf", *keys)


def _day_keys(attendant_key: str, by_month: bool, station_key: bool = False) -> list[str]:
    first = "atendente" if attendant_key == "name" else "id_pessoa"
    return [
        first,
        *(["id_empresa"] if station_key else []),
        *(["mes"] if by_month else []),
        "dia",
        "nome_empresa",
    ]


def attendant_day_totals(
    t: PosTables,
    params: ReportParams = ReportParams(),
    attendant_key: str = "name",
    by_month: bool = False,
    count_receipts: bool = False,
    fan_out: bool = True,
    monthly: bool = False,
    station_key: bool = False,
    session_dates: DataFrame | None = None,
    products: DataFrame | None = None,
    returns: DataFrame | None = None,
) -> DataFrame:
    """Daily totals per attendant, station name and day of month.

    ``attendant_key`` 'name' merges namesakes (the report's key), 'id' keeps
    them apart.  ``by_month`` keeps equal day numbers of different months
    apart; ``monthly`` also applies the report's date tests month by month.
    ``station_key`` keeps station ids apart (one report per station).
    ``count_receipts`` counts receipts with a large fill instead of lines.
    ``session_dates``, ``products`` and ``returns`` let incremental jobs
    restrict the sessions and reuse resolved products and return summaries.
    Totals are first taken per (attendant id, station id, day) and only then
    joined with names, so the name lookups touch aggregated rows only.
    """
    facts = report_line_facts(
        t,
        params,
        ("id_item", "id_atendente", "quantidade", "total_bruto"),
        monthly=monthly,
        session_dates=session_dates,
        products=products,
    )
    net = _netted(facts, t, fan_out, returns).withColumn("dia", F.dayofmonth("data_movimento"))
    fine = ["id_atendente", "id_empresa", "dia"]
    if by_month or monthly:
        net = net.withColumn("mes", month_start(F.col("data_movimento")))
        fine.append("mes")
    qty = F.col("quantidade_liquida")
    keys = _day_keys(attendant_key, by_month or monthly, station_key)
    people = attendant_names(t)
    if attendant_key == "id":
        people = people.withColumnRenamed("id_atendente", "id_pessoa").withColumn("id_atendente", F.col("id_pessoa"))
    stations = station_names(t, params)
    if not count_receipts:
        partial = net.groupBy(*fine).agg(*line_measures(qty, F.col("id_item"), params.min_fill, params.tracked_fuels))
        named = partial.join(people, "id_atendente").join(stations, "id_empresa")
        totals = named.groupBy(*keys).agg(*retotal(params.tracked_fuels))
    else:
        partial = net.groupBy(*fine, "id_venda_cf").agg(
            *line_measures(qty, F.col("id_item"), params.min_fill, params.tracked_fuels)
        )
        named = partial.join(people, "id_atendente").join(stations, "id_empresa")
        per_receipt = named.groupBy(*keys, "id_venda_cf").agg(*retotal(params.tracked_fuels))
        totals = per_receipt.groupBy(*keys).agg(
            F.count_if(F.col("contador") > 0).alias("contador"),
            *[c for c in retotal(params.tracked_fuels)[1:]],
        )
    return totals.select(*keys, *totals_columns(params.tracked_fuels))


def daily_totals(t: PosTables, params: ReportParams = ReportParams(), **options) -> DataFrame:
    """Totals per (atendente, dia, nome_empresa): large fills, tracked fuels and total volume."""
    return attendant_day_totals(t, params, **options)


def daily_awards(t: PosTables, params: ReportParams = ReportParams(), **options) -> DataFrame:
    """The three awards of each attendant-day."""
    totals = attendant_day_totals(t, params, **options)
    keys = _day_keys(
        options.get("attendant_key", "name"),
        options.get("by_month", False) or options.get("monthly", False),
        options.get("station_key", False),
    )
    ordered = [keys[0], *[k for k in keys if k not in (keys[0], "dia")], "dia"]
    return apply_awards(totals, ordered, params)


def sorted_daily_awards(t: PosTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Daily awards numbered by ``ordem`` in (atendente, dia, nome_empresa) order, NULLs last."""
    awards = daily_awards(t, params)
    return number_in_order(
        awards,
        [F.col("atendente").asc_nulls_last(), F.col("dia").asc(), F.col("nome_empresa").asc_nulls_last()],
    ).select("ordem", *awards.columns)


def commission_report(
    t: PosTables,
    params: ReportParams = ReportParams(),
    attendant_key: str = "name",
    by_month: bool = False,
    calendars: dict[str, str] = CALENDARS,
    as_arrays: bool = True,
    monthly: bool = False,
    station_key: bool = False,
    count_receipts: bool = False,
    fan_out: bool = True,
) -> DataFrame:
    """One row per attendant with a 31-day calendar per target, 'X' on days it was met.

    ``monthly`` with ``station_key`` gives one report per station and month
    (keys ``id_empresa``, ``mes``, attendant) from a single pass.
    ``count_receipts`` and ``fan_out`` choose the readings of large fills and returns,
    as in :func:`attendant_day_totals`.
    """
    awards = daily_awards(
        t, params, attendant_key=attendant_key, by_month=by_month, monthly=monthly, station_key=station_key,
        count_receipts=count_receipts, fan_out=fan_out,
    )
    keys = [
        *(["id_empresa"] if station_key else []),
        *(["mes"] if (by_month or monthly) else []),
        "atendente" if attendant_key == "name" else "id_pessoa",
    ]
    if not station_key and not monthly:
        keys = [keys[-1], *keys[:-1]]
    grid = calendar_grid(awards, keys, calendars, marked_award=params.marked_award, as_arrays=as_arrays)
    if attendant_key == "id":
        names = t.pessoa.select("id_pessoa", F.col("nome").alias("atendente"))
        grid = grid.join(names, "id_pessoa").select("id_pessoa", "atendente", *[c for c in grid.columns if c != "id_pessoa"])
    return grid


def calendar(t: PosTables, name: str, params: ReportParams = ReportParams()) -> DataFrame:
    """One calendar of the report (``ger``, ``car`` or ``comb``) as 31 columns."""
    return commission_report(t, params, calendars={name: CALENDARS[name]}, as_arrays=False)
