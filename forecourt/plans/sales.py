"""Sales cubes and station indicators over active sale lines.

"Active lines" are the distinct sale lines whose current receipt and session
exist, with both cancellation flags exactly 'N' (:func:`lines.active_lines`).
Every job aggregates them with built-in functions; group-wise rankings and
running values are computed on aggregated rows, never on raw lines, so no
task's work grows with a hot station or product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.money import as_money, as_price, as_quantity, null_as_zero_total
from ..operators.returns import return_links
from ..operators.sampling import stratified_sample
from ..operators.versions import drop_replays, left_join_spread
from ..params import ACTIVE_FLAG, CANCELLED_FLAG, FUEL_ROOT_CATEGORY, ReportParams
from ..session import shared_dir
from ..sources import DISCOUNT_COLUMNS, SURCHARGE_COLUMNS, PosTables
from .lines import LINE_KEYS, active_lines, distinct_lines, products_in_scope, receipt_state, subtree_products


def _count():
    return F.count(F.lit(1)).alias("linhas")


def product_daily_volume(t: PosTables) -> DataFrame:
    """Lines, volume and gross per (station, product, session date) over all active lines."""
    lines = active_lines(t, ("id_item", "quantidade", "total_bruto"))
    return lines.groupBy("id_empresa", "id_item", "data_movimento").agg(
        _count(),
        as_quantity(F.sum("quantidade")).alias("quantidade"),
        as_money(F.sum("total_bruto")).alias("total_bruto"),
    )


def session_summary(t: PosTables) -> DataFrame:
    """Per terminal session: active receipts, active lines, volume and gross (0 when idle)."""
    lines = active_lines(t, ("quantidade", "total_bruto"), keep_session_id=True, session_cols=())
    per_session = lines.groupBy("id_movimento_venda_terminal").agg(
        _count(),
        F.sum(F.coalesce("quantidade", F.lit(0))).alias("quantidade"),
        F.sum(F.coalesce("total_bruto", F.lit(0))).alias("total_bruto"),
    )
    receipts = (
        receipt_state(t.venda_cf)
        .where("ativa")
        .groupBy("id_movimento_venda_terminal")
        .agg(F.count(F.lit(1)).alias("cupons"))
    )
    return (
        t.movimento_venda_terminal.join(receipts, "id_movimento_venda_terminal", "left")
        .join(per_session, "id_movimento_venda_terminal", "left")
        .select(
            "id_movimento_venda_terminal",
            "id_empresa",
            "data_movimento",
            F.coalesce("cupons", F.lit(0)).cast("bigint").alias("cupons"),
            F.coalesce("linhas", F.lit(0)).cast("bigint").alias("linhas"),
            as_quantity(F.coalesce("quantidade", F.lit(0))).alias("quantidade"),
            as_money(F.coalesce("total_bruto", F.lit(0))).alias("total_bruto"),
        )
    )


def receipt_totals(t: PosTables) -> DataFrame:
    """Per receipt: current status and gross, discount, surcharge and net of its active lines."""
    # Lines move once, by receipt: copies are dropped and sums taken where they land.
    lines = t.item_venda_cf.where(F.col("cancelado") == ACTIVE_FLAG).select(
        *LINE_KEYS, "total_bruto", *DISCOUNT_COLUMNS, *SURCHARGE_COLUMNS
    )
    lines = drop_replays(lines.repartition("id_venda_cf"), LINE_KEYS)
    sums = lines.groupBy("id_venda_cf").agg(
        _count(),
        F.sum(F.coalesce("total_bruto", F.lit(0))).alias("bruto"),
        F.sum(null_as_zero_total(DISCOUNT_COLUMNS)).alias("desconto"),
        F.sum(null_as_zero_total(SURCHARGE_COLUMNS)).alias("acrescimo"),
    )
    status = t.venda_cf.groupBy("id_venda_cf").agg(F.max_by("cancelada", "data_alteracao").alias("cancelada"))
    zero = F.lit(0)
    out = status.join(sums, "id_venda_cf", "left").select(
        "id_venda_cf",
        "cancelada",
        F.coalesce("linhas", zero).cast("bigint").alias("linhas"),
        as_money(F.coalesce("bruto", zero)).alias("bruto"),
        as_money(F.coalesce("desconto", zero)).alias("desconto"),
        as_money(F.coalesce("acrescimo", zero)).alias("acrescimo"),
    )
    return out.withColumn("liquido", as_money(F.col("bruto") - F.col("desconto") + F.col("acrescimo")))


def discount_surcharge_summary(t: PosTables) -> DataFrame:
    """Discounts and surcharges per station and month, counting lines with a missing component."""
    comps = [*DISCOUNT_COLUMNS, *SURCHARGE_COLUMNS]
    lines = active_lines(t, ("total_bruto", *comps)).where(F.col("data_movimento").isNotNull())
    any_null = F.greatest(*[F.col(c).isNull() for c in comps])
    return (
        lines.withColumn("mes", month_start(F.col("data_movimento")))
        .groupBy("id_empresa", "mes")
        .agg(
            _count(),
            as_money(F.sum(null_as_zero_total(DISCOUNT_COLUMNS))).alias("desconto"),
            as_money(F.sum(null_as_zero_total(SURCHARGE_COLUMNS))).alias("acrescimo"),
            F.count_if(any_null).alias("linhas_componente_nulo"),
            as_money(F.sum("total_bruto")).alias("bruto"),
        )
    )


def product_margin_monthly(t: PosTables) -> DataFrame:
    """Monthly gross, discounts, surcharges and stock cost per station and product."""
    lines = active_lines(
        t, ("id_item", "total_bruto", "id_movimento_estoque", *DISCOUNT_COLUMNS, *SURCHARGE_COLUMNS)
    ).where(F.col("data_movimento").isNotNull())
    stock = t.movimento_estoque.select("id_movimento_estoque", "valor")
    costed = left_join_spread(lines, stock, "id_movimento_estoque", "id_item_venda_cf")
    agg = (
        costed.withColumn("mes", month_start(F.col("data_movimento")))
        .groupBy("id_empresa", "id_item", "mes")
        .agg(
            _count(),
            F.sum(F.coalesce("total_bruto", F.lit(0))).alias("bruto"),
            F.sum(null_as_zero_total(DISCOUNT_COLUMNS)).alias("desconto"),
            F.sum(null_as_zero_total(SURCHARGE_COLUMNS)).alias("acrescimo"),
            F.sum(F.coalesce("valor", F.lit(0))).alias("custo"),
            F.count_if(F.col("valor").isNull()).alias("linhas_sem_custo"),
        )
    )
    return agg.select(
        "id_empresa",
        "id_item",
        "mes",
        "linhas",
        as_money(F.col("bruto")).alias("bruto"),
        as_money(F.col("desconto")).alias("desconto"),
        as_money(F.col("acrescimo")).alias("acrescimo"),
        as_money(F.col("custo")).alias("custo"),
        "linhas_sem_custo",
        as_money(F.col("bruto") - F.col("desconto") + F.col("acrescimo") - F.col("custo")).alias("margem"),
    )


def attendant_return_rate(t: PosTables) -> DataFrame:
    """Share of each attendant's active lines that carry a return link."""
    lines = active_lines(t, ("id_atendente",), session_cols=()).where(F.col("id_atendente").isNotNull())
    linked = return_links(t.sis_referencia_registro).select("id_item_venda_cf").distinct()
    flagged = lines.join(linked.withColumn("_ret", F.lit(True)), "id_item_venda_cf", "left")
    return (
        flagged.groupBy("id_atendente")
        .agg(_count(), F.count_if(F.col("_ret").isNotNull()).alias("devolvidas"))
        .withColumn("taxa", F.col("devolvidas") / F.col("linhas"))
    )


def _fuel_flag(t: PosTables, root: int = FUEL_ROOT_CATEGORY):
    return subtree_products(t, root).withColumn("_fuel", F.lit(True))


def station_daily_kpis(t: PosTables) -> DataFrame:
    """Daily station indicators: receipts, lines, fuel litres, shop gross, average receipt."""
    lines = active_lines(t, ("id_item", "quantidade", "total_bruto")).where(F.col("data_movimento").isNotNull())
    flagged = lines.join(_fuel_flag(t), "id_item", "left")
    fuel = F.col("_fuel").isNotNull()
    per_receipt = flagged.groupBy("id_empresa", "data_movimento", "id_venda_cf").agg(
        _count(),
        F.sum(F.when(fuel, F.coalesce("quantidade", F.lit(0))).otherwise(F.lit(0))).alias("litros"),
        F.sum(F.when(~fuel, F.coalesce("total_bruto", F.lit(0))).otherwise(F.lit(0))).alias("bruto_loja"),
        F.sum(F.coalesce("total_bruto", F.lit(0))).alias("bruto"),
    )
    daily = per_receipt.groupBy("id_empresa", "data_movimento").agg(
        F.count(F.lit(1)).alias("cupons"),
        F.sum("linhas").cast("bigint").alias("linhas"),
        as_quantity(F.sum("litros")).alias("litros"),
        as_money(F.sum("bruto_loja")).alias("bruto_loja"),
        as_money(F.sum("bruto")).alias("bruto"),
    )
    return daily.withColumn("ticket_medio", F.col("bruto").cast("double") / F.col("cupons"))


def _fuel_lines(t: PosTables, cols) -> DataFrame:
    lines = active_lines(t, tuple(dict.fromkeys(("id_item", *cols))))
    return lines.join(subtree_products(t), "id_item", "left_semi")


def top_attendants_by_volume(t: PosTables, top: int = 5) -> DataFrame:
    """The ``top`` attendants by fuel volume per station and month."""
    lines = _fuel_lines(t, ("id_atendente", "quantidade")).where(F.col("id_atendente").isNotNull())
    per = (
        lines.withColumn("mes", month_start(F.col("data_movimento")))
        .groupBy("id_empresa", "mes", "id_atendente")
        .agg(F.sum("quantidade").alias("quantidade"))
    )
    w = Window.partitionBy("id_empresa", "mes").orderBy(F.col("quantidade").desc_nulls_last(), F.col("id_atendente"))
    return (
        per.withColumn("posicao", F.row_number().over(w))
        .where(F.col("posicao") <= top)
        .select("id_empresa", "mes", F.col("posicao").cast("int"), "id_atendente", as_quantity(F.col("quantidade")).alias("quantidade"))
    )


def top_products_by_gross(t: PosTables, top: int = 10) -> DataFrame:
    """The ``top`` products by gross across the network per month."""
    lines = active_lines(t, ("id_item", "total_bruto")).where(F.col("data_movimento").isNotNull())
    per = (
        lines.withColumn("mes", month_start(F.col("data_movimento")))
        .groupBy("mes", "id_item")
        .agg(F.sum("total_bruto").alias("total_bruto"))
        .where(F.col("total_bruto").isNotNull())
    )
    w = Window.partitionBy("mes").orderBy(F.col("total_bruto").desc(), F.col("id_item"))
    return (
        per.withColumn("posicao", F.row_number().over(w))
        .where(F.col("posicao") <= top)
        .select("mes", F.col("posicao").cast("int"), "id_item", as_money(F.col("total_bruto")).alias("total_bruto"))
    )


def hourly_sales_profile(t: PosTables) -> DataFrame:
    """Fuel volume per station and hour of day of the sale."""
    lines = _fuel_lines(t, ("data_venda", "quantidade")).where(F.col("data_venda").isNotNull())
    return (
        lines.withColumn("hora", F.hour("data_venda"))
        .groupBy("id_empresa", "hora")
        .agg(_count(), as_quantity(F.sum("quantidade")).alias("quantidade"))
    )


def fuel_price_history(t: PosTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Daily realised price per product in scope: volume-weighted mean, lowest and highest."""
    lines = active_lines(t, ("id_item", "data_venda", "quantidade", "total_bruto"), session_cols=())
    products = products_in_scope(t, params).select("id_item")
    priced = (
        lines.where(
            F.col("data_venda").isNotNull() & (F.col("quantidade") > 0) & F.col("total_bruto").isNotNull()
        )
        .join(F.broadcast(products), "id_item", "left_semi")
        .withColumn("_p", F.col("total_bruto") / F.col("quantidade"))
        .withColumn("dia", F.to_date("data_venda"))
    )
    return priced.groupBy("id_item", "dia").agg(
        _count(),
        as_price(
            F.round(F.sum("total_bruto").cast("decimal(20,2)") / F.sum("quantidade").cast("decimal(20,3)"), 3)
        ).alias("preco_medio"),
        as_price(F.round(F.min("_p"), 3)).alias("preco_min"),
        as_price(F.round(F.max("_p"), 3)).alias("preco_max"),
    )


def fuel_price_changes(t: PosTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Day-over-day change of each product's average price against its previous selling day."""
    hist = fuel_price_history(t, params).select("id_item", "dia", "preco_medio")
    w = Window.partitionBy("id_item").orderBy("dia")
    return (
        hist.withColumn("dia_anterior", F.lag("dia").over(w))
        .withColumn("preco_anterior", F.lag("preco_medio").over(w))
        .withColumn("variacao", as_price(F.col("preco_medio") - F.col("preco_anterior")))
    )


def fuel_mix_share(t: PosTables) -> DataFrame:
    """Each fuel's share of its station's monthly fuel volume."""
    lines = _fuel_lines(t, ("quantidade",)).where(
        F.col("quantidade").isNotNull() & F.col("data_movimento").isNotNull()
    )
    per = (
        lines.withColumn("mes", month_start(F.col("data_movimento")))
        .groupBy("id_empresa", "mes", "id_item")
        .agg(F.sum("quantidade").alias("quantidade"))
    )
    total = F.sum("quantidade").over(Window.partitionBy("id_empresa", "mes"))
    return per.select(
        "id_empresa",
        "mes",
        "id_item",
        as_quantity(F.col("quantidade")).alias("quantidade"),
        F.when(total != 0, F.col("quantidade").cast("double") / total.cast("double")).alias("participacao"),
    )


def approx_distinct_receipts(t: PosTables, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct active receipts per station and month (HyperLogLog++ sketches)."""
    lines = active_lines(t).where(F.col("data_movimento").isNotNull())
    return (
        lines.withColumn("mes", month_start(F.col("data_movimento")))
        .groupBy("id_empresa", "mes")
        .agg(F.approx_count_distinct("id_venda_cf", rsd=relative_error).cast("bigint").alias("cupons"))
    )


def fill_volume_quantiles(t: PosTables, params: ReportParams = ReportParams(), accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of fill size per product in scope."""
    lines = active_lines(t, ("id_item", "quantidade"), session_cols=()).where(F.col("quantidade") > 0)
    products = products_in_scope(t, params).select("id_item")
    q = F.percentile_approx("quantidade", [0.5, 0.9, 0.99], accuracy)
    return (
        lines.join(F.broadcast(products), "id_item", "left_semi")
        .groupBy("id_item")
        .agg(_count(), q.alias("_q"))
        .select(
            "id_item",
            "linhas",
            as_quantity(F.col("_q")[0]).alias("p50"),
            as_quantity(F.col("_q")[1]).alias("p90"),
            as_quantity(F.col("_q")[2]).alias("p99"),
        )
    )


def audit_sample_lines(t: PosTables, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A reproducible stratified sample of active lines: ceil(1%) per station and session date."""
    shared_dir(t.item.sparkSession)
    # The sample reads the lines several times; stored, they are joined once.
    lines = active_lines(t).select("id_item_venda_cf", "id_empresa", "data_movimento").checkpoint()
    return stratified_sample(lines, ["id_empresa", "data_movimento"], "id_item_venda_cf", fraction, seed).select(
        "id_item_venda_cf", "id_empresa", "data_movimento"
    )


def returns_by_product(t: PosTables) -> DataFrame:
    """Returned quantity and value per product and month, each distinct return link once.

    Only lines that carry a return link are resolved against receipts and
    sessions: the lines are first reduced to the linked ids (a semi-join
    whose small side is the link table), so the costly part never sees the
    bulk of the sales.
    """
    links = return_links(t.sis_referencia_registro, distinct=True)
    linked = t.item_venda_cf.join(links.select("id_item_venda_cf").distinct(), "id_item_venda_cf", "left_semi")
    lines = active_lines(t.replace(item_venda_cf=linked), ("id_item",), flags=False, session_cols=("data_movimento",))
    returned = t.item_nfe.select("id_item_nfe", F.col("quantidade").alias("_rq"), F.col("total_produto").alias("_rv"))
    joined = links.join(lines, "id_item_venda_cf").join(returned, "id_item_nfe", "left")
    return (
        joined.withColumn("mes", month_start(F.col("data_movimento")))
        .groupBy("id_item", "mes")
        .agg(
            F.count_distinct("id_item_venda_cf").alias("linhas_devolvidas"),
            F.count(F.lit(1)).alias("vinculos"),
            as_quantity(F.sum("_rq")).alias("quantidade_devolvida"),
            as_money(F.sum("_rv")).alias("valor_devolvido"),
        )
    )


def cancellation_rate_by_attendant(t: PosTables) -> DataFrame:
    """How often each attendant's lines are cancelled, and how many carry an unknown flag."""
    # Replays are identical, so a whole-row distinct of the three columns keeps one per line.
    lines = (
        t.item_venda_cf.select("id_item_venda_cf", "id_atendente", "cancelado")
        .where(F.col("id_atendente").isNotNull())
        .distinct()
    )
    flag = F.col("cancelado")
    return (
        lines.groupBy("id_atendente")
        .agg(
            _count(),
            F.count_if(flag == CANCELLED_FLAG).alias("canceladas"),
            F.count_if(~F.coalesce(flag.isin(ACTIVE_FLAG, CANCELLED_FLAG), F.lit(False))).alias("indefinidas"),
        )
        .withColumn("taxa", F.col("canceladas") / F.col("linhas"))
    )


def late_arrivals(t: PosTables) -> DataFrame:
    """Per sale date: lines, lines more than a day late to the central database, worst delay."""
    lines = (
        t.item_venda_cf.select("id_item_venda_cf", "data_venda", "data_alteracao")
        .where(F.col("data_venda").isNotNull())
        .dropDuplicates(["id_item_venda_cf"])
    )
    delay_us = F.timestamp_diff("MICROSECOND", F.col("data_venda"), F.col("data_alteracao"))
    return (
        lines.groupBy(F.to_date("data_venda").alias("data_venda"))
        .agg(
            _count(),
            F.count_if(F.col("data_alteracao") > F.col("data_venda") + F.expr("INTERVAL 24 HOURS")).alias("atrasadas"),
            F.max(F.floor(delay_us / F.lit(1_000_000))).cast("bigint").alias("atraso_maximo_s"),
        )
    )


def sale_date_mismatch(t: PosTables) -> DataFrame:
    """Lines whose receipt or sale timestamp falls on another date than their session."""
    lines = active_lines(
        t, ("data_venda",), receipt_cols=("data_cupom",), flags=False
    ).where(F.col("data_movimento").isNotNull())
    day = F.col("data_movimento")
    return lines.groupBy("id_empresa", "data_movimento").agg(
        _count(),
        F.count_if(F.to_date("data_cupom") != day).alias("cupom_outro_dia"),
        F.count_if(F.to_date("data_venda") != day).alias("venda_outro_dia"),
    )


def station_attendant_roster(t: PosTables) -> DataFrame:
    """Attendants who sold at each station per month: first and last day, days and lines.

    Built from active lines with a session date and a known attendant; lines
    are first counted per attendant and day, so the monthly step reads one
    row per attendant-day.
    """
    lines = active_lines(t, ("id_atendente",)).where(
        F.col("data_movimento").isNotNull() & F.col("id_atendente").isNotNull()
    )
    per_day = lines.groupBy("id_empresa", "id_atendente", "data_movimento").agg(_count())
    people = t.pessoa.select(F.col("id_pessoa").alias("id_atendente"), F.col("nome").alias("atendente"))
    return (
        per_day.withColumn("mes", month_start(F.col("data_movimento")))
        .groupBy("id_empresa", "mes", "id_atendente")
        .agg(
            F.min("data_movimento").alias("primeiro_dia"),
            F.max("data_movimento").alias("ultimo_dia"),
            F.count(F.lit(1)).alias("dias"),
            F.sum("linhas").cast("bigint").alias("linhas"),
        )
        .join(people, "id_atendente")
        .select("id_empresa", "mes", "id_atendente", "atendente", "primeiro_dia", "ultimo_dia", "dias", "linhas")
    )
