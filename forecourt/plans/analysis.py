"""Analyses built on the report's stages: summaries, payouts, target calibration.

They reuse the report's sale lines, daily totals and awards as lazy plans and
aggregate further.  Windows (running totals, streaks, rankings) always run on
per-attendant-day rows, at most 31 per attendant and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.money import as_money, as_quantity, component_total
from ..operators.targets import AWARD_COLUMNS
from ..params import QUARTER, ReportParams
from ..sources import DISCOUNT_COLUMNS, SURCHARGE_COLUMNS, PosTables
from . import report as R
from .lines import category_subtree


def attendant_monthly_summary(t: PosTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Each attendant's report-eligible lines per station name and month over the quarter."""
    p = params.with_(company_id=None, start_date=QUARTER[0], end_date=QUARTER[1])
    facts = R.valid_line_facts(t, p, ("id_item", "id_atendente", "quantidade", "total_bruto"))
    net = R._netted(facts, t)
    q = F.col("quantidade_liquida")
    per_day = net.groupBy("id_atendente", "id_empresa", "data_movimento").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(q >= F.lit(p.min_fill)).alias("grandes"),
        F.sum(q).alias("quantidade"),
        F.sum("total_bruto_liquido").alias("total_bruto"),
    )
    names = t.sis_empresa.select("id_empresa", F.col("nome").alias("nome_empresa"))
    named = per_day.join(names, "id_empresa").withColumnRenamed("id_atendente", "id_pessoa")
    by_name_day = named.groupBy("id_pessoa", "nome_empresa", "data_movimento").agg(
        F.sum("linhas").alias("linhas"),
        F.sum("grandes").alias("grandes"),
        F.sum("quantidade").alias("quantidade"),
        F.sum("total_bruto").alias("total_bruto"),
    )
    return (
        by_name_day.withColumn("mes", month_start(F.col("data_movimento")))
        .groupBy("id_pessoa", "nome_empresa", "mes")
        .agg(
            F.sum("linhas").cast("bigint").alias("linhas"),
            F.sum("grandes").cast("bigint").alias("grandes"),
            as_quantity(F.sum("quantidade")).alias("quantidade"),
            as_money(F.sum("total_bruto")).alias("total_bruto"),
            F.count(F.lit(1)).alias("dias"),
        )
    )


def commission_payout_monthly(t: PosTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Award money per attendant and month at one station, each month run as its own period."""
    p = params.with_(start_date=QUARTER[0], end_date=QUARTER[1])
    awards = R.daily_awards(t, p, monthly=True)
    cols = list(AWARD_COLUMNS.values())
    return awards.groupBy("atendente", "mes").agg(
        F.count(F.lit(1)).alias("dias"),
        F.sum(sum((F.col(c) != 0).cast("int") for c in cols)).cast("bigint").alias("premios"),
        as_money(F.sum(sum(F.col(c) for c in cols))).alias("valor"),
    )


def _melt_awards(awards: DataFrame) -> DataFrame:
    """One row per attendant-day and target: ``meta`` and its award ``valor``."""
    pairs = ", ".join(f"'{meta}', {col}" for meta, col in AWARD_COLUMNS.items())
    return awards.select("atendente", "nome_empresa", "dia", F.expr(f"stack({len(AWARD_COLUMNS)}, {pairs}) AS (meta, valor)"))


def target_hit_rates(t: PosTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Share of attendant-days meeting each of the three targets."""
    awards = R.daily_awards(t, params)
    totals = awards.agg(
        F.count(F.lit(1)).alias("dias"),
        *[F.count_if(F.col(col) > 0).alias(meta) for meta, col in AWARD_COLUMNS.items()],
    )
    pairs = ", ".join(f"'{meta}', {meta}" for meta in AWARD_COLUMNS)
    return totals.select("dias", F.expr(f"stack({len(AWARD_COLUMNS)}, {pairs}) AS (meta, atingidos)")).select(
        "meta",
        "dias",
        F.col("atingidos").cast("bigint").alias("atingidos"),
        F.when(F.col("dias") > 0, F.col("atingidos") / F.col("dias")).alias("taxa"),
    )


def award_sensitivity(t: PosTables, params: ReportParams = ReportParams(), step: int = 100, steps: int = 10) -> DataFrame:
    """Attendant-days and attendants meeting the total-volume target for targets step, 2·step, ….

    Each row falls in bucket ``min(floor(total / step), steps)``; a target
    ``i·step`` is met by the rows of buckets ≥ i, so one aggregation and a
    running sum over ``steps`` buckets give every candidate.
    """
    totals = R.daily_totals(t, params).where(F.col("total_geral").isNotNull())
    bucket = F.least(F.floor(F.col("total_geral") / F.lit(step)), F.lit(steps)).cast("int")
    rows = totals.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n"))
    best = totals.groupBy("atendente").agg(F.max("total_geral").alias("m"))
    people = best.groupBy(
        F.least(F.floor(F.col("m") / F.lit(step)), F.lit(steps)).cast("int").alias("b")
    ).agg(F.count(F.lit(1)).alias("a"))
    spark = t.item.sparkSession
    targets = spark.range(1, steps + 1).select(F.col("id").cast("int").alias("b"))
    # Ten buckets: the running sum runs on a ten-row table.
    upward = Window.orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, 0)
    grid = (
        targets.join(rows, "b", "left")
        .join(people, "b", "left")
        .withColumn("atingidos", F.sum(F.coalesce("n", F.lit(0))).over(upward))
        .withColumn("atendentes", F.sum(F.coalesce("a", F.lit(0))).over(upward))
    )
    # Rows above the last bucket are already folded into it by the cap.
    return grid.select(
        (F.col("b") * F.lit(step)).cast("int").alias("total_target"),
        F.col("atingidos").cast("bigint"),
        F.col("atendentes").cast("bigint"),
    )


def line_margin(t: PosTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Margin of each report line: net gross − discount + surcharge − cost."""
    lines = R.sale_lines(t, params)
    return lines.select(
        "id_item_venda_cf",
        as_money(F.col("total_bruto") - F.col("desconto") + F.col("acrescimo") - F.col("custo")).alias("margem"),
    )


def unpriced_sale_lines(t: PosTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Report lines without a unit price, with the first reason that explains it."""
    facts = R.valid_line_facts(t, params, ("quantidade", "total_bruto", *DISCOUNT_COLUMNS, *SURCHARGE_COLUMNS))
    lines = R._netted(facts, t).where(~F.col("devolvida"))
    components_null = component_total([*DISCOUNT_COLUMNS, *SURCHARGE_COLUMNS]).isNull()
    reason = (
        F.when(F.col("quantidade").isNull(), F.lit("quantidade_nula"))
        .when(F.col("quantidade") == 0, F.lit("quantidade_zero"))
        .when(components_null, F.lit("componente_nulo"))
        .when(F.col("total_bruto").isNull(), F.lit("total_nulo"))
    )
    return lines.select("id_item_venda_cf", reason.alias("motivo")).where(F.col("motivo").isNotNull())


def attendant_running_totals(t: PosTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Month-to-date volume per attendant and session date."""
    facts = R.valid_line_facts(t, params, ("id_item", "id_atendente", "quantidade", "total_bruto"))
    daily = (
        R._netted(facts, t)
        .groupBy(F.col("id_atendente").alias("id_pessoa"), "data_movimento")
        .agg(F.sum("quantidade_liquida").alias("quantidade"))
    )
    w = Window.partitionBy("id_pessoa").orderBy("data_movimento").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "id_pessoa",
        "data_movimento",
        as_quantity(F.col("quantidade")).alias("quantidade"),
        as_quantity(F.sum("quantidade").over(w)).alias("acumulado"),
    )


def first_target_day(t: PosTables, params: ReportParams = ReportParams()) -> DataFrame:
    """First day of the month each attendant met each target, and how many days."""
    hits = _melt_awards(R.daily_awards(t, params)).where(F.col("valor") > 0)
    return hits.groupBy("atendente", "meta").agg(
        F.min("dia").cast("int").alias("primeiro_dia"), F.count(F.lit(1)).alias("dias")
    )


def award_streaks(t: PosTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Each attendant's longest run of consecutive days meeting the total-volume target."""
    days = R.daily_awards(t, params).where(F.col("comissao_geral") > 0).select("atendente", "dia").distinct()
    w = Window.partitionBy("atendente").orderBy("dia")
    runs = (
        days.withColumn("_run", F.col("dia") - F.row_number().over(w))
        .groupBy("atendente", "_run")
        .agg(F.count(F.lit(1)).alias("_len"), F.min("dia").alias("_start"))
    )
    best = Window.partitionBy("atendente").orderBy(F.col("_len").desc(), F.col("_start"))
    return (
        runs.withColumn("_pos", F.row_number().over(best))
        .withColumn("dias_atingidos", F.sum("_len").over(Window.partitionBy("atendente")))
        .where(F.col("_pos") == 1)
        .select(
            "atendente",
            F.col("_len").cast("int").alias("maior_sequencia"),
            F.col("_start").cast("int").alias("inicio"),
            F.col("dias_atingidos").cast("bigint"),
        )
    )


def unusual_attendant_days(t: PosTables, params: ReportParams = ReportParams(), sigmas: float = 3.0) -> DataFrame:
    """Attendant-days whose volume exceeds their station's mean by more than ``sigmas`` deviations."""
    totals = R.daily_totals(t, params).where(F.col("total_geral").isNotNull())
    stats = totals.groupBy("nome_empresa").agg(
        F.avg(F.col("total_geral").cast("double")).alias("_m"),
        F.stddev_pop(F.col("total_geral").cast("double")).alias("_s"),
    )
    joined = totals.join(stats, totals["nome_empresa"].eqNullSafe(stats["nome_empresa"])).drop(stats["nome_empresa"])
    x = F.col("total_geral").cast("double")
    return joined.where((F.col("_s") > 0) & (x > F.col("_m") + F.lit(sigmas) * F.col("_s"))).select(
        "atendente", "dia", "nome_empresa", "total_geral", ((x - F.col("_m")) / F.col("_s")).alias("z")
    )


def daily_volume_percentiles(t: PosTables, params: ReportParams = ReportParams(), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of attendant-day volume per station name, over the whole network."""
    totals = R.daily_totals(t, params.with_(company_id=None)).where(F.col("total_geral").isNotNull())
    q = F.percentile_approx("total_geral", [0.5, 0.75, 0.9], accuracy)
    return totals.groupBy("nome_empresa").agg(F.count(F.lit(1)).alias("dias"), q.alias("_q")).select(
        "nome_empresa",
        "dias",
        as_quantity(F.col("_q")[0]).alias("p50"),
        as_quantity(F.col("_q")[1]).alias("p75"),
        as_quantity(F.col("_q")[2]).alias("p90"),
    )


def category_sales_rollup(t: PosTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Lines, volume and net gross of every subtree category, its descendants included.

    Lines are totalled per own category first; each category's totals are
    then added to every category on its path from the root, so the fan-out
    touches one row per (category, ancestor), not per line.
    """
    subtree = category_subtree(t, params.root, with_path=True)
    facts = R.valid_line_facts(t, params, ("id_item", "id_atendente", "quantidade", "total_bruto"))
    lines = R._netted(facts, t).join(t.item.select("id_item", "id_categoria_item"), "id_item")
    own = lines.groupBy("id_categoria_item").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.sum("quantidade_liquida").alias("quantidade"),
        F.sum("total_bruto_liquido").alias("total_bruto"),
    )
    up = (
        own.join(subtree.select("id_categoria_item", "caminho"), "id_categoria_item")
        .select(F.explode("caminho").alias("ancestral"), "linhas", "quantidade", "total_bruto")
        .groupBy("ancestral")
        .agg(F.sum("linhas").alias("linhas"), F.sum("quantidade").alias("quantidade"), F.sum("total_bruto").alias("total_bruto"))
    )
    names = t.categoria_item.select("id_categoria_item", "denominacao")
    return (
        subtree.join(names, "id_categoria_item")
        .join(up, subtree["id_categoria_item"] == up["ancestral"], "left")
        .select(
            "id_categoria_item",
            "denominacao",
            "nivel",
            F.coalesce("linhas", F.lit(0)).cast("bigint").alias("linhas"),
            as_quantity(F.col("quantidade")).alias("quantidade"),
            as_money(F.col("total_bruto")).alias("total_bruto"),
        )
    )

