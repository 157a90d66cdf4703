"""Fills at the pump: split ones, and their sizes over any period from stored daily summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import as_quantity
from ..params import QUARTER, ReportParams
from ..sources import PosTables
from ..storage import store
from .lines import active_lines, products_in_scope

SPLIT_GAP = "INTERVAL 5 MINUTES"
FILL_POINTS = 100  # stored quantities a day; each stands for as many fills
QUANTILES = {"p50": 50, "p90": 90}


def split_fill_suspects(t: PosTables, params: ReportParams = ReportParams(), gap: str = SPLIT_GAP) -> DataFrame:
    """Series of one attendant's sales of one product, close in time, with several large fills.

    A series goes on while the next line follows within ``gap``.  One car filled in several
    lines counts more than once towards the large-fill target, so such series deserve a look.
    Columns: attendant, session, product, ``inicio``, ``fim``, ``linhas``, ``grandes``, ``cupons`` and ``quantidade``.
    """
    lines = active_lines(t, ("id_item", "id_atendente", "quantidade", "data_venda"), session_cols=(), keep_session_id=True)
    lines = lines.where("id_atendente is not null and data_venda is not null").join(products_in_scope(t, params).select("id_item"), "id_item", "left_semi")
    keys = ["id_atendente", "id_movimento_venda_terminal", "id_item"]
    # A group is one person's sales of one product in a shift.
    shift = Window.partitionBy(*keys).orderBy("data_venda", "id_item_venda_cf")
    starts = F.coalesce(F.col("data_venda") > F.lag("data_venda").over(shift) + F.expr(gap), F.lit(True))
    lines = lines.withColumn("nova", starts.cast("int")).withColumn("serie", F.sum("nova").over(shift))
    series = lines.groupBy(*keys, "serie").agg(
        F.min("data_venda").alias("inicio"),
        F.max("data_venda").alias("fim"),
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(F.col("quantidade") >= F.lit(params.min_fill)).alias("grandes"),
        F.size(F.collect_set("id_venda_cf")).cast("long").alias("cupons"),
        as_quantity(F.sum("quantidade")).alias("quantidade"),
    )
    return series.where("grandes >= 2").drop("serie")


def daily_summaries(t: PosTables, params: ReportParams = ReportParams()) -> DataFrame:
    """One small row for each station and session date, which merge into the profile of any period.

    ``produtos`` is a sketch of the products sold.  ``pontos`` are quantities at equal steps through
    the day's ``abastecimentos`` fills in order of size, so that each stands for a hundredth of them.
    """
    lines = active_lines(t, ("id_item", "quantidade")).where("data_movimento is not null")
    fuels = products_in_scope(t, params).select("id_item", F.lit(True).alias("combustivel"))
    fill = F.when(F.col("combustivel") & (F.col("quantidade") > 0), F.col("quantidade"))
    steps = [(k + 0.5) / FILL_POINTS for k in range(FILL_POINTS)]
    return lines.join(fuels, "id_item", "left").groupBy("id_empresa", "data_movimento").agg(
        F.hll_sketch_agg("id_item", 14).alias("produtos"),
        F.count(fill).alias("abastecimentos"),
        F.percentile_approx(fill, steps, 100_000).alias("pontos"),
    )


def profile(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Merge daily summaries by ``keys``: distinct products, fills, and quantiles of their size.

    The number of products is estimated within a few hundredths.  A quantile is a quantity
    that was sold, off by at most a hundredth of the fills in their order of size.
    """
    # A point weighs as many hundredths of a fill as its day had fills.
    points = F.transform(F.coalesce("pontos", F.array()), lambda q: F.struct(q.alias("quantidade"), F.col("abastecimentos").alias("peso")))
    merged = summaries.select("*", points.alias("pesados")).groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("produtos")).alias("produtos"),
        F.sum("abastecimentos").alias("abastecimentos"),
        F.array_sort(F.flatten(F.collect_list("pesados"))).alias("pesados"),
    )

    def quantile(percent: int):
        target = F.col("abastecimentos") * FILL_POINTS * percent / 100
        start = F.struct(F.lit(0).cast("long").alias("soma"), F.lit(None).cast("decimal(18,3)").alias("valor"))
        step = lambda s, x: F.struct((s["soma"] + x["peso"]).alias("soma"), F.when(s["soma"] < target, x["quantidade"].cast("decimal(18,3)")).otherwise(s["valor"]).alias("valor"))
        return F.aggregate("pesados", start, step, lambda s: s["valor"])

    return merged.select(*keys, "produtos", "abastecimentos", *[quantile(percent).alias(name) for name, percent in QUANTILES.items()])


def rolling_profile(t: PosTables, path: str, params: ReportParams = ReportParams(), days: int = 28, period: tuple[date, date] = QUARTER) -> DataFrame:
    """For each station and day of the period the profile of the last ``days`` days, from summaries stored at ``path``."""
    summaries = store(daily_summaries(t, params), path)
    last = F.least(F.date_add("data_movimento", days - 1), F.lit(period[1]))
    first = F.greatest("data_movimento", F.lit(period[0]))
    return profile(summaries.where(first <= last).withColumn("dia", F.explode(F.sequence(first, last))), ["id_empresa", "dia"])
