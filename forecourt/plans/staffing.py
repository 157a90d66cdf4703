"""Where attendants are assigned and where they sell, and how long returns take."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..operators.returns import return_links
from ..params import QUARTER
from ..sources import PosTables
from .lines import active_lines, distinct_lines


def roster_reconciliation(t: PosTables, assignments: DataFrame, period: tuple[date, date] = QUARTER) -> DataFrame:
    """Per attendant, station and month: assigned days, days with sales, and sales days off the roster.

    ``assignments`` has ``id_pessoa``, ``id_empresa``, ``data_inicio`` and ``data_fim``
    (NULL while the assignment lasts).  Overlapping assignments count a day once.
    """
    first, last = (F.lit(d) for d in period)
    start = F.greatest("data_inicio", first)
    end = F.least(F.coalesce("data_fim", last), last)
    days = F.when(start <= end, F.sequence(start, end))
    assigned = assignments.select("id_pessoa", "id_empresa", F.explode(days).alias("dia"), F.lit(1).alias("lotado"), F.lit(0).alias("venda"))
    sales = active_lines(t, ("id_atendente",)).where(F.col("id_atendente").isNotNull() & F.col("data_movimento").between(first, last))
    sold = sales.select(F.col("id_atendente").alias("id_pessoa"), "id_empresa", F.col("data_movimento").alias("dia"), F.lit(0).alias("lotado"), F.lit(1).alias("venda"))
    by_day = assigned.unionByName(sold).groupBy("id_pessoa", "id_empresa", "dia").agg(F.max("lotado").alias("lotado"), F.max("venda").alias("venda"))
    return by_day.groupBy("id_pessoa", "id_empresa", month_start(F.col("dia")).alias("mes")).agg(
        F.sum("lotado").alias("dias_lotado"),
        F.sum("venda").alias("dias_venda"),
        F.count_if((F.col("venda") == 1) & (F.col("lotado") == 0)).alias("dias_fora"),
    )


def return_lag_by_product(t: PosTables, issue_dates: DataFrame) -> DataFrame:
    """Per product: returns, returns without a date, and least, mean, median and greatest days from sale to return.

    ``issue_dates`` has ``id_item_nfe`` and ``data_emissao``, the issue date of a return-invoice line.
    """
    links = return_links(t.sis_referencia_registro, distinct=True)
    lines = distinct_lines(t).select("id_item_venda_cf", "id_item", "data_venda")
    dated = links.join(lines, "id_item_venda_cf").join(issue_dates.select("id_item_nfe", "data_emissao"), "id_item_nfe", "left")
    lag = F.date_diff("data_emissao", F.to_date("data_venda"))
    return dated.withColumn("dias", lag).groupBy("id_item").agg(
        F.count(F.lit(1)).alias("devolucoes"),
        F.count_if(F.col("dias").isNull()).alias("sem_prazo"),
        F.min("dias").alias("dias_minimo"),
        F.avg("dias").alias("dias_medio"),
        F.median("dias").alias("dias_mediano"),
        F.max("dias").alias("dias_maximo"),
    )
