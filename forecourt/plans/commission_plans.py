"""Commission plans stored as rows: one run of the report each, and which sales they cover.

A plan names a station, a period, products and its own targets.  Plans are gathered by
station and product into a lookup table, so a sale line meets the few plans that may cover
it in one join, and the dates decide among them.  Its size follows the plans, not the sales.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.money import as_quantity
from ..operators.grid import calendar_grid
from ..operators.returns import net_of_returns, return_summary
from ..params import FUEL_ROOT_CATEGORY, QUARTER, ReportParams
from ..sources import PosTables
from .lines import active_lines, attendant_names, reportable_products, report_line_facts

HITS = {"ger": "bateu_geral", "car": "bateu_carro", "comb": "bateu_comb"}
DATES = ("data_movimento", "data_cupom", "data_venda")


def plans_by_product(plans: DataFrame) -> DataFrame:
    """For each station and product its plans: ``planos`` with id, first and last day and the litres of a large fill."""
    plan = F.struct("id_plano_comissao", "data_inicial", "data_final", "quantidade_litro")
    rows = plans.where("data_inicial <= data_final").select("id_empresa", F.explode(F.array_distinct("itens")).alias("id_item"), plan.alias("plano"))
    return rows.where("id_item is not null").groupBy("id_empresa", "id_item").agg(F.collect_list("plano").alias("planos"))


def covering(plans: str = "planos") -> Column:
    """Those of the plans of a line's station and product whose period holds the line's three dates."""
    days = [F.to_date(c) for c in DATES]
    first, last = F.least(*days), F.greatest(*days)
    known = ~F.exists(F.array(*days), lambda day: day.isNull())
    return F.filter(plans, lambda p: known & (p["data_inicial"] <= first) & (p["data_final"] >= last))


def report_by_plan(t: PosTables, plans: DataFrame, root: int = FUEL_ROOT_CATEGORY) -> DataFrame:
    """The calendar report of every plan, with its own station, period, products, fuels and targets.

    Columns ``id_plano_comissao``, ``atendente``, ``ger``, ``car`` and ``comb``.  A line counts in every plan
    that covers it.  A cell is marked where a target was met and the plan pays an award.
    """
    # The plans' whole period is known before the sales are read, so that other files and rows are skipped.
    first, last = plans.agg(F.min("data_inicial"), F.max("data_final")).first()
    sales = t.item_venda_cf.where(F.to_date("data_venda").between(F.lit(first), F.lit(last)))
    lines = active_lines(t.replace(item_venda_cf=sales), ("id_item", "id_atendente", "quantidade", "total_bruto", "data_venda"), ("data_cupom",))
    lines = lines.join(reportable_products(t, root).select("id_item"), "id_item", "left_semi")
    lines = lines.join(t.sis_empresa.select("id_empresa"), "id_empresa", "left_semi").join(plans_by_product(plans), ["id_empresa", "id_item"])
    lines = lines.select("id_item_venda_cf", "id_item", "id_atendente", "data_movimento", "quantidade", "total_bruto", covering().alias("planos"))
    net = net_of_returns(lines.where(F.size("planos") > 0), return_summary(t.sis_referencia_registro, t.item_nfe))
    net = net.select("id_item", "id_atendente", F.dayofmonth("data_movimento").alias("dia"), F.col("quantidade_liquida").alias("quantidade"), F.inline("planos"))

    # By attendant id first, then by name, as namesakes are one attendant in the report.
    keys = ["id_plano_comissao", "dia", "id_item"]
    sold = net.groupBy("id_atendente", *keys).agg(F.count_if(F.col("quantidade") >= F.col("quantidade_litro")).alias("grandes"), F.sum("quantidade").alias("volume"))
    sold = sold.join(attendant_names(t), "id_atendente").groupBy("atendente", *keys).agg(F.sum("grandes").alias("grandes"), F.sum("volume").alias("volume"))
    by_fuel = F.map_from_entries(F.collect_list(F.struct("id_item", "volume"))).alias("volumes")
    days = sold.groupBy("atendente", "id_plano_comissao", "dia").agg(F.sum("grandes").alias("grandes"), F.sum("volume").alias("total"), by_fuel)

    # A fuel that was not sold has a total of 0, but one sold alone, always without a quantity, has none.
    volume = lambda fuel: F.when((F.size("volumes") == 1) & F.map_contains_key("volumes", fuel), F.col("volumes")[fuel]).otherwise(F.coalesce(F.col("volumes")[fuel], F.lit(0)))
    one_fuel = F.exists(F.filter("combustiveis", lambda f: f.isNotNull()), lambda f: F.coalesce(volume(f) >= F.col("volume_combustivel"), F.lit(False)))
    tests = {"bateu_carro": F.col("grandes") >= F.col("quantidade_carro"), "bateu_comb": one_fuel, "bateu_geral": F.col("total") >= F.col("volume_total")}
    targets = plans.select("id_plano_comissao", "quantidade_carro", "combustiveis", "volume_combustivel", "volume_total", "valor_premiacao")
    hits = days.join(targets, "id_plano_comissao").select("id_plano_comissao", "atendente", "dia", *[F.when(test & (F.col("valor_premiacao") > 0), 1).alias(name) for name, test in tests.items()])
    return calendar_grid(hits, ["id_plano_comissao", "atendente"], HITS, marked_award=1)


def plan_coverage(t: PosTables, plans: DataFrame, params: ReportParams = ReportParams(), period: tuple[date, date] = QUARTER) -> DataFrame:
    """Per station, product and month: report lines, those that no plan and that several plans cover, and the plans.

    Columns ``id_empresa``, ``id_item``, ``mes``, ``linhas``, ``sem_plano``, ``varios_planos``,
    ``quantidade_sem_plano`` (sold, not net of returns) and ``planos`` (ids in order).
    """
    p = params.with_(company_id=None, start_date=period[0], end_date=period[1])
    lines = report_line_facts(t, p, ("id_item", "id_atendente", "quantidade", "data_venda"), receipt_date=True)
    lines = lines.join(t.pessoa.select(F.col("id_pessoa").alias("id_atendente")), "id_atendente", "left_semi")
    lines = lines.join(plans_by_product(plans), ["id_empresa", "id_item"], "left")
    ids = F.array_sort(F.transform(F.coalesce(covering(), F.array()), lambda plan: plan["id_plano_comissao"]))
    lines = lines.select("id_empresa", "id_item", month_start(F.col("data_movimento")).alias("mes"), "quantidade", ids.alias("ids")).withColumn("cobertura", F.size("ids"))
    uncovered = F.when(F.col("cobertura") == 0, F.coalesce("quantidade", F.lit(0))).otherwise(0)
    return lines.groupBy("id_empresa", "id_item", "mes").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(F.col("cobertura") == 0).alias("sem_plano"),
        F.count_if(F.col("cobertura") > 1).alias("varios_planos"),
        as_quantity(F.sum(uncovered)).alias("quantidade_sem_plano"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("planos"),
    )
