"""Plans of the jobs with parameters, and profiles merged from daily summaries, against all fills."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from datetime import date, datetime
from decimal import Decimal
from math import ceil

from forecourt.params import ReportParams
from forecourt.plans import report
from forecourt.plans.commission_plans import report_by_plan
from forecourt.plans.fills import daily_summaries, profile
from forecourt.sources import load_tables
from support import data_dir, spark_rows
from test_staffing import rows

PLAN = (
    "id_plano_comissao bigint, id_empresa bigint, data_inicial date, data_final date, itens array<bigint>, quantidade_litro decimal(15,3),"
    " quantidade_carro bigint, volume_combustivel decimal(15,3), volume_total decimal(15,3), valor_premiacao decimal(15,2), combustiveis array<bigint>"
)


def test_quantiles_of_merged_summaries(spark):
    pick = random.Random(3)
    # Made-up fills of one station on five days of very different size.
    litres = [(day, Decimal(pick.choice([20, 20, pick.randint(1, 90_000) / 100])).quantize(Decimal("0.001"))) for day, n in enumerate((1, 7, 150, 900, 2_000), 1) for _ in range(n)]
    line = lambda k, day, q: {"id_item_venda_cf": k, "id_venda_cf": day, "id_item": 12576 + k % 5, "cancelado": "N", "quantidade": q}
    sessions = [{"id_movimento_venda_terminal": d, "id_empresa": 1, "data_movimento": date(2024, 1, d)} for d in range(1, 6)]
    receipts = [{"id_venda_cf": d, "id_movimento_venda_terminal": d, "cancelada": "N", "data_alteracao": datetime(2024, 1, 9)} for d in range(1, 6)]
    t = load_tables(spark, data_dir("sf0.001")).replace(
        item_venda_cf=rows(spark, "item_venda_cf", [line(k, *x) for k, x in enumerate(litres)]),
        venda_cf=rows(spark, "venda_cf", receipts),
        movimento_venda_terminal=rows(spark, "movimento_venda_terminal", sessions),
    )
    found = profile(daily_summaries(t), ["id_empresa"]).first()
    assert (found.produtos, found.abastecimentos) == (5, len(litres))
    order = sorted(q for _, q in litres)
    for percent, value in ((50, found.p50), (90, found.p90)):
        rank, low, high = ceil(percent * len(order) / 100), bisect_left(order, value) + 1, bisect_right(order, value)
        assert low <= high and max(low - rank, rank - high) <= 0.01 * len(order) + 1


def test_a_plan_with_the_default_parameters_gives_the_report(spark):
    t, p = load_tables(spark, data_dir("sf0.01")), ReportParams()
    fuels = [12577, 12578, 12576, None, 12576]
    plan = lambda k, items, fuels, award=3: (k, 1, p.start_date, p.end_date, items, p.min_fill, p.fill_target, p.fuel_target, p.total_target, Decimal(award), fuels)
    plans = [plan(1, [*p.product_ids, None, 12576], fuels), plan(2, [], fuels), plan(3, [*p.product_ids], []), plan(4, [*p.product_ids], fuels, 0)]
    found = report_by_plan(t, spark.createDataFrame(plans, PLAN)).cache()
    assert spark_rows(found.where("id_plano_comissao = 1").drop("id_plano_comissao")) == spark_rows(report.commission_report(t, p))
    untracked = spark_rows(found.where("id_plano_comissao = 3").drop("id_plano_comissao"))
    assert untracked == spark_rows(report.commission_report(t, p.with_(tracked_fuels=())))
    assert found.where("id_plano_comissao = 2").count() == 0
    assert found.where("id_plano_comissao = 4 and exists(concat(ger, car, comb), x -> x is not null)").count() == 0
