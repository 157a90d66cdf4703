"""Jobs for paying commissions: the payroll calendar, and why a fuel sale does not count."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.versions import drop_replays
from ..params import ACTIVE_FLAG, QUARTER, ReportParams
from ..sources import PosTables
from .lines import LINE_KEYS, receipt_state, subtree_products
from .report import commission_report

NETWORK_QUARTER = ReportParams(company_id=None, start_date=QUARTER[0], end_date=QUARTER[1])


def payroll_report(t: PosTables, params: ReportParams = NETWORK_QUARTER.with_(award=Decimal(5))) -> DataFrame:
    """The calendars per station, person and month, for payment.

    Unlike the printed report it keeps namesakes, stations and months apart, nets a
    line once against its returns, counts large fills by receipt and marks every
    award, whatever its amount.
    """
    grid = commission_report(
        t, params.with_(marked_award=params.award), attendant_key="id", by_month=True, station_key=True, count_receipts=True, fan_out=False
    )
    return grid.select("id_empresa", "id_pessoa", "mes", "atendente", "ger", "car", "comb")


def excluded_fuel_lines(t: PosTables, params: ReportParams = NETWORK_QUARTER) -> DataFrame:
    """Sale lines of the requested products that the report leaves out, each with all its reasons.

    A missing receipt, session or product row gives one reason; what would be read
    from that row gives none.
    """
    ids = [int(i) for i in params.product_ids]

    def known(df: DataFrame, key: str, flag: str) -> DataFrame:
        return df.select(key).distinct().withColumn(flag, F.lit(True))

    lines = drop_replays(t.item_venda_cf.where(F.col("id_item").isin(ids)).select(*LINE_KEYS, "id_item", "id_atendente", "cancelado", "data_venda"), LINE_KEYS)
    sessions = t.movimento_venda_terminal.select("id_movimento_venda_terminal", "id_empresa", "data_movimento", F.lit(True).alias("sessao"))
    receipts = (
        receipt_state(t.venda_cf)
        .select("id_venda_cf", "id_movimento_venda_terminal", "data_cupom", "ativa", F.lit(True).alias("cupom"))
        .join(sessions, "id_movimento_venda_terminal", "left")
        .join(known(t.sis_empresa, "id_empresa", "empresa"), "id_empresa", "left")
    )
    items = (
        t.item.where(F.col("id_item").isin(ids))
        .select("id_item", "id_unidade_medida", F.lit(True).alias("item"))
        .join(known(t.unidade_medida, "id_unidade_medida", "unidade"), "id_unidade_medida", "left")
        .join(known(subtree_products(t, params.root), "id_item", "categoria"), "id_item", "left")
    )
    people = known(t.pessoa.withColumnRenamed("id_pessoa", "id_atendente"), "id_atendente", "atendente")
    rows = lines.join(receipts, "id_venda_cf", "left").join(items, "id_item", "left").join(people, "id_atendente", "left")

    def outside(day: str):
        inside = F.to_date(day).between(F.lit(params.start_date), F.lit(params.end_date))
        return ~F.coalesce(inside, F.lit(False))

    has_receipt, has_session, has_item = (F.col(c).isNotNull() for c in ("cupom", "sessao", "item"))
    reasons = {
        "linha_cancelada": ~F.coalesce(F.col("cancelado") == ACTIVE_FLAG, F.lit(False)),
        "venda_fora": outside("data_venda"),
        "cupom_ausente": ~has_receipt,
        "cupom_cancelado": has_receipt & ~F.col("ativa"),
        "cupom_fora": has_receipt & outside("data_cupom"),
        "sessao_ausente": has_receipt & ~has_session,
        "sessao_fora": has_session & outside("data_movimento"),
        "empresa_ausente": has_session & F.col("empresa").isNull(),
        "atendente_ausente": F.col("atendente").isNull(),
        "item_ausente": ~has_item,
        "unidade_ausente": has_item & F.col("unidade").isNull(),
        "categoria_fora": has_item & F.col("categoria").isNull(),
    }
    found = F.array_compact(F.array(*[F.when(reasons[name], F.lit(name)) for name in sorted(reasons)]))
    return rows.select("id_item_venda_cf", found.alias("motivos")).where(F.size("motivos") > 0)
