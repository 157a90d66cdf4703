"""Daily totals over time: what each arrival changed, and what each closing owes.

A sale line counts from the moment it and its receipt have arrived until a later version
of the receipt withdraws it, and its net quantity changes when a return is invoiced.  So
every line gets the *periods* in which it counts with one quantity.  Adding it at the
start of each and taking it away at the end gives signed changes, from which the totals
at any number of moments follow in one pass over the data.

Periods are values in order: days, or the numbers of closings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import as_money, as_quantity
from ..operators.incremental import ProgressLog
from ..operators.returns import return_links
from ..operators.targets import AWARD_COLUMNS, award_columns
from ..params import ACTIVE_FLAG, QUARTER, ReportParams
from ..sources import PosTables
from ..storage import overwrite_partitions, read_table
from .lines import _in_range, products_in_scope
from .report import SALE_LINE_COLUMNS, sale_lines

DAY_KEYS = ("id_pessoa", "id_empresa", "data_movimento")
MONTHLY_CLOSINGS = tuple(date(2024, month, 1) for month in range(2, 8))

Period = Callable[[Column], Column]


def _while_valid(df: DataFrame) -> DataFrame:
    """Rows whose period ``de`` lies before its end ``ate`` (NULL: no end)."""
    return df.where(F.col("de").isNotNull() & (F.col("ate").isNull() | (F.col("de") < F.col("ate"))))


def receipt_periods(receipts: DataFrame, period: Period) -> DataFrame:
    """Each receipt version with the period ``de`` .. ``ate`` in which it is the latest one.

    Versions that a later one replaces within a period, and copies, have none.
    """
    later = F.lead("data_alteracao").over(Window.partitionBy("id_venda_cf").orderBy("data_alteracao"))
    rows = receipts.select("id_venda_cf", "id_movimento_venda_terminal", "data_cupom", "cancelada", "data_alteracao", later.alias("troca"))
    return _while_valid(rows.select("*", period(F.col("data_alteracao")).alias("de"), period(F.col("troca")).alias("ate")).drop("data_alteracao", "troca"))


def return_periods(t: PosTables, period: Period, start: Column, issue_dates: DataFrame | None = None) -> DataFrame:
    """The returns known of each linked sale line, for every period in which they stay the same.

    With ``issue_dates`` (``id_item_nfe``, ``data_emissao``) a return is known once its invoice
    is issued; without a date, and without the table, from the ``start``.
    """
    links = return_links(t.sis_referencia_registro).join(t.item_nfe.select("id_item_nfe", F.col("quantidade").alias("devolvido")), "id_item_nfe", "left")
    since = start
    if issue_dates is not None:
        links = links.join(issue_dates.select("id_item_nfe", "data_emissao"), "id_item_nfe", "left")
        since = F.when(F.col("data_emissao").isNull(), start).otherwise(period(F.col("data_emissao")))
    events = links.select("id_item_venda_cf", since.alias("desde"), F.lit(1).alias("vinculos"), "devolvido")
    before = links.select("id_item_venda_cf", start.alias("desde"), F.lit(0).alias("vinculos"), F.lit(None).cast("decimal(15,3)").alias("devolvido"))
    sums = events.unionByName(before).groupBy("id_item_venda_cf", "desde").agg(
        F.sum("vinculos").alias("vinculos"), F.count("devolvido").alias("n_qtd"), F.sum("devolvido").alias("ret_qtd")
    )
    line = Window.partitionBy("id_item_venda_cf").orderBy("desde")
    return sums.select(
        "id_item_venda_cf", "desde", F.lead("desde").over(line).alias("desde_outra"), *[F.sum(c).over(line).alias(c) for c in ("vinculos", "n_qtd", "ret_qtd")]
    )


def line_periods(
    t: PosTables,
    params: ReportParams,
    period: Period,
    start: Column,
    issue_dates: DataFrame | None = None,
    since: date | None = None,
    monthly: bool = False,
) -> DataFrame:
    """Report lines with the periods in which they count, and their net ``quantidade`` there.

    Columns: :data:`DAY_KEYS`, ``id_item``, ``quantidade``, ``de`` and ``ate``.  Lines follow the
    report's rules (:func:`..lines.report_line_facts`) for all stations.  With ``since`` only
    receipts are read of which something arrived on that day or later.  With ``monthly`` a line
    counts only if its session, receipt and sale fall in one month, as in reports of single months.
    """
    sales, receipts = t.item_venda_cf, t.venda_cf
    if since is not None:
        touched = [df.where(F.col("data_alteracao") >= F.lit(since).cast("timestamp_ntz")).select("id_venda_cf") for df in (sales, receipts)]
        touched = touched[0].union(touched[1]).distinct()
        sales, receipts = (df.join(touched, "id_venda_cf", "left_semi") for df in (sales, receipts))
    products = products_in_scope(t, params).select("id_item")
    wanted = (F.col("cancelado") == ACTIVE_FLAG) & _in_range(F.col("data_venda"), params) & F.col("id_item").isin([int(i) for i in params.product_ids])
    sales = sales.where(wanted).join(products, "id_item", "left_semi").join(t.pessoa.select(F.col("id_pessoa").alias("id_atendente")), "id_atendente", "left_semi")
    sales = sales.select("id_venda_cf", "id_item_venda_cf", "id_item", F.col("id_atendente").alias("id_pessoa"), F.col("quantidade").alias("vendido"), "data_venda", period(F.col("data_alteracao")).alias("chegou"))
    active = receipt_periods(receipts, period).where((F.col("cancelada") == ACTIVE_FLAG) & _in_range(F.col("data_cupom"), params))
    sessions = t.movimento_venda_terminal.where(F.col("data_movimento").between(F.lit(params.start_date), F.lit(params.end_date)))
    sessions = sessions.join(t.sis_empresa.select("id_empresa"), "id_empresa", "left_semi").select("id_movimento_venda_terminal", "id_empresa", "data_movimento")
    rows = active.join(sessions, "id_movimento_venda_terminal").join(sales.where("chegou is not null"), "id_venda_cf")
    if monthly:
        months = [F.trunc(c, "month") for c in ("data_movimento", "data_cupom", "data_venda")]
        rows = rows.where((months[0] == months[1]) & (months[0] == months[2]))
    rows = _while_valid(rows.withColumn("de", F.greatest("de", "chegou"))).dropDuplicates(["id_venda_cf", "id_item_venda_cf", "de"])
    rows = rows.join(return_periods(t, period, start, issue_dates), "id_item_venda_cf", "left")
    rows = _while_valid(rows.withColumns({"de": F.greatest("de", "desde"), "ate": F.least("ate", "desde_outra")}))
    returned = F.when(F.col("n_qtd") > 0, F.col("n_qtd") * F.col("vendido") - F.col("ret_qtd"))
    net = F.when(F.col("vinculos") > 0, returned).otherwise(F.col("vendido"))
    return rows.select(*DAY_KEYS, "id_item", as_quantity(net).alias("quantidade"), "de", "ate")


def signed_changes(lines: DataFrame, params: ReportParams) -> DataFrame:
    """What each ``periodo`` adds to the totals of an attendant's day at a station, net of what it takes away."""
    ends = F.array(F.struct(F.col("de").alias("periodo"), F.lit(1).alias("sinal")), F.struct(F.col("ate").alias("periodo"), F.lit(-1).alias("sinal")))
    rows = lines.select("*", F.inline(ends)).where("periodo is not null")
    quantity = F.coalesce("quantidade", F.lit(0)) * F.col("sinal")
    totals = {f"total_{name}": F.when(F.col("id_item") == product, quantity).otherwise(0) for name, product in params.tracked_fuels} | {"total_geral": quantity}
    return rows.groupBy("periodo", *DAY_KEYS).agg(
        F.sum("sinal").alias("linhas"),
        F.sum(F.when(F.col("quantidade") >= F.lit(params.min_fill), F.col("sinal")).otherwise(0)).alias("contador"),
        *[as_quantity(F.sum(total)).alias(name) for name, total in totals.items()],
    )


def publish_daily_changes(t: PosTables, target: str, params: ReportParams = ReportParams()) -> DataFrame:
    """How each arrival day (``chegada``) changed the totals of every attendant's day, appended to a stored table.

    The rows of a group add up to its totals.  A run reads the receipts that something
    arrived for since the latest published day, and publishes from that day on: the day
    itself anew, as it may have been incomplete, which replaces its rows.
    """
    p = params.with_(company_id=None, start_date=QUARTER[0], end_date=QUARTER[1])
    log = ProgressLog(t.item.sparkSession, f"{target}/_published")
    since = date.fromisoformat(log.last()) if log.last() else None
    changes = signed_changes(line_periods(t, p, F.to_date, F.lit(date(1000, 1, 1)), since=since), p).withColumnRenamed("periodo", "chegada")
    changes = changes.where(reduce(or_, [F.col(c) != 0 for c in changes.columns if c not in ("chegada", *DAY_KEYS)]))
    if since is not None:
        changes = changes.where(F.col("chegada") >= F.lit(since))
    overwrite_partitions(changes, f"{target}/changes", ["chegada"])
    latest = [df.agg(F.max(F.to_date("data_alteracao"))).first()[0] for df in (t.item_venda_cf, t.venda_cf)]
    if any(latest):
        log.mark(max(filter(None, latest)).isoformat())
    stored = read_table(t.item.sparkSession, f"{target}/changes")
    return stored.select(F.col("chegada").cast("date"), *[c for c in changes.columns if c != "chegada"])


def closing_number(closings: Sequence[date]) -> Period:
    """The number of the first closing that sees something of a given time; as many as there are: none does."""
    return lambda when: reduce(add, [(when >= F.lit(closing)).cast("int") for closing in closings])


def closing_entries(t: PosTables, issue_dates: DataFrame, closings: Sequence[date], booked: DataFrame | None, params: ReportParams) -> DataFrame:
    """What the closings, in order, must book so that each award is settled as they see it.

    ``booked`` holds the entries of earlier closings, which are never changed.
    """
    number = closing_number(closings)
    changes = signed_changes(line_periods(t, params, number, F.lit(0), issue_dates), params).where(F.col("periodo") < len(closings))
    metas = list(AWARD_COLUMNS)
    if booked is not None:
        paid = booked.groupBy(*DAY_KEYS).agg(*[F.sum(F.when(F.col("meta") == meta, F.col("valor")).otherwise(0)).alias(f"pago_{meta}") for meta in metas])
        changes = changes.unionByName(paid.withColumn("periodo", F.lit(0)), allowMissingColumns=True)
    sums = [c for c in changes.columns if c not in ("periodo", *DAY_KEYS)]
    changes = changes.groupBy("periodo", *DAY_KEYS).agg(*[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in sums])
    day = Window.partitionBy(*DAY_KEYS).orderBy("periodo")
    state = changes.select("periodo", *DAY_KEYS, *[F.sum(c).over(day).alias(c) for c in sums])
    awards = state.select("*", *award_columns(params.fill_target, params.fuel_target, params.total_target, params.award, params.tracked_fuels))

    def entry(meta: str) -> Column:
        now = F.when(F.col("linhas") > 0, F.col(AWARD_COLUMNS[meta])).otherwise(0)
        first = F.col(f"pago_{meta}") if booked is not None else F.lit(0)
        return F.struct(F.lit(meta).alias("meta"), as_money(now - F.coalesce(F.lag(now).over(day), first)).alias("valor"))

    entries = awards.select("periodo", *DAY_KEYS, *[entry(meta).alias(meta) for meta in metas])
    entries = entries.select("periodo", *DAY_KEYS, F.inline(F.array(*metas))).where("valor <> 0")
    return entries.select(F.get(F.array(*map(F.lit, closings)), "periodo").alias("fechamento"), *DAY_KEYS, "meta", "valor")


def settle_closings(
    t: PosTables, issue_dates: DataFrame, ledger: str, closings: Sequence[date] = MONTHLY_CLOSINGS, params: ReportParams = ReportParams()
) -> DataFrame:
    """Book each closing's awards, and corrections of earlier ones, in a stored ledger.

    A closing sees the lines, receipt versions and dated returns of the days before it.  Once
    booked it stays as it is: running it again books nothing, and what arrived since is
    corrected by the next one.  A closing whose booking broke off is booked anew.
    """
    p = params.with_(company_id=None, start_date=QUARTER[0], end_date=QUARTER[1])
    spark = t.item.sparkSession
    log = ProgressLog(spark, f"{ledger}/_closed")
    done = log.done()
    pending = sorted(c for c in closings if not done or c.isoformat() > done[-1])
    if pending:
        booked = read_ledger(t, ledger, done) if done else None
        overwrite_partitions(closing_entries(t, issue_dates, pending, booked, p), f"{ledger}/entries", ["fechamento"])
        for closing in pending:
            log.mark(closing.isoformat())
    return read_ledger(t, ledger, log.done())


def read_ledger(t: PosTables, ledger: str, closings: Sequence[str]) -> DataFrame:
    """The entries of closings that were booked in full."""
    kinds = "id_pessoa bigint, id_empresa bigint, data_movimento date, meta string, valor decimal(18,2), fechamento date"
    stored = t.item.sparkSession.read.schema(kinds).parquet(f"{ledger}/entries")
    return stored.where(F.col("fechamento").isin([date.fromisoformat(c) for c in closings])).select("fechamento", *DAY_KEYS, "meta", "valor")


def tables_at(t: PosTables, closing: date, issue_dates: DataFrame) -> PosTables:
    """The export as a closing saw it: without later lines, receipt versions and dated returns."""
    seen = F.col("data_alteracao") < F.lit(closing).cast("timestamp_ntz")
    later = issue_dates.where(F.col("data_emissao") >= F.lit(closing)).select(F.col("id_item_nfe").alias("id_chave_registro_b"))
    links = t.sis_referencia_registro.join(later, "id_chave_registro_b", "left_anti")
    return t.replace(item_venda_cf=t.item_venda_cf.where(seen), venda_cf=t.venda_cf.where(seen), sis_referencia_registro=links)


def changes_since_closing(t: PosTables, issue_dates: DataFrame, months: Sequence[date] = (*MONTHLY_CLOSINGS[:3],), params: ReportParams = ReportParams()) -> DataFrame:
    """Sale lines of each month's report that were added, withdrawn or changed since the month was closed.

    ``months`` are the closings, each on the first day after its month.  Columns ``mes``,
    ``id_item_venda_cf``, ``mudanca`` ('nova', 'retirada' or 'alterada'), ``colunas`` (names of the
    columns that differ), ``quantidade_antes`` and ``quantidade_depois``.
    """
    values = [c for c in SALE_LINE_COLUMNS if c != "id_item_venda_cf"]
    found = []
    for closing in months:
        last = closing - timedelta(days=1)
        month = params.with_(company_id=None, start_date=last.replace(day=1), end_date=last)
        before, after = (sale_lines(x, month).select("id_item_venda_cf", F.struct(*values).alias(name)) for x, name in ((tables_at(t, closing, issue_dates), "antes"), (t, "depois")))
        both = before.join(after, "id_item_venda_cf", "full")
        differ = [F.when(~F.col(f"antes.{c}").eqNullSafe(F.col(f"depois.{c}")), F.lit(c)) for c in sorted(values)]
        changed = F.when(F.col("antes").isNotNull() & F.col("depois").isNotNull(), F.array_compact(F.array(*differ))).otherwise(F.array().cast("array<string>"))
        kind = F.when(F.col("antes").isNull(), "nova").when(F.col("depois").isNull(), "retirada").when(F.size("colunas") > 0, "alterada")
        rows = both.withColumn("colunas", changed).select(
            F.lit(month.start_date).alias("mes"), "id_item_venda_cf", kind.alias("mudanca"), "colunas",
            F.col("antes.quantidade").alias("quantidade_antes"), F.col("depois.quantidade").alias("quantidade_depois"),
        )
        found.append(rows.where("mudanca is not null"))
    return reduce(DataFrame.unionByName, found)
