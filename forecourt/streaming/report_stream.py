"""Keeping the commission report current while sale lines and receipt versions stream in.

Lines and receipt versions arrive in any order and at any delay, and a later
receipt version can cancel lines already counted, so the totals must be able
to go down as well as up.  Streaming aggregations cannot retract, so the job
is an incremental view maintenance in ``foreachBatch``:

1. the micro-batch's lines and receipt versions are merged into merge-on-read
   tables (replays collapse on the key; receipt versions are all kept and the
   latest wins when read);
2. the day numbers the micro-batch touches are found from the sessions of the
   receipts it adds or whose lines it adds;
3. the daily totals of those day numbers are recomputed from everything
   received so far with the report's own plan, and replace their old rows;
   the recomputed groups are also appended to an update log;
4. awards are derived, alerts raised or withdrawn by comparing the touched
   awards before and after, and the calendar report is rebuilt from the
   (small) award table.

Every output is written as a new version and the micro-batch is then logged,
so a micro-batch run twice after a failure is skipped, and a restart from the
streaming checkpoint resumes with the last logged version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.grid import calendar_grid
from ..operators.incremental import MergeOnReadTable, ProgressLog
from ..operators.returns import return_summary
from ..operators.targets import AWARD_COLUMNS, apply_awards
from ..params import ReportParams
from ..plans import report as R
from ..plans.lines import products_in_scope
from ..sources import SCHEMAS, PosTables
from ..session import shared_dir
from ..storage import read_table, write_table
from .sources import read_stream

# What the totals read of a sale line; prices and discounts aren't kept a second time.
LINE_COLUMNS = (
    "id_item_venda_cf",
    "id_venda_cf",
    "id_item",
    "id_atendente",
    "data_venda",
    "cancelado",
    "quantidade",
    "total_bruto",
    "data_alteracao",
)
RECEIPT_COLUMNS = tuple(SCHEMAS["venda_cf"].fieldNames())
DAY_KEYS = ["atendente", "dia", "nome_empresa"]


def arrivals(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of sale lines and receipt versions, told apart by ``tipo``."""
    lines = read_stream(spark, source_dir, "item_venda_cf", max_files_per_trigger).select(*LINE_COLUMNS, F.lit("linha").alias("tipo"))
    receipts = read_stream(spark, source_dir, "venda_cf", max_files_per_trigger).withColumn("tipo", F.lit("cupom"))
    return lines.unionByName(receipts, allowMissingColumns=True)


class ReportMaintainer:
    """The state and outputs of the streamed report under one folder."""

    def __init__(self, t: PosTables, root: str, params: ReportParams = ReportParams()):
        self.spark = t.item.sparkSession
        self.t = t
        self.root = root.rstrip("/")
        self.params = params
        kept = T.StructType([SCHEMAS["item_venda_cf"][c] for c in LINE_COLUMNS])
        self.lines = MergeOnReadTable(self.spark, f"{self.root}/lines", "id_item_venda_cf", "data_alteracao", kept)
        self.receipts = MergeOnReadTable(
            self.spark, f"{self.root}/receipts", ["id_venda_cf", "data_alteracao"], "data_alteracao", SCHEMAS["venda_cf"]
        )
        self.log = ProgressLog(self.spark, f"{self.root}/_progress")
        shared_dir(self.spark)
        self.products = products_in_scope(t, params).select("id_item").checkpoint()
        self.returns = return_summary(t.sis_referencia_registro, t.item_nfe).checkpoint()

    def _version(self, name: str, bid: str) -> str:
        return f"{self.root}/{name}/v={bid}"

    def latest(self, name: str) -> DataFrame:
        last = self.log.last()
        if last is None:
            raise ValueError("no micro-batch processed yet")
        return read_table(self.spark, self._version(name, last))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        bid = f"{int(batch_id):012d}"
        if bid in self.log.done():
            return
        previous = self.log.last()
        batch = batch.persist()
        new_lines = batch.where(F.col("tipo") == "linha").select(*LINE_COLUMNS)
        new_receipts = batch.where(F.col("tipo") == "cupom").select(*RECEIPT_COLUMNS)
        self.lines.merge(new_lines, bid)
        self.receipts.merge(new_receipts, bid)
        seen = self.t.replace(
            item_venda_cf=self.lines.current(LINE_COLUMNS),
            venda_cf=self.receipts.current(RECEIPT_COLUMNS),
        )
        days = self._touched_days(seen, new_lines, new_receipts).checkpoint()
        dates = (
            seen.movimento_venda_terminal.select("data_movimento")
            .where(F.col("data_movimento").between(F.lit(self.params.start_date), F.lit(self.params.end_date)))
            .distinct()
            .join(days, F.dayofmonth("data_movimento") == F.col("dia"), "left_semi")
        )
        fresh = R.attendant_day_totals(
            seen, self.params, session_dates=dates, products=self.products, returns=self.returns
        )
        # Stored first: the totals, the awards and the alerts read these few rows, not the sales again.
        updates = f"{self.root}/updates/lote={bid}"
        write_table(fresh.withColumn("lote", F.lit(bid)), updates)
        fresh = read_table(self.spark, updates).select(*fresh.columns)
        fresh_awards = apply_awards(fresh, ["atendente", "nome_empresa", "dia"], self.params)
        if previous is None:
            totals, awards_before = fresh, None
        else:
            old = read_table(self.spark, self._version("totals", previous))
            totals = old.join(days, "dia", "left_anti").select(*fresh.columns).unionByName(fresh)
            awards_before = apply_awards(
                old.join(days, "dia", "left_semi"), ["atendente", "nome_empresa", "dia"], self.params
            )
        write_table(totals, self._version("totals", bid))
        totals = read_table(self.spark, self._version("totals", bid))
        awards = apply_awards(totals, ["atendente", "nome_empresa", "dia"], self.params)
        self._alerts(awards, fresh_awards, awards_before, bid)
        report = calendar_grid(awards, ["atendente"], R.CALENDARS)
        write_table(report, self._version("report", bid))
        batch.unpersist()
        self.log.mark(bid)

    def _touched_days(self, seen: PosTables, new_lines: DataFrame, new_receipts: DataFrame) -> DataFrame:
        receipts = new_lines.select("id_venda_cf").unionByName(new_receipts.select("id_venda_cf"))
        sessions = seen.venda_cf.join(receipts, "id_venda_cf", "left_semi").select("id_movimento_venda_terminal").distinct()
        return (
            seen.movimento_venda_terminal.join(sessions, "id_movimento_venda_terminal", "left_semi")
            .where(F.col("data_movimento").isNotNull())
            .select(F.dayofmonth("data_movimento").alias("dia"))
            .distinct()
        )

    @staticmethod
    def _alert_rows(awards: DataFrame) -> DataFrame:
        pairs = ", ".join(f"'{meta}', {col}" for meta, col in AWARD_COLUMNS.items())
        return (
            awards.select("atendente", "nome_empresa", "dia", F.expr(f"stack(3, {pairs}) AS (meta, valor)"))
            .where(F.col("valor") > 0)
            .drop("valor")
        )

    def _alerts(self, awards: DataFrame, fresh: DataFrame, before: DataFrame | None, bid: str) -> None:
        write_table(self._alert_rows(awards), self._version("alerts", bid))
        after_rows = self._alert_rows(fresh)
        keys = ["atendente", "nome_empresa", "dia", "meta"]
        if before is None:
            events = after_rows.withColumn("evento", F.lit("emitido"))
        else:
            before_rows = self._alert_rows(before)
            raised = after_rows.join(before_rows, _null_safe(keys, after_rows, before_rows), "left_anti")
            withdrawn = before_rows.join(after_rows, _null_safe(keys, before_rows, after_rows), "left_anti")
            events = raised.withColumn("evento", F.lit("emitido")).unionByName(
                withdrawn.withColumn("evento", F.lit("retirado"))
            )
        write_table(events.withColumn("lote", F.lit(bid)), f"{self.root}/alert_events/lote={bid}")


def _null_safe(keys, left: DataFrame, right: DataFrame):
    cond = None
    for k in keys:
        test = left[k].eqNullSafe(right[k])
        cond = test if cond is None else cond & test
    return cond


def run_report_stream(
    t: PosTables,
    source_dir: str,
    root: str,
    params: ReportParams = ReportParams(),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> ReportMaintainer:
    """Start (or resume) the streamed report; with ``available_now`` run until the input is drained."""
    spark = t.item.sparkSession
    maintainer = ReportMaintainer(t, root, params)
    writer = (
        arrivals(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(maintainer.process)
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
    )
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return maintainer


def stream_daily_totals(t: PosTables, source_dir: str, root: str, params: ReportParams = ReportParams()) -> DataFrame:
    return run_report_stream(t, source_dir, root, params).latest("totals")


def stream_commission_report(t: PosTables, source_dir: str, root: str, params: ReportParams = ReportParams()) -> DataFrame:
    return run_report_stream(t, source_dir, root, params).latest("report")


def stream_award_alerts(t: PosTables, source_dir: str, root: str, params: ReportParams = ReportParams()) -> DataFrame:
    return run_report_stream(t, source_dir, root, params).latest("alerts")
