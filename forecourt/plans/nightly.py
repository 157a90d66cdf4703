"""The nightly run: take in new sales, republish the reports they changed, log the marks.

A run handles every night that is still to do in one pass.  Its state lies in one folder:

* ``item_venda_cf`` and ``venda_cf``: each sale line and receipt version once, by night of arrival;
* ``changes``: what each night added to, or took from, the totals of an attendant's day;
* ``reports``: the calendar report of every station and month, one partition each;
* ``log``: for each night the reports that changed, with the marks gained and lost.

Reports and log follow from ``changes``, which hold a row for an attendant's day and not for
a sale, so that sales are read only for receipts that something arrived for.  All steps
overwrite whole partitions and the night is marked as done at the end: a run that broke off
is simply repeated.  The latest night is repeated by the next run too, as more of its rows
may have arrived.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.grid import calendar_grid
from ..operators.incremental import ProgressLog, arrival_days
from ..operators.targets import award_columns
from ..operators.versions import drop_replays
from ..params import QUARTER, ReportParams
from ..session import shared_dir
from ..sources import SCHEMAS, PosTables
from ..storage import overwrite_partitions
from .batch import BACKFILL_COLUMNS
from .changes import DAY_KEYS, line_periods, signed_changes
from .report import CALENDARS

ARRIVALS = {"item_venda_cf": ["id_item_venda_cf"], "venda_cf": ["id_venda_cf", "data_alteracao"]}
REPORT = ["id_empresa", "mes"]
PERSON_DAY = ["id_empresa", "mes", "atendente", "data_movimento"]
LOG_SCHEMA = "id_empresa bigint, mes date, atendentes bigint, marcas bigint, novas bigint, retiradas bigint, noite date"


def _replace_nights(df: DataFrame, path: str, nights: list[date]) -> None:
    """Store the rows of ``nights``; a row of NULLs also replaces what a night without rows had before."""
    marks = df.sparkSession.createDataFrame([(night,) for night in nights], "noite date")
    overwrite_partitions(df.unionByName(marks, allowMissingColumns=True), path, ["noite"])


def take_in(t: PosTables, target: str, since: date | None) -> PosTables:
    """Store what arrived from ``since`` on, without copies, and return the tables with all that is stored."""
    stored = {}
    for name, key in ARRIVALS.items():
        new = getattr(t, name)
        if since is not None:
            new = new.where(F.col("data_alteracao") >= F.lit(since).cast("timestamp_ntz"))
        new = drop_replays(new, key).withColumn("noite", F.to_date("data_alteracao"))
        overwrite_partitions(new.hint("rebalance", F.col("noite")), f"{target}/{name}", ["noite"])
        schema = T.StructType([*SCHEMAS[name].fields, T.StructField("noite", T.DateType())])
        stored[name] = new.sparkSession.read.schema(schema).parquet(f"{target}/{name}").drop("noite")
    return t.replace(**stored)


def _marks(params: ReportParams) -> list:
    """1 for each calendar that marks the day, else 0; a day without lines has no marks."""
    return [F.when((F.col("linhas") > 0) & (F.col(award) == F.lit(params.marked_award)), 1).otherwise(0).alias(name) for name, award in CALENDARS.items()]


def _awards(params: ReportParams) -> list:
    return award_columns(params.fill_target, params.fuel_target, params.total_target, params.award, params.tracked_fuels)


def marks_by_night(days: DataFrame, params: ReportParams) -> DataFrame:
    """One row for each night and report that it changed, from the changes of attendants' days."""
    sums = [c for c in days.columns if c not in ("noite", *PERSON_DAY)]
    day = Window.partitionBy(*PERSON_DAY).orderBy("noite")
    state = days.select("noite", *PERSON_DAY, F.col("linhas").alias("mais"), *[F.sum(c).over(day).alias(c) for c in sums])
    cells = state.select("*", *_awards(params)).select("noite", *PERSON_DAY, "mais", *_marks(params))
    steps = [F.col(name) - F.coalesce(F.lag(name).over(day), F.lit(0)) for name in CALENDARS]
    gained, lost = (reduce(add, [F.greatest(step * sign, F.lit(0)) for step in steps]) for sign in (1, -1))
    cells = cells.select("noite", *PERSON_DAY, "mais", gained.alias("novas"), lost.alias("retiradas"))
    people = cells.groupBy("noite", *REPORT, "atendente").agg(*[F.sum(c).alias(c) for c in ("mais", "novas", "retiradas")])
    person = Window.partitionBy(*REPORT, "atendente").orderBy("noite")
    people = people.withColumn("presente", (F.sum("mais").over(person) > 0).cast("int"))
    people = people.withColumn("entrou", F.col("presente") - F.coalesce(F.lag("presente").over(person), F.lit(0)))
    reports = people.groupBy("noite", *REPORT).agg(*[F.sum(c).alias(c) for c in ("entrou", "novas", "retiradas")], F.max(F.col("entrou") != 0).alias("outros"))
    so_far = Window.partitionBy(*REPORT).orderBy("noite")
    return reports.where(F.col("outros") | (F.col("novas") + F.col("retiradas") > 0)).select(
        "noite", *REPORT, F.sum("entrou").over(so_far).alias("atendentes"), F.sum(F.col("novas") - F.col("retiradas")).over(so_far).alias("marcas"), "novas", "retiradas"
    )


def current_reports(days: DataFrame, params: ReportParams) -> DataFrame:
    """The calendar reports after the last night, from the changes of attendants' days."""
    sums = [c for c in days.columns if c not in ("noite", *PERSON_DAY)]
    totals = days.groupBy(*PERSON_DAY).agg(*[F.sum(c).alias(c) for c in sums]).where("linhas > 0")
    awards = totals.select(*PERSON_DAY, F.dayofmonth("data_movimento").alias("dia"), *_awards(params))
    return calendar_grid(awards, [*REPORT, "atendente"], CALENDARS, marked_award=params.marked_award)


def nightly_run(t: PosTables, target: str, params: ReportParams = ReportParams()) -> DataFrame:
    """Do all nights still to do and return the log: ``noite``, ``id_empresa``, ``mes``, ``atendentes``
    and ``marcas`` of the report then, and the marks gained (``novas``) and lost (``retiradas``).

    Nights are the days on which sale lines or receipt versions arrived.  The other tables count
    as they stand; what changes in them later shows in the sales of later nights only, and
    everywhere after a run into a new folder.
    """
    spark = t.item.sparkSession
    shared_dir(spark)
    p = params.with_(company_id=None, start_date=QUARTER[0], end_date=QUARTER[1])
    done = ProgressLog(spark, f"{target}/_nights")
    since = date.fromisoformat(done.last()) if done.last() else None
    known = take_in(t, target, since)
    nights = [n for n in arrival_days(*((getattr(known, name), "data_alteracao") for name in ARRIVALS)) if since is None or n >= since]
    if nights:
        changes = signed_changes(line_periods(known, p, F.to_date, F.lit(date(1000, 1, 1)), since=since, monthly=True), p)
        changes = changes.withColumnRenamed("periodo", "noite").where(F.col("noite") >= F.lit(nights[0]))
        _replace_nights(changes, f"{target}/changes", nights)
        publish(t, target, changes.schema, nights, p)
        done.mark(nights[-1].isoformat())
    return read_log(t, target)


def publish(t: PosTables, target: str, kept: T.StructType, nights: list[date], params: ReportParams) -> None:
    """Rewrite the reports that ``nights`` changed and store the nights' log."""
    stored = t.item.sparkSession.read.schema(kept).parquet(f"{target}/changes").where("id_empresa is not null")
    stored = stored.withColumn("mes", F.trunc("data_movimento", "month"))
    new = F.col("noite") >= F.lit(nights[0])
    # An earlier run may have logged these nights before all their rows had arrived.
    logged = read_log(t, target).where(new).select(*REPORT).checkpoint()
    touched = stored.where(new).select(*REPORT).union(logged).distinct()
    people = t.pessoa.select("id_pessoa", F.col("nome").alias("atendente"))
    sums = [c for c in kept.fieldNames() if c not in ("noite", *DAY_KEYS)]
    days = stored.join(touched, REPORT, "left_semi").join(people, "id_pessoa").groupBy("noite", *PERSON_DAY).agg(*[F.sum(c).alias(c) for c in sums])
    log = marks_by_night(days, params).where(new).checkpoint()
    changed = log.select(*REPORT).union(logged).distinct()
    reports = current_reports(days.join(changed, REPORT, "left_semi"), params)
    # A row without calendars also replaces a report that has lost all its rows.
    overwrite_partitions(reports.select(*BACKFILL_COLUMNS).unionByName(changed, allowMissingColumns=True), f"{target}/reports", REPORT)
    _replace_nights(log, f"{target}/log", nights)


def read_log(t: PosTables, target: str) -> DataFrame:
    """The stored log, empty before the first night."""
    spark = t.item.sparkSession
    if not ProgressLog(spark, target).exists(f"{target}/log"):
        return spark.createDataFrame([], LOG_SCHEMA).select("noite", *REPORT, "atendentes", "marcas", "novas", "retiradas")
    return spark.read.schema(LOG_SCHEMA).parquet(f"{target}/log").where("id_empresa is not null").select("noite", *REPORT, "atendentes", "marcas", "novas", "retiradas")
