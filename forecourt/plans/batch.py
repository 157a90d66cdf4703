"""Batch maintenance of stored tables: backfills, incremental merges and refreshes.

* ``commission_report_backfill`` rebuilds the calendar report of every
  station and month in one pass and stores it partitioned by station and
  month; a rerun overwrites only the partitions it rebuilds.
* ``merge_sale_lines_incremental`` / ``merge_receipts_incremental`` upsert
  arrival batches (one calendar day of ``data_alteracao`` each) into
  merge-on-read tables with a progress log, so a stopped run resumes.
* ``refresh_daily_totals`` keeps the quarter's daily totals current batch by
  batch, recomputing only the session dates a batch changes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..operators.incremental import MergeOnReadTable, ProgressLog, arrival_days, batch_id, merge_in_batches
from ..operators.targets import line_measures, retotal, totals_columns
from ..params import QUARTER, ReportParams
from ..sources import SCHEMAS, PosTables
from ..session import scratch_path
from ..storage import overwrite_partitions, read_table, write_table
from . import report as R
from .changes import DAY_KEYS, line_periods
from .lines import attendant_names, station_names

BACKFILL_COLUMNS = ("id_empresa", "mes", "atendente", "ger", "car", "comb")


def commission_report_partitions(
    t: PosTables,
    params: ReportParams = ReportParams(),
    stations: list[int] | None = None,
    months: tuple[date, date] = QUARTER,
) -> DataFrame:
    """The calendar report of every station and month, keyed by (id_empresa, mes, atendente).

    Each month is its own period and each station its own report, exactly as
    if the report ran once per station and month, but computed in one pass.
    """
    p = params.with_(company_id=None, start_date=months[0], end_date=months[1])
    if stations is not None:
        t = t.replace(sis_empresa=t.sis_empresa.where(F.col("id_empresa").isin([int(s) for s in stations])))
    report = R.commission_report(t, p, monthly=True, station_key=True)
    return report.select(*BACKFILL_COLUMNS)


def _partition_markers(t: PosTables, stations: list[int] | None, months: tuple[date, date]) -> DataFrame:
    """One row per requested station and month with empty calendars.

    Writing a marker into every requested partition makes a rebuild replace a
    partition even when it has no report rows left; readers drop the markers.
    """
    ids = t.sis_empresa.select("id_empresa").distinct()
    if stations is not None:
        ids = ids.where(F.col("id_empresa").isin([int(s) for s in stations]))
    first, last = F.lit(months[0].replace(day=1)), F.lit(months[1].replace(day=1))
    empty = F.lit(None).cast("array<string>")
    return ids.select(
        "id_empresa",
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("mes"),
        F.lit(None).cast("string").alias("atendente"),
        empty.alias("ger"),
        empty.alias("car"),
        empty.alias("comb"),
    )


def commission_report_backfill(
    t: PosTables,
    out_path: str,
    params: ReportParams = ReportParams(),
    stations: list[int] | None = None,
    months: tuple[date, date] = QUARTER,
) -> DataFrame:
    """Rebuild and store the report partitions of the given stations and months.

    Only the requested partitions are overwritten, each of them always (a
    station-month that lost all its lines loses its old rows too); a rerun of
    any subset replaces those partitions and never duplicates rows.
    """
    report = commission_report_partitions(t, params, stations, months)
    rows = report.unionByName(_partition_markers(t, stations, months))
    overwrite_partitions(rows, out_path, ["id_empresa", "mes"])
    return read_backfill(t.item.sparkSession, out_path)


def read_backfill(spark, out_path: str) -> DataFrame:
    """The stored report partitions without their markers."""
    stored = read_table(spark, out_path).where(F.col("ger").isNotNull())
    return stored.select(
        F.col("id_empresa").cast("bigint"), F.col("mes").cast("date"), "atendente", "ger", "car", "comb"
    )


def merge_sale_lines_incremental(t: PosTables, target: str, stop_after: int | None = None) -> DataFrame:
    """Upsert sale lines day by day into a merge-on-read table; resumable."""
    table = MergeOnReadTable(t.item.sparkSession, target, "id_item_venda_cf", "data_alteracao", SCHEMAS["item_venda_cf"])
    merge_in_batches(t.item_venda_cf, table, "data_alteracao", stop_after)
    return table.current(SCHEMAS["item_venda_cf"].fieldNames())


def merge_receipts_incremental(t: PosTables, target: str, stop_after: int | None = None) -> DataFrame:
    """Upsert receipt versions day by day; a later version wins, an older late arrival never does."""
    table = MergeOnReadTable(t.item.sparkSession, target, "id_venda_cf", "data_alteracao", SCHEMAS["venda_cf"])
    merge_in_batches(t.venda_cf, table, "data_alteracao", stop_after)
    return table.current(SCHEMAS["venda_cf"].fieldNames())


TOTALS_KEYS = ("atendente", "mes", "dia", "nome_empresa")


def _parts_of_days(t: PosTables, params: ReportParams) -> DataFrame:
    """What lines add to the daily totals, for each period (``de`` to ``ate``) of arrival days in which they count.

    The parts of a group that are valid on an arrival day add up to its totals from all
    rows arrived until then.  There are a few for an attendant's day, however many lines it has.
    """
    if params.company_id is not None:
        t = t.replace(sis_empresa=t.sis_empresa.where(F.col("id_empresa") == F.lit(int(params.company_id))))
    lines = line_periods(t, params, F.to_date, F.lit(date(1000, 1, 1)))
    measures = line_measures(F.col("quantidade"), F.col("id_item"), params.min_fill, params.tracked_fuels)
    parts = lines.groupBy(*DAY_KEYS, "de", "ate").agg(*measures)
    people = attendant_names(t).withColumnRenamed("id_atendente", "id_pessoa")
    named = parts.join(people, "id_pessoa").join(station_names(t, params), "id_empresa")
    return named.groupBy("atendente", "data_movimento", "nome_empresa", "de", "ate").agg(*retotal(params.tracked_fuels))


def refresh_daily_totals(
    t: PosTables,
    store: str,
    params: ReportParams = ReportParams(),
    stop_after: int | None = None,
) -> DataFrame:
    """Maintain the quarter's daily totals (by month and day) one arrival day at a time.

    Sales are read once per run, into :func:`_parts_of_days`.  After each batch, the groups
    of every session date whose totals it changes are recomputed from the parts of all rows
    arrived so far and replace that date's rows in the stored table; dates left without
    lines lose their rows.  Each refreshed table is stored as a new version and the batch is
    logged, so a restart continues after the last logged day.  It repeats the latest logged
    day, which may have been incomplete, and its first batch recomputes all dates.
    Versions that a run replaces itself go.
    """
    spark = t.item.sparkSession
    p = params.with_(start_date=QUARTER[0], end_date=QUARTER[1])
    log = ProgressLog(spark, f"{store}/_progress")
    versions = log.done()  # named after the day and how often it was refreshed
    latest_day = versions[-1].partition("+")[0] if versions else None
    done = {v.partition("+")[0] for v in versions} - {latest_day}
    arrived = arrival_days((t.item_venda_cf, "data_alteracao"), (t.venda_cf, "data_alteracao"))
    days = [day for day in arrived if batch_id(day) not in done][:stop_after]
    last = log.last()
    if not days:
        if last is None:
            raise ValueError("no batch to refresh from")
        return read_table(spark, f"{store}/v={last}")
    parts_path = scratch_path(spark, "daily_totals_parts")
    write_table(_parts_of_days(t, p), parts_path)
    parts = read_table(spark, parts_path)
    # At most one pair for each arrival day and date of the quarter.
    changes = parts.select("data_movimento", F.explode(F.array("de", "ate")).alias("dia")).where("dia is not null").distinct().collect()
    before = None
    for day in days:
        valid = parts.where((F.col("de") <= F.lit(day)) & (F.col("ate").isNull() | (F.col("ate") > F.lit(day))))
        if before is not None:
            touched = sorted({c.data_movimento for c in changes if before < c.dia <= day})
            valid = valid.where(F.col("data_movimento").isin(touched))
        keyed = valid.withColumns({"mes": month_start(F.col("data_movimento")), "dia": F.dayofmonth("data_movimento")})
        fresh = keyed.groupBy(*TOTALS_KEYS).agg(*retotal(p.tracked_fuels)).select(*TOTALS_KEYS, *totals_columns(p.tracked_fuels))
        if before is not None:
            kept = read_table(spark, f"{store}/v={last}").where(~F.date_add("mes", F.col("dia") - 1).isin(touched))
            fresh = kept.select(*fresh.columns).unionByName(fresh)
        bid = batch_id(day)
        version = f"{bid}+{sum(v.startswith(bid) for v in versions):06d}"
        write_table(fresh, f"{store}/v={version}")
        log.mark(version)
        if before is not None:  # the version before is this run's own
            log.remove(f"{store}/v={last}")
        before, last = day, version
    log.remove(parts_path)
    return read_table(spark, f"{store}/v={last}")
