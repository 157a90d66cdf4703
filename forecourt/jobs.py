"""Job entry points: each takes a Spark session and the folder of a point-of-sale export.

Every function reads the eleven tables with their declared schemas, runs one
job with the network's default report parameters and returns a DataFrame.
Jobs whose result is kept write it under the cluster's shared folder
(``spark.checkpoint.dir``) and return a reading of the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .params import ReportParams
from .plans import lines as L
from .plans import analysis as A
from .plans import baskets as K
from .plans import batch as B
from .operators.hierarchy import subtree_ranges
from .plans import changes as C
from .plans import commission_plans as CP
from .plans import fills as FL
from .plans import models as M
from .plans import nightly as N
from .plans import payroll as P
from .plans import quality as Q
from .plans import report as R
from .plans import return_links as RL
from .plans import sales as S
from .plans import staffing as W
from .session import fit_tasks, job_path, scratch_path
from .sources import load_tables
from .streaming import ingest as SI
from .streaming import report_stream as SR
from .storage import store

DEFAULT = ReportParams()


def _t(spark: SparkSession, source_dir: str):
    fit_tasks(spark, f"{source_dir.rstrip('/')}/item_venda_cf.parquet")
    return load_tables(spark, source_dir)


def category_subtree(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return L.category_subtree(_t(spark, source_dir), params.root)


def products_in_scope(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return L.products_in_scope(_t(spark, source_dir), params)


def valid_sale_lines(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return L.valid_sale_lines(_t(spark, source_dir), params)


def net_of_returns(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return R.net_of_returns(_t(spark, source_dir), params)


def net_of_returns_once(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return R.net_of_returns(_t(spark, source_dir), params, fan_out=False)


def line_pricing(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return R.line_pricing(_t(spark, source_dir), params)


def line_cost(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return R.line_cost(_t(spark, source_dir), params)


def sale_lines(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return store(R.sale_lines(_t(spark, source_dir), params), scratch_path(spark, "sale_lines"))


def sorted_sale_lines(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return R.sorted_sale_lines(_t(spark, source_dir), params)


def daily_totals(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return R.daily_totals(_t(spark, source_dir), params)


def daily_totals_receipt_fills(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return R.daily_totals(_t(spark, source_dir), params, count_receipts=True)


def daily_awards(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return R.daily_awards(_t(spark, source_dir), params)


def sorted_daily_awards(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return R.sorted_daily_awards(_t(spark, source_dir), params)


def calendar_total_volume(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return R.calendar(_t(spark, source_dir), "ger", params)


def calendar_large_fills(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return R.calendar(_t(spark, source_dir), "car", params)


def calendar_single_fuel(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return R.calendar(_t(spark, source_dir), "comb", params)


def commission_report(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    report = R.commission_report(_t(spark, source_dir), params)
    return store(report, scratch_path(spark, "commission_report"))


def commission_report_receipt_fills(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return R.commission_report(_t(spark, source_dir), params, count_receipts=True)


def commission_report_network(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return R.commission_report(_t(spark, source_dir), params.with_(company_id=None))


def commission_report_by_month(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    from datetime import date

    params = params.with_(start_date=date(2024, 1, 1), end_date=date(2024, 3, 31))
    return R.commission_report(_t(spark, source_dir), params, by_month=True)


def commission_report_by_attendant_id(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return R.commission_report(_t(spark, source_dir), params, attendant_key="id")


# Sales cubes over active lines.

def product_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.product_daily_volume(_t(spark, source_dir))


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.session_summary(_t(spark, source_dir))


def receipt_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.receipt_totals(_t(spark, source_dir))


def discount_surcharge_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.discount_surcharge_summary(_t(spark, source_dir))


def product_margin_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.product_margin_monthly(_t(spark, source_dir))


def attendant_return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.attendant_return_rate(_t(spark, source_dir))


def station_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.station_daily_kpis(_t(spark, source_dir))


def top_attendants_by_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.top_attendants_by_volume(_t(spark, source_dir))


def top_products_by_gross(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.top_products_by_gross(_t(spark, source_dir))


def hourly_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.hourly_sales_profile(_t(spark, source_dir))


def fuel_price_history(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return S.fuel_price_history(_t(spark, source_dir), params)


def fuel_price_changes(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return S.fuel_price_changes(_t(spark, source_dir), params)


def fuel_mix_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.fuel_mix_share(_t(spark, source_dir))


def approx_distinct_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.approx_distinct_receipts(_t(spark, source_dir))


def fill_volume_quantiles(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return S.fill_volume_quantiles(_t(spark, source_dir), params)


def audit_sample_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.audit_sample_lines(_t(spark, source_dir))


def returns_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.returns_by_product(_t(spark, source_dir))


def station_attendant_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.station_attendant_roster(_t(spark, source_dir))


def cancellation_rate_by_attendant(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.cancellation_rate_by_attendant(_t(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.late_arrivals(_t(spark, source_dir))


def sale_date_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.sale_date_mismatch(_t(spark, source_dir))


# Analyses of the report.

def attendant_monthly_summary(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return A.attendant_monthly_summary(_t(spark, source_dir), params)


def commission_payout_monthly(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return A.commission_payout_monthly(_t(spark, source_dir), params)


def target_hit_rates(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return A.target_hit_rates(_t(spark, source_dir), params)


def award_sensitivity(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return A.award_sensitivity(_t(spark, source_dir), params)


def line_margin(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return A.line_margin(_t(spark, source_dir), params)


def unpriced_sale_lines(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return A.unpriced_sale_lines(_t(spark, source_dir), params)


def attendant_running_totals(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return A.attendant_running_totals(_t(spark, source_dir), params)


def first_target_day(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return A.first_target_day(_t(spark, source_dir), params)


def award_streaks(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return A.award_streaks(_t(spark, source_dir), params)


def unusual_attendant_days(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return A.unusual_attendant_days(_t(spark, source_dir), params)


def daily_volume_percentiles(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return A.daily_volume_percentiles(_t(spark, source_dir), params)


def category_sales_rollup(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return A.category_sales_rollup(_t(spark, source_dir), params)


# Data quality.

def source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.source_tables(_t(spark, source_dir))


def load_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.load_sources(spark, source_dir, scratch_path(spark, "curated"))


def quarantine_sale_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    base = scratch_path(spark, "sale_lines_checked")
    return Q.quarantine_sale_lines(_t(spark, source_dir), f"{base}/clean", f"{base}/quarantine")


def dedupe_sale_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return store(Q.dedupe_sale_lines(_t(spark, source_dir)), scratch_path(spark, "sale_lines_dedup"))


def receipt_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.receipt_current_state(_t(spark, source_dir))


def key_uniqueness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.key_uniqueness_check(_t(spark, source_dir))


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.referential_integrity_report(_t(spark, source_dir))


def category_cycle_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.category_cycle_check(_t(spark, source_dir))


def category_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.category_paths(_t(spark, source_dir))


def flag_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.flag_value_profile(_t(spark, source_dir))


def dangling_return_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dangling_return_links(_t(spark, source_dir))


def namesake_attendants(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.namesake_attendants(_t(spark, source_dir))


def attendant_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.attendant_name_variants(_t(spark, source_dir))


def roster_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.roster_reconciliation(_t(spark, source_dir), spark.read.parquet(f"{source_dir}/lotacao_atendente.parquet"))


def return_lag_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.return_lag_by_product(_t(spark, source_dir), spark.read.parquet(f"{source_dir}/item_nfe_emissao.parquet"))


# Batch maintenance.

def commission_report_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.commission_report_backfill(_t(spark, source_dir), job_path(spark, "commission_report_backfill", source_dir))


def merge_sale_lines_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.merge_sale_lines_incremental(_t(spark, source_dir), job_path(spark, "sale_lines_merged", source_dir))


def merge_receipts_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.merge_receipts_incremental(_t(spark, source_dir), job_path(spark, "receipts_merged", source_dir))


def incremental_daily_totals_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.refresh_daily_totals(_t(spark, source_dir), job_path(spark, "daily_totals_refresh", source_dir))


# Streaming.

def stream_sale_lines_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    root = job_path(spark, "stream_sale_lines", source_dir)
    return SI.ingest_sale_lines(spark, source_dir, f"{root}/table", f"{root}/_checkpoint")


def stream_late_line_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    root = job_path(spark, "stream_late_lines", source_dir)
    return SI.late_line_quarantine(spark, source_dir, f"{root}/main", f"{root}/late", f"{root}/_checkpoint")


def stream_receipt_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    root = job_path(spark, "stream_receipt_cancellations", source_dir)
    return SI.receipt_cancellations(spark, source_dir, f"{root}/state", f"{root}/_checkpoint")


def stream_hourly_fuel_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    root = job_path(spark, "stream_hourly_fuel", source_dir)
    return SI.hourly_fuel_volume(spark, source_dir, _t(spark, source_dir), f"{root}/state", f"{root}/_checkpoint")


def stream_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return SR.stream_daily_totals(_t(spark, source_dir), source_dir, job_path(spark, "stream_daily_totals", source_dir))


def stream_commission_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return SR.stream_commission_report(_t(spark, source_dir), source_dir, job_path(spark, "stream_commission_report", source_dir))


def stream_award_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return SR.stream_award_alerts(_t(spark, source_dir), source_dir, job_path(spark, "stream_award_alerts", source_dir))


# Models.

def daily_volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.daily_volume_forecast(_t(spark, source_dir))


def attendant_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.attendant_segments(_t(spark, source_dir))


def return_risk_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.return_risk_scoring(_t(spark, source_dir))


def commission_report_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.payroll_report(_t(spark, source_dir))


def excluded_fuel_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.excluded_fuel_lines(_t(spark, source_dir))


def fuel_shop_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.fuel_shop_affinity(_t(spark, source_dir))


# Totals over time.

def _issue_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/item_nfe_emissao.parquet")


def daily_totals_changes(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return C.publish_daily_changes(_t(spark, source_dir), job_path(spark, "daily_totals_changes", source_dir, params), params)


def nightly_report_run(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return N.nightly_run(_t(spark, source_dir), job_path(spark, "nightly_report_run", source_dir, params), params)


def commission_settlement_ledger(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    ledger = job_path(spark, "commission_settlement_ledger", source_dir)
    return C.settle_closings(_t(spark, source_dir), _issue_dates(spark, source_dir), ledger, params=params)


# Stored commission plans.

def _plans(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/plano_comissao.parquet")


def commission_report_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return CP.report_by_plan(_t(spark, source_dir), _plans(spark, source_dir))


def plan_coverage(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return CP.plan_coverage(_t(spark, source_dir), _plans(spark, source_dir), params)


def category_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return store(subtree_ranges(_t(spark, source_dir).categoria_item), scratch_path(spark, "category_index"))


def report_changes_since_closing(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return C.changes_since_closing(_t(spark, source_dir), _issue_dates(spark, source_dir), params=params)


def return_invoice_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return RL.invoice_candidates(_t(spark, source_dir), _issue_dates(spark, source_dir))


def split_fill_suspects(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return FL.split_fill_suspects(_t(spark, source_dir), params)


def station_rolling_profile(spark: SparkSession, source_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    return FL.rolling_profile(_t(spark, source_dir), scratch_path(spark, "station_summaries"), params)
