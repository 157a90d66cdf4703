"""Every job with a reference query returns exactly the rows of that query.

The reference queries are independent DuckDB statements of the same rules,
run over the same Parquet exports.  Rows are compared as sorted lists.
"""

from __future__ import annotations

import pytest

from forecourt import jobs
from forecourt.plans import analysis_sql, audit_sql, changes_sql, commission_plans_sql, quality_sql, report_sql, sales_sql
from support import data_dir, diff, duck_rows, spark_rows

REFERENCE = {
    **report_sql.REFERENCE_SQL,
    **sales_sql.REFERENCE_SQL,
    **analysis_sql.REFERENCE_SQL,
    **quality_sql.REFERENCE_SQL,
    **changes_sql.REFERENCE_SQL,
    **commission_plans_sql.REFERENCE_SQL,
    **audit_sql.REFERENCE_SQL,
}


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sf001(spark, duck_sf001, name):
    got = spark_rows(getattr(jobs, name)(spark, data_dir("sf0.01")))
    want = duck_rows(duck_sf001, REFERENCE[name])
    assert got == want, diff(got, want)


# The odd export repeats rows and keys and holds NULLs in most columns.
ODD = [
    "valid_sale_lines", "net_of_returns", "line_pricing", "sale_lines", "daily_totals", "commission_report",
    "commission_report_network", "product_daily_volume", "receipt_totals", "station_daily_kpis",
    "sale_date_mismatch", "quarantine_sale_lines", "key_uniqueness_check", "referential_integrity_report",
    "category_cycle_check", "unpriced_sale_lines", "fuel_price_history", "returns_by_product",
    "dangling_return_links", "flag_value_profile", "receipt_current_state", "session_summary",
    "attendant_return_rate", "top_attendants_by_volume", "category_paths", "daily_totals_receipt_fills",
    *changes_sql.REFERENCE_SQL, *commission_plans_sql.REFERENCE_SQL, *audit_sql.REFERENCE_SQL,
]


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_odd(spark, duck_odd, name):
    got = spark_rows(getattr(jobs, name)(spark, data_dir("odd")))
    want = duck_rows(duck_odd, REFERENCE[name])
    assert got == want, diff(got, want)
