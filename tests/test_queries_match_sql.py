"""Every job with a plain SQL statement of its result returns exactly those rows.

Each job runs on the sample tables and on the odd tables (nulls, repeated
rows and repeated keys); DuckDB runs the statement over the same files.
Rows are compared as multisets, with floating-point values rounded to six
places.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from mainbank.jobs import expected_sql as q
from mainbank.jobs import features, operators, report_sql, reports

CASES = {
    "scan_latest_snapshot": (operators.scan_latest_snapshot, q.LATEST_CONTRACTS_SQL),
    "scan_lagged_month": (operators.scan_lagged_month, q.LAGGED_OWN_DEBT_SQL),
    "scan_trailing_months": (operators.scan_trailing_months, q.TRAILING_CARD_SQL),
    "filter_compare": (operators.filter_compare, q.DIRECT_CONSUMER_DEBT_SQL),
    "filter_allowlist": (operators.filter_allowlist, q.ALLOWLISTED_POSTINGS_SQL),
    "filter_denylist": (operators.filter_denylist, q.DENYLIST_CARD_SQL),
    "project_null_defaults": (operators.project_null_defaults, q.NULL_DEFAULTS_SQL),
    "project_value_map": (operators.project_value_map, q.VALUE_MAP_SQL),
    "join_inner_numeric_key": (operators.join_inner_numeric_key, q.NUMERIC_KEY_JOIN_SQL),
    "join_left_text_key": (operators.join_left_text_key, q.TEXT_KEY_JOIN_SQL),
    "join_left_lookup": (operators.join_left_lookup, q.LOOKUP_JOIN_SQL),
    "join_membership_override": (operators.join_membership_override, q.MEMBERSHIP_OVERRIDE_SQL),
    "agg_sum_by_key": (operators.agg_sum_by_key, q.SUM_BY_KEY_SQL),
    "agg_monthly_sum_count": (operators.agg_monthly_sum_count, q.MONTHLY_SUM_COUNT_SQL),
    "agg_count_distinct": (operators.agg_count_distinct, q.COUNT_DISTINCT_SQL),
    "agg_active_month_avg": (operators.agg_active_month_avg, q.ACTIVE_MONTH_AVG_SQL),
    "agg_distinct_rows": (operators.agg_distinct_rows, q.DISTINCT_HOLDINGS_SQL),
    "date_month_bucket": (operators.date_month_bucket, q.MONTH_BUCKET_SQL),
    "cast_safe": (operators.cast_safe_codes, q.SAFE_CAST_SQL),
    "cast_strict": (operators.cast_strict_accounts, q.STRICT_CAST_SQL),
    "string_trim": (operators.string_trim, q.TRIM_SQL),
    "string_upper_like": (operators.string_upper_like, q.EASY_CODES_LIST_SQL),
    "math_clamp": (operators.math_clamp, q.CLAMP_SQL),
    "feature_income": (features.feature_income, q.INCOME_FEATURE_SQL),
    "source_validation_report": (reports.source_validation_report, report_sql.SOURCE_VALIDATION_SQL),
    "late_arrival_report": (reports.late_arrival_report, report_sql.LATE_ARRIVALS_SQL),
    "duplicate_delivery_report": (reports.duplicate_delivery_report, report_sql.DUPLICATE_DELIVERIES_SQL),
    "top_accounts_by_postings": (reports.top_accounts_by_postings, report_sql.TOP_ACCOUNTS_SQL),
    "holdings_product_penetration": (reports.holdings_product_penetration, report_sql.PRODUCT_PENETRATION_SQL),
    "debt_concentration_by_company": (reports.debt_concentration_by_company, report_sql.DEBT_CONCENTRATION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), data_dir, sql)
