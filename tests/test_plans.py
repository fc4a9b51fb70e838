"""Physical plans: no Python in the hot path, no single-task windows, filters and pruning at the scan."""

from __future__ import annotations

import re

import pytest

from mainbank.jobs import features, operators, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "feature_account_usage": features.feature_account_usage,
    "feature_payments": features.feature_payments,
    "spend_debit": features.spend_debit,
    "feature_matrix": features.feature_matrix,
    "usage_by_period": features.usage_by_period,
    "payments_by_period": features.payments_by_period,
    "join_inner_numeric_key": operators.join_inner_numeric_key,
    "category_spend_ranking": reports.category_spend_ranking,
    "top_accounts_by_postings": reports.top_accounts_by_postings,
    "source_validation_report": reports.source_validation_report,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_unpartitioned_window(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    for line in plan.splitlines():
        if re.match(r"\s*[:+\-\s]*Window \[", line):
            assert "], [], [" not in line, line


def _scan_lines(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and f"/{table}.parquet" in line]


def test_trailing_window_reaches_the_scan(spark, sf001):
    plan = _plan(features.spend_debit(spark, sf001))
    scans = _scan_lines(plan, "debit_tx")
    assert scans and all("GreaterThanOrEqual(tx_date" in s and "LessThanOrEqual(tx_date" in s for s in scans)


def test_usage_reads_only_the_columns_it_needs(spark, sf001):
    plan = _plan(features.feature_account_usage(spark, sf001))
    scans = _scan_lines(plan, "account_tx")
    assert scans
    for s in scans:
        schema = re.search(r"ReadSchema: struct<([^>]*)>", s).group(1)
        assert "amount" not in schema and "loaded_at" not in schema and "tx_id" not in schema
        assert "GreaterThanOrEqual(tx_date" in s


def test_lagged_month_is_an_equality_at_the_scan(spark, sf001):
    plan = _plan(operators.scan_lagged_month(spark, sf001))
    assert any("EqualTo(snapshot_month,2024-02-01)" in s for s in _scan_lines(plan, "own_debt"))


@pytest.mark.parametrize("name", ["top_accounts_by_postings", "category_spend_ranking"])
def test_top_k_limits_each_group_before_the_shuffle(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    lines = plan.splitlines()
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    assert len(limits) >= 2, plan
    # The first limit sits below (before) a shuffle: some exchange appears after it in the tree.
    assert any(("Exchange" in line or "ShuffleQueryStage" in line) for line in lines[limits[0]:]), plan
    assert "Window [" in plan and "rank(" in plan


@pytest.mark.parametrize("job", [reports.duplicate_delivery_report, reports.source_validation_report])
def test_transaction_ids_are_dealt_before_they_are_grouped(spark, sf001, job):
    # Listed from the result down to the scans: no hash table of ids below the shuffle by id.
    lines = _plan(job(spark, sf001)).splitlines()
    by_id = [i for i, line in enumerate(lines) if re.search(r"Aggregate\(keys=\[[^]]*tx_id", line)]
    dealt = [i for i, line in enumerate(lines) if re.search(r"Exchange hashpartitioning\(tx_id#\d+L?, \d+\)|Exchange SinglePartition, REPARTITION", line)]
    assert by_id and dealt and max(by_id) < max(dealt), "\n".join(lines)


@pytest.mark.parametrize("name, tables", [
    ("usage_by_period", ("account_tx",)),
    ("payments_by_period", ("debit_tx", "card_tx", "online_tx")),
])
def test_many_period_jobs_scan_each_event_table_once(spark, sf001, name, tables):
    plan = _plan(JOBS[name](spark, sf001))
    for table in tables:
        assert len(_scan_lines(plan, table)) == 1, (table, plan)
