"""The plans that run at scale, where no feature table or lookup fits a broadcast.

On the sample tables Spark would broadcast every small side; here its
automatic broadcast is switched off, so joins run as shuffled sort-merge joins, and the results must not change.
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from mainbank.jobs import expected_sql as q
from mainbank.jobs import operators, report_sql, reports

CASES = {
    "join_inner_numeric_key": (operators.join_inner_numeric_key, q.NUMERIC_KEY_JOIN_SQL),
    "join_left_text_key": (operators.join_left_text_key, q.TEXT_KEY_JOIN_SQL),
    "join_membership_override": (operators.join_membership_override, q.MEMBERSHIP_OVERRIDE_SQL),
    "source_validation_report": (reports.source_validation_report, report_sql.SOURCE_VALIDATION_SQL),
    "top_accounts_by_postings": (reports.top_accounts_by_postings, report_sql.TOP_ACCOUNTS_SQL),
}


@pytest.fixture()
def no_broadcasts(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    if adaptive is None:
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    else:
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", adaptive)


@pytest.mark.parametrize("name", sorted(CASES))
def test_shuffled_joins_give_the_same_rows(spark, odd, no_broadcasts, name):
    job, sql = CASES[name]
    df = job(spark, odd)
    assert_same_rows(df, odd, sql)


def test_postings_are_read_once_and_joined_in_one_plan(spark, sf001, no_broadcasts):
    plan = operators.join_inner_numeric_key(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Union" not in plan
    assert plan.count("account_tx.parquet") == 1
