"""Approximate reports within their stated error, and many-period jobs against one run per period."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from compare import normalized
from mainbank.functions.dates import month_range, run_date_for
from mainbank.jobs import features, reports
from mainbank.plans import reports as rp
from mainbank.sources.tables import read_table


def test_active_payers_within_two_percent(spark, sf001):
    got = {(r["month"], r["channel"]): r["payers"] for r in reports.approx_monthly_active_payers(spark, sf001).collect()}
    exact = {}
    for ch, table in (("debit", "debit_tx"), ("card", "card_tx"), ("online", "online_tx")):
        t = read_table(spark, sf001, table)
        for r in t.groupBy(F.trunc("tx_date", "month").alias("m")).agg(F.count_distinct("customer_id").alias("n")).collect():
            exact[(r["m"], ch)] = r["n"]
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.02 * n, (key, got[key], n)


def _rank_ok(values_sorted, v, q):
    n = len(values_sorted)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values_sorted) if x == v]
    return bool(ranks) and any(abs(r - target) <= 0.01 * n for r in ranks)


def test_score_percentiles_are_within_one_percent_of_rank(spark):
    rnd = random.Random(3)
    rows = [("2024-01-01", float(rnd.randint(0, 1000))) for _ in range(20_000)]
    rows += [("2024-02-01", rnd.choice([10.0, 10.0, 250.0, 400.5, 999.0])) for _ in range(3_000)]
    rows += [("2024-03-01", 42.0)]
    df = spark.createDataFrame(rows, "period string, primacy_score double").withColumn("period", F.to_date("period"))
    out = rp.score_percentiles_approx(df).collect()
    by_period = {}
    for p, s in rows:
        by_period.setdefault(p, []).append(s)
    assert len(out) == 3
    for r in out:
        values = sorted(by_period[r["period"].isoformat()])
        for name, q in rp.PERCENTILES:
            assert _rank_ok(values, r[name], q), (r["period"], name, r[name])


PERIODS = month_range("2023-10-01", "2024-06-01")


def _one_run_per_period(spark, data_dir, job, cols):
    frames = [job(spark, data_dir, run_date_for(p)).select(F.lit(p).alias("period"), *cols) for p in PERIODS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_usage_by_period_equals_one_run_per_period(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    got = features.usage_by_period(spark, data_dir)
    want = _one_run_per_period(spark, data_dir, features.feature_account_usage, ["customer_id", "account_tx_avg"])
    assert normalized(got.collect()) == normalized(want.collect())


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_payments_by_period_equals_one_run_per_period(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cols = ["customer_id", "category_avg", "spend_avg", "payment_tx_avg"]
    got = features.payments_by_period(spark, data_dir)
    want = _one_run_per_period(spark, data_dir, features.feature_payments, cols)
    assert normalized(got.collect()) == normalized(want.collect())


def test_score_percentiles_of_the_published_history(spark, sf001):
    from mainbank.jobs import publishing

    got = publishing.score_percentiles_approx(spark, sf001).collect()
    history = publishing.read_published_periods(spark, sf001, "2023-10-01", "2024-06-01")
    scores = {}
    for r in history.select("period", "primacy_score").collect():
        scores.setdefault(r["period"], []).append(r["primacy_score"])
    assert {r["period"] for r in got} == set(scores)
    for r in got:
        values = sorted(scores[r["period"]])
        for name, q in rp.PERCENTILES:
            assert _rank_ok(values, r[name], q), (r["period"], name, r[name])
