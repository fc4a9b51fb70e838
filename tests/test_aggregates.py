"""Grouped aggregates on rows that the tests make up."""

from __future__ import annotations

import pytest

from mainbank.operators import aggregates


@pytest.mark.parametrize("rows_per_task", [2, 500_000])
def test_rows_and_ids_count_repeats_within_and_across_keys(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(aggregates, "ROWS_PER_TASK", rows_per_task)
    t = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("a", None), ("b", 1), (None, 3), (None, 3)], "k string, id long")
    per_key = aggregates.rows_and_ids(t, ["k"], "id").collect()
    assert sorted(map(tuple, per_key), key=str) == [("a", 4, 2), ("b", 1, 1), (None, 2, 1)]
    assert [tuple(r) for r in aggregates.rows_and_ids(t, [], "id").collect()] == [(7, 3)]
    assert [tuple(r) for r in aggregates.rows_and_ids(t.limit(0), [], "id").collect()] == [(0, 0)]


def test_rows_and_ids_deal_a_large_table_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "ROWS_PER_TASK", 100)
    plan = aggregates.rows_and_ids(spark.range(1000), [], "id")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id" in plan and ", 10)" in plan
