"""Joins give the same rows however the rows of a key are spread."""

from __future__ import annotations

from mainbank.operators.joins import SALTS, join_salted


def test_rows_of_a_hot_key_are_dealt_over_several_tasks(spark):
    left_rows = [(1, i) for i in range(300)] + [(k, 1000 + k) for k in range(2, 60)] + [(None, 9), (999, 10)]
    right_rows = [(1, "a"), (1, "b")] + [(k, f"o{k}") for k in range(2, 60)] + [(None, "z")]
    left = spark.createDataFrame(left_rows, "k int, tx int")
    right = spark.createDataFrame(right_rows, "k int, owner string")
    got = join_salted(left, right, "k", spread="tx")
    plain = left.join(right, on="k")
    assert sorted(map(tuple, got.select("k", "tx", "owner").collect())) == sorted(map(tuple, plain.select("k", "tx", "owner").collect()))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan and SALTS > 1
