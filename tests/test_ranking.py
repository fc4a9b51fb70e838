"""Top-k with ties against a brute-force ranking, including one hot group."""

from __future__ import annotations

import random

import pandas as pd

from mainbank.operators.ranking import top_k_with_ties


def _brute_force(rows, k):
    df = pd.DataFrame(rows, columns=["g", "item", "v"]).dropna(subset=["v"])
    df["rank"] = df.groupby("g")["v"].rank(method="min", ascending=False).astype(int)
    return sorted(map(tuple, df[df["rank"] <= k][["g", "item", "v", "rank"]].itertuples(index=False)))


def test_matches_brute_force_with_ties_and_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", f"h{i}", rnd.randint(0, 40)) for i in range(4000)]
    rows += [(f"g{j}", f"i{j}-{i}", rnd.choice([1, 1, 2, 3, 5, 8])) for j in range(30) for i in range(rnd.randint(1, 12))]
    rows += [("hot", "nullvalue", None), ("tiny", "only", 3)]
    df = spark.createDataFrame(rows, "g string, item string, v int")
    got = top_k_with_ties(df, ["g"], "v", 5)
    got_rows = sorted(tuple(r) for r in got.select("g", "item", "v", "rank").collect())
    assert got_rows == _brute_force(rows, 5)


def test_without_groups(spark):
    rows = [(None, f"x{i}", i % 7) for i in range(100)]
    df = spark.createDataFrame(rows, "g string, item string, v int").drop("g")
    got = sorted(tuple(r) for r in top_k_with_ties(df, [], "v", 2).select("item", "v", "rank").collect())
    want = [(item, v, r) for _, item, v, r in _brute_force([("all", i, v) for _, i, v in rows], 2)]
    assert got == sorted(want)

