"""Merkle manifests, hard negatives and exact deduplication against plain recomputations. All rows are invented."""

from __future__ import annotations

import hashlib
import random
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from mainbank.llm import exact_dedup, hard_negatives, merkle_manifest
from mainbank.llm.tables import new_folder


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree_root(digests: list[str], arity: int) -> str:
    while len(digests) > 1:
        digests = [sha(*digests[i : i + arity]) for i in range(0, len(digests), arity)]
    return digests[0]


@pytest.mark.parametrize("arity, rows", [(2, 1), (2, 23), (3, 14)])
def test_manifest_roots_and_proofs(spark, arity, rows):
    pick = random.Random(rows)
    leaves = [(i, pick.choice([None, "", "en", "en", "é"]), sha(str(i)), "x") for i in range(rows)]
    groups: dict = {}
    for _, lang, leaf, _ in leaves:
        groups.setdefault(lang, []).append(leaf)
    subroots = {lang: tree_root(digests, arity) for lang, digests in groups.items()}
    root = tree_root([subroots[lang] for lang in sorted(subroots, key=lambda lang: (lang is not None, (lang or "").encode()))], arity)
    listed = merkle_manifest.manifest(spark.createDataFrame(leaves, "doc_id long, lang string, leaf string, tree string"), "lang", "doc_id", arity=arity)
    found = listed.withColumn("folded", merkle_manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert {(r.doc_id, r.subroot, r.root, r.folded, r.tree) for r in found} == {(i, subroots[lang], root, root, "x") for i, lang, _, _ in leaves}
    changed = listed.select(merkle_manifest.folded(F.sha2("leaf", 256), F.col("proof")).alias("folded")).collect()
    assert all(r.folded != root for r in changed)


def test_manifest_of_repeated_rows_and_of_none(spark):
    schema = "doc_id long, lang string, leaf string"
    twice = merkle_manifest.manifest(spark.createDataFrame([(1, "en", "a"), (1, "en", "a"), (None, "en", None)], schema), "lang", "doc_id").collect()
    assert {r.root for r in twice} == {sha(sha("", "a"), sha("a"))} and len(twice) == 3
    assert merkle_manifest.manifest(spark.createDataFrame([], schema), "lang", "doc_id").collect() == []


def test_row_digest_keeps_null_apart_from_text(spark):
    rows = spark.createDataFrame([(1, None), (1, "-"), (1, "né")], "a long, b string")
    assert [r[0] for r in rows.select(merkle_manifest.row_digest("a", "b")).collect()] == [sha("1:1-"), sha("1:11:-"), sha("1:13:né")]


def plain_negatives(rows: list[tuple], is_anchor) -> set[tuple]:
    """Sorts all rows by score for each anchor; rows are (id, label, whole numbers)."""
    found = set()
    for anchor, label, vector in filter(lambda row: is_anchor(row[0]), rows):
        ranked = sorted((-int(np.dot(vector, v)), i, own) for i, own, v in rows if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score][:3]
            found |= {(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(near)}
    return found


def test_hard_negatives_equal_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_TASK", 7)
    pick = np.random.default_rng(3)
    # Few different values, so that many scores are equal; 11 components do not fill two bytes.
    rows = [(i, int(pick.integers(3)), pick.integers(-3, 4, 11) + 2) for i in range(200)]
    odd = [(1000, None, [1.0]), (1005, 1, None), (1010, 1, [None, 1.0]), (1015, 1, [float("nan")]), (1020, 1, [float("inf")]), (None, 1, [1.0])]
    given = [(i, label, [float(x) / 4 + 0.01 for x in v], "x") for i, label, v in rows] + [(*row, "x") for row in odd]
    table = spark.createDataFrame(given + given[:3], "vec_id long, label int, embedding array<double>, id string")
    found = hard_negatives.mined(table, F.col("vec_id") % 5 == 0, scale=4).collect()
    assert {tuple(r) for r in found} == plain_negatives(rows, lambda i: i % 5 == 0)
    assert len(found) == len(set(found)) > 100


def test_hard_negatives_of_empty_tables_and_vectors(spark):
    schema = "vec_id long, label int, embedding array<float>"
    assert hard_negatives.mined(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    # Empty vectors score 0 with all, and 0 lies within the band of 0.
    found = hard_negatives.mined(spark.createDataFrame([(1, 1, []), (2, 1, []), (3, 2, [])], schema), F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 3, 0, 0)]


@pytest.fixture
def index(spark):
    return exact_dedup.open_index(spark, f"digests_{uuid.uuid4().hex}", new_folder(spark, "digests"), buckets=4)


def test_later_loads_lose_to_earlier_ones(spark, index, documents):
    first = exact_dedup.digests(documents([(5, "Same TEXT", "a"), (7, "same text", "a"), (6, None, "a"), (9, "É", "b")]))
    second = exact_dedup.digests(documents([(8, "same text", "a"), (1, "", "a"), (2, "é", "b"), (3, "new", "b"), (3, "new", "b")]))
    exact_dedup.add(first, index)
    exact_dedup.add(second, index)
    exact_dedup.add(second, index)
    assert spark.table(index).count() == 5
    fate = lambda load: sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.fates(load, index).collect())
    assert fate(first) == [(5, 7, 2, False), (6, 6, 1, True), (7, 7, 2, True), (9, 9, 1, True)]
    assert fate(second) == [(1, 6, 1, False), (2, 2, 1, True), (3, 3, 2, False), (3, 3, 2, True), (8, 7, 1, False)]


def test_a_new_session_finds_the_index_again(spark, documents):
    place = new_folder(spark, "digests")
    exact_dedup.add(exact_dedup.digests(documents([(1, "text", None)])), exact_dedup.open_index(spark, "digests_before", place, buckets=4))
    again = exact_dedup.open_index(spark, "digests_after", place, buckets=4)
    load = exact_dedup.digests(documents([(2, "Text", None)]))
    exact_dedup.add(load, again)
    assert [(r.keep_id, r.kept, r.text_sha256) for r in exact_dedup.fates(load, again).collect()] == [(1, False, sha("text"))]


def test_the_index_is_not_shuffled(spark, index, documents):
    load = exact_dedup.digests(documents([(1, "text", None)]))
    exact_dedup.add(load, index)
    joined = load.join(spark.table(index).hint("merge"), "digest", "left_anti")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1
