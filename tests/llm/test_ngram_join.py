"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import re

import pytest

from mainbank.llm import ngram_join

WORD = re.compile("[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(text) for i, text, _ in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, left in sets.items():
            for b, right in sets.items():
                if left and 100 * len(left & right) >= 80 * len(left | right) and root[b] > root[a]:
                    root[b], changed = root[a], True
    return sorted((i, len(sets[i]), root[i]) for i in sets)


def changed(text, places, mark="neu"):
    words = text.split()
    for place in places:
        words[place % len(words)] = f"{mark}{place}"
    return " ".join(words)


def test_groups_equal_a_comparison_of_all_pairs(documents, prose):
    base, passage = prose(1, 300), prose(99, 60)
    rows = [(k, changed(base, range(7, 7 + 40 * (k % 7), 40), f"v{k}"), "a") for k in range(40)]
    rows += [(100 + k, passage + " " + prose(100 + k, 30 + k), "b") for k in range(40)]
    rows += [(200 + k, " ".join(prose(5, 12).split()[: 1 + k]), "c") for k in range(12)]
    rows += [(300, None, None), (301, "", None), (302, " \n\t", "a"), (303, "Äpfel ÄPFEL Ünd", "a"), (304, "äpfel ÄPFEL Ünd", "a"), (305, base.upper(), "a")]
    rows += [(306, "one two", "a"), (307, "ONE\ttwo\n", "a"), (308, "same " * 5000, "a"), (309, "same " * 9, "a")]
    got = ngram_join.near_duplicate_groups(documents(rows)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_tiles_of_large_groups_lose_no_link(documents, prose, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 8)
    base = prose(2, 200)
    rows = [(k, changed(base, range(k % 5, 5 * (k % 5), 5), f"v{k}"), "a") for k in range(60)]
    assert sorted(map(tuple, ngram_join.near_duplicate_groups(documents(rows)).collect())) == brute_force(rows)


def test_the_order_of_columns_changes_no_result(documents, prose, monkeypatch):
    monkeypatch.setattr(ngram_join, "KNOWN_COMMON", 0)
    rows = [(k, changed(prose(k // 4, 80), [k % 4], "x"), "a") for k in range(40)]
    assert sorted(map(tuple, ngram_join.near_duplicate_groups(documents(rows)).collect())) == brute_force(rows)


def test_empty_tables_and_one_document_per_group(documents, prose):
    assert ngram_join.near_duplicate_groups(documents([])).collect() == []
    kept = ngram_join.one_per_group(documents([(5, prose(1, 50), "a"), (3, prose(1, 50), "b"), (4, None, "a"), (6, None, "a")]))
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 6] and "columns" in kept.columns


def test_rows_with_one_id_are_judged_by_their_text(documents, prose):
    copy = changed(prose(1, 60), [5])
    rows = [(1, prose(1, 60), "a"), (2, copy, "a"), (2, prose(2, 60), "b"), (3, prose(3, 60), "a"), (3, prose(3, 60), "a"), (None, prose(3, 60), "a"), (None, prose(4, 60), "a")]
    kept = ngram_join.one_per_group(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, prose(1, 60)), (2, prose(2, 60)), (3, prose(3, 60)), (0, prose(4, 60))])


def test_groups_that_tiles_cut_apart_are_joined(documents, prose, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 6)
    # A long chain, in which only neighbours link, near copies, and texts that share no more than a passage.
    base, passage = prose(5, 100).split(), prose(6, 40)
    chain = [(k, " ".join(base[k * 3 : k * 3 + 60]), "a") for k in range(13)]
    copies = [(100 + k, changed(prose(7, 100), [k]), "a") for k in range(40)]
    apart = [(200 + k, f"{passage} {prose(200 + k, 20)}", "a") for k in range(30)]
    rows = [*chain, *copies, *apart]
    assert sorted(map(tuple, ngram_join.near_duplicate_groups(documents(rows)).collect())) == brute_force(rows)


@pytest.mark.parametrize("listed, shuffled", [(1 << 21, False), (0, True)])
def test_dropping_copies_shuffles_no_texts_unless_they_are_too_many(spark, documents, prose, monkeypatch, listed, shuffled):
    monkeypatch.setattr(ngram_join, "LISTED", listed)
    rows = [(k, changed(prose(k // 3, 80), [k % 3], "x"), "a") for k in range(30)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = ngram_join.one_per_group(documents(rows))
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 30, 3))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert ("Exchange hashpartitioning" in plan) == shuffled, plan
