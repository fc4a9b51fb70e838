"""Quality rules, decontamination, mixing, licences and secrets on small invented corpora."""

from __future__ import annotations

import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from mainbank.llm import decontamination, licenses, mixing, quality, secrets


def test_counts_of_the_quality_rules():
    text = "a b c a b c x\nline *#\nline *#\n\n \nÄb"
    counts, _ = quality.statistics(text)
    words = text.split()
    assert counts == [len(words), sum(map(len, words)), 4, 1, 6]
    assert quality.statistics("a a a a")[0][4] == 4 and quality.statistics("")[0] == [0] * 5


def test_the_forest_rejects_held_out_junk_and_keeps_prose(spark, documents, prose):
    good = [(k, prose(k, 60 + k % 90), "a") for k in range(300)]
    junk = [(1000 + k, " ".join(w + " |" for w in prose(k, 70).split()), "a") for k in range(60)]
    odd = [(2000, None, "a"), (2001, "", "a"), (2002, "word " * 200, "a"), (2003, "short text", "a")]
    docs = documents(good + junk + odd)
    labels = spark.createDataFrame([(i, int(i < 1000), 0) for i in [*range(200), *range(1000, 1030)]], "doc_id long, quality int, toxic int")
    model = quality.fit(docs, labels)
    rows = {r.doc_id: r for r in quality.judged(docs, model).collect()}
    assert np.mean([rows[i].kept for i in range(200, 300)]) >= 0.97
    assert not any(rows[i].kept for i in range(1030, 1060))
    assert all(rows[i].base_failed and not rows[i].kept for i, _, _ in odd)
    kept = {r.doc_id for r in quality.kept_documents(docs, model).collect()}
    assert kept == {i for i, r in rows.items() if r.kept}
    unlabelled = quality.fit(docs, labels.limit(0))
    assert sum(r.kept for r in quality.judged(docs, unlabelled).collect()) == 360
    assert quality.judged(docs.limit(0), model).collect() == []


def test_passages_are_found_with_small_edits_and_nothing_else(spark, documents, prose):
    items = [(1, prose(1, 30)), (2, prose(2, 80)), (3, "too short"), (4, None), (None, prose(4, 40))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    edited = items[0][1].replace("a", "A").replace(" ", "\n", 3).replace("oak", "oaks", 1)
    part = " ".join(items[1][1].split()[30:62])
    rows = [(k, prose(100 + k, 200), "a") for k in range(50)]
    rows += [(60, f"{prose(7, 50)} {edited}, {prose(8, 50)}", "a"), (61, part, "a"), (62, None, "a"), (63, "", "a"), (64, "too short", "a")]
    rows += [(65, prose(9, 60_000) + items[0][1], "a"), (65, items[0][1], "a")]
    docs = documents(rows)
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(60, 1), (61, 2), (64, 3), (65, 1), (65, 1)]
    start = next(r.start for r in found if r.doc_id == 60)
    assert abs(start - len(prose(7, 50)) - 1) <= 10
    clean = decontamination.without_leaks(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == {*range(50), 62, 63} and clean.columns == docs.columns
    assert decontamination.find_leaks(docs, benchmark.limit(0)).collect() == []


def test_quotes_of_a_sentence_or_two_are_found_at_every_start(prose):
    item = prose(1, 60)
    pieces = decontamination.Pieces.of([(1, item)])
    for size in (100, 113, 140, 170):
        quotes = [f"{prose(2, 20)} {item[start : start + size]} {prose(3, 20)}" for start in range(len(item) - size + 1)]
        assert {text for text, *_ in decontamination.leaks(quotes, pieces)} == set(range(len(quotes)))


def test_text_that_items_share_tells_no_leak(prose):
    shared = "Read the question below with care, then choose the best one of the four answers that follow it and say why."
    items = [(k, f"{shared} {prose(k, 25)}") for k in range(300)] + [(500, "What is two plus two?"), (501, "Yes!"), (502, f"{shared} {prose(7, 25)}")]
    pieces = decontamination.Pieces.of(items)
    texts = [f"{prose(900, 9)} {shared} {prose(901, 9)}", f"So: {prose(7, 25)}", " ".join([shared] * 100), "what is two plus two", "what is two plus twofold", "- yes", "oh yes"]
    assert [(text, item) for text, item, *_ in decontamination.leaks(texts, pieces)] == [(1, 7), (1, 502), (3, 500), (5, 501)]


def test_alignment_equals_the_edit_distance_to_the_best_passage(prose):
    text, piece = prose(3, 60), prose(3, 60)[40:140]
    for cut in (piece, piece[:30] + piece[33:], piece[:50] + "xy" + piece[50:], piece.replace("e", "i", 3)):
        pieces = decontamination.Pieces.of([(1, cut)])
        chars, _ = decontamination.normalised(text)
        got = decontamination._aligned(chars, pieces, np.array([0]), np.array([38]))[0]
        want, row = "".join(map(chr, pieces.chars[0][: pieces.lengths[0]])), [0] * (len(chars) + 1)
        for i, wanted in enumerate(want, 1):
            last, row = row, [i]
            for j, char in enumerate(map(chr, chars), 1):
                row.append(min(last[j - 1] + (char != wanted), last[j] + 1, row[-1] + 1))
        assert got == min(row)


def test_sources_reach_their_targets(documents, prose):
    rows = [(1000 * s + k, prose(k, 5 + k % 60), name) for s, name in enumerate(["b", "a", None, "c"]) for k in range(400 if name == "a" else 60)]
    rows += [(9000, None, "empty"), (9001, "", "a"), (9002, "word", None), (9002, "word", None)]
    docs = documents(rows)
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    taken = mixing.with_copies(sized).collect()
    assert len(taken) == len(rows) and max(r.copies for r in taken) <= 2
    sources = {r.source: r for r in taken}
    total = sum(r.size for r in taken)
    assert sum(r.target for r in sources.values()) == pytest.approx(1.5 * total)
    for name, one in sources.items():
        assert one.target <= 2 * one.source_size
        assert sum(r.size * r.copies for r in taken if r.source == name) == pytest.approx(one.target, abs=60)
    again = mixing.with_copies(sized.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, taken))
    mixed = mixing.mixed(docs)
    assert mixed.count() == sum(r.copies for r in taken) and mixed.columns == docs.columns
    assert mixing.mixed(docs.limit(0)).collect() == []


def test_licences_follow_from_sentences_in_order(documents):
    s = licenses.SENTENCES
    bsd = [s["bsd-grant"] + ":", "1. " + s["bsd-source"] + ".", "2. " + s["bsd-binary"] + "."]
    rows = [
        (1, "Text.\nReleased under  the MIT License.\nMore", "a"),
        (2, "\n".join(bsd), "a"),
        (3, "\n".join([*bsd, "3. " + s["bsd-names"].replace("*", "Example University, Inc.") + "."]), "a"),
        (4, "\n".join(reversed(bsd)), "a"),
        (5, f"{s['gpl-free']}: {s['gpl-3-terms']}. Released under the MIT License", "a"),
        (6, None, "a"), (7, "", "a"), (8, "A license to print money.", "a"),
    ]
    got = {r.doc_id: r.licences for r in licenses.licences(documents(rows)).collect()}
    assert got == {1: ["MIT"], 2: ["BSD-2-Clause"], 3: ["BSD-3-Clause"], 4: [], 5: ["GPL-3.0-or-later", "MIT"], 6: [], 7: [], 8: []}


def test_licences_of_file_headers(documents):
    published = "you can redistribute it and/or modify it\nunder the terms of the GNU {} as published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version."
    headers = {
        "GPL-2.0-or-later": "This program is free software; " + published.format("General Public License", "2"),
        "LGPL-2.1-or-later": "This library is free software; " + published.format("Lesser General Public License", "2.1"),
        "MPL-2.0": (
            "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
            " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"
        ),
        "ISC": licenses.SENTENCES["isc-grant"] + ".",
        "0BSD": "# SPDX-License-Identifier: 0BSD. And more",
    }
    rows = [(k, text, "a") for k, text in enumerate(headers.values())]
    rows.append((99, "SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0", "a"))
    got = {r.doc_id: r.licences for r in licenses.licences(documents(rows)).collect()}
    assert got == {k: [name] for k, name in enumerate(headers)} | {99: ["MIT", "Apache-2.0", "GPL-2.0-only"]}


def test_licences_are_found_in_wrapped_texts(documents):
    s = licenses.SENTENCES
    mit = ["MIT License", "Copyright (c) 2020 A. Writer", f"{s['mit-grant']}:", f"{s['mit-condition']}."]
    bsd = [f"{s['bsd-grant']}:", f"1. {s['bsd-source']}.", f"2. {s['bsd-binary']}.", f"3. {s['bsd-names'].replace('*', 'the copyright holder')}."]
    gpl = ["A program. Copyright (C) 2020 A. Writer", f"{s['gpl-free']}: {s['gpl-3-terms']}.", "It comes WITHOUT ANY WARRANTY."]
    wrapped = lambda parts, width, between, mark="": between.join(textwrap.fill(part, width, initial_indent=mark, subsequent_indent=mark) for part in parts)
    texts = {"MIT": mit, "BSD-3-Clause": bsd, "GPL-3.0-or-later": gpl}
    rows = [(name, wrapped(parts, width, *how)) for name, parts in texts.items() for width in (70, 76, 80) for how in (("\n\n",), ("\n",), ("\r\n",), ("\n *\n", " * "))]
    apart = s["mit-notice"].replace("under", "under\n\n")
    docs = documents([*((k, text, "a") for k, (_, text) in enumerate(rows)), (900, apart, "a"), (901, s["mit-notice"].replace(" ", ". "), "a")])
    got = {r.doc_id: r.licences for r in licenses.licences(docs).collect()}
    assert got == {k: [name] for k, (name, _) in enumerate(rows)} | {900: [], 901: []}


def test_the_forest_tells_secrets_from_hashes(documents):
    # All credentials here are made up for the test.
    def text(k: int) -> str:
        key = f"{k * 7919:08x}" * 4
        return f'token = "{key}x9" end' if k % 2 else f"commit {key} done mail{k}@example0.example.com"

    docs = documents([(k, text(k), "src") for k in range(200)] + [(900, None, None), (901, "", "a"), (902, "plain words only", "a")])
    found = secrets.candidates(docs)
    known = found.filter("doc_id < 100").withColumn("real", (F.col("doc_id") % 2).cast("int"))
    judged = secrets.secrets(found.filter("doc_id >= 100"), secrets.fit(known)).collect()
    assert len({r.doc_id for r in judged}) == 100
    assert np.mean([r.secret == bool(r.doc_id % 2) for r in judged]) > 0.95
    assert secrets.fit(known.limit(0)) is None and all(r.secret for r in secrets.secrets(found, None).collect())


def test_long_texts_without_spaces_give_each_value_once(documents):
    # The keys and values are made up for the test.
    pairs = "&".join(f"key{k}=value{k}xy" for k in range(20_000))
    runs = "&".join(f"A{k:015d}=B{k:020d}" for k in range(20_000))
    found = secrets.candidates(documents([(1, pairs, "a"), (2, runs, "a"), (3, None, "a"), (4, "", "a")]))
    assert {r.doc_id: r["count"] for r in found.groupBy("doc_id").count().collect()} == {1: 20_000, 2: 40_000}
    second = found.filter("finding = 'B00000000000000000007'").first()
    assert (second.before, second.assigned) == ("A000000000000007", 1)


def test_short_values_after_an_assignment_or_a_secret_word_are_candidates(documents):
    # All credentials here are made up for the test.
    texts = {
        'password = "Sommer2024!"': ["Sommer2024!"],
        "passwd=geheim next": ["geheim"],
        '{"user": "hansel", "password": "correct horse battery"}': ["hansel", "correct horse battery"],
        "the password 'sesame' works": ["sesame"],
        "db.password: opensesame": ["opensesame"],
        ":token => 'abcdef'": ["abcdef"],
        'token = "0123456789abcdef0123"': ["0123456789abcdef0123"],
        'They said "hello there" to us. Note: nothing else, password too short: "abc"': [],
    }
    found = secrets.candidates(documents([(k, text, "a") for k, text in enumerate(texts)])).collect()
    assert {k: sorted(r.finding for r in found if r.doc_id == k) for k in range(len(texts))} == {k: sorted(v) for k, v in enumerate(texts.values())}
    first = next(r for r in found if r.finding == "correct horse battery")
    assert (first.before, first.assigned, first.quoted, first.secret_before) == ("password", 1, 1, 1)
    # The forest weighs the length and what stands before: short passwords are told from other short values.
    many = documents([(k, f'password = "Sommer{k}!" end' if k % 2 else f'colour = "shade{k}" end', "a") for k in range(200)])
    found = secrets.candidates(many)
    judged = secrets.secrets(found, secrets.fit(found.filter("doc_id < 100").withColumn("real", (F.col("doc_id") % 2).cast("int")))).collect()
    assert len(judged) == 200 and all(r.secret == bool(r.doc_id % 2) for r in judged)
