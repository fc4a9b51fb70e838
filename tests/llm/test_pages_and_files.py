"""Page texts, URL verdicts, archive audits and token files."""

from __future__ import annotations

import io
import os
import time
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mainbank.llm import fixity, html_text, token_files, url_reputation


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<nav><a href=x>Home</a></nav><article><h1>A &amp; b</h1><p>One,\n two<p>three<br>four</article><footer>f</footer>", "A & b\n\nOne, two\n\nthree four"),
        ('<body><header>Top</header><div class="post"><h2>T</h2><p>One, two, three.</p></div><div class="side sidebar"><p>a, b, c, d, e</p></div>', "T\n\nOne, two, three."),
        ("<article><p>x</p><section class=comments><p>I, too, say so</p></section><form>q</form></article>", "x"),
        ("<script>var a = '<p>no</p>';</script><!-- <p>no</p> --><p>yes</p>", "yes"),
        ("", ""), ("<p>", ""), ("plain < text", "plain < text"), ("<article><p>" + "long, " * 50_000 + "</p></article>", ("long, " * 50_000).strip()),
    ],
)
def test_main_text(source, text):
    assert html_text.main_text(source) == text


@pytest.mark.parametrize("names", ["layout with-sidebar", "no-comments", "sticky-header", "page-sidebar", "sidebar", "comments"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_names_of_a_wrapper_do_not_hide_the_article(names, tag):
    article = f"<{tag}><h2>T</h2><p>One, two, three.</p><p>Four, five.</p></{tag}>"
    rest = '<div class="site-footer"><p>a, b</p></div><ul class="nav-menu"><li><a href=x>Home</a></ul>'
    want = "T\n\nOne, two, three.\n\nFour, five."
    assert html_text.main_text(f'<body><div class="{names}">{article}{rest}</div></body>') == want
    assert html_text.main_text(f'<form id=f><div id="{names}">{article}</div>{rest}</form>') == want


def test_long_comments_and_other_articles_stay_out():
    comments = "<p>I, too, have a lot to say, and more.</p>" * 9
    assert html_text.main_text(f'<div class="post"><p>One, two.</p></div><div id="comments">{comments}</div>') == "One, two."
    assert html_text.main_text('<div class="ad"><p>Buy this, and that.</p></div><article><p>Short.</p></article>') == "Short."
    related = '<div class="related-posts"><article><p>Read this</p></article></div>'
    assert html_text.main_text(f"<main><p>One, two, three, four.</p>{related}</main>") == "One, two, three, four."


def test_an_article_in_nested_sections_stays_whole(prose):
    sections = [prose(k, 30) + "." for k in range(4)]
    page = "".join(f"<div><div><p>{section}</p></div></div>" for section in sections)
    links = "<div><a href='/a'>More of this</a> <a href='/b'>And of that</a></div>"
    assert html_text.main_text(f"<body>{links}<div class='text'>{page}</div>{links}</body>") == "\n\n".join(sections)


@pytest.mark.parametrize("markup", ["<a " * 350_000, '<a b="' * 170_000, "<!" * 500_000, "<div>" * 50_000 + "{}", "<div>" * 50_000 + "</p>" * 50_000 + "{}"])
def test_broken_markup_takes_time_in_proportion(markup, prose):
    started = time.process_time()
    text = html_text.main_text(markup.replace("{}", prose(1, 30)))
    assert text == (prose(1, 30) if "{}" in markup else "")
    assert time.process_time() - started < 20


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a</p>", 1), (1, "u", "<p>a</p>", 1), (2, None, None, 2)], "page_id long, url string, html string, text int")
    assert sorted(map(str, map(tuple, html_text.extracted(pages).collect()))) == ["(1, 'u', 'a', 1)", "(1, 'u', 'a', 1)", "(2, None, '', 0)"]
    assert html_text.extracted(pages.limit(0)).collect() == []


def test_rules_come_before_reputation(spark):
    urls = {
        1: "http://A.Example.NET/en/x?q", 2: "https://x.net/", 3: "http://example.com/de/1", 4: "http://blog.org/fr/#a", 5: "http://good.org/en/",
        6: "http://bad.org/en/", 7: None, 8: "no url", 9: "http://badexample.com/de/", 10: "http://x.net", 11: "http://new.org/",
    }
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    outcomes = [(f"http://{host}.org/{k}", int(host == "bad")) for host in ("good", "bad", "fine", "calm") for k in range(60)]
    outcomes = spark.createDataFrame([*outcomes, ("http://bad.org/", None), (None, 1)], "url string, bad int")
    rows = {r.page_id: r for r in url_reputation.judged(pages, outcomes).collect()}
    assert {i: r.rule for i, r in rows.items() if r.rule} == {1: "example.net/en/", 2: "net/", 3: "example.com/de/", 4: "org/fr/"}
    assert {i for i, r in rows.items() if r.verdict == "block"} == {2, 3, 6}
    assert (rows[1].host, rows[1].path, rows[7].host, rows[8].path) == ("a.example.net", "/en/x", "", "")
    few = url_reputation.host_reputation(spark.createDataFrame([("http://one.org/", 1)] + [(f"http://h{k}.org/", 0) for k in range(99)], "url string, bad int"))
    assert few.filter("host = 'one.org'").first().bad_share < 0.5
    assert len(url_reputation.judged(pages, outcomes.limit(0)).collect()) == len(urls)


def test_hosts_without_outcomes_have_the_reputation_of_their_domain_or_suffix(spark):
    shares = {"a.spam.com": 1, "b.spam.com": 1, "a.fine.com": 0, "b.fine.com": 0, "x.bad": 1, "y.bad": 1, "z.bad": 1, **{f"h{k}.org": 0 for k in range(9)}}
    outcomes = spark.createDataFrame([(f"http://{host}/{k}", bad) for host, bad in shares.items() for k in range(60)], "url string, bad int")
    hosts = ["new.spam.com", "new.fine.com", "new.bad", "new.org", "new.else", ""]
    pages = spark.createDataFrame([(k, f"http://{host}/") for k, host in enumerate(hosts)], "page_id long, url string")
    rows = {r.host: r for r in url_reputation.judged(pages, outcomes, rules=()).collect()}
    assert {host for host, r in rows.items() if r.verdict == "block"} == {"new.spam.com", "new.bad"}
    assert rows["new.else"].bad_share == pytest.approx((5 * 60 + 1) / (16 * 60 + 2)) and rows[""].bad_share is None
    one_bad = spark.createDataFrame([("http://one.org/", 1)], "url string, bad int")
    for few in (one_bad, one_bad.limit(0)):
        assert {r.verdict for r in url_reputation.judged(pages, few, rules=()).collect()} == {"allow"}


def test_an_audit_finds_exactly_the_damaged_records(spark):
    rows = [(a, 5000 * k, f"record {a} {k}".encode()) for a in ("x", "y") for k in range(400)] + [("z", 0, b"whole"), (None, 1, b"?"), ("x", None, b"?")]
    schema = "archive string, offset long, record binary"
    first = spark.createDataFrame(rows, schema)
    damaged = [r for r in rows if r[:2] != ("x", 10_000)]
    damaged = [(a, o, b"?" if (a, o) == ("y", 1_995_000) else r) for a, o, r in damaged] + [("y", 9_000_000, b"new"), ("y", 0, b"record y 0")]
    found = fixity.damaged_records(first, spark.createDataFrame(damaged, schema)).collect()
    assert sorted((r.archive, r.offset, r.finding) for r in found) == [("x", 10_000, "missing"), ("y", 1_995_000, "changed"), ("y", 9_000_000, "added")]
    assert fixity.damaged_records(first, first.repartition(5)).collect() == []
    assert len(fixity.damaged_records(first, first.limit(0)).collect()) == 801


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_documents_come_back_from_their_files(spark, tmp_path, documents, prose, tokenizer, monkeypatch):
    odd = ["", None, "a b  c⁣d ́e", "it's <|endoftext|> ITİ", "\x1c x", "\n\n", "long" * 100, "word next ⁣"]
    rows = [(3 * k, prose(k, k), "a") for k in range(200)] + [(1000 - k, text, "a") for k, text in enumerate(odd)] + [(7, "same id", "a"), (7, "again", "a"), (8, prose(1, 90_000), "a")]
    folder = f"file://{tmp_path}/ids"
    token_files.write(documents(rows), folder, tokenizer, end_id=1)
    plain, start, want = Tokenizer.from_str(tokenizer), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_back(spark, folder).collect()), key=lambda r: r[1]) == want
    token_files.write(documents([]), f"{folder}-none", tokenizer, end_id=1)
    assert token_files.read_back(spark, f"{folder}-none").collect() == []


def test_word_by_word_ids_equal_those_of_whole_texts(tokenizer):
    texts = [
        "It's we've 'tis can't' X's, A's DON'T!", "ΑΣ ΑΣ. ΑΣΑ! σ", "İstanbul. Kelvin \u212a, \u212b \u2126.", "a<|endoftext|> <|ENDOFTEXT|>. b", "e\u0301 E\u0301. J\u030c 한글",
        "12,345.67 1a2b a1. ½ x²", "a b\tc\r\nd\x0be\u3000f", "a\u0338 =\u0338 <", "ß ẞ. ŉ ǅ. 漢字。漢字.", "a" * 5000 + ".", "", "  ", "(yes) ... ***",
    ]
    plain = Tokenizer.from_str(tokenizer)
    expected = [plain.encode(text, add_special_tokens=False).ids for text in texts]
    encoder = token_files.WordEncoder(tokenizer)
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected


def test_readers_fetch_single_documents_and_notice_damage(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(token_files, "FRAME_IDS", 64)
    texts = [np.arange(k, 2 * k, dtype="<u4").tobytes() for k in range(100)]
    sink = io.BytesIO()
    writer = token_files._FileWriter(sink)
    writer.add(pa.array(range(100)), texts)
    assert writer.close() == (100, sum(range(100)))
    data = sink.getvalue()
    file = token_files.TokenFile(io.BytesIO(data))
    assert list(file.documents([99, 3, 0, 50])) == [texts[99], texts[3], b"", texts[50]]
    assert list(file.documents()) == texts
    assert zstandard.ZstdDecompressor().decompressobj(read_across_frames=True).decompress(data) == b"".join(texts)
    file._frames = file._frames.copy()
    file._frames["checksum"][0] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(file.documents([1]))
