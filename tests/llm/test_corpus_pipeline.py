"""The five stages of the corpus pipeline as a chain, on an invented corpus."""

from __future__ import annotations

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path, documents, prose):
    good = [(k, prose(k, 80), f"s{k % 2}") for k in range(1, 41)]
    copies = [(100 + k, prose(k, 80) + " end", "s0") for k in range(1, 11)]
    # A text of its own under the id of a copy, a repeated row, a quote of the benchmark, junk and texts without words.
    odd = [(101, prose(500, 80), "s1"), (3, prose(3, 80), "s1"), (200, f"{prose(600, 40)} {prose(900, 40)} {prose(601, 40)}", "s0"), (300, "word " * 90, "s0"), (301, None, None), (302, "", "s1")]
    documents(good + copies + odd).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(900, 40)), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (300, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == spark.read.parquet(f"{tmp_path}/documents.parquet").columns
        left.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    ids = [k for k, _, _ in good]
    assert left[0] == sorted([*ids, *(k for k, _, _ in copies), 3, 101, 200])
    assert left[1] == [*ids, 101, 200] and left[2] == [*ids, 101]
    files = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in files} <= {*ids, 101} and min(r.n_tokens for r in files) > 80


def test_an_empty_corpus_passes_through(spark, tmp_path, documents):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
