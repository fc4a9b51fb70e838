"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mainbank.llm import decontamination, html_text, licenses, mixing, ngram_join, quality, token_files
from mainbank.llm.tables import corpus_table, kept, new_folder


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its 5-gram set and its group of near duplicates."""
    return ngram_join.near_duplicate_groups(corpus_table(spark, folder, "documents"))


def token_id_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes every document as token ids in seekable files and lists what the files hold."""
    return tokenized(spark, corpus_table(spark, folder, "documents"), tokenizer_dir)


def tokenized(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """tokenizer_dir defaults to the folder that TOKENIZER_DIR names."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    target = new_folder(spark, "token-ids")
    with open(path, encoding="utf-8") as definition:
        token_files.write(docs, target, definition.read(), end_id=1)
    return token_files.read_back(spark, target)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether the rules and the forest keep it."""
    docs = corpus_table(spark, folder, "documents")
    return quality.judged(docs, quality.fit(docs, corpus_table(spark, folder, "labels")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that quotes a benchmark item, with the item and the place."""
    return decontamination.find_leaks(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    docs = corpus_table(spark, folder, "documents")
    sized = kept(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.with_copies(sized).select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document's text states."""
    return licenses.licences(corpus_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extracted(corpus_table(spark, folder, "pages"))
