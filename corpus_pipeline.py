"""From raw documents to token files for training, in five stages.

Each stage reads what the one before it kept. All but the last return documents with their columns
unchanged; the last writes token files and lists what they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mainbank.llm import decontamination, mixing, ngram_join, quality
from mainbank.llm.queries import tokenized
from mainbank.llm.tables import corpus_table, kept


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules or the isolation forest reject."""
    return quality.kept_documents(docs, quality.fit(docs, corpus_table(spark, folder, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return ngram_join.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that quote a benchmark item."""
    return decontamination.without_leaks(docs, corpus_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that sources have their target weights."""
    return mixing.mixed(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the mix as token ids and returns one row per document in the files."""
    return tokenized(spark, docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
