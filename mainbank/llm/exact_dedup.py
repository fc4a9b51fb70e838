"""Exact deduplication against a lasting index of text digests.

The index is a table with one row per distinct text: its digest and the id of the document that
stays. It is bucketed and sorted by digest, so each new load meets it in a sort-merge anti-join that
moves only the load; what the index does not know is appended to the same buckets.

Texts count as equal when they are identical after lower-casing A-Z. Of equal texts in one load, the
row with the largest id stays; a text that an earlier load brought is never replaced.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mainbank.llm.tables import kept

#: A text that more than one row in HOT_SHARE has is looked up by broadcast; there are fewer than HOT_SHARE such texts.
HOT_SHARE = 1000


def open_index(spark: SparkSession, name: str, location: str, buckets: int = 64) -> str:
    """Creates the index table, or finds the one at the location again in a new session; returns its name.

    buckets must be the same each time. Choose it so that a bucket of the full index fits a task.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return name


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, doc_id, digest) per document, written to the shared folder; a null text counts as empty."""
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    row = F.monotonically_increasing_id().alias("row")
    return kept(docs.select(row, F.col(id_col).cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest")), "text-digests")


def add(load: DataFrame, index: str) -> None:
    """Appends the texts of a load of digests that the index does not hold. A repeated load adds nothing."""
    spark = load.sparkSession
    newest = load.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
    new = newest.join(spark.table(index).hint("merge"), "digest", "left_anti")
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").filter("col_name = 'Num Buckets'").first().data_type)
    new.repartition(buckets, "digest").write.bucketBy(buckets, "digest").sortBy("digest").mode("append").saveAsTable(index)


def fates(load: DataFrame, index: str) -> DataFrame:
    """What becomes of each row of a load that the index holds: (row, doc_id, keep_id, group_size, kept, text_sha256).

    keep_id is the document that stays, which an earlier load may have brought; group_size counts the
    equal texts of this load. Of repeated rows with the id that stays, one is kept.
    """
    newest = F.max(F.struct("doc_id", "row"))["row"]
    groups = load.groupBy("digest").agg(newest.alias("newest"), F.count("*").alias("group_size"))
    groups = kept(groups.join(load.sparkSession.table(index).hint("merge"), "digest"), "text-groups")
    # Rows of a very frequent text stay where they are, so that no task gets them all.
    hot = F.broadcast(groups.filter(F.col("group_size") > load.count() / HOT_SHARE))
    rest = load.join(hot.select("digest"), "digest", "left_anti").join(groups, "digest")
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("row") == F.col("newest"))
    return load.join(hot, "digest").unionByName(rest).select(
        "row", "doc_id", "keep_id", "group_size", stays.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
