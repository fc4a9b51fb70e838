"""Fixity audit of web archives by Merkle trees: where do two replicas of WARC files differ?

The records of an archive file are leaves, hashed with their offsets. The file is divided into
ranges of `RANGE_BYTES`, each range's hash covers its records in order, and every `FANOUT`
neighbouring ranges form a range of the next level, up to a single root per file. Equal roots prove a
file whole. Below unequal roots only the branches that differ are followed down to the records.

No node has more children than the records that fit a range, so no file is too long for a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainbank.llm.tables import kept

RANGE_BYTES = 1 << 18
FANOUT = 16


def warc_record(uri: Column, body: Column) -> Column:
    """A WARC/1.1 resource record for a page, as it stands in an archive file before compression.

    Its digest header names the body it was written with.
    """
    body = F.coalesce(body, F.lit("")).cast("binary")
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.lit("WARC-Type: resource"), F.concat(F.lit("WARC-Target-URI: "), F.coalesce(uri, F.lit(""))),
        F.concat(F.lit("WARC-Block-Digest: sha256:"), F.sha2(body, 256)), F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")), F.lit("\r\n"),
    )
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def leaves(records: DataFrame) -> DataFrame:
    """(archive, offset, digest) from records (archive, offset, record), written to the shared folder.

    A missing record has the digest of an empty one. Copies of a row count once.
    """
    digest = F.sha2(F.coalesce("record", F.lit("").cast("binary")), 256)
    return kept(records.select("archive", F.col("offset").cast("long"), digest.alias("digest")).distinct(), "record-digests")


def tree(hashed: DataFrame) -> list[DataFrame]:
    """Levels (archive, range, digest) of the trees over leaves, lowest first; the last holds the roots."""
    level = hashed.select("archive", F.floor(F.col("offset") / RANGE_BYTES).alias("range"), F.col("offset").alias("child"), "digest")
    levels = []
    while True:
        # Each child's place stands beside its hash, so moved records change the hash too.
        children = F.array_sort(F.collect_list(F.struct("child", "digest")))
        text = F.concat_ws(" ", F.transform(children, lambda c: F.concat_ws(":", c["child"].cast("string"), c["digest"])))
        nodes = kept(level.groupBy("archive", "range").agg(F.sha2(text, 256).alias("digest")), "tree-level")
        levels.append(nodes)
        if not nodes.agg(F.max("range").alias("last")).first().last:
            return levels
        level = nodes.select("archive", F.floor(F.col("range") / FANOUT).alias("range"), F.col("range").alias("child"), "digest")


def _differences(first: DataFrame, second: DataFrame, place: str) -> DataFrame:
    """Nodes of one level that are unequal or in one replica only."""
    a, b = first.withColumnRenamed("digest", "first_digest"), second.withColumnRenamed("digest", "second_digest")
    return a.join(b, ["archive", place], "full").filter(~F.col("first_digest").eqNullSafe(F.col("second_digest")))


def damaged_records(first: DataFrame, second: DataFrame) -> DataFrame:
    """(archive, offset, finding, first_digest, second_digest) for each record that differs.

    Both replicas are tables (archive, offset, record). finding is "changed", "missing" (in the second
    replica) or "added". Equal or empty replicas give no rows. Rows without an archive or an offset
    belong to no file and are left out; other columns are not read.
    """
    whole = "archive is not null and offset is not null"
    a, b = leaves(first.filter(whole)), leaves(second.filter(whole))
    tree_a, tree_b = tree(a), tree(b)
    height = max(len(tree_a), len(tree_b))
    # A replica that ends early has a lower tree; its root then stands for the levels above it.
    while len(tree_a) != len(tree_b):
        lower = min(tree_a, tree_b, key=len)
        child = F.struct(F.col("range").alias("child"), "digest")
        text = F.concat_ws(":", child["child"].cast("string"), child["digest"])
        lower.append(lower[-1].select("archive", F.floor(F.col("range") / FANOUT).alias("range"), F.sha2(text, 256).alias("digest")))
    suspect = _differences(tree_a[-1], tree_b[-1], "range").select("archive", "range")
    for level in range(height - 2, -1, -1):
        below = lambda nodes: nodes.withColumn("above", F.floor(F.col("range") / FANOUT)).join(
            suspect.withColumnRenamed("range", "above"), ["archive", "above"], "left_semi"
        ).drop("above")
        suspect = kept(_differences(below(tree_a[level]), below(tree_b[level]), "range").select("archive", "range"), "suspect-ranges")
    inside = lambda hashed: hashed.withColumn("range", F.floor(F.col("offset") / RANGE_BYTES)).join(suspect, ["archive", "range"], "left_semi").drop("range")
    finding = F.when(F.col("second_digest").isNull(), "missing").when(F.col("first_digest").isNull(), "added").otherwise("changed")
    return _differences(inside(a), inside(b), "offset").select("archive", "offset", finding.alias("finding"), "first_digest", "second_digest")
