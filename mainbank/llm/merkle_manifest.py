"""Merkle manifest of a dataset: one root that vouches for all rows, and a proof for each of them.

Rows are leaves of a tree per group, in the order of their ids; the groups' subroots are the leaves
of one more tree. A digest is lower-case hexadecimal SHA-256, and a node covers `arity` neighbours of
the level below: it is the digest of their digests, one after the other. The last node of a level may
cover fewer, even one.

Every level joins its nodes with themselves, shifted to the place of a sibling. That gives each node
its siblings; the first node of each run then stands for the parent. Proofs come down the same levels,
so the work is that of the rows and not of rows times levels. All joins are on even keys: no task
sees a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainbank.llm.tables import kept

PROOF = "array<struct<before:string,after:string>>"
#: Proofs are written to the shared folder every so many levels on their way down, which keeps plans short.
WRITE_EVERY = 5


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row's values: each as its UTF-8 length, a colon and the text, or "-" for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, from the leaf's to those below the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _placed(leaves: DataFrame, order: str) -> tuple[DataFrame, int]:
    """The leaves with `at`, their place in their tree from 0, and `width`, the tree's number of leaves.

    The rows are sorted over the cluster and numbered within each part; only the parts' sizes are
    added up across tasks. Also returns the width of the widest tree.
    """
    rows = leaves.repartitionByRange("tree", order).sortWithinPartitions("tree", order, "digest")
    rows = kept(rows.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "manifest-leaves")
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    shift = F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")
    starts = kept(parts.select("tree", "part", shift.alias("shift"), F.sum("rows").over(tree).alias("width")), "manifest-parts")
    placed = rows.join(starts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")
    return placed, starts.agg(F.max("width")).first()[0] or 0


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """The nodes (tree, at, width, digest, ...) with the digests `before` and `after` them in their run."""
    slot = F.col("at") % arity
    digests = nodes.select("tree", F.col("at").alias("sibling"), F.col("digest").alias("found"))
    for step in range(1, arity):
        sibling = F.col("at").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("at") - slot + (slot + step) % arity
        nodes = nodes.withColumn("sibling", sibling).join(digests, ["tree", "sibling"], "left").drop("sibling").withColumnRenamed("found", f"sibling_{step}")
    # From a node on, steps first reach the siblings after it and then wrap round to those before it.
    siblings = lambda wrapped: F.concat(
        F.lit(""), *(F.when((slot + s >= arity) == F.lit(wrapped), F.coalesce(f"sibling_{s}", F.lit(""))).otherwise("") for s in range(1, arity))
    )
    run = F.struct(siblings(True).alias("before"), siblings(False).alias("after"))
    return nodes.withColumn("run", run).drop(*(f"sibling_{s}" for s in range(1, arity)))


def _levels(leaves: DataFrame, order: str, arity: int) -> list[DataFrame]:
    """The levels of all trees over the leaves (tree, digest, ...), leaves first.

    The root of a lower tree stays in the levels above it, so the last level holds every root.
    """
    level, widest = _placed(leaves, order)
    levels = []
    while True:
        level = kept(_with_siblings(level, arity), "manifest-level")
        levels.append(level)
        if widest <= 1:
            return levels
        widest = -(-widest // arity)
        parent = F.sha2(F.concat("run.before", "digest", "run.after"), 256)
        level = level.filter(F.col("at") % arity == 0).select(
            "tree",
            F.floor(F.col("at") / arity).alias("at"),
            F.ceil(F.col("width") / arity).alias("width"),
            F.when(F.col("width") > 1, parent).otherwise(F.col("digest")).alias("digest"),
        )


def _proved(levels: list[DataFrame], roots: DataFrame, arity: int) -> DataFrame:
    """The leaves with `subroot` and `proof`, given the roots (tree, subroot, proof) of their trees."""
    above = levels[-1].join(roots, "tree")
    for height in range(len(levels) - 2, -1, -1):
        above = above.select("tree", F.col("at").alias("parent"), "subroot", F.col("proof").alias("rest"))
        below = levels[height].withColumn("parent", F.floor(F.col("at") / arity)).join(above, ["tree", "parent"])
        proof = F.when(F.col("width") > 1, F.concat(F.array("run"), "rest")).otherwise(F.col("rest"))
        above = below.withColumn("proof", proof)
        if height and height % WRITE_EVERY == 0:
            above = kept(above.select("tree", "at", "subroot", "proof"), "manifest-proofs")
    return above


def manifest(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", arity: int = 2) -> DataFrame:
    """The given rows with `subroot` (their group's), `root` (the dataset's) and `proof`.

    leaf names the column with each row's digest, as `row_digest` makes it. Leaves of a group stand in
    the order of the order column, nulls first, and equal ones in the order of their digests; repeated
    rows are leaves of their own. Groups stand in the order of their UTF-8 bytes, the null group first.
    A proof lists, for each level from the leaf to the root, the digests `before` and `after` the own
    one; `folded` follows it. All other columns are kept. A row without a digest counts as one with an
    empty digest. An empty table gives an empty result.
    """
    given = F.struct(*(F.col(f"`{c}`") for c in leaves.columns)).alias("given")
    # A sign before each group's name keeps the null group apart from an empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("tree")
    rows = leaves.select(given, tree, F.col(f"`{order}`").alias("order"), F.coalesce(F.col(f"`{leaf}`"), F.lit("")).alias("digest"))
    levels = _levels(rows, "order", arity)
    tops = _levels(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest"), "order", arity)
    root = tops[-1].select("tree", F.col("digest").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    subroots = _proved(tops, root, arity).select(F.col("order").alias("tree"), F.col("digest").alias("subroot"), "proof")
    top = root.first()
    proved = _proved(levels, kept(subroots, "manifest-subroots"), arity)
    return proved.select("given.*", "subroot", F.lit(top.subroot if top else None).cast("string").alias("root"), "proof")
