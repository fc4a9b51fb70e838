"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainbank.llm.tables import kept


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link every node's neighbours to the smallest node among it and them.

    A large star moves only the neighbours above the node, a small star the node and those below.
    """
    both = links if not larger_only else links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if larger_only:
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        moved = both.filter("b > a").join(least, "a").select("b", "root")
    else:
        down = both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("root"))
        moved = down.join(least, "a").select("b", "root").unionAll(least.select(F.col("a").alias("b"), "root"))
    return moved.filter("b != root").select(F.col("root").alias("a"), "b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; root is the smallest node it can reach.

    links has columns a and b. Each step is written to the shared folder, which cuts the lineage.
    The number of steps grows with the logarithm of the longest chain.
    """
    links = kept(links.select("a", "b").filter("a != b").distinct(), "links")
    while True:
        stars = kept(_stars(_stars(links, larger_only=True), larger_only=False), "stars")
        inner = stars.select(F.col("b").alias("a")).intersect(stars.select("a"))
        shared = stars.groupBy("b").count().filter("count > 1").select(F.col("b").alias("a"))
        if inner.unionAll(shared).isEmpty():
            return stars.select(F.col("b").alias("node"), F.col("a").alias("root"))
        links = stars
