"""Mixing sources to target weights by repeating documents.

The words of each source are summed, its target divided by that sum is its repetition rate, and
every document is taken floor(rate) times, plus once more with a probability equal to the
fraction. That draw compares the fraction with a hash of a seed and the document's id, so reruns
agree. A few long documents can carry a source far off its target by chance; so `SEEDS` seeds are
tried in one pass, and each source uses the one that brings it nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainbank.llm.tables import kept

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Words in the mix as a share of all words, and a source's words in it as a share of its own, at most.
MIX_SHARE = 1.5
MAX_RATE = 2.0
#: Weights that sources get in the order of their names, over and over.
CYCLE = (5, 2, 1)
SEEDS = 48


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = CYCLE) -> DataFrame:
    """A weight for each row of sources (one row per source), by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, cycle))
    return sources.withColumn("weight", F.get(weights, place % len(cycle)).cast("double"))


def with_targets(sources: DataFrame, mix_share: float = MIX_SHARE, max_rate: float = MAX_RATE) -> DataFrame:
    """Adds target: the words each source (source, source_size, weight) gives to the mix.

    Targets follow the weights, but stop at max_rate times the source's size; what is cut off goes to
    the other sources by weight. So all uncapped sources get the same number of words per unit of
    weight: the level at which the targets add up. Sources are tried as capped in the order in which
    a rising level reaches their caps.
    """
    cap = max_rate * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    wanted = mix_share * F.sum("source_size").over(everything)
    level = (wanted - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))) / F.sum("weight").over(rest)
    tried = sources.withColumn("level", level)
    reached = F.max(F.when(F.col("level") <= cap / F.col("weight"), F.col("level"))).over(everything)
    target = F.least(cap, F.coalesce(reached * F.col("weight"), cap))
    return tried.withColumn("target", target).drop("level")


def _drawn(seed: Column, fraction: Column) -> Column:
    """Whether the document of this row gets its extra copy."""
    return F.pmod(F.xxhash64(seed, "doc_id"), F.lit(1 << 52)) < fraction * F.lit(float(1 << 52))


def source_rates(sized: DataFrame) -> DataFrame:
    """(to_source, source_size, target, whole, fraction, seed) per source of sized (doc_id, source, size)."""
    sources = with_targets(cyclic_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = sources.select(
        F.col("source").alias("to_source"), "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("fraction")
    )
    extra = [F.sum(F.when(_drawn(F.lit(seed), F.col("fraction")), F.col("size")).otherwise(0)).alias(f"extra_{seed}") for seed in range(SEEDS)]
    drawn = sized.join(rates, F.col("source").eqNullSafe(F.col("to_source"))).groupBy("to_source", "source_size", "target", "whole", "fraction").agg(*extra)
    missing = F.col("target") - F.col("whole") * F.col("source_size")
    nearest = F.array_min(F.array(*(F.struct(F.abs(missing - F.col(f"extra_{seed}")), F.lit(seed).alias("seed")) for seed in range(SEEDS))))
    return drawn.select("to_source", "source_size", "target", "whole", "fraction", nearest["seed"].alias("seed"))


def with_copies(sized: DataFrame) -> DataFrame:
    """Adds source_size, target and copies, the times the mix takes each document.

    sized has doc_id, source and size, and any other columns. A source of null is one source like
    any other. Rows with equal ids are drawn alike. Documents without words never change a total.
    """
    # Written first, so that Spark knows how small the rates are and needs not shuffle the documents to join them.
    rates = kept(source_rates(sized.select("doc_id", "source", "size")), "source-rates")
    joined = sized.join(rates, sized.source.eqNullSafe(rates.to_source))
    copies = F.col("whole") + _drawn(F.col("seed"), F.col("fraction")).cast("long")
    return joined.withColumn("copies", copies).drop("to_source", "whole", "fraction", "seed")


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken, with their own columns only."""
    inner = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*(docs[c] for c in docs.columns)).alias("document"))
    taken = with_copies(inner).filter("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("document.*")
