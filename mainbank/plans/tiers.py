"""Analyses of the tiers that customers hold in the published table.

A customer can have several rows in a period; the one with the highest score speaks for them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mainbank.config import DEFAULT_CONFIG, Scorecard
from mainbank.functions.scalars import weighted_sum
from mainbank.plans.reports import customer_tiers, tier_pairs
from mainbank.plans.scoring import product_weights, score_terms, tier
from mainbank.sources.storage import kept

SCORECARD = DEFAULT_CONFIG.scorecard


def tier_spells(published: DataFrame) -> DataFrame:
    """One row per unbroken spell of a customer in a tier.

    Only periods with rows count, so a month that was never published does not break a spell; a
    published month without the customer does.
    """
    # One row per published period, so neither the window nor the broadcast grows with the customers.
    periods = published.select("period").distinct()
    numbered = periods.select(
        "period", F.row_number().over(Window.orderBy("period")).alias("number"), F.max("period").over(Window.partitionBy()).alias("latest")
    )
    place = F.row_number().over(Window.partitionBy("customer_id", "tier").orderBy("number"))
    # Number and place rise together within a spell, so their difference names it.
    spells = customer_tiers(published).join(F.broadcast(numbered), "period").withColumn("spell", F.col("number") - place)
    return spells.groupBy(F.col("customer_id").cast("bigint").alias("customer_id"), "tier", "spell").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count("*").cast("int").alias("periods"),
        (F.max("period") == F.max("latest")).alias("is_current"),
    ).drop("spell")


def tier_survival(published: DataFrame) -> DataFrame:
    """(tier, periods, at_risk, left_tier, survival): the estimated share of spells in a tier that outlast each length.

    A spell that still runs, or whose customer is missing from the next published period, counts for as long
    as it was seen. Spells that begin in the earliest period are left out, since their true start is unknown.
    """
    order = Window.orderBy("period")  # over one row per published period
    ends = published.select("period").distinct().select(
        F.col("period").alias("last_period"), F.lead("period").over(order).alias("next_period"), F.min("period").over(Window.partitionBy()).alias("earliest")
    )
    following = F.lead("first_period").over(Window.partitionBy("customer_id").orderBy("first_period"))
    spells = tier_spells(published).withColumn("following", following).join(F.broadcast(ends), "last_period").filter("first_period > earliest")
    lengths = spells.groupBy("tier", "periods").agg(F.count("*").alias("spells"), F.count_if(F.col("following") == F.col("next_period")).alias("left_tier"))

    # From here on there is one row per tier and length, which the number of periods bounds.
    every = lengths.groupBy("tier").agg(F.max("periods").alias("longest")).select("tier", F.explode(F.sequence(F.lit(1), "longest")).alias("periods"))
    by_tier = Window.partitionBy("tier")
    counted = every.join(lengths, ["tier", "periods"], "left").select(
        "tier", "periods", F.sum("spells").over(by_tier.orderBy(F.desc("periods"))).alias("at_risk"), F.coalesce("left_tier", F.lit(0)).cast("long").alias("left_tier")
    )
    return counted.withColumn("survival", F.product(1 - F.col("left_tier") / F.col("at_risk")).over(by_tier.orderBy("periods")))


def best_rows(published: DataFrame, sc: Scorecard = SCORECARD) -> DataFrame:
    """(period, customer_id, primacy_score, points of each score term, tier) of each customer's best row.

    Of rows with equal scores, the one with most core and then most secondary product points counts.
    """
    points = [(column.cast("double") * F.lit(weight)).alias(name) for name, column, weight in score_terms(sc)]
    best = F.max(F.struct("primacy_score", *points, "tier")).alias("best")
    return published.groupBy("period", F.col("customer_id").cast("bigint").alias("customer_id")).agg(best).select("period", "customer_id", "best.*")


def tier_change_drivers(published: DataFrame, first: dt.date, last: dt.date, sc: Scorecard = SCORECARD) -> DataFrame:
    """For each customer whose tier changed from one month to the next, the points of every score term before and after."""
    rows = best_rows(published, sc)
    names = [name for name, _, _ in score_terms(sc)]
    now = rows.where(F.col("period").between(F.lit(first), F.lit(last)))
    before = rows.select(
        F.add_months("period", 1).alias("period"), "customer_id", F.col("tier").alias("from_tier"), *(F.col(n).alias(f"from_{n}") for n in names)
    )
    changed = now.join(before, ["period", "customer_id"]).where(F.col("tier") != F.col("from_tier"))
    terms = F.array(*(F.struct(F.lit(n).alias("term"), F.col(f"from_{n}").alias("from_points"), F.col(n).alias("to_points")) for n in names))
    return changed.select("period", "customer_id", "from_tier", F.col("tier").alias("to_tier"), F.explode(terms).alias("t")).select(
        "period", "customer_id", "t.term", "from_tier", "to_tier", "t.from_points", "t.to_points"
    )


def score_sensitivity(published: DataFrame, changes: tuple[int, ...] = (-10, 10), sc: Scorecard = SCORECARD) -> DataFrame:
    """Per period, score term and change of its weight in percent: customers whose tier would differ.

    All changed scores are computed side by side, so the table is read and shuffled once.
    """
    terms = [(name, column.cast("double"), weight) for name, column, weight in score_terms(sc)]
    cases = [(name, change) for name, _, _ in terms for change in changes]

    def changed_score(term: str, change: int) -> F.Column:
        return weighted_sum([(column, weight * (100 + change) / 100 if name == term else weight) for name, column, weight in terms])

    scores = [F.max(changed_score(*case)).alias(f"score_{i}") for i, case in enumerate(cases)]
    customers = published.groupBy("period", "customer_id").agg(F.max("primacy_score").alias("score"), *scores)
    differ = [F.count(F.when(tier(sc, "score") != tier(sc, f"score_{i}"), 1)).alias(f"customers_{i}") for i in range(len(cases))]
    rows = F.array(*(
        F.struct(F.lit(name).alias("term"), F.lit(change).alias("change_pct"), F.col(f"customers_{i}").alias("customers"))
        for i, (name, change) in enumerate(cases)
    ))
    return customers.groupBy("period").agg(*differ).select("period", F.explode(rows).alias("r")).select("period", "r.*")


def upgrade_offers(scored: DataFrame, sc: Scorecard = SCORECARD) -> DataFrame:
    """The single products that would lift a customer to a higher tier, from scored feature-matrix rows.

    A customer lacks a product that none of their rows shows.
    """
    weights = product_weights(sc)
    customers = scored.groupBy("customer_id").agg(F.max("primacy_score").alias("score"), *(F.max(p).alias(p) for p in weights))
    products = F.array(*(F.struct(F.lit(p).alias("product"), F.col(p).alias("held"), F.lit(float(w)).alias("points")) for p, w in weights.items()))
    offers = customers.select("customer_id", "score", F.explode(products).alias("o")).where("o.held = 0")
    offers = offers.select("customer_id", "o.product", "score", (F.col("score") + F.col("o.points")).alias("new_score"))
    return offers.select(
        "customer_id", "product", tier(sc, "score").alias("from_tier"), tier(sc, "new_score").alias("to_tier"), "score", "new_score"
    ).where("from_tier != to_tier")


def late_rows_impact(first: DataFrame, final: DataFrame) -> DataFrame:
    """Per period and pair of tiers that differ, customers whom a rerun moves from one to the other."""
    pairs = tier_pairs(customer_tiers(first), customer_tiers(final))
    return pairs.where("from_tier != to_tier").groupBy("period", "from_tier", "to_tier").agg(F.count("*").alias("customers"))


def drop_forecast(published: DataFrame, period: dt.date, sc: Scorecard = SCORECARD) -> DataFrame:
    """(customer_id, tier, drop_probability): the chance that a customer of `period` is in a lower tier a month later.

    A logistic regression learns from all earlier drops: how far a score lies above its tier's lower
    bound, how it moved since the month before, and the points of each term. Later periods are not
    read. Without both outcomes in the past, everyone gets the past share of drops.
    """
    names = [name for name, _, _ in score_terms(sc)]
    rows = best_rows(published.where(F.col("period") <= F.lit(period)), sc)
    level = F.array_position(F.array(*map(F.lit, sc.tier_labels)), F.col("tier"))
    rows = rows.withColumn("level", level)
    earlier = rows.select(F.add_months("period", 1).alias("period"), "customer_id", F.col("primacy_score").alias("earlier_score"))
    later = rows.select(F.add_months("period", -1).alias("period"), "customer_id", F.col("level").alias("next_level"))
    margin = F.col("primacy_score") - F.element_at(F.array(*(F.lit(float(c)) for c in sc.tier_cuts)), (F.col("level") - 1).cast("int"))
    asked = rows.where("level > 1").join(earlier, ["period", "customer_id"], "left").join(later, ["period", "customer_id"], "left")
    asked = asked.select(
        "period", "customer_id", "tier", *names, (F.col("next_level") < F.col("level")).cast("double").alias("dropped"), margin.alias("margin"),
        F.exp(-margin / 10).alias("close"), F.exp(-margin / 40).alias("near"),
        F.coalesce(F.col("primacy_score") - F.col("earlier_score"), F.lit(0.0)).alias("trend"),
    )
    asked = VectorAssembler(inputCols=[*names, "margin", "close", "near", "trend"], outputCol="features").transform(kept(asked, "tier-drops"))
    past, current = asked.where("dropped is not null"), asked.where(F.col("period") == F.lit(period))
    seen = past.agg(F.count("*").alias("rows"), F.coalesce(F.sum("dropped"), F.lit(0.0)).alias("drops")).first()
    if 0 < seen.drops < seen.rows:
        model = LogisticRegression(labelCol="dropped", featuresCol="features", regParam=1e-3).fit(past)
        current = model.transform(current)
        chance = vector_to_array("probability")[1]
    else:
        chance = F.lit(seen.drops / seen.rows if seen.rows else 0.0)
    return current.select("customer_id", "tier", chance.alias("drop_probability"))
