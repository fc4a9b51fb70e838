"""The orders in which customers take up products."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainbank.schemas import FLAG_COLUMNS


def adoptions(holdings: DataFrame) -> DataFrame:
    """(customer_id, sequence): the products each customer took up, those of one load together, in order of time.

    A product is taken up on the first load that shows it. What a customer holds on the first load they
    appear in is left out, since its start is unknown. Each customer needs only one date per product, so
    the loads are combined before they are shuffled.
    """
    firsts = [F.min(F.when(F.col(product) >= 1, F.col("load_date"))).alias(product) for product in FLAG_COLUMNS]
    customers = holdings.groupBy("customer_id").agg(F.min("load_date").alias("start"), *firsts)
    every = F.array(*(F.struct(F.col(product).alias("day"), F.lit(product).alias("product")) for product in FLAG_COLUMNS))
    taken = customers.select("customer_id", F.filter(every, lambda step: step["day"] > F.col("start")).alias("taken"))
    days = F.array_sort(F.array_distinct(F.col("taken.day")))
    together = lambda day: F.transform(F.filter("taken", lambda step: step["day"] == day), lambda step: step["product"])
    return taken.select("customer_id", F.transform(days, together).alias("sequence"))


def adoption_sequences(holdings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """(sequence, customers, share): orders of two or more products that at least min_share of all customers follow.

    A customer follows a sequence if they took up its products on ever later dates, with or without others between.
    """
    steps = adoptions(holdings)
    total = steps.count()
    # The search rounds its own limit, so it gets a slightly lower one and the exact limit follows.
    search = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=len(FLAG_COLUMNS))
    found = search.findFrequentSequentialPatterns(steps.select("sequence"))
    in_turn = (F.size("sequence") >= 2) & F.forall("sequence", lambda products: F.size(products) == 1)
    share = F.col("freq") / F.lit(max(total, 1))
    return found.filter(in_turn & (share >= min_share)).select(
        F.array_join(F.flatten("sequence"), " > ").alias("sequence"), F.col("freq").alias("customers"), share.alias("share")
    )
