"""Grouped aggregates of the scoring job.

The sums here are decomposable, so Spark combines rows inside each map task
before the shuffle: a key that holds a large share of all rows reaches the
exchange as one partial row per task, not as its raw rows. Ids that hardly
repeat gain nothing from that and are dealt over the tasks first
(`rows_and_ids`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that one task groups by id, about.
ROWS_PER_TASK = 500_000


def conditional_sums(
    t: DataFrame, keys: Sequence[str], by: str, value: str, pivots: Sequence[tuple[str, str]]
) -> DataFrame:
    """One summed column per exact value of `by`: pivots are (value, output name)."""
    aggs = [
        F.coalesce(F.sum(F.when(F.col(by) == F.lit(v), F.col(value)).otherwise(F.lit(0))), F.lit(0)).alias(name)
        for v, name in pivots
    ]
    return t.groupBy(*keys).agg(*aggs)


def signed_net(
    t: DataFrame, keys: Sequence[str], amount: Column, count: Column,
    amount_out: str = "amount", count_out: str = "tx_count",
) -> DataFrame:
    """Amount and count net of reversals per key; either may be zero or negative."""
    return t.groupBy(*keys).agg(
        F.sum(amount).cast("bigint").alias(amount_out), F.sum(count).cast("bigint").alias(count_out)
    )


def rows_and_ids(t: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Per key, the number of `rows` and of `distinct_ids`, for ids that seldom repeat.

    Rows are dealt by id before they are grouped, in shares whose number
    grows with the rows, so the hash table of a task stays small however
    large the table or its files are. Without keys, one row.
    """
    shares = -(-t.count() // ROWS_PER_TASK) or 1
    per_id = t.select(*keys, id_col).repartition(shares, id_col).groupBy(*keys, id_col).agg(F.count(F.lit(1)).alias("_rows"))
    return per_id.groupBy(*keys).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"), F.count(id_col).alias("distinct_ids")
    )
