"""Top-k per group with ties, in one pass and without gathering a group in one task.

`rank` is 1 + the number of rows of the group with a strictly larger value
(SQL `RANK`); a row is kept when its rank is at most k, so ties at the
boundary may add rows.

The plan is a `rank()` window filtered to `rank <= k`. Spark turns that
filter into a group limit that also runs before the shuffle: every task
sorts its own rows and sends on only those of local rank <= k per group.
A row of global rank <= k always has local rank <= k (a task sees no more
larger values than the whole group has), so nothing needed is dropped, and
the task that finishes a group receives at most k rows (plus ties) from
each upstream task, never the group's rows themselves. A month that holds
a third of all accounts therefore costs the same final work as any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ALL = "_all_rows"


def top_k_with_ties(
    t: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows of `t` whose rank by descending `value_col` within `group_cols` is at most k.

    Rows with a NULL value are never ranked. Without groups the whole table
    is one group.
    """
    groups = list(group_cols) or [_ALL]
    ranked = t.where(F.col(value_col).isNotNull())
    if not group_cols:
        ranked = ranked.withColumn(_ALL, F.lit(0))
    by_value = Window.partitionBy(*groups).orderBy(F.col(value_col).desc())
    out = ranked.withColumn(rank_col, F.rank().over(by_value)).where(F.col(rank_col) <= k)
    out = out.withColumn(rank_col, F.col(rank_col).cast("int"))
    return out if group_cols else out.drop(_ALL)
