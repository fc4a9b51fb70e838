"""Joins of the scoring job.

No join here carries a size hint: Spark chooses between a broadcast and a
shuffle from its own statistics, and adaptive execution corrects the choice
at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainbank.config import BLANKS
from mainbank.functions.scalars import trim_ws

# Shares into which the rows of one key are dealt by `join_salted`.
SALTS = 16


def join_salted(left: DataFrame, right: DataFrame, key: str, spread: str, how: str = "inner") -> DataFrame:
    """Inner or left join on `key` in which no task gets all `left` rows of a key.

    The left rows of a key are dealt over `SALTS` shares by the hash of
    their `spread` value, and every right row is repeated once per share.
    Meant for a right side with few rows per key. NULL keys match nothing.
    """
    dealt = left.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    repeated = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return dealt.join(repeated, [key, "_salt"], how).drop("_salt")


def join_text_key(
    fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "left"
) -> DataFrame:
    """Left lookup of the text key, without the spaces and tabs around it, against the dimension key written as text.

    '012' does not match 12: the comparison is on text, not on value.
    """
    fk, dk = "_fkey_text", "_dkey_text"
    f2 = fact.withColumn(fk, trim_ws(fact_key, BLANKS))
    d2 = dim.withColumn(dk, F.col(dim_key).cast("string")).drop(dim_key)
    return f2.join(d2, f2[fk] == d2[dk], how).drop(fk, dk)


def join_lookup(fact: DataFrame, dim: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Left lookup on a plain key; a miss gives NULL dimension columns."""
    return fact.join(dim, on=key, how=how)


def membership_flag(
    t: DataFrame, key: Column, members: DataFrame, member_key: str, flag: str
) -> DataFrame:
    """Adds boolean `flag`: whether `key` is among the distinct `member_key` values.

    A left join to the distinct members, so rows are neither added nor dropped.
    """
    m = members.select(F.col(member_key).alias("_member")).where(F.col("_member").isNotNull()).distinct()
    m = m.withColumn(flag, F.lit(True))
    joined = t.join(m, key == m["_member"], "left").drop("_member")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))

