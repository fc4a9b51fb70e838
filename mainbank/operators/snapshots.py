"""Selecting the rows of a period from snapshot and event tables.

Every date bound is a literal on the bare date column, so it reaches the
Parquet scan as a pushed filter (and a partition filter on tables
partitioned by date). The latest-load date is a scalar subquery: one value
for the whole table, computed by a global aggregate that Spark runs as a
partial max per task, so it never gathers rows in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainbank.functions.dates import add_months, trailing_window


def latest_snapshot(
    t: DataFrame,
    date_col: str,
    lo: dt.date,
    hi: dt.date,
    not_before: dt.date | None = None,
) -> DataFrame:
    """Rows of the latest load dated in [lo, hi], if that load is on or after `not_before`.

    One load date for the whole table, not one per key. No load in the range
    gives no rows.
    """
    d = F.col(date_col)
    latest = t.where(d.between(F.lit(lo), F.lit(hi))).agg(F.max(d)).scalar()
    cond = d == latest
    if not_before is not None:
        cond = (d >= F.lit(not_before)) & cond
    return t.where(cond)


def lagged_month(t: DataFrame, date_col: str, period: dt.date, lag: int) -> DataFrame:
    """Rows of the monthly snapshot dated exactly `lag` months before `period`."""
    return t.where(F.col(date_col) == F.lit(add_months(period, -lag)))


def trailing_months(t: DataFrame, date_col: str, period: dt.date, months: int = 3) -> DataFrame:
    """Rows dated in the `months` whole months ending with `period`, both ends included."""
    lo, hi = trailing_window(period, months)
    return t.where(F.col(date_col).between(F.lit(lo), F.lit(hi)))
