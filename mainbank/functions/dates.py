"""Calendar helpers: reporting period, month buckets, shifts and month ends.

The run date and the reporting period are plain Python dates decided on the
driver, so every window below reaches Spark as a constant that Catalyst folds
and pushes to the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RUN_DATE = dt.date(2024, 4, 4)


def as_date(value: dt.date | str) -> dt.date:
    """An ISO date string or a date, as a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month shift that clamps to the month's last day, like Spark's add_months."""
    month0 = day.month - 1 + months
    year, month = day.year + month0 // 12, month0 % 12 + 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def month_end(day: dt.date) -> dt.date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def reporting_period(run_date: dt.date | str) -> dt.date:
    """First day of the month before the run date."""
    return month_start(add_months(as_date(run_date), -1))


def run_date_for(period: dt.date | str, run_day: int = 4) -> dt.date:
    """The run date that scores `period`: day `run_day` of the following month."""
    return add_months(month_start(as_date(period)), 1).replace(day=run_day)


def trailing_window(period: dt.date, months: int = 3) -> tuple[dt.date, dt.date]:
    """First and last day of the `months` whole months ending with `period`."""
    return add_months(period, 1 - months), month_end(period)


def month_range(first: dt.date | str, last: dt.date | str) -> list[dt.date]:
    """Month starts from `first` to `last`, both included."""
    cur, end = month_start(as_date(first)), month_start(as_date(last))
    out = []
    while cur <= end:
        out.append(cur)
        cur = add_months(cur, 1)
    return out


def month_bucket(col: Column | str) -> Column:
    """First day of the date's month, as a date (not a timestamp)."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")
