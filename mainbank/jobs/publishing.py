"""Publishing jobs: the monthly run, the history backfill, restatement and reads.

Tables these jobs write live under the session's shared work folder (see
`mainbank.sources.storage`) unless a table is given. A backfill into the
same table, over the same version of the inputs, skips finished periods.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mainbank.functions.dates import DEFAULT_RUN_DATE, as_date, month_range, reporting_period, run_date_for
from mainbank.jobs.features import FIRST_PERIOD, LAST_PERIOD
from mainbank.plans import monthly, tiers
from mainbank.plans import reports as rp
from mainbank.plans.history import scored_history
from mainbank.plans.scoring import matrix_for, published_rows, score_total
from mainbank.schemas import PUBLISHED_NAMES
from mainbank.sources.published import PublishedTable, copy_published, read_published_periods as read_periods, replace_period
from mainbank.sources.storage import work_path
from mainbank.sources.tables import Inputs

BACKFILL_RUN_DATES: tuple[dt.date, ...] = tuple(run_date_for(p) for p in month_range(FIRST_PERIOD, LAST_PERIOD))
HISTORY_FIRST, HISTORY_LAST = FIRST_PERIOD, LAST_PERIOD


def _fresh_table(spark: SparkSession, kind: str) -> PublishedTable:
    return PublishedTable.at(work_path(spark, kind, uuid.uuid4().hex))


def monthly_primacy_run(
    spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE, table: PublishedTable | None = None
) -> DataFrame:
    """Scores the month before `run_date` into `table` (a new table by default); returns that partition."""
    target = table or _fresh_table(spark, "monthly")
    return monthly.monthly_run(spark, Inputs.read(spark, data_dir), run_date, target)


def published_history(
    spark: SparkSession, data_dir: str, table: PublishedTable | None = None, input_version: str | None = None
) -> PublishedTable:
    """The published table holding every period of the data span, built or resumed.

    All periods are scored in one plan and published in one write; each
    partition equals what the monthly run of its period publishes. Give the
    same table and `input_version` again to go on where a stopped run ended;
    by default a new table is built.
    """
    table = table or _fresh_table(spark, "history")
    monthly.backfill_in_one_pass(
        spark, Inputs.read(spark, data_dir), list(BACKFILL_RUN_DATES), table, input_version=input_version
    )
    return table


def _history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_periods(spark, published_history(spark, data_dir), HISTORY_FIRST, HISTORY_LAST)


def primacy_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period of the data span, each published by its own monthly run."""
    return _history_rows(spark, data_dir)


def read_published_periods(
    spark: SparkSession, data_dir: str, first: dt.date | str | None = dt.date(2024, 1, 1),
    last: dt.date | str | None = dt.date(2024, 3, 1),
) -> DataFrame:
    """Published rows for periods `first` to `last`; both bounds are required."""
    if first is None or last is None:
        raise ValueError("a read of the published table needs both a first and a last period")
    return read_periods(spark, published_history(spark, data_dir), first, last)


def replace_period_partition(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Replaces one period of a copy of the published history with freshly scored rows; returns the whole copy."""
    target = copy_published(spark, published_history(spark, data_dir), _fresh_table(spark, "replaced"))
    replace_period(spark, target, published_rows(Inputs.read(spark, data_dir), run_date), reporting_period(run_date))
    return read_periods(spark, target, HISTORY_FIRST, HISTORY_LAST)


def primacy_restatement(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Customers whose score or tier changes when the period is rerun with late-loaded events."""
    table = _fresh_table(spark, "restated")
    first_copy = f"{table.location}/_first_publication"
    return monthly.restatement(spark, Inputs.read(spark, data_dir), as_date(run_date), table, first_copy)


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, customers and mean score per published period and tier."""
    return rp.tier_distribution(_history_rows(spark, data_dir))


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between tiers from one published month to the next."""
    return rp.tier_migration(_history_rows(spark, data_dir), dt.date(2023, 11, 1), HISTORY_LAST)


def score_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score deciles and quartiles per published period."""
    return rp.score_percentiles_approx(_history_rows(spark, data_dir))


def feature_drift_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published period and feature: rows, mean, spread and rows at zero."""
    return rp.feature_drift_by_period(_history_rows(spark, data_dir))


def primacy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published period, income band, core products held and tier: rows, customers and mean score."""
    return rp.primacy_by_segment(_history_rows(spark, data_dir))


def customer_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per unbroken spell of a customer in a tier, for lookups by date."""
    return tiers.tier_spells(_history_rows(spark, data_dir))


def tier_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers stay in each tier, spells that still run included."""
    return tiers.tier_survival(_history_rows(spark, data_dir))


def tier_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each score term gave before and after every change of tier."""
    return tiers.tier_change_drivers(_history_rows(spark, data_dir), dt.date(2023, 11, 1), HISTORY_LAST)


def score_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who would change tier if one weight moved by ten percent, per period and term."""
    return tiers.score_sensitivity(_history_rows(spark, data_dir))


def tier_drop_forecast(spark: SparkSession, data_dir: str, period: dt.date = dt.date(2024, 5, 1)) -> DataFrame:
    """The chance that each customer falls to a lower tier in the month after `period`."""
    return tiers.drop_forecast(_history_rows(spark, data_dir), period)


def tier_upgrade_offers(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The single products that would lift each customer to a higher tier."""
    return tiers.upgrade_offers(score_total(matrix_for(Inputs.read(spark, data_dir), run_date)))


def late_rows_score_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period, customers whose tier changes once event rows loaded after the period's run are counted.

    A period that cannot be scored with the late rows keeps its first result, so nothing changes.
    """
    inputs = Inputs.read(spark, data_dir)
    first, _ = scored_history(inputs, HISTORY_FIRST, HISTORY_LAST, as_first_run=True)
    final, failed = scored_history(inputs, HISTORY_FIRST, HISTORY_LAST)
    return tiers.late_rows_impact(first.where(~F.col("period").isin(list(failed))) if failed else first, final)


__all__ = [
    "customer_tier_history", "late_rows_score_impact", "score_sensitivity", "tier_change_drivers", "tier_drop_forecast", "tier_survival", "tier_upgrade_offers",
    "BACKFILL_RUN_DATES", "PUBLISHED_NAMES", "feature_drift_by_period", "monthly_primacy_run", "primacy_by_segment", "primacy_backfill", "primacy_restatement",
    "published_history", "read_published_periods", "replace_period_partition", "score_percentiles_approx",
    "tier_distribution", "tier_migration",
]
