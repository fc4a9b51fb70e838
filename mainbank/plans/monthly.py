"""The monthly primacy run, its backfill and its restatement.

A run scores the month before its run date and replaces that month's
partition of the published table. It runs only on the configured day of the
month (the 4th), so a scheduler can call it daily. The whole result is
computed and staged before the table is touched, so a failed run (for
example a zero normalisation range) leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from mainbank.config import DEFAULT_CONFIG, PrimacyConfig
from mainbank.functions.dates import as_date, month_range, reporting_period
from mainbank.plans.history import scored_history
from mainbank.plans.scoring import DegenerateRangeError, published_rows
from mainbank.schemas import EVENT_TABLES, PUBLISHED_SCHEMA
from mainbank.sources.published import (
    PublishedTable,
    create_published_table,
    read_published_periods,
    replace_period,
    replace_periods,
    table_exists,
)
from mainbank.sources.storage import folder_exists
from mainbank.sources.tables import Inputs

_RUN_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("period", T.DateType()),
    T.StructField("inputs", T.StringType()),
])


def monthly_run(
    spark: SparkSession,
    inputs: Inputs,
    run_date: dt.date | str,
    table: PublishedTable,
    cfg: PrimacyConfig = DEFAULT_CONFIG,
    require_run_day: bool = True,
) -> DataFrame:
    """Scores P (the month before `run_date`) and replaces partition P of `table`.

    Off the run day nothing is read or written. Returns partition P as it
    stands afterwards (on other days, whatever it already held).
    """
    run_date = as_date(run_date)
    period = reporting_period(run_date)
    if require_run_day and run_date.day != cfg.run_day:
        if not table_exists(spark, table):
            if not folder_exists(spark, table.location):
                return spark.createDataFrame([], PUBLISHED_SCHEMA)
            create_published_table(spark, table)
        return read_published_periods(spark, table, period, period)
    replace_period(spark, table, published_rows(inputs, run_date, cfg), period)
    return read_published_periods(spark, table, period, period)


def run_version(input_version: str | None, cfg: PrimacyConfig) -> str | None:
    """Identifies what a run depends on: the caller's version of the inputs, and the configuration."""
    return input_version and hashlib.sha256(f"{input_version}\n{cfg!r}".encode()).hexdigest()


def _runs_path(table: PublishedTable) -> str:
    return f"{table.location}/_runs"


def finished_runs(spark: SparkSession, table: PublishedTable) -> set[tuple[dt.date, str]]:
    """(run date, input digest) of every run recorded as finished on `table` (one small row per run)."""
    try:
        rows = spark.read.schema(_RUN_SCHEMA).json(_runs_path(table)).select("run_date", "inputs").collect()
    except AnalysisException:
        return set()
    return {(r["run_date"], r["inputs"]) for r in rows}


def record_runs(spark: SparkSession, table: PublishedTable, run_dates: list[dt.date], digest: str) -> None:
    """Marks runs as finished on `table` (one small row per run, written together)."""
    marker = spark.createDataFrame([(d, reporting_period(d), digest) for d in run_dates], _RUN_SCHEMA)
    marker.coalesce(1).write.mode("append").json(_runs_path(table))


def _fail_on(failed: dict[dt.date, str], periods: list[dt.date]) -> None:
    """Raises for the periods that were asked for but could not be scored."""
    named = [f"{period} ({failed[period]})" for period in periods if period in failed]
    if named:
        raise DegenerateRangeError("zero normalisation range, not published: " + ", ".join(named))


def backfill_in_one_pass(
    spark: SparkSession,
    inputs: Inputs,
    run_dates: list[dt.date],
    table: PublishedTable,
    cfg: PrimacyConfig = DEFAULT_CONFIG,
    input_version: str | None = None,
) -> DataFrame:
    """Publishes the period of every run date as its monthly run would, in one plan and one write.

    `input_version` names the state of the inputs, such as a snapshot id or
    a load number. Runs that finished with the same version and
    configuration are skipped, so a restart goes on where it stopped;
    without a version every run is done anew. Run dates off the run day do
    nothing. A period with a zero normalisation range keeps what the table
    held and is named in the error raised after the others are published.
    """
    create_published_table(spark, table)
    digest = run_version(input_version, cfg)
    done = finished_runs(spark, table) if digest else set()
    pending = sorted({
        d for d in map(as_date, run_dates) if d.day == cfg.run_day and (d, digest) not in done
    })
    if pending:
        periods = [reporting_period(d) for d in pending]
        rows, failed = scored_history(inputs, min(periods), max(periods), cfg)
        replace_periods(spark, table, rows, [p for p in periods if p not in failed])
        if digest:
            record_runs(spark, table, [d for d in pending if reporting_period(d) not in failed], digest)
        _fail_on(failed, periods)
    spark.catalog.refreshTable(table.name)
    return spark.table(table.name).select(*PUBLISHED_SCHEMA.fieldNames())


def publish_history(
    spark: SparkSession,
    inputs: Inputs,
    first: dt.date | str,
    last: dt.date | str,
    table: PublishedTable,
    cfg: PrimacyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Scores every period from `first` to `last` in one plan and replaces those partitions.

    Each partition ends as the monthly run for that period would leave it
    (a period without a holdings load ends empty). The whole result is
    staged before the table changes. A period with a zero normalisation
    range keeps what the table held and fails the call after the others are
    published; a rerun gives the same table. Returns the partitions from `first` to `last`.
    """
    first, last = as_date(first), as_date(last)
    periods = month_range(first, last)
    rows, failed = scored_history(inputs, first, last, cfg)
    replace_periods(spark, table, rows, [p for p in periods if p not in failed])
    _fail_on(failed, periods)
    return read_published_periods(spark, table, first, last)


def loaded_before(inputs: Inputs, cutoff: dt.date) -> Inputs:
    """The inputs as they stood at `cutoff` (midnight): event rows loaded later are left out."""
    limit = F.lit(cutoff).cast("timestamp_ntz")
    return inputs.replace(**{
        name: getattr(inputs, name).where(F.col("loaded_at") < limit) for name in EVENT_TABLES
    })


def best_by_customer(published: DataFrame, score: str, tier: str) -> DataFrame:
    """Each customer's highest score and the tier of that row."""
    return published.groupBy(F.col("customer_id").cast("bigint").alias("customer_id")).agg(
        F.max("primacy_score").alias(score), F.max_by("tier", "primacy_score").alias(tier)
    )


def compare_publications(first: DataFrame, final: DataFrame) -> DataFrame:
    """Customers whose best score or tier differs between two publications of a period.

    Both sides are reduced to one row per customer and stacked, so the
    comparison is one aggregation rather than a full outer join.
    """
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    a = best_by_customer(first, "first_score", "first_tier").select(
        "customer_id", "first_score", null_d.alias("final_score"), "first_tier", null_s.alias("final_tier")
    )
    b = best_by_customer(final, "final_score", "final_tier").select(
        "customer_id", null_d.alias("first_score"), "final_score", null_s.alias("first_tier"), "final_tier"
    )
    both = a.unionByName(b).groupBy("customer_id").agg(
        F.max("first_score").alias("first_score"), F.max("final_score").alias("final_score"),
        F.max("first_tier").alias("first_tier"), F.max("final_tier").alias("final_tier"),
    )
    same = F.col("first_score").eqNullSafe(F.col("final_score")) & F.col("first_tier").eqNullSafe(F.col("final_tier"))
    return both.where(~same)


def restatement(
    spark: SparkSession,
    inputs: Inputs,
    run_date: dt.date | str,
    table: PublishedTable,
    first_copy: str,
    cfg: PrimacyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publishes P as of the run date, keeps that publication, reruns over all rows and compares.

    The first run sees only event rows loaded before the run date; the rerun
    sees every row and replaces the period. `first_copy`, a folder that must
    not exist yet, keeps the first publication so the comparison survives
    the replacement.
    """
    run_date = as_date(run_date)
    first = monthly_run(spark, loaded_before(inputs, run_date), run_date, table, cfg, require_run_day=False)
    first.write.parquet(first_copy)
    kept = spark.read.schema(PUBLISHED_SCHEMA).parquet(first_copy)
    final = monthly_run(spark, inputs, run_date, table, cfg, require_run_day=False)
    return compare_publications(kept, final)
