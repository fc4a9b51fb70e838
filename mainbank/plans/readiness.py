"""Which sources a monthly run finds complete, judged from the dates of their rows alone."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainbank.config import DEFAULT_CONFIG, PrimacyConfig
from mainbank.functions.dates import month_bucket
from mainbank.plans.history import contract_loads_by_period, first_seen, holdings_loads_by_period, periods_of_month
from mainbank.schemas import EVENT_TABLES, SNAPSHOT_TABLES
from mainbank.sources.tables import Inputs


def snapshots_used(inputs: Inputs, name: str, first: dt.date, last: dt.date, cfg: PrimacyConfig = DEFAULT_CONFIG) -> DataFrame:
    """(period, used_date, rows): the load or monthly snapshot that each period's run reads; periods without one are left out."""
    table = getattr(inputs, name)
    date = "load_date" if "load_date" in table.columns else "snapshot_month"
    # From here on there is one row per date, however many customers a load has.
    dates = table.groupBy(date).agg(F.count("*").alias("rows"))
    if name == "holdings":
        used = dates.join(holdings_loads_by_period(dates, first, last, cfg.run_day, cfg.holdings_max_age_days), date)
    elif name == "contracts":
        used = dates.join(contract_loads_by_period(dates, first, last, cfg.usage), date)
    else:
        used = dates.withColumn("period", F.add_months(date, 0 if name == "income" else cfg.debt.lag_months))
    return used.select("period", F.col(date).alias("used_date"), "rows")


def events_used(inputs: Inputs, name: str, cfg: PrimacyConfig = DEFAULT_CONFIG) -> DataFrame:
    """(period, used_date, rows, days): the latest date, rows and distinct dates of the events that each period's run reads."""
    # One row per date and first run that sees it, before dates are repeated for the periods that read them.
    dates = getattr(inputs, name).groupBy("tx_date", first_seen(cfg.run_day).alias("seen")).agg(F.count("*").alias("rows"))
    read = dates.withColumn("period", periods_of_month(month_bucket("tx_date"), cfg.usage.months)).filter("period >= seen")
    return read.groupBy("period").agg(F.max("tx_date").alias("used_date"), F.sum("rows").alias("rows"), F.count_distinct("tx_date").alias("days"))


def source_readiness(inputs: Inputs, first: dt.date, last: dt.date, cfg: PrimacyConfig = DEFAULT_CONFIG) -> DataFrame:
    """(period, table_name, used_date, rows, missing_days, ready) for every period and source.

    A run scores zeros for a source that it finds empty, and says nothing. Here such a source has no
    used_date. A source of events is ready only if every day of the months that the run reads has rows
    that were loaded before the run.
    """
    snapshots = [snapshots_used(inputs, n, first, last, cfg).select(F.lit(n).alias("table_name"), "*", F.lit(None).cast("long").alias("days")) for n in SNAPSHOT_TABLES]
    events = [events_used(inputs, n, cfg).select(F.lit(n).alias("table_name"), "*") for n in EVENT_TABLES]
    used = reduce(DataFrame.unionByName, snapshots + events)

    periods = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("period")
    runs = inputs.holdings.sparkSession.range(1).select(periods)
    runs = runs.select("period", F.explode(F.array(*map(F.lit, SNAPSHOT_TABLES + EVENT_TABLES))).alias("table_name"))
    expected = F.datediff(F.last_day("period"), F.add_months("period", 1 - cfg.usage.months)) + 1
    missing = F.when(F.col("table_name").isin(*EVENT_TABLES), expected - F.coalesce("days", F.lit(0))).otherwise(0).cast("int")
    return runs.join(used, ["period", "table_name"], "left").withColumn("missing_days", missing).select(
        "period", "table_name", "used_date", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "missing_days",
        (F.col("used_date").isNotNull() & (F.col("missing_days") == 0)).alias("ready"),
    )
