"""Feature and scoring jobs over a folder of input tables.

Every job takes a SparkSession and the folder that holds the inputs
(`<folder>/<table>.parquet`) and returns a lazy DataFrame; run dates default
to 2024-04-04, which scores March 2024.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mainbank.config import DEFAULT_CONFIG, PrimacyConfig
from mainbank.functions.dates import DEFAULT_RUN_DATE
from mainbank.functions.scalars import zero_if_null
from mainbank.plans import features as fx
from mainbank.plans import history
from mainbank.plans import scoring as sc
from mainbank.schemas import FLAG_COLUMNS
from mainbank.sources.storage import kept
from mainbank.sources.tables import Inputs, read_table

# Reporting periods covered by the event data: October 2023 to June 2024.
FIRST_PERIOD = dt.date(2023, 10, 1)
LAST_PERIOD = dt.date(2024, 6, 1)


def _spend(spark: SparkSession, data_dir: str) -> fx.SpendSources:
    return fx.SpendSources(*(read_table(spark, data_dir, t) for t in ("debit_tx", "card_tx", "online_tx", "categories", "merchants")))


def feature_holdings(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The scored population of the month with its product flags."""
    return fx.holdings_features(read_table(spark, data_dir, "holdings"), run_date)


def feature_system_debt(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """System-wide consumer debt per customer one month before the period, in pesos."""
    return fx.system_debt_feature(read_table(spark, data_dir, "system_debt"), run_date)


def feature_own_debt(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Consumer debt with the bank and with the card company one month before the period."""
    return fx.own_debt_feature(read_table(spark, data_dir, "own_debt"), run_date)


def feature_account_usage(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Average monthly qualifying account postings per customer, floored and capped at 20."""
    return fx.account_usage_feature(
        read_table(spark, data_dir, "account_tx"), read_table(spark, data_dir, "contracts"), run_date
    )


def feature_income(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Clamped income at the period, one row per source row."""
    return fx.income_feature(read_table(spark, data_dir, "income"), run_date)


def _channel_rows(spark: SparkSession, data_dir: str, run_date: dt.date) -> dict[str, DataFrame]:
    return fx.channel_rows(_spend(spark, data_dir), run_date)


def spend_debit(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Net debit-card spend per month, customer and category over the three months."""
    return fx.net_spend(_channel_rows(spark, data_dir, run_date)["debit"])


def spend_card(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Net credit-card spend per month, cardholder and category over the three months."""
    return fx.net_spend(_channel_rows(spark, data_dir, run_date)["card"])


def spend_online(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Net online-button spend per month, payer and merchant category over the three months."""
    return fx.net_spend(_channel_rows(spark, data_dir, run_date)["online"])


def union_channels(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The three channels' net spend tables stacked, with a channel column."""
    rows = _channel_rows(spark, data_dir, run_date)
    return fx.union_channels({ch: fx.net_spend(df) for ch, df in rows.items()})


def feature_payments(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Average monthly category breadth, net spend and capped net count per customer."""
    rows = _channel_rows(spark, data_dir, run_date)
    stacked = rows["debit"].unionByName(rows["card"]).unionByName(rows["online"])
    return fx.payments_feature(stacked).select("customer_id", "category_avg", "spend_avg", "payment_tx_avg")


def metric_share_of_debt(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Share of each scored customer's system-wide debt that is held with the group."""
    scored = feature_holdings(spark, data_dir, run_date).select("customer_id").distinct()
    joined = scored.join(feature_system_debt(spark, data_dir, run_date), "customer_id", "left").join(
        feature_own_debt(spark, data_dir, run_date), "customer_id", "left"
    )
    filled = joined.select("customer_id", *[zero_if_null(c).alias(c) for c in ("system_debt", "bank_debt", "card_debt")])
    return filled.select("customer_id", fx.share_of_debt().alias("share_of_debt"))


def metric_share_of_wallet(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Average net monthly spend of each scored customer as a share of income."""
    scored = feature_holdings(spark, data_dir, run_date).select("customer_id").distinct()
    pairs = (
        scored.join(feature_income(spark, data_dir, run_date), "customer_id", "left")
        .select("customer_id", F.coalesce(F.col("income"), F.lit(0.0)).alias("income"))
        .distinct()
    )
    spend = feature_payments(spark, data_dir, run_date).select("customer_id", "spend_avg")
    joined = pairs.join(spend, "customer_id", "left").withColumn(
        "spend_avg", F.coalesce(F.col("spend_avg"), F.lit(0.0))
    )
    return joined.select("customer_id", "income", fx.share_of_wallet().alias("share_of_wallet"))


def normalization_bounds(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Minimum and maximum of the three normalised features over their whole populations."""
    return sc.normalization_bounds(
        feature_account_usage(spark, data_dir, run_date), feature_payments(spark, data_dir, run_date)
    )


def math_min_max_normalize(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Average account usage min-max normalised over its own population; a zero range fails."""
    usage = kept(feature_account_usage(spark, data_dir, run_date), "usage")
    row = usage.agg(F.min("account_tx_avg").alias("lo"), F.max("account_tx_avg").alias("hi")).first()
    if row["lo"] is not None and row["lo"] == row["hi"]:
        raise sc.DegenerateRangeError(f"account_tx_avg has a zero normalisation range ({row['lo']})")
    return usage.select("customer_id", sc.min_max_normalize("account_tx_avg", row["lo"], row["hi"]).alias("account_tx_norm"))


def feature_matrix(
    spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE, cfg: PrimacyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """All features joined onto the scored population, zero-filled, with shares and normalised features."""
    return sc.matrix_for(Inputs.read(spark, data_dir), run_date, cfg)


def score_components(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The four sub-scores of every feature-matrix row."""
    scored = sc.score_components(feature_matrix(spark, data_dir, run_date))
    return scored.select("customer_id", "holdings_score", "debt_score", "usage_score", "payments_score")


def score_total(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The overall primacy score of every feature-matrix row."""
    return sc.score_total(feature_matrix(spark, data_dir, run_date)).select("customer_id", "primacy_score")


def score_tier(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Primacy score and tier of every feature-matrix row."""
    scored = sc.score_tier(sc.score_total(feature_matrix(spark, data_dir, run_date)))
    return scored.select("customer_id", "primacy_score", "tier")


def conform_published_schema(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Scored rows in the published 34-column layout and types, not written anywhere."""
    return sc.published_rows(Inputs.read(spark, data_dir), run_date)


def holdings_score_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-holdings score of every customer row of every holdings load."""
    h = fx.with_derived_flags(read_table(spark, data_dir, "holdings"))
    filled = h.select("load_date", "customer_id", *[zero_if_null(c).alias(c) for c in FLAG_COLUMNS], "insurance", "account_autopay")
    return filled.select("load_date", "customer_id", sc.holdings_score().alias("holdings_score"))


def share_of_debt_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of each debtor's system-wide consumer debt held with the group.

    Both sides are reduced to month and customer, stacked and grouped, which
    keeps NULL customers as one group and needs no outer join.
    """
    keys = ["snapshot_month", "customer_id"]
    system = fx.system_debt_totals(read_table(spark, data_dir, "system_debt"), keys)
    own = fx.own_debt_totals(fx.direct_consumer_debt(read_table(spark, data_dir, "own_debt")), keys)
    null = F.lit(None).cast("bigint")
    stacked = system.select(*keys, "system_debt", null.alias("group_debt")).unionByName(
        own.select(*keys, null.alias("system_debt"), (F.col("bank_debt") + F.col("card_debt")).alias("group_debt"))
    )
    both = stacked.groupBy(*keys).agg(
        F.coalesce(F.max("system_debt"), F.lit(0)).cast("bigint").alias("system_debt"),
        F.coalesce(F.max("group_debt"), F.lit(0)).cast("bigint").alias("group_debt"),
    )
    return both.withColumn("share_of_debt", fx.share_within_unit(F.col("group_debt"), F.col("system_debt")))


# ------------------------------------------------------- many periods at once

def usage_by_period(
    spark: SparkSession, data_dir: str, first: dt.date = FIRST_PERIOD, last: dt.date = LAST_PERIOD,
    cfg: PrimacyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Average monthly account usage per customer for every period from `first` to `last`, in one pass."""
    return history.account_usage_by_period(
        read_table(spark, data_dir, "account_tx"), read_table(spark, data_dir, "contracts"), first, last, cfg.usage
    )


def payments_by_period(
    spark: SparkSession, data_dir: str, first: dt.date = FIRST_PERIOD, last: dt.date = LAST_PERIOD,
    cfg: PrimacyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Payment breadth, spend and count per customer for every period from `first` to `last`, in one pass."""
    return history.payments_by_period(_spend(spark, data_dir), first, last, cfg.spend)
