"""Single-operator jobs over the raw input tables.

Each job applies one operator of the scoring rules to a whole input table,
so the operator can be checked, profiled and reused on its own. All take
(spark, folder of inputs) and return a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mainbank.config import DEFAULT_CONFIG
from mainbank.functions.dates import DEFAULT_RUN_DATE, month_bucket, reporting_period
from mainbank.functions.scalars import NUMERIC, cast_safe, cast_strict, contains_any_upper, trim_ws, zero_if_null
from mainbank.operators import aggregates as agg
from mainbank.operators.joins import join_lookup, join_salted, join_text_key, membership_flag
from mainbank.operators.snapshots import lagged_month, trailing_months
from mainbank.plans import features as fx
from mainbank.schemas import FLAG_COLUMNS
from mainbank.sources.tables import read_table

USAGE = DEFAULT_CONFIG.usage
SPEND = DEFAULT_CONFIG.spend
DEBT = DEFAULT_CONFIG.debt


# ------------------------------------------------------------------ scans

def scan_latest_snapshot(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Contracts of the latest load in the two months up to the period, if fresh enough."""
    return fx.contract_snapshot(read_table(spark, data_dir, "contracts"), run_date, USAGE)


def scan_lagged_month(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The group-debt report dated one month before the period."""
    return lagged_month(read_table(spark, data_dir, "own_debt"), "snapshot_month", reporting_period(run_date), DEBT.lag_months)


def scan_trailing_months(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Credit-card purchases of the three whole months ending with the period."""
    return trailing_months(read_table(spark, data_dir, "card_tx"), "tx_date", reporting_period(run_date), SPEND.months)


# ---------------------------------------------------------------- filters

def filter_compare(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Direct consumer-credit rows of the group-debt report one month before the period."""
    return fx.direct_consumer_debt(scan_lagged_month(spark, data_dir, run_date), DEBT)


def filter_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account postings whose transaction code is one of the usage codes."""
    t = read_table(spark, data_dir, "account_tx")
    return t.where(cast_safe("tx_code", NUMERIC).isin(list(USAGE.tx_codes)))


def filter_denylist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card purchases at numeric merchant codes outside the excluded list."""
    t = read_table(spark, data_dir, "card_tx")
    code = cast_safe("merchant_code", NUMERIC)
    return t.where(code.isNotNull() & ~code.isin(list(SPEND.card_excluded_merchants)))


def filter_keyword_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-139 postings whose memo has none of the excluded keywords (a NULL memo is dropped)."""
    t = read_table(spark, data_dir, "account_tx")
    return t.where(
        (cast_safe("tx_code", NUMERIC) == USAGE.keyword_code)
        & F.col("memo").isNotNull()
        & ~contains_any_upper("memo", USAGE.excluded_keywords)
    )


# ------------------------------------------------------------ projections

def project_threshold_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insurance and account-autopay flags of every holdings row."""
    h = fx.with_derived_flags(read_table(spark, data_dir, "holdings"))
    return h.select("load_date", "customer_id", "insurance", "account_autopay")


def project_null_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings rows with missing product flags replaced by 0."""
    h = read_table(spark, data_dir, "holdings")
    return h.select("load_date", "customer_id", *[zero_if_null(c).alias(c) for c in FLAG_COLUMNS])


def project_value_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of every online payment message from its merchant name."""
    t = read_table(spark, data_dir, "online_tx")
    return t.select("tx_id", fx.online_merchant_category(SPEND).alias("category"))


def project_signed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed amount and count of every sale, reversal and void message."""
    t = read_table(spark, data_dir, "online_tx").where(
        F.col("message_type").isin(SPEND.online_sale, SPEND.online_reversal, SPEND.online_void)
    )
    return t.select(
        "tx_id",
        fx.online_signed_amount(SPEND).cast("bigint").alias("signed_amount"),
        fx.online_signed_count(SPEND).cast("int").alias("signed_count"),
    )


# ------------------------------------------------------------------ joins

def join_inner_numeric_key(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Owner of every account posting through the chosen contract load, by numeric account number.

    The postings of one account, such as a clearing account, are dealt over
    several tasks.
    """
    tx = read_table(spark, data_dir, "account_tx").select(
        "tx_id", "account_no", cast_safe("account_no", NUMERIC).alias("_acct")
    ).where(F.col("_acct").isNotNull())
    owners = scan_latest_snapshot(spark, data_dir, run_date).select(
        cast_safe("account_no", NUMERIC).alias("_acct"), "customer_id"
    ).where(F.col("_acct").isNotNull())
    return join_salted(tx, owners, "_acct", spread="tx_id").select("tx_id", "account_no", "customer_id")


def join_left_text_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Management category of every debit purchase, matching the trimmed code text."""
    t = read_table(spark, data_dir, "debit_tx").select("tx_id", "category_code")
    cats = read_table(spark, data_dir, "categories")
    return join_text_key(t, cats, "category_code", "category_code").select("tx_id", "category_code", "category")


def join_left_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Management category of every card purchase by numeric category code."""
    t = read_table(spark, data_dir, "card_tx").select("tx_id", "category_code")
    return join_lookup(t, read_table(spark, data_dir, "categories"), "category_code").select(
        "tx_id", "category_code", "category"
    )


def join_membership_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-improvement override of card purchases whose code carries a merchant named EASY."""
    t = read_table(spark, data_dir, "card_tx").select("tx_id", "category_code")
    codes = fx.override_codes(read_table(spark, data_dir, "merchants"), SPEND)
    flagged = membership_flag(t, F.col("category_code"), codes, "code", "_override")
    return flagged.select(
        "tx_id", F.when(F.col("_override"), F.lit(SPEND.override_category)).alias("override")
    )


# ------------------------------------------------------------- aggregates

def agg_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total reported system debt and row count per customer and snapshot month."""
    t = read_table(spark, data_dir, "system_debt")
    return t.groupBy("snapshot_month", "customer_id").agg(
        F.coalesce(F.sum("consumer_debt"), F.lit(0)).cast("bigint").alias("total_debt"),
        F.count(F.lit(1)).alias("row_count"),
    )


def agg_conditional_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group debt pivoted into one amount column per company, per customer and month."""
    return agg.conditional_sums(
        read_table(spark, data_dir, "own_debt"), ["snapshot_month", "customer_id"], "company", "amount",
        [("BANCO", "banco"), ("CMR", "cmr"), ("OTRO", "otro")],
    ).select(
        "snapshot_month", "customer_id",
        *[F.col(c).cast("bigint").alias(c) for c in ("banco", "cmr", "otro")],
    )


def agg_monthly_sum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting count and total per stored account number and month, clearing account included."""
    t = read_table(spark, data_dir, "account_tx")
    return t.groupBy("account_no", month_bucket("tx_date").alias("month")).agg(
        F.count(F.lit(1)).alias("postings"), F.sum("amount").cast("bigint").alias("total")
    )


def agg_signed_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net debit spend and count per customer and month, reversals subtracted, all dates."""
    t = read_table(spark, data_dir, "debit_tx").where(F.col("last_step").isin(*SPEND.debit_steps))
    rev = F.col("last_step") == F.lit(SPEND.debit_reversal_step)
    return agg.signed_net(
        t.withColumn("month", month_bucket("tx_date")), ["month", "customer_id"],
        F.when(rev, -F.col("amount")).otherwise(F.col("amount")),
        F.when(rev, F.lit(-1)).otherwise(F.lit(1)),
        "net_amount", "net_count",
    )


def agg_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category codes and rows per cardholder and month."""
    t = read_table(spark, data_dir, "card_tx")
    return t.groupBy(month_bucket("tx_date").alias("month"), "customer_id").agg(
        F.count_distinct("category_code").alias("categories"), F.count(F.lit(1)).alias("rows")
    )


def agg_active_month_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average monthly debit purchase count per customer over the months with purchases."""
    t = read_table(spark, data_dir, "debit_tx")
    monthly = t.groupBy("customer_id", month_bucket("tx_date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    return monthly.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("active_months"), F.avg("n").alias("avg_monthly")
    )


def agg_distinct_rows(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Distinct rows of the month's last holdings load (NULLs compare equal)."""
    return fx.holdings_snapshot(read_table(spark, data_dir, "holdings"), run_date).distinct()


# ---------------------------------------------------------- sort and dates

def sort_multi_key(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Monthly qualifying usage counts ordered by customer ascending, then count descending."""
    monthly = fx.monthly_account_usage(
        read_table(spark, data_dir, "account_tx"), read_table(spark, data_dir, "contracts"), run_date, USAGE
    )
    return monthly.select("customer_id", "month", F.col("n").cast("bigint").alias("n")).orderBy(
        F.col("customer_id").asc_nulls_first(), F.col("n").desc()
    )


def date_month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar month of every card purchase."""
    t = read_table(spark, data_dir, "card_tx")
    return t.select("tx_id", "tx_date", month_bucket("tx_date").alias("month"))


# ------------------------------------------------------ casts and strings

def cast_safe_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric value of every account transaction code; NULL for anything that is not a number."""
    t = read_table(spark, data_dir, "account_tx")
    return t.select("tx_id", "tx_code", cast_safe("tx_code", NUMERIC).alias("code_num"))


def cast_strict_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric value of every contract account number; a value that is not a number fails the job."""
    t = read_table(spark, data_dir, "contracts")
    return t.select("account_no", cast_strict("account_no", "decimal(38,0)", "account_no").alias("account_num"))


def string_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debit category codes without surrounding spaces, tabs and line breaks."""
    t = read_table(spark, data_dir, "debit_tx")
    return t.select("tx_id", "category_code", trim_ws("category_code").alias("trimmed"))


def string_upper_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes that carry a merchant named EASY, in any case."""
    return fx.override_codes(read_table(spark, data_dir, "merchants"), SPEND).select(
        F.col("code").alias("category_code")
    )


# -------------------------------------------------------------- arithmetic

def math_materiality(spark: SparkSession, data_dir: str) -> DataFrame:
    """System debt per customer and month in pesos, totals below materiality set to 0."""
    out = fx.system_debt_totals(read_table(spark, data_dir, "system_debt"), ["snapshot_month", "customer_id"], DEBT)
    return out.withColumnRenamed("system_debt", "debt_pesos")


def math_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reported income clamped into the scorecard's range; NULL stays NULL."""
    t = read_table(spark, data_dir, "income")
    return t.select("snapshot_month", "customer_id", fx.clamp_income(t, DEFAULT_CONFIG.income).alias("income"))
