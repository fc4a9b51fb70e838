"""Operational reports over the inputs and over the published primacy table.

All of them are grouped aggregates; none gathers a group of rows in one
task. Partial results combine inside each task before the shuffle, except
where transactions are told apart by their id.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainbank.config import BLANKS, DEFAULT_CONFIG, DebtRules, PrimacyConfig, Scorecard, SegmentRules, SpendRules, UsageRules
from mainbank.functions.dates import month_bucket, reporting_period
from mainbank.functions.scalars import NUMERIC, bucket_by_thresholds, cast_safe, contains_any_upper, trim_ws
from mainbank.operators.aggregates import rows_and_ids
from mainbank.operators.ranking import top_k_with_ties
from mainbank.operators.snapshots import trailing_months
from mainbank.plans import features as fx
from mainbank.schemas import FLAG_COLUMNS
from mainbank.sources.tables import Inputs

EVENT_TABLES = ("account_tx", "debit_tx", "card_tx", "online_tx")
CHANNEL_TABLES = (("debit", "debit_tx"), ("card", "card_tx"), ("online", "online_tx"))


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ------------------------------------------------------------ event loads

def late_arrival_report(inputs: Inputs, run_day: int = DEFAULT_CONFIG.run_day) -> DataFrame:
    """Per event table and month, rows loaded on or after that month's run (day `run_day` of the next month)."""
    rows = _stack([
        getattr(inputs, t).select(F.lit(t).alias("table_name"), month_bucket("tx_date").alias("month"), "loaded_at")
        for t in EVENT_TABLES
    ])
    cutoff = F.date_add(F.add_months(F.col("month"), 1), run_day - 1).cast("timestamp_ntz")
    out = rows.groupBy("table_name", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("loaded_at") >= cutoff, F.lit(1))).alias("late_rows"),
    )
    return out.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def duplicate_delivery_report(inputs: Inputs) -> DataFrame:
    """Per event table and month, rows that repeat an already delivered transaction."""
    rows = _stack([
        getattr(inputs, t).select(F.lit(t).alias("table_name"), month_bucket("tx_date").alias("month"), "tx_id")
        for t in EVENT_TABLES
    ])
    out = rows_and_ids(rows, ["table_name", "month"], "tx_id").withColumnRenamed("distinct_ids", "distinct_tx")
    return out.withColumn("repeated", F.col("rows") - F.col("distinct_tx"))


def _checks(table: str, agg_row: DataFrame, checks: list[str]) -> DataFrame:
    """Turns a one-row aggregate with one column per check into (table_name, check, bad_rows) rows."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in checks)
    return agg_row.selectExpr(f"'{table}' AS table_name", f"stack({len(checks)}, {pairs}) AS (`check`, bad_rows)")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _repeated(t: DataFrame) -> DataFrame:
    """One row: how many rows repeat an already delivered transaction."""
    return rows_and_ids(t, [], "tx_id").select((F.col("rows") - F.col("distinct_ids")).alias("repeated_delivery"))


def _conflicting(t: DataFrame, date_col: str) -> DataFrame:
    """Distinct rows beyond the first per date and customer; exact copies do not count."""
    per_key = t.distinct().groupBy(date_col, "customer_id").agg(F.count(F.lit(1)).alias("_k"))
    return per_key.agg(F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).alias("conflicting"))


def source_validation_report(inputs: Inputs, rules: SpendRules = DEFAULT_CONFIG.spend) -> DataFrame:
    """Rows the scoring rules drop, cannot parse or would double count, per table and check.

    Checks against another table first reduce the rows to one count per
    key (payer, category code), so a payer or code that carries a large
    share of the rows reaches the join as a single row.
    """
    account = inputs.account_tx.agg(
        _count_if(cast_safe("tx_code", NUMERIC).isNull()).alias("bad_code"),
        _count_if(cast_safe("account_no", NUMERIC).isNull()).alias("bad_account"),
    )

    customers = inputs.holdings.select(F.col("customer_id").alias("_known")).distinct()
    per_payer = inputs.online_tx.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    unknown = per_payer.join(customers, F.col("customer_id") == F.col("_known"), "left").agg(
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).alias("unknown_payer")
    )
    online_own = inputs.online_tx.agg(
        _count_if((F.col("message_type") == rules.online_void) & cast_safe("void_amount", NUMERIC).isNull()).alias("bad_void"),
    )

    codes = inputs.categories.select("category_code").distinct()
    text_codes = codes.select(F.col("category_code").cast("string").alias("_code_text"))
    per_text = inputs.debit_tx.groupBy(trim_ws("category_code", BLANKS).alias("_text")).agg(F.count(F.lit(1)).alias("_n"))
    debit_unmatched = per_text.join(text_codes, F.col("_text") == F.col("_code_text"), "left").agg(
        F.coalesce(F.sum(F.when(F.col("_code_text").isNull(), F.col("_n"))), F.lit(0)).alias("unmatched_category")
    )

    num_codes = codes.select(F.col("category_code").alias("_code"))
    per_code = inputs.card_tx.groupBy("category_code").agg(F.count(F.lit(1)).alias("_n"))
    card_unmatched = per_code.join(num_codes, F.col("category_code") == F.col("_code"), "left").agg(
        F.coalesce(F.sum(F.when(F.col("_code").isNull(), F.col("_n"))), F.lit(0)).alias("unmatched_category")
    )
    merchant = cast_safe("merchant_code", NUMERIC)
    card_own = inputs.card_tx.agg(
        _count_if(merchant.isNull() | merchant.isin(list(rules.card_excluded_merchants))).alias("excluded_merchant"),
    )

    return _stack([
        *(_checks(name, _repeated(getattr(inputs, name)), ["repeated_delivery"]) for name in EVENT_TABLES),
        _checks("account_tx", account, ["bad_code", "bad_account"]),
        _checks("online_tx", online_own, ["bad_void"]),
        _checks("online_tx", unknown, ["unknown_payer"]),
        _checks("debit_tx", debit_unmatched, ["unmatched_category"]),
        _checks("card_tx", card_unmatched, ["unmatched_category"]),
        _checks("card_tx", card_own, ["excluded_merchant"]),
        _checks("holdings", _conflicting(inputs.holdings, "load_date"), ["conflicting"]),
        _checks("income", _conflicting(inputs.income, "snapshot_month"), ["conflicting"]),
    ])


# ------------------------------------------------------- payments and use

def customer_channel_mix(inputs: Inputs, run_date: dt.date, rules: SpendRules = DEFAULT_CONFIG.spend) -> DataFrame:
    """Per customer, net spend in each channel over the three months and the number of channels used."""
    src = fx.SpendSources(inputs.debit_tx, inputs.card_tx, inputs.online_tx, inputs.categories, inputs.merchants)
    rows = fx.union_channels(fx.channel_rows(src, run_date, rules))

    def channel_sum(ch: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("channel") == ch, F.col("amount"))), F.lit(0)).cast("bigint")

    return rows.groupBy("customer_id").agg(
        channel_sum("debit").alias("debit_amount"),
        channel_sum("card").alias("card_amount"),
        channel_sum("online").alias("online_amount"),
        F.count_distinct("channel").cast("int").alias("channels"),
    )


def usage_code_mix(account_tx: DataFrame, rules: UsageRules = DEFAULT_CONFIG.usage) -> DataFrame:
    """Per month and numeric transaction code: postings, those that count as account use, and
    keyword-code postings dropped for their memo (or for having none).

    Reversals are left out, as the usage rules leave them out; a code that
    is not a number forms the NULL group. Reviewing this table shows what
    each code contributes before the code list is changed.
    """
    code = cast_safe("tx_code", NUMERIC)
    rows = account_tx.where(F.col("is_reversal") == F.lit(rules.not_reversal))
    dropped = (code == F.lit(rules.keyword_code)) & (
        F.col("memo").isNull() | contains_any_upper("memo", rules.excluded_keywords)
    )
    return rows.groupBy(month_bucket("tx_date").alias("month"), code.alias("code")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(F.when(fx.qualifies_as_usage(rules), F.lit(1))).alias("qualifying"),
        F.count(F.when(dropped, F.lit(1))).alias("keyword_dropped"),
    )


def debt_concentration_by_company(own_debt: DataFrame, rules: DebtRules = DEFAULT_CONFIG.debt) -> DataFrame:
    """Per month and company as reported: direct consumer debt, debtors, and the company's share of
    the month's group total.

    Company names are kept as reported, so variants such as `Banco` or a
    trailing space show up as their own rows, which the scorecard does not
    count. The share is over a month's few companies.
    """
    rows = fx.direct_consumer_debt(own_debt, rules)
    per_company = rows.groupBy("snapshot_month", "company").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("debtors"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount"),
    )
    month_total = F.sum("amount").over(Window.partitionBy("snapshot_month"))
    return per_company.withColumn(
        "share", F.when(month_total == 0, F.lit(None).cast("double")).otherwise(F.col("amount") / month_total)
    )


def merchant_override_audit(inputs: Inputs, run_date: dt.date, rules: SpendRules = DEFAULT_CONFIG.spend) -> DataFrame:
    """Spend and count the merchant override relabels, per month, channel and the category the lookup gave.

    Over the trailing window of the run date; lets an analyst check that
    the override moves only purchases it should.
    """
    p = reporting_period(run_date)

    def window(t: DataFrame) -> DataFrame:
        return trailing_months(t, "tx_date", p, rules.months)

    debit = fx.debit_spend_rows(window(inputs.debit_tx), inputs.categories, inputs.merchants, rules, with_lookup=True)
    card = fx.card_spend_rows(window(inputs.card_tx), inputs.categories, inputs.merchants, rules, with_lookup=True)
    rows = debit.withColumn("channel", F.lit("debit")).unionByName(card.withColumn("channel", F.lit("card")))
    return (
        rows.where(F.col("overridden"))
        .groupBy("month", "channel", F.col("lookup_category").alias("original_category"))
        .agg(F.sum("amount").cast("bigint").alias("amount"), F.sum("tx_count").cast("bigint").alias("tx_count"))
    )


def category_spend_ranking(inputs: Inputs, run_date: dt.date, k: int = 10, rules: SpendRules = DEFAULT_CONFIG.spend) -> DataFrame:
    """Top `k` management categories by net spend per month across channels (ties share a rank)."""
    src = fx.SpendSources(inputs.debit_tx, inputs.card_tx, inputs.online_tx, inputs.categories, inputs.merchants)
    rows = fx.union_channels(fx.channel_rows(src, run_date, rules)).where(F.col("category").isNotNull())
    totals = rows.groupBy("month", "category").agg(F.sum("amount").cast("bigint").alias("total"))
    ranked = top_k_with_ties(totals, ["month"], "total", k)
    return ranked.select("month", "category", "total", "rank")


def top_accounts_by_postings(account_tx: DataFrame, k: int = 5) -> DataFrame:
    """The `k` busiest stored account numbers per month by postings (ties share a rank)."""
    postings = (
        account_tx.where(F.col("account_no").isNotNull())
        .groupBy(month_bucket("tx_date").alias("month"), "account_no")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    ranked = top_k_with_ties(postings, ["month"], "postings", k)
    return ranked.select("month", "account_no", "postings", "rank")


def holdings_product_penetration(holdings: DataFrame) -> DataFrame:
    """Per load, distinct customers and distinct holders of each product.

    Reduced to one row per load and customer first, so the eleven distinct
    counts become plain sums instead of eleven expanded copies of the rows.
    """
    per_customer = holdings.groupBy("load_date", "customer_id").agg(
        *[F.max(F.when(F.col(c) >= 1, F.lit(1)).otherwise(F.lit(0))).alias(c) for c in FLAG_COLUMNS]
    )
    return per_customer.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("customers"), *[F.sum(c).cast("bigint").alias(c) for c in FLAG_COLUMNS]
    )


def approx_monthly_active_payers(inputs: Inputs, relative_sd: float = 0.005) -> DataFrame:
    """Approximate distinct paying customers per month and channel (HyperLogLog++ sketches)."""
    rows = _stack([
        getattr(inputs, t).select(month_bucket("tx_date").alias("month"), F.lit(ch).alias("channel"), "customer_id")
        for ch, t in CHANNEL_TABLES
    ])
    return rows.groupBy("month", "channel").agg(
        F.approx_count_distinct("customer_id", relative_sd).alias("payers")
    )


def unrecorded_salary_accounts(inputs: Inputs, run_date: dt.date, cfg: PrimacyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers with a salary posting in every month of the window whose holdings record no salary deposit.

    Postings are counted once however often they were delivered, and reduced to one row per account
    and month before they meet the owners.
    """
    rules = cfg.usage
    salary = (
        (F.col("is_reversal") == F.lit(rules.not_reversal))
        & (cast_safe("tx_code", NUMERIC) == F.lit(rules.keyword_code))
        & contains_any_upper("memo", rules.salary_keywords)
    )
    postings = trailing_months(inputs.account_tx, "tx_date", reporting_period(run_date), rules.months).where(salary)
    account = cast_safe("account_no", NUMERIC).alias("account")
    monthly = postings.select("tx_id", account, "tx_date", "amount").dropDuplicates(["tx_id"]).groupBy("account", month_bucket("tx_date").alias("month")).agg(
        F.count("*").alias("postings"), F.sum("amount").alias("amount"), F.max("tx_date").alias("last_date")
    )
    owners = fx.contract_snapshot(inputs.contracts, run_date, rules).where("customer_id is not null").select(account, "customer_id").distinct()
    paid = monthly.join(owners, "account").groupBy("customer_id").agg(
        F.sum("postings").alias("postings"), F.sum("amount").alias("amount"), F.max("last_date").alias("last_date"), F.count_distinct("month").alias("months")
    )
    recorded = fx.holdings_features(inputs.holdings, run_date, cfg).groupBy("customer_id").agg(F.max("salary_deposit").alias("recorded"))
    unrecorded = recorded.where(F.coalesce("recorded", F.lit(0)) == 0).select("customer_id")
    return paid.where(F.col("months") == rules.months).join(unrecorded, "customer_id").drop("months")


# ------------------------------------------------------- published table

def tier_distribution(published: DataFrame) -> DataFrame:
    """Rows, distinct customers and mean score per published period and tier."""
    return published.groupBy("period", "tier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.avg("primacy_score").alias("avg_score"),
    )


def customer_tiers(published: DataFrame) -> DataFrame:
    """(period, customer_id, tier): the tier of each customer's highest-scoring row in a period."""
    return published.groupBy("period", "customer_id").agg(F.max_by("tier", "primacy_score").alias("tier"))


def tier_pairs(before: DataFrame, now: DataFrame, absent: str = "NONE") -> DataFrame:
    """(period, customer_id, from_tier, to_tier) of customers in either table (period, customer_id, tier).

    Both are stacked and one aggregation pairs them up; no outer join is needed.
    """
    null = F.lit(None).cast("string")
    stacked = before.select("period", "customer_id", F.col("tier").alias("from_tier"), null.alias("to_tier")).unionByName(
        now.select("period", "customer_id", null.alias("from_tier"), F.col("tier").alias("to_tier"))
    )
    return stacked.groupBy("period", "customer_id").agg(
        F.coalesce(F.max("from_tier"), F.lit(absent)).alias("from_tier"), F.coalesce(F.max("to_tier"), F.lit(absent)).alias("to_tier")
    )


def tier_migration(published: DataFrame, first: dt.date, last: dt.date, absent: str = "NONE") -> DataFrame:
    """Customers moving from each tier in P - 1 month to each tier in P, for P in [first, last]."""
    tiers = customer_tiers(published)
    pairs = tier_pairs(tiers.withColumn("period", F.add_months("period", 1)), tiers, absent)
    pairs = pairs.where(F.col("period").between(F.lit(first), F.lit(last)))
    return pairs.groupBy("period", "from_tier", "to_tier").agg(F.count(F.lit(1)).alias("customers"))


def primacy_by_segment(
    published: DataFrame, rules: SegmentRules = DEFAULT_CONFIG.segments, sc: Scorecard = DEFAULT_CONFIG.scorecard
) -> DataFrame:
    """Per published period, income band, number of core products held and tier: rows, distinct
    customers and mean score.

    Income 0 in the published table means unknown and gets its own band.
    Core products add the stored flags, so a flag of 2 counts twice, as in
    the score itself.
    """
    band = F.when(F.col("income") == 0, F.lit(rules.unknown_income_label)).otherwise(
        bucket_by_thresholds("income", rules.income_cuts, rules.income_labels)
    )
    core = reduce(lambda a, b: a + b, [F.col(c) for c in sc.core_products]).cast("int")
    return published.groupBy("period", band.alias("income_band"), core.alias("core_products"), "tier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.avg("primacy_score").alias("avg_score"),
    )


DRIFT_FEATURES: tuple[str, ...] = (
    "account_tx_avg", "payment_tx_avg", "category_avg", "spend_avg", "share_of_debt", "share_of_wallet",
    "primacy_score",
)


def feature_drift_by_period(published: DataFrame, features: tuple[str, ...] = DRIFT_FEATURES) -> DataFrame:
    """Per published period and feature: rows, mean, sample standard deviation and rows at zero.

    A shifted input (a missing load, a changed code list) shows as a jump
    in one feature from one period to the next before anyone reads scores.
    """
    long = published.select("period", *[F.col(f).cast("double").alias(f) for f in features]).unpivot(
        ["period"], list(features), "feature", "value"
    )
    return long.groupBy("period", "feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.count(F.when(F.col("value") == 0, F.lit(1))).alias("zero_rows"),
    )


PERCENTILES = (("p10", 0.10), ("p25", 0.25), ("p50", 0.50), ("p75", 0.75), ("p90", 0.90))


def score_percentiles_approx(published: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles and quartiles of the primacy score per period (mergeable sketches)."""
    q = published.groupBy("period").agg(
        F.percentile_approx("primacy_score", [p for _, p in PERCENTILES], accuracy).alias("_q")
    )
    return q.select("period", *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(PERCENTILES)])
