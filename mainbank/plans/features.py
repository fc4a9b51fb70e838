"""Per-customer features of the primacy scorecard.

Each function takes input DataFrames and a run date and returns a lazy
DataFrame. The reporting period P is the first day of the month before the
run date. Features are reduced to customer grain before anything is joined,
and rows are combined inside each task before every shuffle, so a hot key
(a clearing account, a placeholder customer) never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainbank.config import DEFAULT_CONFIG, DebtRules, IncomeRules, PrimacyConfig, SpendRules, UsageRules
from mainbank.functions.dates import add_months, as_date, month_bucket, month_end, reporting_period
from mainbank.functions.scalars import (
    NUMERIC,
    cap_floor,
    cast_safe,
    clamp,
    contains_any_upper,
    materiality,
    numeric_value,
    share_capped,
    share_within_unit,
    threshold_flag,
    trim_ws,
    upper_equals,
    value_map,
    zero_if_null,
)
from mainbank.operators.joins import join_lookup, join_text_key, membership_flag
from mainbank.operators.snapshots import lagged_month, latest_snapshot, trailing_months
from mainbank.schemas import FLAG_COLUMNS, POLICY_COLUMNS

SPEND_COLUMNS = ("month", "customer_id", "category", "amount", "tx_count")


# ---------------------------------------------------------------- holdings

def holdings_snapshot(holdings: DataFrame, run_date: dt.date, max_age_days: int = 60) -> DataFrame:
    """All rows of the month's last holdings load, if it is recent enough."""
    run_date = as_date(run_date)
    p = reporting_period(run_date)
    return latest_snapshot(
        holdings, "load_date", p, month_end(p), not_before=run_date - dt.timedelta(days=max_age_days)
    )


def with_derived_flags(holdings: DataFrame) -> DataFrame:
    """Adds `insurance` (the three policy counts add up to at least 1) and
    `account_autopay` (at least one active autopay); a NULL operand gives 0."""
    return holdings.withColumns({
        "insurance": threshold_flag(POLICY_COLUMNS),
        "account_autopay": threshold_flag(["active_autopays"]),
    })


def holdings_features(holdings: DataFrame, run_date: dt.date, cfg: PrimacyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The scored population: one row per row of the month's last load, flags as stored."""
    snap = with_derived_flags(holdings_snapshot(holdings, run_date, cfg.holdings_max_age_days))
    return snap.select("load_date", "customer_id", *FLAG_COLUMNS, "insurance", "account_autopay")


# -------------------------------------------------------------------- debt

def system_debt_totals(system_debt: DataFrame, keys: list[str], rules: DebtRules = DebtRules()) -> DataFrame:
    """Consumer debt per key in pesos: sums below materiality become 0, then x1000."""
    s = F.coalesce(F.sum("consumer_debt"), F.lit(0))
    return system_debt.groupBy(*keys).agg(
        materiality(s, rules.materiality, rules.system_scale).cast("bigint").alias("system_debt")
    )


def system_debt_feature(system_debt: DataFrame, run_date: dt.date, rules: DebtRules = DebtRules()) -> DataFrame:
    p = reporting_period(run_date)
    return system_debt_totals(lagged_month(system_debt, "snapshot_month", p, rules.lag_months), ["customer_id"], rules)


def direct_consumer_debt(own_debt: DataFrame, rules: DebtRules = DebtRules()) -> DataFrame:
    """Rows for direct debtors of consumer credit; a NULL type drops the row."""
    return own_debt.where(
        (F.col("debtor_type") == rules.direct_debtor) & (F.col("credit_type") == rules.consumer_credit)
    )


def own_debt_totals(own_debt: DataFrame, keys: list[str], rules: DebtRules = DebtRules()) -> DataFrame:
    """Debt with the bank and with the card company per key, each 0 below materiality."""
    def company_sum(company: str) -> F.Column:
        s = F.coalesce(
            F.sum(F.when(F.col("company") == F.lit(company), F.col("amount")).otherwise(F.lit(0))), F.lit(0)
        )
        return materiality(s, rules.materiality).cast("bigint")

    return own_debt.groupBy(*keys).agg(
        company_sum(rules.bank_company).alias("bank_debt"),
        company_sum(rules.card_company).alias("card_debt"),
    )


def own_debt_feature(own_debt: DataFrame, run_date: dt.date, rules: DebtRules = DebtRules()) -> DataFrame:
    p = reporting_period(run_date)
    rows = direct_consumer_debt(lagged_month(own_debt, "snapshot_month", p, rules.lag_months), rules)
    return own_debt_totals(rows, ["customer_id"], rules)


# ----------------------------------------------------------- account usage

def qualifies_as_usage(rules: UsageRules = UsageRules()) -> F.Column:
    """Not a reversal, and a usage code; or code 139 whose memo has none of the keywords.

    Codes are compared by numeric value ('046' is 46); text that is not a
    number never qualifies, nor does a code-139 posting without a memo.
    """
    code = cast_safe("tx_code", NUMERIC)
    memo_ok = F.col("memo").isNotNull() & ~contains_any_upper("memo", rules.excluded_keywords)
    return (F.col("is_reversal") == F.lit(rules.not_reversal)) & (
        code.isin(list(rules.tx_codes)) | ((code == F.lit(rules.keyword_code)) & memo_ok)
    )


def contract_snapshot(contracts: DataFrame, run_date: dt.date, rules: UsageRules = UsageRules()) -> DataFrame:
    """Account owners of the latest contract load in [P - 2 months, P], if not older than P - 60 days."""
    p = reporting_period(run_date)
    return latest_snapshot(
        contracts, "load_date", add_months(p, 1 - rules.months), p,
        not_before=p - dt.timedelta(days=rules.contract_max_age_days),
    )


def postings_per_account_month(account_tx: DataFrame, *more_keys: str) -> DataFrame:
    """Posting count per stored account number and month (combined map-side)."""
    return account_tx.groupBy("account_no", month_bucket("tx_date").alias("month"), *more_keys).agg(
        F.count(F.lit(1)).alias("postings")
    )


def owner_pairs(per_account: DataFrame, owners: DataFrame) -> DataFrame:
    """(customer_id, month, n): postings paired with every owner row of equal account number.

    Both sides are reduced before the join: postings to one row per account
    and month, owners to one row per account and owner with its number of
    copies. A clearing account with millions of postings arrives as a
    handful of rows, and repeated contract rows multiply by arithmetic
    instead of by emitting pairs.
    """
    acct = per_account.withColumn("_acct", cast_safe("account_no", NUMERIC)).where(F.col("_acct").isNotNull())
    own = (
        owners.select(cast_safe("account_no", NUMERIC).alias("_acct"), "customer_id")
        .where(F.col("_acct").isNotNull())
        .groupBy("_acct", "customer_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        acct.join(own, on="_acct", how="inner")
        .groupBy("customer_id", "month")
        .agg(F.sum(F.col("postings") * F.col("_copies")).alias("n"))
    )


def monthly_account_usage(
    account_tx: DataFrame, contracts: DataFrame, run_date: dt.date, rules: UsageRules = UsageRules()
) -> DataFrame:
    """(customer_id, month, n): qualifying postings per owner and month over the three months."""
    p = reporting_period(run_date)
    tx = trailing_months(account_tx, "tx_date", p, rules.months).where(qualifies_as_usage(rules))
    owners = contract_snapshot(contracts, run_date, rules)
    return owner_pairs(postings_per_account_month(tx), owners)


def account_usage_feature(
    account_tx: DataFrame, contracts: DataFrame, run_date: dt.date, rules: UsageRules = UsageRules()
) -> DataFrame:
    """Mean monthly usage over active months, floored and capped."""
    monthly = monthly_account_usage(account_tx, contracts, run_date, rules)
    return usage_average(monthly, rules)


def usage_average(monthly: DataFrame, rules: UsageRules = UsageRules(), keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    return monthly.groupBy(*keys).agg(
        cap_floor(F.avg("n"), rules.monthly_cap, round_down=True).alias("account_tx_avg")
    )


# ------------------------------------------------------------------- spend

def override_codes(merchants: DataFrame, rules: SpendRules = SpendRules()) -> DataFrame:
    """Category codes under which a merchant named exactly EASY (any case) is listed."""
    return (
        merchants.where(upper_equals("merchant_name", rules.override_merchant_name))
        .select(F.col("category_code").alias("code"))
        .distinct()
    )


def _lookup_columns(with_lookup: bool) -> list[F.Column]:
    if not with_lookup:
        return []
    return [F.col("category").alias("lookup_category"), F.col("_override").alias("overridden")]


def _category_with_override(rules: SpendRules) -> F.Column:
    return F.when(F.col("_override"), F.lit(rules.override_category)).otherwise(F.col("category"))


def debit_spend_rows(
    debit_tx: DataFrame, categories: DataFrame, merchants: DataFrame, rules: SpendRules = SpendRules(),
    with_lookup: bool = False, carry: tuple[str, ...] = (),
) -> DataFrame:
    """Signed debit rows (month, customer_id, category, amount, tx_count), no date window.

    `with_lookup` adds the category found by the lookup before the override
    (`lookup_category`) and whether the override applied (`overridden`).
    `carry` names columns of the source rows to keep.
    """
    rows = debit_tx.where(F.col("last_step").isin(*rules.debit_steps))
    rows = join_text_key(rows, categories.select("category_code", "category"), "category_code", "category_code")
    codes = override_codes(merchants, rules).select(F.col("code").cast(NUMERIC).alias("code"))
    rows = membership_flag(rows, numeric_value("category_code"), codes, "code", "_override")
    rev = F.col("last_step") == F.lit(rules.debit_reversal_step)
    return rows.select(
        month_bucket("tx_date").alias("month"),
        "customer_id",
        _category_with_override(rules).alias("category"),
        F.when(rev, -F.col("amount")).otherwise(F.col("amount")).alias("amount"),
        F.when(rev, F.lit(-1)).otherwise(F.lit(1)).alias("tx_count"),
        *_lookup_columns(with_lookup),
        *carry,
    )


def card_purchase_filter(rules: SpendRules = SpendRules()) -> F.Column:
    """Merchant code is a number outside the excluded list; invoice type is a purchase type."""
    code = cast_safe("merchant_code", NUMERIC)
    merchant_ok = code.isNotNull() & ~code.isin(list(rules.card_excluded_merchants))
    return merchant_ok & trim_ws("invoice_type").isin(*rules.card_invoice_types)


def card_spend_rows(
    card_tx: DataFrame, categories: DataFrame, merchants: DataFrame, rules: SpendRules = SpendRules(),
    with_lookup: bool = False, carry: tuple[str, ...] = (),
) -> DataFrame:
    """Signed credit-card rows credited to the primary cardholder, no date window (see `debit_spend_rows`)."""
    rows = card_tx.where(card_purchase_filter(rules))
    rows = join_lookup(rows, categories.select("category_code", "category"), "category_code")
    rows = membership_flag(rows, F.col("category_code"), override_codes(merchants, rules), "code", "_override")
    neg = F.col("sign") == F.lit(rules.card_negative_sign)
    return rows.select(
        month_bucket("tx_date").alias("month"),
        "customer_id",
        _category_with_override(rules).alias("category"),
        F.when(neg, -F.col("amount")).otherwise(F.col("amount")).alias("amount"),
        F.when(neg, F.lit(-1)).otherwise(F.lit(1)).alias("tx_count"),
        *_lookup_columns(with_lookup),
        *carry,
    )


def online_signed_amount(rules: SpendRules = SpendRules()) -> F.Column:
    """Sale adds the total, reversal subtracts it, void subtracts the void amount.

    A void amount that is not a number contributes nothing to the sum.
    """
    mt = F.col("message_type")
    void = cast_safe("void_amount", NUMERIC).cast("bigint")
    return (
        F.when(mt == F.lit(rules.online_sale), F.col("amount"))
        .when(mt == F.lit(rules.online_reversal), -F.col("amount"))
        .when(mt == F.lit(rules.online_void), -void)
    )


def online_signed_count(rules: SpendRules = SpendRules()) -> F.Column:
    mt = F.col("message_type")
    return (
        F.when(mt == F.lit(rules.online_sale), F.lit(1))
        .when(mt == F.lit(rules.online_reversal), F.lit(-1))
        .when(mt == F.lit(rules.online_void), F.lit(-1))
    )


def online_merchant_category(rules: SpendRules = SpendRules()) -> F.Column:
    return value_map("merchant_name", rules.online_categories, rules.online_default_category)


def online_spend_rows(online_tx: DataFrame, rules: SpendRules = SpendRules(), carry: tuple[str, ...] = ()) -> DataFrame:
    """Signed online payment-button rows; the payer's document number is the customer id."""
    rows = online_tx.where(
        (F.col("response_code") == F.lit(rules.online_approved))
        & F.col("message_type").isin(rules.online_sale, rules.online_reversal, rules.online_void)
        & F.col("merchant_code").isin(*rules.online_merchant_codes)
    )
    return rows.select(
        month_bucket("tx_date").alias("month"),
        "customer_id",
        online_merchant_category(rules).alias("category"),
        online_signed_amount(rules).alias("amount"),
        online_signed_count(rules).alias("tx_count"),
        *carry,
    )


def net_spend(rows: DataFrame) -> DataFrame:
    """Net amount and count per month, customer and category; NULLs form groups."""
    return rows.groupBy("month", "customer_id", "category").agg(
        F.sum("amount").cast("bigint").alias("amount"), F.sum("tx_count").cast("bigint").alias("tx_count")
    )


@dataclass(frozen=True)
class SpendSources:
    debit_tx: DataFrame
    card_tx: DataFrame
    online_tx: DataFrame
    categories: DataFrame
    merchants: DataFrame


def channel_rows(src: SpendSources, run_date: dt.date, rules: SpendRules = SpendRules()) -> dict[str, DataFrame]:
    """Signed rows of each channel in the trailing window of the run date."""
    p = reporting_period(run_date)

    def window(t: DataFrame) -> DataFrame:
        return trailing_months(t, "tx_date", p, rules.months)

    return {
        "debit": debit_spend_rows(window(src.debit_tx), src.categories, src.merchants, rules),
        "card": card_spend_rows(window(src.card_tx), src.categories, src.merchants, rules),
        "online": online_spend_rows(window(src.online_tx), rules),
    }


def union_channels(spend: dict[str, DataFrame]) -> DataFrame:
    """Stacks per-channel tables with a `channel` column, keeping duplicates."""
    tagged = [df.select(F.lit(ch).alias("channel"), *df.columns) for ch, df in spend.items()]
    return reduce(DataFrame.unionByName, tagged)


def monthly_payments(rows: DataFrame, keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Per key and month: distinct categories (k), net spend (a) and net count (t).

    `rows` are signed rows of all channels stacked together. Summing them
    per customer and month equals summing the per-channel monthly totals,
    so the channels need not be grouped separately first. A NULL category
    adds money and count but no category.
    """
    return rows.groupBy(*keys, "month").agg(
        F.count_distinct("category").alias("k"),
        F.sum("amount").alias("a"),
        F.sum("tx_count").alias("t"),
    )


def payments_average(monthly: DataFrame, rules: SpendRules = SpendRules(), keys: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Averages of the monthly values over the months a key has rows; the count is capped, not rounded."""
    return monthly.groupBy(*keys).agg(
        F.avg("k").alias("category_avg"),
        F.avg("a").alias("spend_avg"),
        cap_floor(F.avg("t"), rules.monthly_count_cap, round_down=False).alias("payment_tx_avg"),
    )


def payments_feature(
    rows: DataFrame, rules: SpendRules = SpendRules(), keys: tuple[str, ...] = ("customer_id",)
) -> DataFrame:
    """Category breadth, net spend and capped net count per key, averaged over active months."""
    return payments_average(monthly_payments(rows, keys), rules, keys)


# ------------------------------------------------------------------ income

def clamp_income(income: DataFrame, rules: IncomeRules = IncomeRules()) -> F.Column:
    return clamp("income", rules.floor, rules.cap)


def income_feature(income: DataFrame, run_date: dt.date, rules: IncomeRules = IncomeRules()) -> DataFrame:
    """Income at P, clamped; one row per source row (no aggregation)."""
    p = reporting_period(run_date)
    return lagged_month(income, "snapshot_month", p, 0).select(
        "customer_id", clamp_income(income, rules).alias("income")
    )


# ------------------------------------------------------------------ shares

def share_of_debt(bank: str = "bank_debt", card: str = "card_debt", system: str = "system_debt") -> F.Column:
    return share_within_unit(F.col(bank) + F.col(card), F.col(system))


def share_of_wallet(spend: str = "spend_avg", income: str = "income") -> F.Column:
    return share_capped(F.col(spend), F.col(income))


__all__ = [
    "SPEND_COLUMNS", "SpendSources", "account_usage_feature", "card_spend_rows", "channel_rows",
    "clamp_income", "contract_snapshot", "debit_spend_rows", "direct_consumer_debt", "holdings_features",
    "holdings_snapshot", "income_feature", "monthly_account_usage", "net_spend", "online_spend_rows",
    "monthly_payments", "override_codes", "own_debt_feature", "own_debt_totals", "payments_average",
    "payments_feature", "qualifies_as_usage",
    "share_of_debt", "share_of_wallet", "system_debt_feature", "system_debt_totals", "union_channels",
    "usage_average", "with_derived_flags", "zero_if_null",
]
