"""Every reporting period of a span scored in one plan.

Running the monthly job once per period reads each month of events three
times (each month lies in three trailing windows) and repeats every
shuffle per period. Here each event row is read once and fanned out to the
periods whose window holds its month, every feature is keyed by (period,
customer_id), and one plan scores all periods. Per period the result is
exactly what the monthly run gives.

The only per-period values that meet on the driver are the normalisation
bounds and the chosen load dates: one small row per period, so their size
is bounded by the length of the span, not by the data.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainbank.config import DEFAULT_CONFIG, DebtRules, IncomeRules, PrimacyConfig, SpendRules, UsageRules
from mainbank.functions.dates import add_months, month_bucket, month_end
from mainbank.functions.scalars import NUMERIC, cast_safe
from mainbank.plans import features as fx
from mainbank.plans import scoring as sc
from mainbank.schemas import FLAG_COLUMNS
from mainbank.sources.storage import kept
from mainbank.sources.tables import Inputs

KEYS = ("period", "customer_id")


def periods_of_month(month: Column, months: int) -> Column:
    """The reporting periods whose trailing window of `months` months contains `month`."""
    return F.explode(F.array(*[F.add_months(month, i) for i in range(months)]))


def run_date_of(period: Column, run_day: int) -> Column:
    """Day `run_day` of the month after `period`: the run that scores it."""
    return F.date_add(F.add_months(period, 1), run_day - 1)


def first_seen(run_day: int) -> Column:
    """The first period whose run sees an event row: the row's own month, or a later one if it was loaded late."""
    loaded = F.date_sub(F.col("loaded_at").cast("date"), run_day - 1)
    return F.when(F.col("loaded_at").isNotNull(), F.greatest(month_bucket("tx_date"), F.trunc(loaded, "month")))


# ----------------------------------------------------------- snapshots

def holdings_loads_by_period(
    holdings: DataFrame, first: dt.date, last: dt.date, run_day: int, max_age_days: int
) -> DataFrame:
    """(period, load_date): each period's last holdings load in its own month, if recent enough."""
    loads = holdings.select("load_date").distinct()
    chosen = (
        loads.select("load_date", month_bucket("load_date").alias("period"))
        .where(F.col("period").between(F.lit(first), F.lit(last)))
        .groupBy("period")
        .agg(F.max("load_date").alias("load_date"))
    )
    return chosen.where(F.col("load_date") >= F.date_sub(run_date_of(F.col("period"), run_day), max_age_days))


def holdings_by_period(holdings: DataFrame, first: dt.date, last: dt.date, cfg: PrimacyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The scored population of every period, with its derived flags."""
    holdings = holdings.where(F.col("load_date").between(F.lit(first), F.lit(month_end(last))))
    loads = holdings_loads_by_period(holdings, first, last, cfg.run_day, cfg.holdings_max_age_days)
    # One row per period: bounded by the span, so it is always broadcast.
    rows = holdings.join(F.broadcast(loads), on="load_date", how="inner")
    return fx.with_derived_flags(rows).select("period", "customer_id", *FLAG_COLUMNS, "insurance", "account_autopay")


def contract_loads_by_period(contracts: DataFrame, first: dt.date, last: dt.date, rules: UsageRules = UsageRules()) -> DataFrame:
    """(period, load_date): the contract load each period uses, from the load dates alone.

    A load dated L lies in the window [P - 2 months, P] of the periods that
    start in [L, L + 2 months]; the latest such load per period wins unless
    it is older than P - 60 days.
    """
    loads = contracts.select("load_date").distinct()
    candidates = loads.select(
        "load_date", periods_of_month(month_bucket("load_date"), rules.months).alias("period")
    ).where((F.col("period") >= F.col("load_date")) & F.col("period").between(F.lit(first), F.lit(last)))
    chosen = candidates.groupBy("period").agg(F.max("load_date").alias("load_date"))
    return chosen.where(F.col("load_date") >= F.date_sub(F.col("period"), rules.contract_max_age_days))


def lagged_by_period(t: DataFrame, date_col: str, first: dt.date, last: dt.date, lag: int) -> DataFrame:
    """Rows of the monthly snapshot `lag` months before each period, tagged with that period."""
    rows = t.where(F.col(date_col).between(F.lit(add_months(first, -lag)), F.lit(add_months(last, -lag))))
    return rows.withColumn("period", F.add_months(F.col(date_col), lag))


def system_debt_by_period(system_debt: DataFrame, first: dt.date, last: dt.date, rules: DebtRules = DebtRules()) -> DataFrame:
    return fx.system_debt_totals(lagged_by_period(system_debt, "snapshot_month", first, last, rules.lag_months), list(KEYS), rules)


def own_debt_by_period(own_debt: DataFrame, first: dt.date, last: dt.date, rules: DebtRules = DebtRules()) -> DataFrame:
    rows = fx.direct_consumer_debt(lagged_by_period(own_debt, "snapshot_month", first, last, rules.lag_months), rules)
    return fx.own_debt_totals(rows, list(KEYS), rules)


def income_by_period(income: DataFrame, first: dt.date, last: dt.date, rules: IncomeRules = IncomeRules()) -> DataFrame:
    rows = lagged_by_period(income, "snapshot_month", first, last, 0)
    return rows.select("period", "customer_id", fx.clamp_income(rows, rules).alias("income"))


# -------------------------------------------------------------- events

def account_usage_by_period(
    account_tx: DataFrame, contracts: DataFrame, first: dt.date, last: dt.date, rules: UsageRules = UsageRules(),
    run_day: int | None = None,
) -> DataFrame:
    """Average monthly account usage per period and customer, one pass over the postings.

    Postings are counted per account and month, each month's counts feed the
    periods whose window holds it, and each period pairs them with the
    owners of its own contract load (with their number of copies). With a
    `run_day`, a period counts only the rows loaded before its run.
    """
    lo, hi = add_months(first, 1 - rules.months), month_end(last)
    tx = account_tx.where(F.col("tx_date").between(F.lit(lo), F.lit(hi)) & fx.qualifies_as_usage(rules))
    seen = F.col("month") if run_day is None else F.col("seen")
    per_account = fx.postings_per_account_month(tx) if run_day is None else fx.postings_per_account_month(tx.withColumn("seen", first_seen(run_day)), "seen")
    per_account = per_account.withColumn("_acct", cast_safe("account_no", NUMERIC))
    per_period = per_account.where(F.col("_acct").isNotNull()).select(
        "_acct", "month", "postings", seen.alias("seen"), periods_of_month(F.col("month"), rules.months).alias("period")
    ).where(F.col("period").between(F.lit(first), F.lit(last)) & (F.col("period") >= F.col("seen")))
    contracts = contracts.where(F.col("load_date").between(F.lit(add_months(first, 1 - rules.months)), F.lit(last)))
    loads = contract_loads_by_period(contracts, first, last, rules)
    owners = (
        contracts.join(F.broadcast(loads), on="load_date", how="inner")
        .select("period", cast_safe("account_no", NUMERIC).alias("_acct"), "customer_id")
        .where(F.col("_acct").isNotNull())
        .groupBy("period", "_acct", "customer_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    monthly = (
        per_period.join(owners, on=["period", "_acct"], how="inner")
        .groupBy("period", "customer_id", "month")
        .agg(F.sum(F.col("postings") * F.col("_copies")).alias("n"))
    )
    return fx.usage_average(monthly, rules, keys=KEYS).select("period", "customer_id", "account_tx_avg")


def payments_by_period(
    src: fx.SpendSources, first: dt.date, last: dt.date, rules: SpendRules = SpendRules(), run_day: int | None = None
) -> DataFrame:
    """Payment breadth, spend and count per period and customer.

    Each signed row is read once and reduced to its customer and month; only
    those monthly totals fan out to the periods whose window holds the
    month, since a month's totals are the same in every such period. With a
    `run_day`, a period counts only the rows loaded before its run, so
    totals per category and first period that sees them fan out instead.
    """
    lo, hi = add_months(first, 1 - rules.months), month_end(last)

    def window(t: DataFrame) -> DataFrame:
        rows = t.where(F.col("tx_date").between(F.lit(lo), F.lit(hi)))
        return rows if run_day is None else rows.withColumn("seen", first_seen(run_day))

    def fanned_out(t: DataFrame) -> DataFrame:
        return t.withColumn("period", periods_of_month(F.col("month"), rules.months)).where(
            F.col("period").between(F.lit(first), F.lit(last))
        )

    carry = () if run_day is None else ("seen",)
    stacked = (
        fx.debit_spend_rows(window(src.debit_tx), src.categories, src.merchants, rules, carry=carry)
        .unionByName(fx.card_spend_rows(window(src.card_tx), src.categories, src.merchants, rules, carry=carry))
        .unionByName(fx.online_spend_rows(window(src.online_tx), rules, carry))
    )
    if run_day is None:
        per_period = fanned_out(fx.monthly_payments(stacked))
    else:
        totals = stacked.groupBy("month", "customer_id", "category", "seen").agg(F.sum("amount").alias("amount"), F.sum("tx_count").alias("tx_count"))
        per_period = fx.monthly_payments(fanned_out(totals).where("period >= seen"), keys=KEYS)
    out = fx.payments_average(per_period, rules, keys=KEYS)
    return out.select("period", "customer_id", "category_avg", "spend_avg", "payment_tx_avg")


# ------------------------------------------------------------- scoring

@dataclass(frozen=True)
class HistoryFeatures:
    holdings: DataFrame
    system_debt: DataFrame
    own_debt: DataFrame
    usage: DataFrame
    payments: DataFrame
    income: DataFrame


def history_features(
    inputs: Inputs, first: dt.date, last: dt.date, cfg: PrimacyConfig = DEFAULT_CONFIG, as_first_run: bool = False
) -> HistoryFeatures:
    run_day = cfg.run_day if as_first_run else None
    src = fx.SpendSources(inputs.debit_tx, inputs.card_tx, inputs.online_tx, inputs.categories, inputs.merchants)
    return HistoryFeatures(
        holdings=holdings_by_period(inputs.holdings, first, last, cfg),
        system_debt=system_debt_by_period(inputs.system_debt, first, last, cfg.debt),
        own_debt=own_debt_by_period(inputs.own_debt, first, last, cfg.debt),
        usage=account_usage_by_period(inputs.account_tx, inputs.contracts, first, last, cfg.usage, run_day),
        payments=payments_by_period(src, first, last, cfg.spend, run_day),
        income=income_by_period(inputs.income, first, last, cfg.income),
    )


def bounds_by_period(usage: DataFrame, payments: DataFrame) -> DataFrame:
    """Per period, minimum and maximum of the three normalised features over their whole tables."""
    null = F.lit(None).cast("double")
    stacked = usage.select(
        "period", F.col("account_tx_avg").alias("u"), null.alias("p"), null.alias("c")
    ).unionByName(
        payments.select("period", null.alias("u"), F.col("payment_tx_avg").alias("p"), F.col("category_avg").alias("c"))
    )
    return stacked.groupBy("period").agg(
        F.min("u").alias("account_tx_min"), F.max("u").alias("account_tx_max"),
        F.min("p").alias("payment_tx_min"), F.max("p").alias("payment_tx_max"),
        F.min("c").alias("category_min"), F.max("c").alias("category_max"),
    )


def zero_ranges(bounds: DataFrame) -> dict[dt.date, str]:
    """The periods that cannot be normalised, with the feature whose minimum is its maximum.

    bounds has one row per period.
    """
    return {
        row["period"]: feature
        for row in bounds.collect()
        for feature in ("account_tx", "payment_tx", "category")
        if row[f"{feature}_min"] is not None and row[f"{feature}_min"] == row[f"{feature}_max"]
    }


def _normalized(x: str, lo: str, hi: str) -> Column:
    return F.coalesce((F.col(x) - F.col(lo)) / (F.col(hi) - F.col(lo)), F.lit(0.0))


def history_matrix(hf: HistoryFeatures, bounds: DataFrame) -> DataFrame:
    """Feature-matrix rows of every period."""
    keys = list(KEYS)
    joined = (
        hf.holdings.join(hf.system_debt, keys, "left")
        .join(hf.own_debt, keys, "left")
        .join(hf.usage, keys, "left")
        .join(hf.payments, keys, "left")
        .join(hf.income, keys, "left")
        # One row per period: bounded by the span.
        .join(F.broadcast(bounds), "period", "left")
    )
    return sc.matrix_rows(joined, F.col("period"), {
        "account_tx_norm": _normalized("account_tx_avg", "account_tx_min", "account_tx_max"),
        "payment_tx_norm": _normalized("payment_tx_avg", "payment_tx_min", "payment_tx_max"),
        "category_norm": _normalized("category_avg", "category_min", "category_max"),
    })


def scored_history(
    inputs: Inputs, first: dt.date, last: dt.date, cfg: PrimacyConfig = DEFAULT_CONFIG, as_first_run: bool = False
) -> tuple[DataFrame, dict[dt.date, str]]:
    """Published rows of every period from `first` to `last` that can be scored, and those that cannot.

    Usage and payments feed both the bounds and the matrix, so they are
    written once and the events are read once. With `as_first_run`, each
    period is scored from the event rows loaded before its run date.
    """
    hf = history_features(inputs, first, last, cfg, as_first_run)
    hf = replace(hf, usage=kept(hf.usage, "usage"), payments=kept(hf.payments, "payments"))
    bounds = kept(bounds_by_period(hf.usage, hf.payments), "bounds")
    failed = zero_ranges(bounds)
    rows = sc.conform_published(sc.scored_matrix(history_matrix(hf, bounds), cfg.scorecard))
    return (rows.where(~F.col("period").isin(list(failed))) if failed else rows), failed
