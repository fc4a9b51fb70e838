"""Feature matrix, normalisation, scorecard and tier.

The matrix left-joins every customer-grain feature onto the scored
population. All joins share `customer_id`, so the population is shuffled
once and the final DISTINCT reuses that partitioning. Normalisation bounds
are one global aggregate of six numbers, checked on the driver before any
row is scored: a zero range fails the job before anything is written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainbank.config import DEFAULT_CONFIG, PrimacyConfig, Scorecard
from mainbank.functions.dates import reporting_period
from mainbank.functions.scalars import bucket_by_thresholds, sum_of, weighted_sum, zero_if_null
from mainbank.plans import features as fx
from mainbank.schemas import FLAG_COLUMNS, PUBLISHED_COLUMNS
from mainbank.sources.storage import kept
from mainbank.sources.tables import Inputs

MATRIX_COLUMNS: tuple[str, ...] = (
    "period", "customer_id", *FLAG_COLUMNS, "account_autopay", "insurance",
    "system_debt", "bank_debt", "card_debt", "share_of_debt",
    "account_tx_avg", "payment_tx_avg", "spend_avg", "category_avg", "income", "share_of_wallet",
    "account_tx_norm", "payment_tx_norm", "category_norm",
)
BOUND_COLUMNS = (
    "account_tx_min", "account_tx_max", "payment_tx_min", "payment_tx_max", "category_min", "category_max",
)


class DegenerateRangeError(ValueError):
    """A normalised feature has the same minimum and maximum."""


@dataclass(frozen=True)
class FeatureSet:
    holdings: DataFrame
    system_debt: DataFrame
    own_debt: DataFrame
    usage: DataFrame
    payments: DataFrame
    income: DataFrame


def spend_sources(inputs: Inputs) -> fx.SpendSources:
    return fx.SpendSources(inputs.debit_tx, inputs.card_tx, inputs.online_tx, inputs.categories, inputs.merchants)


def payments_for(inputs: Inputs, run_date: dt.date, cfg: PrimacyConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = fx.channel_rows(spend_sources(inputs), run_date, cfg.spend)
    stacked = rows["debit"].unionByName(rows["card"]).unionByName(rows["online"])
    return fx.payments_feature(stacked, cfg.spend)


def build_features(inputs: Inputs, run_date: dt.date, cfg: PrimacyConfig = DEFAULT_CONFIG) -> FeatureSet:
    return FeatureSet(
        holdings=fx.holdings_features(inputs.holdings, run_date, cfg),
        system_debt=fx.system_debt_feature(inputs.system_debt, run_date, cfg.debt),
        own_debt=fx.own_debt_feature(inputs.own_debt, run_date, cfg.debt),
        usage=fx.account_usage_feature(inputs.account_tx, inputs.contracts, run_date, cfg.usage),
        payments=payments_for(inputs, run_date, cfg),
        income=fx.income_feature(inputs.income, run_date, cfg.income),
    )


def normalization_bounds(usage: DataFrame, payments: DataFrame) -> DataFrame:
    """One row: minimum and maximum of the three normalised features over their whole tables.

    The bounds come from the feature tables themselves, so customers who are
    not scored and the NULL-customer row take part; NULLs are ignored.
    """
    null = F.lit(None).cast("double")
    stacked = usage.select(
        F.col("account_tx_avg").alias("u"), null.alias("p"), null.alias("c")
    ).unionByName(
        payments.select(null.alias("u"), F.col("payment_tx_avg").alias("p"), F.col("category_avg").alias("c"))
    )
    return stacked.agg(
        F.min("u").alias("account_tx_min"), F.max("u").alias("account_tx_max"),
        F.min("p").alias("payment_tx_min"), F.max("p").alias("payment_tx_max"),
        F.min("c").alias("category_min"), F.max("c").alias("category_max"),
    )


def checked_bounds(usage: DataFrame, payments: DataFrame) -> dict[str, float | None]:
    """Collects the six bounds (one small row) and fails on a zero range."""
    row = normalization_bounds(usage, payments).first()
    bounds = {c: (None if row[c] is None else float(row[c])) for c in BOUND_COLUMNS}
    for feature in ("account_tx", "payment_tx", "category"):
        lo, hi = bounds[f"{feature}_min"], bounds[f"{feature}_max"]
        if lo is not None and lo == hi:
            raise DegenerateRangeError(
                f"{feature} has a zero normalisation range (min = max = {lo}); refusing to score"
            )
    return bounds


def min_max_normalize(x: str, lo: float | None, hi: float | None) -> F.Column:
    """(x - lo) / (hi - lo); a NULL x (customer without the feature) gives 0."""
    if lo is None or hi is None:
        return F.lit(0.0)
    return F.coalesce((F.col(x) - F.lit(lo)) / F.lit(hi - lo), F.lit(0.0))


def matrix_rows(joined: DataFrame, period: F.Column, normalized: dict[str, F.Column]) -> DataFrame:
    """Distinct zero-filled matrix rows of joined features, with both shares and the normalised columns.

    `normalized` maps account_tx_norm, payment_tx_norm and category_norm to
    their expressions over the joined (not yet zero-filled) averages.
    """
    filled = {
        "system_debt": zero_if_null("system_debt"), "bank_debt": zero_if_null("bank_debt"),
        "card_debt": zero_if_null("card_debt"),
    }
    spend = F.coalesce(F.col("spend_avg"), F.lit(0.0))
    income = F.coalesce(F.col("income"), F.lit(0.0))
    out = joined.select(
        period.alias("period"),
        "customer_id",
        *[zero_if_null(c).alias(c) for c in FLAG_COLUMNS],
        "account_autopay",
        "insurance",
        *[e.alias(c) for c, e in filled.items()],
        fx.share_within_unit(filled["bank_debt"] + filled["card_debt"], filled["system_debt"]).alias("share_of_debt"),
        F.coalesce(F.col("account_tx_avg"), F.lit(0.0)).alias("account_tx_avg"),
        F.coalesce(F.col("payment_tx_avg"), F.lit(0.0)).alias("payment_tx_avg"),
        spend.alias("spend_avg"),
        F.coalesce(F.col("category_avg"), F.lit(0.0)).alias("category_avg"),
        income.alias("income"),
        fx.share_capped(spend, income).alias("share_of_wallet"),
        *[normalized[c].alias(c) for c in ("account_tx_norm", "payment_tx_norm", "category_norm")],
    )
    return out.distinct()


def feature_matrix(
    fs: FeatureSet, run_date: dt.date, bounds: dict[str, float | None], cfg: PrimacyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per distinct full row of the joined, zero-filled, normalised features."""
    p = reporting_period(run_date)
    joined = (
        fs.holdings.join(fs.system_debt, "customer_id", "left")
        .join(fs.own_debt, "customer_id", "left")
        .join(fs.usage, "customer_id", "left")
        .join(fs.payments, "customer_id", "left")
        .join(fs.income, "customer_id", "left")
    )
    return matrix_rows(joined, F.lit(p), {
        "account_tx_norm": min_max_normalize("account_tx_avg", bounds["account_tx_min"], bounds["account_tx_max"]),
        "payment_tx_norm": min_max_normalize("payment_tx_avg", bounds["payment_tx_min"], bounds["payment_tx_max"]),
        "category_norm": min_max_normalize("category_avg", bounds["category_min"], bounds["category_max"]),
    })


def matrix_for(inputs: Inputs, run_date: dt.date, cfg: PrimacyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Feature matrix of a run date; raises DegenerateRangeError before any row is scored.

    Usage and payments feed both the bounds and the matrix, so they are
    written once and read twice.
    """
    fs = build_features(inputs, run_date, cfg)
    fs = replace(fs, usage=kept(fs.usage, "usage"), payments=kept(fs.payments, "payments"))
    return feature_matrix(fs, run_date, checked_bounds(fs.usage, fs.payments), cfg)


# ---------------------------------------------------------------- scorecard

def _groups(sc: Scorecard) -> tuple[F.Column, F.Column, F.Column]:
    return sum_of(sc.core_products), sum_of(sc.secondary_products), sum_of(sc.minor_products)


def holdings_score(sc: Scorecard = Scorecard()) -> F.Column:
    core, sec, minor = _groups(sc)
    w = sc.holdings_weights
    return weighted_sum([(core, w[0]), (sec, w[1]), (minor, w[2])]).cast("double")


def score_components(matrix: DataFrame, sc: Scorecard = Scorecard()) -> DataFrame:
    """Adds the four sub-scores: holdings, debt share, account use and payments."""
    return matrix.withColumns({
        "holdings_score": holdings_score(sc),
        "debt_score": (F.col("share_of_debt") * F.lit(sc.debt_weight)).cast("double"),
        "usage_score": (F.col("account_tx_norm") * F.lit(sc.usage_weight)).cast("double"),
        "payments_score": weighted_sum(
            [("payment_tx_norm", sc.payments_weights[0]), ("category_norm", sc.payments_weights[1])]
        ).cast("double"),
    })


def score_terms(sc: Scorecard = Scorecard()) -> list[tuple[str, F.Column, float]]:
    """Name, value and weight of each term of the overall score, in the order they are added."""
    core, sec, minor = _groups(sc)
    w = sc.total_product_weights
    return [
        ("core_products", core, w[0]), ("secondary_products", sec, w[1]), ("minor_products", minor, w[2]),
        ("share_of_debt", F.col("share_of_debt"), sc.total_share_of_debt),
        ("account_tx_norm", F.col("account_tx_norm"), sc.total_account_use),
        ("share_of_wallet", F.col("share_of_wallet"), sc.total_share_of_wallet),
        ("payment_tx_norm", F.col("payment_tx_norm"), sc.total_payment_count),
        ("category_norm", F.col("category_norm"), sc.total_category_breadth),
    ]


def product_weights(sc: Scorecard = Scorecard()) -> dict[str, int]:
    """What each product flag adds to the overall score."""
    groups = (sc.core_products, sc.secondary_products, sc.minor_products)
    return {product: weight for group, weight in zip(groups, sc.total_product_weights) for product in group}


def primacy_score(sc: Scorecard = Scorecard()) -> F.Column:
    """The overall score; terms are added in a fixed order so results agree at tier boundaries."""
    return weighted_sum([(value, weight) for _, value, weight in score_terms(sc)]).cast("double")


def score_total(matrix: DataFrame, sc: Scorecard = Scorecard()) -> DataFrame:
    return matrix.withColumn("primacy_score", primacy_score(sc))


def tier(sc: Scorecard = Scorecard(), score: str = "primacy_score") -> F.Column:
    return bucket_by_thresholds(score, sc.tier_cuts, sc.tier_labels)


def score_tier(scored: DataFrame, sc: Scorecard = Scorecard()) -> DataFrame:
    return scored.withColumn("tier", tier(sc))


def scored_matrix(matrix: DataFrame, sc: Scorecard = Scorecard()) -> DataFrame:
    """Matrix rows with sub-scores, total and tier."""
    return score_tier(score_total(score_components(matrix, sc), sc), sc)


def conform_published(scored: DataFrame) -> DataFrame:
    """Published column order and types; integer columns cast exactly to decimal(38,9)."""
    return scored.select(*[F.col(n).cast(t).alias(n) for n, t, _ in PUBLISHED_COLUMNS])


def published_rows(inputs: Inputs, run_date: dt.date, cfg: PrimacyConfig = DEFAULT_CONFIG) -> DataFrame:
    return conform_published(scored_matrix(matrix_for(inputs, run_date, cfg), cfg.scorecard))
