"""Report jobs over a folder of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mainbank.functions.dates import DEFAULT_RUN_DATE
from mainbank.jobs.features import FIRST_PERIOD, LAST_PERIOD
from mainbank.plans import adoption, readiness
from mainbank.plans import reports as rp
from mainbank.sources.tables import Inputs, read_table


def source_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each input that the scoring rules drop, cannot parse or would double count."""
    return rp.source_validation_report(Inputs.read(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event table and month, rows that arrived after that month's run."""
    return rp.late_arrival_report(Inputs.read(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event table and month, repeated deliveries of a transaction."""
    return rp.duplicate_delivery_report(Inputs.read(spark, data_dir))


def customer_channel_mix(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Per customer, net spend in each payment channel over the three months."""
    return rp.customer_channel_mix(Inputs.read(spark, data_dir), run_date)


def category_spend_ranking(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Top ten management categories by net spend per month."""
    return rp.category_spend_ranking(Inputs.read(spark, data_dir), run_date)


def top_accounts_by_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest account numbers per month."""
    return rp.top_accounts_by_postings(read_table(spark, data_dir, "account_tx"))


def holdings_product_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holdings load, distinct customers holding each product."""
    return rp.holdings_product_penetration(read_table(spark, data_dir, "holdings"))


def approx_monthly_active_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct paying customers per month and channel."""
    return rp.approx_monthly_active_payers(Inputs.read(spark, data_dir))


def merchant_override_audit(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Spend relabelled by the merchant override, per month, channel and original category."""
    return rp.merchant_override_audit(Inputs.read(spark, data_dir), run_date)


def usage_code_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and transaction code: postings, qualifying postings and keyword drops."""
    return rp.usage_code_mix(read_table(spark, data_dir, "account_tx"))


def debt_concentration_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and reported company: direct consumer debt, debtors and share of the month's total."""
    return rp.debt_concentration_by_company(read_table(spark, data_dir, "own_debt"))


def unrecorded_salary_accounts(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Customers who are paid a salary every month although the holdings record no salary deposit."""
    return rp.unrecorded_salary_accounts(Inputs.read(spark, data_dir), run_date)


def run_source_readiness(spark: SparkSession, data_dir: str, first: dt.date = FIRST_PERIOD, last: dt.date = LAST_PERIOD) -> DataFrame:
    """Which sources each monthly run finds missing, stale or incomplete."""
    return readiness.source_readiness(Inputs.read(spark, data_dir), first, last)


def product_adoption_sequences(spark: SparkSession, data_dir: str, min_share: float = 0.002) -> DataFrame:
    """The orders in which customers commonly take up products."""
    return adoption.adoption_sequences(read_table(spark, data_dir, "holdings"), min_share)
