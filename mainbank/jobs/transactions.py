"""Jobs on single postings and card payments over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mainbank.plans import account_owners, terminal_payments
from mainbank.sources.tables import read_table


def owner_at_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account's owners on the day of each posting."""
    return account_owners.owner_at_posting(read_table(spark, data_dir, "account_tx"), read_table(spark, data_dir, "account_register"))


def reversal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card reversal with the purchase it cancels."""
    return terminal_payments.reversal_matches(read_table(spark, data_dir, "terminal_tx"))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card payments that customers make at regular intervals."""
    return terminal_payments.recurring_payments(read_table(spark, data_dir, "terminal_tx"))
