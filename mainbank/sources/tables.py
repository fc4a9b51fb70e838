"""Input tables, read with their declared schemas.

Each input is a Parquet dataset named after the table under one base path
(`<base>/<name>.parquet`). Reading with an explicit schema skips schema
inference and fails early when a source changes type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mainbank.schemas import FEED_SCHEMAS, INPUT_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input with its declared schema."""
    return spark.read.schema((INPUT_SCHEMAS | FEED_SCHEMAS)[name]).parquet(table_path(base, name))


@dataclass(frozen=True)
class Inputs:
    """The eleven inputs of the primacy job as DataFrames."""

    holdings: DataFrame
    contracts: DataFrame
    system_debt: DataFrame
    own_debt: DataFrame
    income: DataFrame
    account_tx: DataFrame
    debit_tx: DataFrame
    card_tx: DataFrame
    online_tx: DataFrame
    categories: DataFrame
    merchants: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base: str) -> "Inputs":
        return cls(**{name: read_table(spark, base, name) for name in INPUT_SCHEMAS})

    def replace(self, **changes: DataFrame) -> "Inputs":
        values = {name: getattr(self, name) for name in INPUT_SCHEMAS}
        values.update(changes)
        return Inputs(**values)
