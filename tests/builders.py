"""Small input tables built row by row for the tests.

Every row is a dict; columns left out are NULL. Dates may be given as ISO
strings. The rows describe invented customers and accounts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mainbank.schemas import FEED_SCHEMAS, INPUT_SCHEMAS
from mainbank.sources.tables import Inputs


def _value(v, dtype: T.DataType):
    if v is None:
        return None
    if isinstance(dtype, T.DateType) and isinstance(v, str):
        return dt.date.fromisoformat(v)
    if isinstance(dtype, T.TimestampNTZType) and isinstance(v, str):
        return dt.datetime.fromisoformat(v)
    return v


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = (INPUT_SCHEMAS | FEED_SCHEMAS)[table]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, f"{table} has no columns {unknown}"
    data = [tuple(_value(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def inputs(spark: SparkSession, **tables: list[dict]) -> Inputs:
    """Inputs with the given rows; every other table is empty."""
    return Inputs(**{name: frame(spark, name, tables.get(name, [])) for name in INPUT_SCHEMAS})


class TxIds:
    """Hands out transaction ids, one per call."""

    def __init__(self) -> None:
        self.n = 0

    def __call__(self) -> int:
        self.n += 1
        return self.n


def collect_by(df: DataFrame, key: str) -> dict:
    return {r[key]: r.asDict() for r in df.collect()}
