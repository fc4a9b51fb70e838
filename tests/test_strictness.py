"""Strict casts, promised row order, and results that follow changed inputs."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mainbank.functions.scalars import cast_strict
from mainbank.jobs import features, operators
from mainbank.schemas import INPUT_SCHEMAS


@pytest.mark.parametrize("value", ["12.5", "12.0000000001", "", "N/A", "1" * 39])
def test_values_that_are_no_whole_number_fail(spark, value):
    df = spark.createDataFrame([(value,)], "v string").select(cast_strict("v", "decimal(38,0)"))
    with pytest.raises(PySparkException):
        df.collect()


def test_whole_numbers_and_nulls_convert(spark):
    values = [("007",), (None,), ("9" * 38,), ("0" * 20 + "1" * 30,)]
    df = spark.createDataFrame(values, "v string").select(cast_strict("v", "decimal(38,0)").alias("n"))
    assert [r.n for r in df.collect()] == [7, None, int("9" * 38), int("1" * 30)]


def test_monthly_usage_comes_in_order(spark, sf001):
    rows = operators.sort_multi_key(spark, sf001).collect()
    keys = [(r["customer_id"] is not None, r["customer_id"] or 0, -r["n"]) for r in rows]
    assert rows and keys == sorted(keys)


def test_a_second_call_sees_new_files_and_nothing_stays_cached(spark, sf001, tmp_path):
    folder = tmp_path / "bank"
    folder.mkdir()
    # Tables are copied without their modes, as the given ones may be read-only.
    for table in set(INPUT_SCHEMAS) - {"account_tx"}:
        source = Path(sf001, f"{table}.parquet")
        for file in [source] if source.is_file() else source.iterdir():
            target = folder / file.relative_to(sf001)
            target.parent.mkdir(exist_ok=True)
            shutil.copyfile(file, target)
    postings = spark.read.parquet(f"{sf001}/account_tx.parquet")
    target = f"{folder}/account_tx.parquet"
    postings.where("tx_id % 2 = 0").write.parquet(target)
    features.feature_matrix(spark, str(folder)).count()
    before = features.feature_account_usage(spark, str(folder)).agg(F.sum("account_tx_avg")).first()[0]
    postings.where("tx_id % 2 = 1").write.mode("append").parquet(target)
    after = features.feature_account_usage(spark, str(folder)).agg(F.sum("account_tx_avg")).first()[0]
    assert after > before
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
