"""Streaming running totals end equal to the batch totals, across restarts and replays."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import normalized
from mainbank.sources.tables import read_table
from mainbank.streaming import running_totals as rt


def _split_by_load_time(spark, data_dir, table, root):
    """Writes the table as two deliveries: late-loaded rows first, then the early ones."""
    t = read_table(spark, data_dir, table)
    cut = t.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    t.where(F.col("loaded_at") >= F.lit(cut)).repartition(3).write.parquet(f"{root}/{table}/first")
    return lambda: t.where(F.col("loaded_at") < F.lit(cut)).repartition(3).write.parquet(f"{root}/{table}/second")


def test_net_spend_survives_a_restart_and_late_files(spark, sf001, tmp_path):
    root = str(tmp_path / "in")
    later = {ch: _split_by_load_time(spark, sf001, table, root) for ch, table in rt.CHANNEL_TABLES}
    paths = {ch: f"{root}/{table}/*/*.parquet" for ch, table in rt.CHANNEL_TABLES}
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    rt.net_spend_stream(spark, paths, out, ck, max_files_per_trigger=1).awaitTermination()
    for write_second in later.values():
        write_second()
    # A new query on the same checkpoint resumes and reads only the new files.
    rt.net_spend_stream(spark, paths, out, ck, max_files_per_trigger=2).awaitTermination()
    got = rt.current_net_spend(spark, out)
    batch = {ch: read_table(spark, sf001, table) for ch, table in rt.CHANNEL_TABLES}
    want = rt.net_spend_totals(rt.signed_payment_rows(batch))
    assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())


def test_usage_counts_survive_a_restart(spark, sf001, tmp_path):
    root = str(tmp_path / "in")
    second = _split_by_load_time(spark, sf001, "account_tx", root)
    path = f"{root}/account_tx/*/*.parquet"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    rt.usage_count_stream(spark, path, out, ck, max_files_per_trigger=1).awaitTermination()
    second()
    rt.usage_count_stream(spark, path, out, ck).awaitTermination()
    got = rt.current_usage_counts(spark, out)
    want = rt.usage_count_totals(rt.qualifying_postings(read_table(spark, sf001, "account_tx")))
    assert normalized(got.collect()) == normalized(want.select(*got.columns).collect())
    hot = got.where(F.col("account_num") == 99999999).count()
    assert hot > 0


def test_a_replayed_batch_replaces_its_first_attempt(spark, tmp_path):
    out = str(tmp_path / "log")
    sink = rt.ChangelogSink(out)
    first = spark.createDataFrame([("debit", None, 1, 10, 1)], rt.NET_SPEND_SCHEMA)
    second = spark.createDataFrame([("debit", None, 1, 25, 2), ("card", None, None, 5, 1)], rt.NET_SPEND_SCHEMA)
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)
    got = {(r["channel"], r["customer_id"]): (r["net_amount"], r["net_count"]) for r in rt.current_net_spend(spark, out).collect()}
    assert got == {("debit", 1): (25, 2), ("card", None): (5, 1)}


@pytest.mark.parametrize("table", ["debit_tx", "account_tx"])
def test_a_single_file_table_can_be_streamed(spark, sf001, table):
    path = f"{sf001}/{table}.parquet"
    assert rt.stream_source_path(spark, path) != path
    assert rt.stream_source_path(spark, sf001) == sf001


def test_streams_keep_state_on_disk_unless_told_otherwise(spark):
    spark.conf.unset(rt.STATE_STORE_SETTING)
    rt.prefer_disk_backed_state(spark)
    assert spark.conf.get(rt.STATE_STORE_SETTING) == rt.ROCKSDB_STATE_STORE
    chosen = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(rt.STATE_STORE_SETTING, chosen)
    rt.prefer_disk_backed_state(spark)
    assert spark.conf.get(rt.STATE_STORE_SETTING) == chosen
    spark.conf.unset(rt.STATE_STORE_SETTING)
