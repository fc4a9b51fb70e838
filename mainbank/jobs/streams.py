"""Streaming jobs over a folder of input tables.

Each job streams the event tables of the folder through its running
aggregation until every file present has been processed, then returns the
current totals. State, checkpoint and changelog live in the given folder: a
later call with the same one reads only new files. By default they live in
a new folder under the session's shared work folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mainbank.sources.storage import work_path
from mainbank.sources.tables import table_path
from mainbank.streaming import running_totals as rt


def _run_folder(spark: SparkSession, kind: str) -> str:
    return work_path(spark, "streams", kind, uuid.uuid4().hex)


def streaming_net_spend(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Running net spend and count per channel, month and customer of every payment row."""
    folder = folder or _run_folder(spark, "net_spend")
    paths = {ch: table_path(data_dir, table) for ch, table in rt.CHANNEL_TABLES}
    query = rt.net_spend_stream(spark, paths, f"{folder}/changes", f"{folder}/checkpoint")
    query.awaitTermination()
    return rt.current_net_spend(spark, f"{folder}/changes")


def streaming_usage_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Running count of qualifying account postings per month and numeric account."""
    folder = folder or _run_folder(spark, "usage_counts")
    query = rt.usage_count_stream(spark, table_path(data_dir, "account_tx"), f"{folder}/changes", f"{folder}/checkpoint")
    query.awaitTermination()
    return rt.current_usage_counts(spark, f"{folder}/changes")
