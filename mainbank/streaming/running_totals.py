"""Running totals of payment events and account postings as they stream in.

Both jobs are Structured Streaming aggregations over file sources: new files
landing in an event table's folder are picked up by the next micro-batch.
The aggregate state lives in the checkpoint, so a restarted query resumes
from the last committed batch. Each micro-batch writes the totals of the
keys it changed to `<output>/batch_id=<n>`, overwriting that folder if the
batch is replayed after a failure; the current total of a key is its row in
the highest batch. A row is therefore counted once however often the query
stops and restarts, and a late row simply updates its own month.

No watermark is set: the keys are (channel, month, customer) and
(month, account), so the state is as large as the result and a row that
arrives months late still updates its month.

Streaming aggregation combines rows inside each task before the state
shuffle, so a hot key (the clearing account) reaches the state store as one
partial row per task and micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mainbank.config import DEFAULT_CONFIG, SpendRules, UsageRules
from mainbank.functions.dates import month_bucket
from mainbank.functions.scalars import cast_safe
from mainbank.plans import features as fx
from mainbank.schemas import INPUT_SCHEMAS

CHANNEL_TABLES: tuple[tuple[str, str], ...] = (("debit", "debit_tx"), ("card", "card_tx"), ("online", "online_tx"))
BATCH_COLUMN = "batch_id"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_disk_backed_state(spark: SparkSession) -> None:
    """Keeps aggregation state in RocksDB on local disk unless the session names a state store.

    The state holds one row per key of the result, which at scale does not
    fit in executor memory. A query records its state store in its
    checkpoint, so a restarted query keeps the one it started with.
    """
    if spark.conf.get(STATE_STORE_SETTING, None) is None:
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob of itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def read_event_stream(spark: SparkSession, table: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An event table read as a stream of the files in `path`, with its declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(spark, path))


# ------------------------------------------------------------ signed rows

def debit_signed(rows: DataFrame, rules: SpendRules = DEFAULT_CONFIG.spend) -> DataFrame:
    """Debit purchases of the counted steps; a reversal step is negative."""
    kept = rows.where(F.col("last_step").isin(*rules.debit_steps))
    rev = F.col("last_step") == F.lit(rules.debit_reversal_step)
    return kept.select(
        month_bucket("tx_date").alias("month"), "customer_id",
        F.when(rev, -F.col("amount")).otherwise(F.col("amount")).alias("amount"),
        F.when(rev, F.lit(-1)).otherwise(F.lit(1)).alias("tx_count"),
    )


def card_signed(rows: DataFrame, rules: SpendRules = DEFAULT_CONFIG.spend) -> DataFrame:
    """Credit-card purchases at counted merchants and invoice types; sign '-' is negative."""
    kept = rows.where(fx.card_purchase_filter(rules))
    neg = F.col("sign") == F.lit(rules.card_negative_sign)
    return kept.select(
        month_bucket("tx_date").alias("month"), "customer_id",
        F.when(neg, -F.col("amount")).otherwise(F.col("amount")).alias("amount"),
        F.when(neg, F.lit(-1)).otherwise(F.lit(1)).alias("tx_count"),
    )


def online_signed(rows: DataFrame, rules: SpendRules = DEFAULT_CONFIG.spend) -> DataFrame:
    """Approved sale, reversal and void messages of the counted merchants, signed."""
    kept = rows.where(
        (F.col("response_code") == F.lit(rules.online_approved))
        & F.col("message_type").isin(rules.online_sale, rules.online_reversal, rules.online_void)
        & F.col("merchant_code").isin(*rules.online_merchant_codes)
    )
    return kept.select(
        month_bucket("tx_date").alias("month"), "customer_id",
        fx.online_signed_amount(rules).alias("amount"),
        fx.online_signed_count(rules).alias("tx_count"),
    )


SIGNERS: dict[str, Callable[[DataFrame, SpendRules], DataFrame]] = {
    "debit": debit_signed, "card": card_signed, "online": online_signed,
}


def signed_payment_rows(channels: dict[str, DataFrame], rules: SpendRules = DEFAULT_CONFIG.spend) -> DataFrame:
    """(channel, month, customer_id, amount, tx_count) of every counted row of each channel.

    Works on batch and streaming DataFrames alike. There is no category
    lookup, so no row is multiplied by a repeated lookup key.
    """
    tagged = [
        SIGNERS[ch](df, rules).select(F.lit(ch).alias("channel"), "month", "customer_id", "amount", "tx_count")
        for ch, df in channels.items()
    ]
    return reduce(DataFrame.unionByName, tagged)


def net_spend_totals(signed: DataFrame) -> DataFrame:
    """Net amount and count per channel, month and customer (NULL customer is a group)."""
    return signed.groupBy("channel", "month", "customer_id").agg(
        F.sum("amount").cast("bigint").alias("net_amount"),
        F.sum("tx_count").cast("bigint").alias("net_count"),
    )


def qualifying_postings(postings: DataFrame, rules: UsageRules = DEFAULT_CONFIG.usage) -> DataFrame:
    """(month, account_num) of every posting that passes the reversal and code rules of account use."""
    kept = postings.where(fx.qualifies_as_usage(rules))
    return kept.select(
        month_bucket("tx_date").alias("month"),
        cast_safe("account_no", "decimal(38,0)").alias("account_num"),
    )


def usage_count_totals(qualifying: DataFrame) -> DataFrame:
    """Qualifying postings per month and numeric account (NULL account is a group)."""
    return qualifying.groupBy("month", "account_num").agg(F.count(F.lit(1)).alias("n"))


# ------------------------------------------------------------------ sinks

@dataclass(frozen=True)
class ChangelogSink:
    """foreachBatch writer: the rows a micro-batch changed, kept under their batch id.

    Overwriting `<output>/batch_id=<n>` makes a replayed batch replace its
    own earlier attempt instead of adding to it.
    """

    output: str

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{self.output}/{BATCH_COLUMN}={batch_id}")


def latest_totals(spark: SparkSession, output: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Current totals: for each key, its row from the highest batch that changed it."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    log = spark.read.schema(full).option("basePath", output).parquet(output)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def run_to_completion(
    totals: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Starts the aggregation in update mode into a changelog sink; with `available_now` it
    processes every file present and stops (the caller awaits it)."""
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(ChangelogSink(output))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


NET_SPEND_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("customer_id", T.LongType()), T.StructField("net_amount", T.LongType()),
    T.StructField("net_count", T.LongType()),
])
NET_SPEND_KEYS = ("channel", "month", "customer_id")

USAGE_COUNT_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("account_num", T.DecimalType(38, 0)),
    T.StructField("n", T.LongType()),
])
USAGE_COUNT_KEYS = ("month", "account_num")


def net_spend_stream(
    spark: SparkSession, paths: dict[str, str], output: str, checkpoint: str,
    rules: SpendRules = DEFAULT_CONFIG.spend, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Streams the three payment tables (`paths` maps debit/card/online to a folder) into running net spend."""
    prefer_disk_backed_state(spark)
    streams = {
        ch: read_event_stream(spark, table, paths[ch], max_files_per_trigger) for ch, table in CHANNEL_TABLES
    }
    return run_to_completion(net_spend_totals(signed_payment_rows(streams, rules)), output, checkpoint, available_now)


def usage_count_stream(
    spark: SparkSession, path: str, output: str, checkpoint: str,
    rules: UsageRules = DEFAULT_CONFIG.usage, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Streams account postings into running qualifying-posting counts per month and account."""
    prefer_disk_backed_state(spark)
    postings = read_event_stream(spark, "account_tx", path, max_files_per_trigger)
    return run_to_completion(usage_count_totals(qualifying_postings(postings, rules)), output, checkpoint, available_now)


def current_net_spend(spark: SparkSession, output: str) -> DataFrame:
    return latest_totals(spark, output, NET_SPEND_SCHEMA, NET_SPEND_KEYS)


def current_usage_counts(spark: SparkSession, output: str) -> DataFrame:
    return latest_totals(spark, output, USAGE_COUNT_SCHEMA, USAGE_COUNT_KEYS)


__all__ = [
    "ChangelogSink", "NET_SPEND_SCHEMA", "USAGE_COUNT_SCHEMA", "current_net_spend", "current_usage_counts", "latest_totals", "net_spend_stream", "net_spend_totals", "qualifying_postings", "read_event_stream",
    "signed_payment_rows", "stream_source_path", "usage_count_stream", "usage_count_totals",
]
