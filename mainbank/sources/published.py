"""The published primacy table: creation, period replacement and bounded reads.

The table is a Parquet table partitioned by `period` and registered in the
session catalog over a storage location. A monthly run replaces exactly one
partition:

1. The new rows are computed in full and written to a staging folder of
   their own under the table location (`_staging/<run id>/period=P`, hidden
   from readers). Any failure up to here leaves the table untouched.
2. Non-empty rows are inserted with dynamic partition overwrite: Spark
   writes them aside and swaps the partition in at job commit, so a failed
   insert also leaves the old partition in place.
3. An empty result is published with a static overwrite of partition P,
   which empties that partition and nothing else.

Running the same period twice gives the same table. The staging folder is
removed once the partition is in place; nothing else is ever deleted.

`replace_periods` does the same for many periods at once: one staged write
partitioned by period, one dynamic overwrite of the periods that have rows,
and an emptied partition for each requested period without rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mainbank.functions.dates import as_date
from mainbank.schemas import PUBLISHED_COLUMNS, PUBLISHED_NAMES, PUBLISHED_TABLE_COMMENT
from mainbank.sources.storage import folder_exists, remove_own_folder

PARTITION_COLUMN = "period"
DATA_COLUMNS = tuple(n for n in PUBLISHED_NAMES if n != PARTITION_COLUMN)


@dataclass(frozen=True)
class PublishedTable:
    """A published table: its catalog name and its storage location."""

    name: str
    location: str

    @classmethod
    def at(cls, location: str, prefix: str = "primacy") -> "PublishedTable":
        """A table named after its location, so two locations never share a name."""
        digest = hashlib.sha1(location.encode()).hexdigest()[:12]
        return cls(f"{prefix}_{digest}", location.rstrip("/"))

    @property
    def staging(self) -> str:
        return f"{self.location}/_staging"


def _sql_text(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def create_published_table(spark: SparkSession, table: PublishedTable) -> None:
    """Creates the table if absent: declared columns with descriptions, partitioned by period.

    Periods that already lie in its folder are registered, so a new session
    with an empty catalog sees all that earlier ones published.
    """
    if table_exists(spark, table):
        return
    cols = ",\n  ".join(
        f"`{n}` {t.simpleString()} COMMENT '{_sql_text(c)}'" for n, t, c in PUBLISHED_COLUMNS
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{table.name}` (\n  {cols}\n) USING parquet "
        f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{_sql_text(table.location)}' "
        f"COMMENT '{_sql_text(PUBLISHED_TABLE_COMMENT)}'"
    )
    if folder_exists(spark, table.location):
        spark.catalog.recoverPartitions(table.name)


def table_exists(spark: SparkSession, table: PublishedTable) -> bool:
    return spark.catalog.tableExists(table.name)


def stage_period(spark: SparkSession, table: PublishedTable, rows: DataFrame, period: dt.date) -> tuple[DataFrame, str]:
    """Computes `rows` in full into a new staging folder; returns the staged copy and its folder."""
    folder = f"{table.staging}/{uuid.uuid4().hex}"
    path = f"{folder}/{PARTITION_COLUMN}={as_date(period).isoformat()}"
    rows.select(*DATA_COLUMNS).write.parquet(path)
    schema = T.StructType([T.StructField(n, t, True) for n, t, _ in PUBLISHED_COLUMNS if n != PARTITION_COLUMN])
    return spark.read.schema(schema).parquet(path), folder


def replace_period(spark: SparkSession, table: PublishedTable, rows: DataFrame, period: dt.date) -> None:
    """Replaces partition `period` with `rows`; every other period stays as it was.

    `rows` must be in the published layout; their own `period` values are
    ignored and the partition value is `period`.
    """
    period = as_date(period)
    staged, folder = stage_period(spark, table, rows, period)
    create_published_table(spark, table)
    try:
        _swap_in(spark, table, staged, period)
    finally:
        spark.catalog.refreshTable(table.name)
    remove_own_folder(spark, folder)


def replace_periods(
    spark: SparkSession, table: PublishedTable, rows: DataFrame, periods: list[dt.date]
) -> None:
    """Replaces every partition in `periods` with the rows of `rows` for it, in one write.

    `rows` are in the published layout and carry their own `period`. The
    rows are staged first (a failure leaves the table untouched), then
    swapped in with one dynamic partition overwrite; a listed period
    without rows is emptied. Periods not listed are never touched.
    """
    wanted = {as_date(p) for p in periods}
    kept = rows.where(F.col(PARTITION_COLUMN).isin(sorted(wanted)))
    folder = f"{table.staging}/{uuid.uuid4().hex}"
    kept.select(*DATA_COLUMNS, PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN).parquet(folder)
    schema = T.StructType([T.StructField(n, t, True) for n, t, _ in PUBLISHED_COLUMNS])
    staged = spark.read.schema(schema).option("basePath", folder).parquet(folder)
    # One value per staged period: bounded by the number of periods asked for.
    present = {r[0] for r in staged.select(PARTITION_COLUMN).distinct().collect()}
    create_published_table(spark, table)
    try:
        if present:
            _insert_dynamic(spark, table, staged.select(*DATA_COLUMNS, PARTITION_COLUMN))
        for period in sorted(wanted - present):
            _swap_in(spark, table, staged.where(F.lit(False)).select(*DATA_COLUMNS), period)
    finally:
        spark.catalog.refreshTable(table.name)
    remove_own_folder(spark, folder)


_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def _insert_dynamic(spark: SparkSession, table: PublishedTable, rows: DataFrame) -> None:
    """Overwrites exactly the partitions that `rows` hold."""
    # Table inserts take the overwrite mode from the session, not from
    # writer options; in static mode an insert without a partition spec
    # would replace every period.
    previous = spark.conf.get(_OVERWRITE_MODE)
    spark.conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        rows.write.insertInto(table.name, overwrite=True)
    finally:
        spark.conf.set(_OVERWRITE_MODE, previous)


def _swap_in(spark: SparkSession, table: PublishedTable, staged: DataFrame, period: dt.date) -> None:
    if staged.limit(1).count() > 0:
        _insert_dynamic(spark, table, staged.select(*DATA_COLUMNS, F.lit(period).alias(PARTITION_COLUMN)))
    else:
        view = f"_empty_{table.name}"
        staged.createOrReplaceTempView(view)
        try:
            spark.sql(
                f"INSERT OVERWRITE TABLE `{table.name}` PARTITION ({PARTITION_COLUMN} = DATE '{period.isoformat()}') "
                f"SELECT {', '.join(f'`{c}`' for c in DATA_COLUMNS)} FROM `{view}`"
            )
        finally:
            spark.catalog.dropTempView(view)


def read_published_periods(
    spark: SparkSession, table: PublishedTable, first: dt.date | str | None, last: dt.date | str | None
) -> DataFrame:
    """Rows with `period` between `first` and `last`, both required, in published column order.

    The bound is a predicate on the partition column, so only the matching
    partition folders are listed and read.
    """
    if first is None or last is None:
        raise ValueError("a read of the published table needs both a first and a last period")
    lo, hi = as_date(first), as_date(last)
    if not table_exists(spark, table):
        create_published_table(spark, table)
    return (
        spark.table(table.name)
        .where(F.col(PARTITION_COLUMN).between(F.lit(lo), F.lit(hi)))
        .select(*PUBLISHED_NAMES)
    )


def copy_published(spark: SparkSession, source: PublishedTable, target: PublishedTable) -> PublishedTable:
    """Writes a full copy of `source` as `target` (used to work on a copy of a history)."""
    create_published_table(spark, target)
    spark.table(source.name).select(*DATA_COLUMNS, PARTITION_COLUMN).write.insertInto(target.name)
    spark.catalog.refreshTable(target.name)
    return target
