"""Reading corpus tables and keeping intermediate ones in the shared work folder."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from mainbank.sources.storage import work_path

PORTION_ROWS = 512


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder of its own for one run, under the folder that all executors share."""
    return work_path(spark, "corpus", f"{purpose}-{uuid.uuid4().hex}")


def kept(table: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once to the shared folder, so later reads survive lost executors."""
    folder = new_folder(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


@lru_cache(maxsize=1)
def share_code(context: SparkContext) -> None:
    """Sends this package to the executors, which may not have it installed."""
    package = Path(__file__).parents[1]
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
    context.addPyFile(archive)


_held: dict[str, Any] = {}


def held(name: str, make: Callable[[], Any]) -> Any:
    """An object that a Python worker makes once and keeps for its later tasks of the same map_batches call."""
    if name not in _held:
        _held[name] = make()
    return _held[name]


def _task(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], call: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs one task. Workers also serve other jobs later, so memory that only this one needs is given back."""
    if _held.get("call") != call:
        _held.clear()
        _held["call"] = call
    yield from function(batch.slice(start, PORTION_ROWS) for batch in batches for start in range(0, batch.num_rows, PORTION_ROWS))
    pa.default_memory_pool().release_unused()


def map_batches(table: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Runs a function of this package over each partition, in Arrow batches of PORTION_ROWS at most.

    Short batches bound what a function holds at a time, whatever the session's batch size.
    """
    share_code(table.sparkSession.sparkContext)
    call = uuid.uuid4().hex
    return table.mapInArrow(lambda batches: _task(function, call, batches), schema)


def runs_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with an equal key, each run as one table, from batches sorted by the key."""
    open_run: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        cuts = [0, *((keys[1:] != keys[:-1]).nonzero()[0] + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if open_run and open_run[-1][key][0].as_py() != keys[start]:
                yield pa.concat_tables(open_run)
                open_run = []
            open_run.append(table.slice(start, end - start))
    if open_run:
        yield pa.concat_tables(open_run)
