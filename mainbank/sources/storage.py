"""Where jobs keep the tables they write.

Everything a job writes goes under the shared folder the cluster names in
`spark.checkpoint.dir`, so every executor sees the same files. Each
application has a sub-folder of its own: to go on after a restart, give a
job its own table or folder. Only a local session without that setting
gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's shared work folder for this application."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    app = sc.applicationId
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="mainbank-")
            sc.setCheckpointDir(_LOCAL_ROOTS[app] + "/checkpoints")
        base = _LOCAL_ROOTS[app]
    return f"{base.rstrip('/')}/mainbank/{app}"


def work_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_root(spark), *parts])


def kept(table: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once under the shared work folder.

    Reading them again needs no recomputation, survives lost executors and
    leaves nothing in the session's cache.
    """
    folder = work_path(table.sparkSession, "kept", f"{purpose}-{uuid.uuid4().hex}")
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def folder_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder this process created earlier in the same run (e.g. a staging copy)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
