"""Named tables stored as versioned Parquet folders under a root path.

Writing a table never deletes anything: each write goes to a fresh version
folder `<root>/<table>/v=<stamp>-<id>/`, and a version counts once Spark has
committed it (its `_SUCCESS` marker exists). Readers take the newest committed
version, so a rerun replaces what readers see while earlier versions stay for
the owner's retention policy. Paths go through the Hadoop FileSystem API, so
the same code works on local disk, HDFS or object stores.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def create_markers(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Create empty folders one by one, in the order given; on local disks that is cheaper than files."""
    fs, _ = _fs(spark, folder)
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for name in names:
        fs.mkdirs(path_of(f"{folder}/{name}"))


def new_version_name() -> str:
    seconds, rest = divmod(time.time_ns(), 10**9)  # one reading, so that names sort by time
    return f"v={time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}-{rest:09d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str, table: str) -> list[str]:
    base = f"{root.rstrip('/')}/{table}"
    return [v for v in list_children(spark, base)
            if v.startswith("v=") and exists(spark, f"{base}/{v}/_SUCCESS")]


def write_table(df: DataFrame, root: str, table: str) -> str:
    """Write a new version of a table and return its folder."""
    path = f"{root.rstrip('/')}/{table}/{new_version_name()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The newest committed version of a stored table."""
    versions = committed_versions(spark, root, table)
    if not versions:
        raise FileNotFoundError(f"no committed version of table {table!r} under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{table}/{versions[-1]}")


def work_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the cluster's shared checkpoint folder.

    The folder named by spark.checkpoint.dir is shared by every node; a job
    never falls back to a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
        if base:
            base = base.rsplit("/", 1)[0]
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{base.rstrip('/')}/stayframe/{job}/{new_version_name()[2:]}"
