"""Intermediate tables in the folder that all nodes of a cluster share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stayframe.sources.store import work_root

_CLEANS_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query inside as soon as it ends.

    Otherwise they stay until the driver's JVM has collected the query's plan as garbage,
    while the disks of the executors fill up.
    """
    before = spark.conf.get(_CLEANS_SHUFFLES, "false")
    spark.conf.set(_CLEANS_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANS_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df under spark.checkpoint.dir and read it back, which cuts its lineage.

    Later jobs read the files instead of computing the rows again, also after executors
    are lost. The files stay until the owner of the folder clears it.
    """
    path = f"{work_root(df.sparkSession, name)}/table"
    with shuffles_deleted(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
