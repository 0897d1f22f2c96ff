"""Append arrival batches to a table, resumable after a stop.

Rows arrive in batches keyed by the calendar date of their store time. One Spark job writes
many dates to one folder, which keeps files few. Then the dates are committed one by one, in
ascending order, by an empty folder each: as creating one is a single step, a date is wholly
there or absent, wherever a run stops. Readers take only the committed dates of a folder. A
restart continues with the first date not yet committed. What was written but not committed
is never read (and never deleted).

Layout under the target folder:
  data/<attempt>/                    Parquet of many dates
  _commits/<date in hex>@<attempt>   record of one committed date
"""

from __future__ import annotations

import datetime
import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stayframe.sources.store import create_markers, list_children


def batch_key(storetime: str = "storetime"):
    """Calendar date (first ten characters) of the store time; rows without one are a batch as well."""
    return F.coalesce(F.substring(F.col(storetime), 1, 10), F.lit(""))


def _within(storetime: str, first: str, last: str):
    """A filter that Parquet statistics can prune, true for all store times of the dates first..last."""
    reached = F.col(storetime) >= first if first else F.lit(True)
    try:
        return reached & (F.col(storetime) < (datetime.date.fromisoformat(last) + datetime.timedelta(days=1)).isoformat())
    except ValueError:
        return reached


def committed_batches(spark: SparkSession, target: str) -> dict[str, str]:
    """{batch date: data folder} of every committed batch."""
    out: dict[str, str] = {}
    for name in list_children(spark, f"{target.rstrip('/')}/_commits"):
        date, _, attempt = name.partition("@")
        if attempt:
            out.setdefault(bytes.fromhex(date).decode(), f"{target.rstrip('/')}/data/{attempt}")
    return out


def append_batches(spark: SparkSession, source: DataFrame, target: str, storetime: str = "storetime",
                   dates_per_job: int = 1000, max_commits: int | None = None) -> int:
    """Append every batch of `source` not yet in `target`; returns the batches committed.

    The batch dates are a short list (one per calendar day). A job reads its dates_per_job
    dates with a range filter on the store time, which Parquet statistics prune when the
    source is stored in arrival order.
    """
    target = target.rstrip("/")
    done = committed_batches(spark, target)
    dates = [r[0] for r in source.select(batch_key(storetime).alias("_b")).distinct().orderBy("_b").collect()]
    pending = [d for d in dates if d not in done][:max_commits]
    for i in range(0, len(pending), dates_per_job):
        chosen = pending[i:i + dates_per_job]
        attempt = uuid.uuid4().hex
        rows = source.where(_within(storetime, chosen[0], chosen[-1]) & batch_key(storetime).isin(chosen))
        rows.write.parquet(f"{target}/data/{attempt}")
        create_markers(spark, f"{target}/_commits", (f"{date.encode().hex()}@{attempt}" for date in chosen))
    return len(pending)


def read_appended(spark: SparkSession, target: str, columns, storetime: str = "storetime") -> DataFrame:
    """The target table: rows of every committed batch, all as text."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    dates = defaultdict(list)
    for date, folder in committed_batches(spark, target).items():
        dates[folder].append(date)
    parts = [spark.read.schema(schema).parquet(folder).where(batch_key(storetime).isin(of_folder)) for folder, of_folder in dates.items()]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], schema))
