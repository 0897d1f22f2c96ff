"""Tables that batches are merged into, rewriting only the parts they touch.

A table is cut into parts by a function of its rows' key. Each merge writes the parts it
changes to a fresh folder and then publishes a manifest, which names the folder of every part
and what has been merged so far. A merge that stops half-way has published nothing and can
simply be run again; one that is run again after it was published changes nothing.

Layout under <root>/<table>:
  data/<attempt>/_part=<n>/    rows of the parts that one merge wrote
  manifests/<number>-<id>/     what a version consists of, as JSON; counts once it has _SUCCESS

A table has one writer at a time. Nothing is deleted: folders that the newest manifest doesn't
name are left for the owner's retention policy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayframe.sources.store import exists, list_children

PART = "_part"


class Snapshot(NamedTuple):
    """A version of a table: the folder of each part, and the last batch merged from each source."""

    number: int
    schema: StructType
    folders: dict[str, str]
    merged: dict[str, int]


def hashed_parts(*keys: str, n: int = 64) -> Column:
    """Spread keys evenly over n parts."""
    return F.pmod(F.xxhash64(*keys), F.lit(n))


def newest(spark: SparkSession, root: str, table: str) -> Snapshot | None:
    manifests = f"{root.rstrip('/')}/{table}/manifests"
    done = [name for name in reversed(list_children(spark, manifests)) if exists(spark, f"{manifests}/{name}/_SUCCESS")]
    if not done:
        return None
    told = json.loads(spark.read.text(f"{manifests}/{done[0]}").first()[0])
    return Snapshot(int(done[0].split("-")[0]), StructType.fromJson(told["schema"]), told["folders"], told["merged"])


def _rows(spark: SparkSession, snapshot: Snapshot, parts: list[str]) -> DataFrame:
    paths = [snapshot.folders[part] for part in parts if part in snapshot.folders]
    return spark.read.schema(snapshot.schema).parquet(*paths) if paths else spark.createDataFrame([], snapshot.schema)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The newest version of a table."""
    snapshot = newest(spark, root, table)
    if not snapshot:
        raise FileNotFoundError(f"table {table!r} under {root} has no version yet")
    return _rows(spark, snapshot, list(snapshot.folders))


def _publish(spark: SparkSession, told: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(told),)], "manifest string").coalesce(1).write.text(path)


def merge(changes: DataFrame, root: str, table: str, part: Column, source: str, number: int = 0,
          combine: Callable[[DataFrame | None, DataFrame], DataFrame] = lambda old, new: new) -> bool:
    """Merge batch `number` of a source into a table; False if that was done before.

    part gives the part of a row from its key, for changes and table alike. combine gets the
    rows of the parts that changes touch (None if there is no table yet) and the changes, and
    returns the new rows of these parts. By default, these parts are replaced. The batches of
    a source come in the order of their numbers.
    """
    spark, base = changes.sparkSession, f"{root.rstrip('/')}/{table}"
    before = newest(spark, root, table)
    if before and before.merged.get(source, -1) >= number:
        return False
    attempt = uuid.uuid4().hex
    # Kept, so that the parts found and the rows merged are the same.
    changes = changes.withColumn(PART, part)
    changes.write.parquet(f"{base}/changes/{attempt}")
    stored = spark.read.schema(changes.schema).parquet(f"{base}/changes/{attempt}")
    touched = [str(row[0]) for row in stored.select(PART).distinct().collect()]
    rows = combine(before and _rows(spark, before, touched), stored.drop(PART))
    target = f"{base}/data/{attempt}"
    rows.withColumn(PART, part).repartition(PART).write.partitionBy(PART).parquet(target)
    written = {name.removeprefix(f"{PART}="): f"{target}/{name}" for name in list_children(spark, target) if name.startswith(f"{PART}=")}
    kept = {name: folder for name, folder in before.folders.items() if name not in touched} if before else {}
    told = {"schema": rows.schema.jsonValue(), "folders": kept | written, "merged": (before.merged if before else {}) | {source: number}}
    _publish(spark, told, f"{base}/manifests/{before.number + 1 if before else 0:012d}-{attempt}")
    return True


def fingerprint(rows: DataFrame) -> str:
    """A name for a set of rows that doesn't depend on their order, to tell a batch that comes again."""
    hashed = F.xxhash64(*rows.columns).cast("decimal(38,0)")
    found = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(hashed).alias("sum"), F.sum(F.pmod(hashed * 31, F.lit(1_000_003))).alias("mixed")).first()
    return f"{found['n']}-{found['sum']}-{found['mixed']}"
