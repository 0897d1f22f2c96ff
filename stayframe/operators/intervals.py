"""Point-in-interval joins without a nested loop.

Spark has no native range join: an equi-join on the entity key with a BETWEEN
residual puts every interval and every point of one entity into one task, so a
single busy patient becomes one straggler task that compares all its stays with
all its events. Here the day axis is cut into fixed buckets. Each interval is
repeated once per bucket it touches (about length/bucket + 1 copies) and each
point lands in exactly one bucket, so the join key is (entity, bucket): a busy
entity is spread over as many tasks as it has buckets, and every matching pair
is produced exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_DAYS = 32


def explode_interval_buckets(
    intervals: DataFrame, start: str, end: str, bucket_days: int = DEFAULT_BUCKET_DAYS,
    bucket_col: str = "_bucket",
) -> DataFrame:
    """One row per interval and day bucket it touches; needs start <= end, both non-NULL."""
    lo = F.floor(F.col(start) / F.lit(bucket_days))
    hi = F.floor(F.col(end) / F.lit(bucket_days))
    return intervals.filter(
        F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end))
    ).withColumn(bucket_col, F.explode(F.sequence(lo, hi)))


def point_in_interval_join(
    intervals: DataFrame,
    points: DataFrame,
    key: str,
    start: str,
    end: str,
    at: str,
    point_key: str | None = None,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Inner join of rows with equal non-NULL key and start <= at <= end (ends included).

    The result has every interval column, then every point column except its
    key. Column names of the two sides other than the key must differ.
    """
    point_key = point_key or key
    iv = explode_interval_buckets(
        intervals.filter(F.col(key).isNotNull()), start, end, bucket_days
    ).alias("_iv")
    pt = (
        points.filter(F.col(point_key).isNotNull() & F.col(at).isNotNull())
        .withColumnRenamed(point_key, "_pkey")
        .withColumn("_pbucket", F.floor(F.col(at) / F.lit(bucket_days)))
        .alias("_pt")
    )
    joined = iv.join(
        pt,
        (F.col(f"_iv.{key}") == F.col("_pt._pkey"))
        & (F.col("_iv._bucket") == F.col("_pt._pbucket"))
        & F.col(f"_pt.{at}").between(F.col(f"_iv.{start}"), F.col(f"_iv.{end}")),
        "inner",
    )
    point_cols = [f"_pt.{c}" for c in points.columns if c != point_key]
    return joined.select(*[f"_iv.{c}" for c in intervals.columns], *point_cols)


def points_in_any_interval(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    at: str,
    start: str,
    end: str,
    interval_key: str | None = None,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Points (all their columns) having at least one interval with equal key containing them.

    A left-semi join on (key, bucket) with the range as residual: a point is
    returned once however many intervals contain it.
    """
    interval_key = interval_key or key
    iv = explode_interval_buckets(
        intervals.select(
            F.col(interval_key).alias("_ikey"), F.col(start).alias("_istart"),
            F.col(end).alias("_iend"),
        ).filter(F.col("_ikey").isNotNull()).distinct(),
        "_istart", "_iend", bucket_days, "_ibucket",
    )
    pt = points.filter(F.col(key).isNotNull() & F.col(at).isNotNull()).withColumn(
        "_pbucket", F.floor(F.col(at) / F.lit(bucket_days))
    )
    return pt.join(
        iv,
        (pt[key] == iv["_ikey"])
        & (pt["_pbucket"] == iv["_ibucket"])
        & pt[at].between(iv["_istart"], iv["_iend"]),
        "left_semi",
    ).drop("_pbucket")


def overlapping_interval_pairs(
    intervals: DataFrame, key: str, item: str, start: str, end: str,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Pairs item_a < item_b of one key whose closed intervals intersect.

    Both intervals are spread over the day buckets they touch; a pair is kept
    only in the bucket of its first shared day, so it appears exactly once and
    only intervals sharing a bucket are ever compared.
    Returns key, item_a, item_b, shared (number of shared days).
    """
    base = intervals.select(
        F.col(key).alias("_k"), F.col(item).alias("_item"), F.col(start).alias("_s"),
        F.col(end).alias("_e"),
    ).filter(F.col("_k").isNotNull())
    exploded = explode_interval_buckets(base, "_s", "_e", bucket_days, "_b")
    a = exploded.alias("a")
    b = exploded.alias("b")
    first_shared = F.greatest(F.col("a._s"), F.col("b._s"))
    last_shared = F.least(F.col("a._e"), F.col("b._e"))
    pairs = a.join(
        b,
        (F.col("a._k") == F.col("b._k"))
        & (F.col("a._b") == F.col("b._b"))
        & (F.col("a._item") < F.col("b._item"))
        & (first_shared <= last_shared)
        & (F.floor(first_shared / F.lit(bucket_days)) == F.col("a._b")),
        "inner",
    )
    return pairs.select(
        F.col("a._k").alias(key),
        F.col("a._item").alias(f"{item}_a"),
        F.col("b._item").alias(f"{item}_b"),
        (last_shared - first_shared + F.lit(1)).alias("shared"),
    )
