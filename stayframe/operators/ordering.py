"""Global order without a single-partition window.

A window with an ORDER BY and no PARTITION BY runs on one task. Here the order
key is cut into buckets that are a monotone function of the key (stored
quantile boundaries for numbers, sampled boundaries for strings, the top bits for
hashes). Each bucket's totals are summed (one small row per bucket),
turned into exclusive offsets by a window over that small table, and joined
back; the row-level window then runs inside buckets only, in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def quantile_bucket(df: DataFrame, col: str, n_buckets: int = DEFAULT_BUCKETS,
                    relative_error: float = 1e-3) -> Column:
    """A bucket id that never decreases as `col` grows, from approximate quantiles.

    The boundaries (at most n_buckets numbers) are computed in one distributed
    pass; only they reach the Spark driver.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.approxQuantile(col, probs, relative_error) if n_buckets > 1 else []
    bounds = sorted(set(b for b in bounds if b is not None))
    if not bounds:
        return F.lit(0)
    # Number of boundaries strictly below the value: a monotone step function.
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    x = F.col(col).cast("double")
    return F.size(F.filter(arr, lambda b: b < x))


def text_bucket(df: DataFrame, col: str, n_buckets: int = 128, sample_size: int = 8192) -> Column:
    """A bucket id that never decreases as a text column of distinct values grows.

    Boundaries are evenly spaced in the sorted `sample_size` values with the smallest hashes.
    """
    sample = sorted(r[0] for r in df.where(F.col(col).isNotNull()).select(col)
                    .orderBy(F.xxhash64(col), col).limit(sample_size).collect())
    bounds = sorted({sample[i * len(sample) // n_buckets] for i in range(1, n_buckets)} if sample else ())
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < F.col(col)))


def hash_bucket(col: str, bits: int = 8) -> Column:
    """Top bits of a 64-bit hash key; orders like the signed key itself."""
    return F.shiftright(F.col(col), 64 - bits)


def running_sums(
    df: DataFrame,
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    bucket: Column,
    partition_cols: Sequence[str] = (),
    prefix: str = "cum_",
) -> DataFrame:
    """Adds inclusive running sums of sum_cols in (partition, order) order.

    `bucket` must not decrease along order_cols within a partition. Rows tied
    on every order column are summed in an arbitrary but fixed order, so order
    columns should identify a row when the running value of ties matters.
    """
    part = list(partition_cols)
    b = df.withColumn("_ob", bucket)
    totals = b.groupBy(*part, "_ob").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    w_off = Window.partitionBy(*part).orderBy("_ob").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = totals.select(
        *part, "_ob",
        *[(F.sum(f"_tot_{c}").over(w_off) - F.col(f"_tot_{c}")).alias(f"_off_{c}") for c in sum_cols],
    )
    # One offset row per (partition, bucket): small, but its size grows with the
    # number of partitions, so Spark's size checks (plan statistics and adaptive
    # execution's runtime sizes) choose between broadcast and shuffle.
    joined = b.join(offsets, [*part, "_ob"], "inner")
    w = Window.partitionBy(*part, "_ob").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return joined.select(
        *df.columns,
        *[(F.sum(c).over(w) + F.col(f"_off_{c}")).alias(f"{prefix}{c}") for c in sum_cols],
    )


def row_positions(
    df: DataFrame, order_cols: Sequence[str], bucket: Column,
    partition_cols: Sequence[str] = (), name: str = "position",
) -> DataFrame:
    """0-based position of each row in (partition, order) order."""
    out = running_sums(df.withColumn("_one", F.lit(1)), order_cols, ["_one"], bucket,
                       partition_cols, prefix="_cum")
    return out.withColumn(name, (F.col("_cum_one") - 1).cast("long")).drop("_one", "_cum_one")


def previous_in_order(
    df: DataFrame, order_cols: Sequence[str], value_col: str, bucket: Column, name: str = "previous",
) -> DataFrame:
    """Adds the value of the preceding row in global order (NULL for the first row).

    Inside a bucket it is a lag; the first row of a bucket takes the last value
    of the nearest earlier non-empty bucket, found from one small row per bucket.
    """
    b = df.withColumn("_ob", bucket)
    order = [F.col(c) for c in order_cols]
    w_in = Window.partitionBy("_ob").orderBy(*order)
    with_lag = b.withColumn("_lag", F.lag(value_col).over(w_in)).withColumn(
        "_rn", F.row_number().over(w_in)
    )
    lasts = b.groupBy("_ob").agg(
        F.max_by(F.col(value_col), F.struct(*order)).alias("_last")
    )
    w_b = Window.orderBy("_ob")
    edges = lasts.select("_ob", F.lag("_last").over(w_b).alias("_prev_bucket_last"))
    # At most one edge row per bucket: bounded by the bucket count.
    joined = with_lag.join(F.broadcast(edges), "_ob", "inner")
    return joined.select(
        *df.columns,
        F.when(F.col("_rn") == 1, F.col("_prev_bucket_last")).otherwise(F.col("_lag")).alias(name),
    )
