"""Profiles and data-quality reports: shape, integrity, prevalence, top-k, tails."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TAIL_PROBS = (0.5, 0.9, 0.95, 0.99, 0.999)


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: table_name, n_rows, n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
    )


def table_shapes(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    out = None
    for name, df in tables:
        one = table_shape(df, name)
        out = one if out is None else out.unionByName(one)
    return out


def sanity_report(features: DataFrame, key: str = "hadm_id") -> DataFrame:
    """One row of key integrity, flag prevalence, event totals and LOS range."""
    n = F.count(F.lit(1))
    distinct = F.count_distinct(F.col(key))
    return features.agg(
        n.alias("feat_rows"),
        distinct.alias("distinct_hadm_id"),
        F.avg(F.col("has_ecoli").cast("double")).alias("prev_ecoli"),
        F.avg(F.col("has_staph_aureus").cast("double")).alias("prev_staph"),
        F.avg(F.col("has_flu").cast("double")).alias("prev_flu"),
        F.avg(F.when(F.col("n_micro_events") > 0, 1.0).otherwise(0.0)).alias("prev_any_micro"),
        F.avg(F.col("n_micro_events").cast("double")).alias("mean_micro_events"),
        F.sum("n_micro_events").cast("long").alias("total_micro_events"),
        F.min("length_of_stay_days").alias("min_los"),
        F.avg("length_of_stay_days").alias("mean_los"),
        F.max("length_of_stay_days").alias("max_los"),
    ).select(
        "feat_rows", "distinct_hadm_id",
        (F.col("feat_rows") - F.col("distinct_hadm_id")).alias("duplicate_rows"),
        "prev_ecoli", "prev_staph", "prev_flu", "prev_any_micro", "mean_micro_events",
        "total_micro_events", "min_los", "mean_los", "max_los",
    )


def top_rows(df: DataFrame, measure: str, k: int, tie_cols: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest measure; ties broken by ascending tie columns.

    Planned as a distributed top-k (each task keeps k rows), never a full sort.
    """
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in tie_cols]).limit(k)


def top_labels(df: DataFrame, column: str, k: int) -> DataFrame:
    """The k most frequent values of a column with their exact counts."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return top_rows(counts, "n", k, [column])


#: Bins that an interval is cut into, and rows of open intervals that are few enough to be looked at one by one.
BINS, FEW_ROWS = 1024, 20_000
LARGEST = sys.float_info.max


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, dict[float, float | None]]:
    """{column: {p: quantile}} by linear interpolation between order statistics, computed exactly.

    NULL and NaN don't count. Every round reads the data once for all columns and quantiles:
    it counts the values in the bins of each interval that holds a wanted order statistic,
    and goes on with the bins that hold them, until few rows are left. Only such counts reach
    the Spark driver.
    """
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("c"), F.col(c).cast("double").alias("v")) for i, c in enumerate(columns)]))
    long = df.select(values.alias("x")).select("x.c", "x.v").where("v IS NOT NULL AND NOT isnan(v)")
    whole = {r["c"]: r for r in long.groupBy("c").agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count(F.lit(1)).alias("n")).collect()}
    # Each interval (column, low, high): rows below it, rows in it, and the ranks wanted from it.
    ranks = {c: sorted({r for p in probs for r in (math.floor(p * (x["n"] - 1)), math.ceil(p * (x["n"] - 1)))}) for c, x in whole.items()}
    open_ = [(c, x["low"], x["high"], 0, x["n"], ranks[c]) for c, x in whole.items()]
    found: dict[tuple[int, int], float] = {}
    while open_:
        few = sum(n for *_, n, _ in open_) <= FEW_ROWS
        place = F.lit(None).cast("int")
        for i, (c, low, high, *_) in enumerate(open_):
            begin, end = max(low, -LARGEST) / 2, min(high, LARGEST) / 2
            share = (F.col("v") / 2 - begin) / max(end - begin, 5e-324) * BINS
            inside = (F.col("c") == c) & F.col("v").between(low, high)
            place = F.when(inside, i * BINS + F.least(F.greatest(share, F.lit(0.0)), F.lit(BINS - 1.0)).cast("int")).otherwise(place)
        key = [place.alias("bin"), F.col("v").alias("value")] if few else [place.alias("bin")]
        bins = long.groupBy(*key).agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count(F.lit(1)).alias("n")).where("bin IS NOT NULL").collect()
        following = []
        for i, (c, _, _, below, _, wanted) in enumerate(open_):
            for b in sorted((b for b in bins if b["bin"] // BINS == i), key=lambda b: b["low"]):
                here = [r for r in wanted if below <= r < below + b["n"]]
                if b["low"] == b["high"]:
                    found.update({(c, r): b["low"] for r in here})
                elif here:
                    following.append((c, b["low"], b["high"], below, b["n"], here))
                below += b["n"]
        open_ = following
    out = {}
    for i, column in enumerate(columns):
        at = [p * (whole[i]["n"] - 1) for p in probs] if i in whole else []
        between = [found[i, math.floor(x)] + (found[i, math.ceil(x)] - found[i, math.floor(x)]) * (x % 1) if x % 1 else found[i, int(x)] for x in at]
        out[column] = dict(zip(probs, between or [None] * len(probs), strict=True))
    return out


def describe_tail(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = TAIL_PROBS) -> DataFrame:
    """Per column: rows and columns of the table, count, mean, sample std, min,
    tail quantiles and max. Quantiles are exact (linear interpolation)."""
    spark: SparkSession = df.sparkSession
    kept = df.select(*columns).persist()
    stats = kept.agg(F.count(F.lit(1)).alias("n_rows"), *[
        F.struct(
            F.count(F.col(c)).alias("count"), F.avg(c).alias("mean"),
            F.stddev_samp(c).alias("std"), F.min(c).cast("double").alias("min"), F.max(c).cast("double").alias("max"),
        ).alias(c)
        for c in columns
    ]).collect()[0]
    quantiles = exact_quantiles(kept, columns, probs)
    kept.unpersist()
    rows = [(c, stats["n_rows"], len(df.columns), *stats[c][:4], *quantiles[c].values(), stats[c]["max"]) for c in columns]
    pcols = ", ".join(f"p{str(p)[2:].ljust(2, '0')} double" for p in probs)
    schema = (f"column_name string, n_rows bigint, n_columns int, count bigint, mean double, "
              f"std double, min double, {pcols}, max double")
    return spark.createDataFrame(rows, schema)


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = TAIL_PROBS,
                     accuracy: int = 10000) -> DataFrame:
    """Tail quantiles from percentile_approx: rank error at most N / accuracy.

    One pass with a bounded sketch per column, for tables too large for exact
    order statistics.
    """
    parr = F.array(*[F.lit(float(p)) for p in probs])
    per_col = [
        df.agg(
            F.percentile_approx(F.col(c).cast("double"), parr, accuracy).alias("_q"),
            F.count(F.col(c)).alias("n"),
        ).select(
            F.lit(c).alias("column_name"),
            F.explode(F.arrays_zip(parr.alias("p"), F.col("_q").alias("value"))).alias("_z"),
            "n",
        ).select("column_name", F.col("_z.p").alias("p"), F.col("_z.value").alias("value"),
                 F.col("n").cast("long").alias("n"))
        for c in columns
    ]
    out = per_col[0]
    for d in per_col[1:]:
        out = out.unionByName(d)
    return out


def label_reach(df: DataFrame, label: str, entity: str, relative_sd: float = 0.01) -> DataFrame:
    """Per label: approximate distinct entities (HyperLogLog++) and exact rows."""
    return df.filter(F.col(entity).isNotNull()).groupBy(label).agg(
        F.approx_count_distinct(F.col(entity), relative_sd).alias("patients_approx"),
        F.count(F.lit(1)).alias("rows"),
    )
