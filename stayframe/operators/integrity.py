"""Integrity reports on staged and feature tables: repeats, overlaps, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.operators.intervals import (
    DEFAULT_BUCKET_DAYS,
    overlapping_interval_pairs,
    points_in_any_interval,
)
from stayframe.operators.tasks import tasks_for

#: Rows that a task compares to find copies, about.
ROWS_PER_TASK = 250_000


def event_match_coverage(
    events: DataFrame, stays: DataFrame, bucket_days: int = DEFAULT_BUCKET_DAYS
) -> DataFrame:
    """One row: how many staged events fall in at least one stay of their patient.

    Events are reduced to (patient, day) counts first, so the interval test
    runs once per patient-day rather than once per event line.
    """
    daily = events.groupBy("subject_id", "event_day").agg(F.count(F.lit(1)).alias("_n"))
    matched_days = points_in_any_interval(
        daily.select("subject_id", "event_day"), stays,
        key="subject_id", at="event_day", start="admitday", end="dischday",
        bucket_days=bucket_days,
    ).withColumn("_matched", F.lit(1))
    joined = daily.join(matched_days, ["subject_id", "event_day"], "left")
    n = F.col("_n")
    staged = F.sum(n)
    matched = F.sum(F.when(F.col("_matched") == 1, n).otherwise(0))
    out = joined.agg(
        F.coalesce(staged, F.lit(0)).cast("long").alias("staged_events"),
        F.coalesce(F.sum(F.when(F.col("subject_id").isNull(), n).otherwise(0)), F.lit(0))
        .cast("long").alias("null_subject"),
        F.coalesce(
            F.sum(F.when(F.col("subject_id").isNotNull() & F.col("event_day").isNull(), n).otherwise(0)),
            F.lit(0),
        ).cast("long").alias("null_day"),
        F.coalesce(matched, F.lit(0)).cast("long").alias("matched"),
    )
    return out.select(
        "staged_events", "null_subject", "null_day", "matched",
        (F.col("staged_events") - F.col("matched")).alias("unmatched"),
        F.try_divide(F.col("matched").cast("double"), F.col("staged_events").cast("double"))
        .alias("matched_share"),
    )


def overlapping_stays(stays: DataFrame, bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Pairs of different stays of one patient sharing at least one calendar day.

    Each (patient, stay id) spans from its earliest admission day to its latest
    discharge day over its rows.
    """
    spans = (
        stays.filter(F.col("subject_id").isNotNull())
        .groupBy("subject_id", "hadm_id")
        .agg(F.min("admitday").alias("_start"), F.max("dischday").alias("_end"))
    )
    pairs = overlapping_interval_pairs(spans, "subject_id", "hadm_id", "_start", "_end", bucket_days)
    return pairs.select(
        "subject_id",
        F.col("hadm_id_a").alias("hadm_a"),
        F.col("hadm_id_b").alias("hadm_b"),
        F.col("shared").cast("long").alias("shared_days"),
    )


def duplicate_patient_ids(patients: DataFrame) -> DataFrame:
    """Patient ids on two or more staged rows, with the number of distinct versions."""
    return (
        patients.groupBy("subject_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct("sex", "anchor_age")).alias("versions"),
        )
        .filter(F.col("copies") > 1)
        .select("subject_id", "copies", F.col("versions").cast("long"))
    )


def duplicate_feature_stays(features: DataFrame, stays: DataFrame) -> DataFrame:
    """Stay ids on two or more feature rows, with how many staged stay rows carry them."""
    feat = (
        features.filter(F.col("hadm_id").isNotNull())
        .groupBy("hadm_id")
        .agg(F.count(F.lit(1)).alias("feature_rows"))
        .filter(F.col("feature_rows") > 1)
    )
    stay_rows = stays.groupBy("hadm_id").agg(F.count(F.lit(1)).alias("stay_rows"))
    return feat.join(stay_rows, "hadm_id", "left").select(
        "hadm_id", "feature_rows", F.coalesce(F.col("stay_rows"), F.lit(0)).alias("stay_rows")
    )


def dedup_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are identical copies.

    Rows are dealt out by key before they are compared, to tasks whose number grows with the
    table. Comparing them first would sort all that a task reads, to find few copies.
    """
    return df.repartition(tasks_for(df.sparkSession, df.count(), ROWS_PER_TASK), key).dropDuplicates([key])
