"""Stay-level features: match dated culture events to the stays they fall in.

Matching is by patient and calendar day, both end days included, never by the
events' own stay id (which is an unreliable partial copy). The feature table has
one row per *base row*: a staged stay left-joined to every staged row of its
patient. A patient delivered k times therefore gives k rows per stay, and every
row of a stay id carries the count of (base row, event) pairs over all base rows
of that stay id. Those fan-out rules are kept on purpose; the duplicate reports
explain them to users.

Scale: the pair table itself is never built for the feature table. Events are
first reduced to one row per (patient, day) with a count and per-flag counts,
so a patient with a third of all events still has at most one row per calendar
day. Base rows are represented by their stay row and a patient multiplicity
instead of being fanned out before the join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.functions.scalars import contains_any, indicator
from stayframe.operators.intervals import DEFAULT_BUCKET_DAYS, point_in_interval_join

# Organism keyword lists of the three fixed flags: plain substrings of the
# normalised label, the dot literal. 'flu' also matches 'pseudomonas fluorescens'
# and 'haemophilus influenzae'; that is the intended, documented behaviour.
DEFAULT_FLAGS: dict[str, tuple[str, ...]] = {
    "has_ecoli": ("escherichia coli", "e. coli"),
    "has_staph_aureus": ("staphylococcus aureus", "s. aureus", "staph aureus", "staph aureus coag"),
    "has_flu": ("influenza", "flu"),
}

FEATURE_COLUMNS = (
    "hadm_id", "subject_id", "race", "sex", "age", "n_micro_events",
    "has_ecoli", "has_staph_aureus", "has_flu", "length_of_stay_days",
)


def stays_with_demographics(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """Each staged stay left-joined to every staged row of its patient.

    A stay with no patient row, or with a NULL patient id, gives one row with
    NULL sex and age. age is the patient's anchor age, not age at admission.
    """
    p = patients.select(
        F.col("subject_id").alias("_p_subject"), "sex", F.col("anchor_age").alias("age")
    )
    s = stays.alias("s")
    return s.join(p, F.col("s.subject_id") == F.col("_p_subject"), "left").select(
        "hadm_id", "subject_id", "race", "sex", "age", "admitday", "dischday",
        "length_of_stay_days",
    )


def stay_event_matches(
    stays: DataFrame, patients: DataFrame, events: DataFrame,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Every (base row, event) pair of one patient with the event day inside the stay.

    Repeated events and repeated base rows each give their own pairs; an event
    inside two overlapping stays pairs with both.
    """
    base = stays_with_demographics(stays, patients).select(
        "hadm_id", "subject_id", "admitday", "dischday"
    )
    ev = events.select(F.col("subject_id").alias("_e_subject"), "event_day", "org_name_l")
    return point_in_interval_join(
        base, ev, key="subject_id", start="admitday", end="dischday", at="event_day",
        point_key="_e_subject", bucket_days=bucket_days,
    ).select("hadm_id", "subject_id", "event_day", "org_name_l")


def daily_event_summary(events: DataFrame, flags: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per (patient, day): event count and, per flag, whether any label hits it.

    Partial aggregation runs map-side, so the shuffle carries at most one row
    per patient-day per task.
    """
    ev = events.filter(F.col("subject_id").isNotNull() & F.col("event_day").isNotNull())
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [
        F.max(indicator(contains_any(F.col("org_name_l"), kws))).alias(name)
        for name, kws in flags.items()
    ]
    return ev.groupBy("subject_id", "event_day").agg(*aggs)


def stay_event_stats(
    stays: DataFrame, patients: DataFrame, events: DataFrame,
    flags: Mapping[str, Sequence[str]] = DEFAULT_FLAGS,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Per stay id: number of (base row, event) pairs and 0/1 flags over those pairs.

    Only stay ids with at least one pair appear.
    """
    copies = (
        patients.filter(F.col("subject_id").isNotNull())
        .groupBy("subject_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    stay_rows = (
        stays.filter(F.col("subject_id").isNotNull())
        .groupBy("hadm_id", "subject_id", "admitday", "dischday")
        .agg(F.count(F.lit(1)).alias("_stay_rows"))
        .join(copies, "subject_id", "left")
        .select(
            "hadm_id", "subject_id", "admitday", "dischday",
            (F.col("_stay_rows") * F.coalesce(F.col("_copies"), F.lit(1))).alias("_weight"),
        )
    )
    daily = daily_event_summary(events, flags).withColumnRenamed("subject_id", "_e_subject")
    pairs = point_in_interval_join(
        stay_rows, daily, key="subject_id", start="admitday", end="dischday", at="event_day",
        point_key="_e_subject", bucket_days=bucket_days,
    )
    return pairs.groupBy("hadm_id").agg(
        F.sum(F.col("_weight") * F.col("_n")).alias("n_micro_events"),
        *[F.max(name).alias(name) for name in flags],
    )


def episode_features(
    stays: DataFrame, patients: DataFrame, events: DataFrame,
    flags: Mapping[str, Sequence[str]] = DEFAULT_FLAGS,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """The stay feature table: demographics, matched event count, flags and LOS.

    Inputs are the staged stays, patients and culture events.
    """
    base = stays_with_demographics(stays, patients)
    stats = stay_event_stats(stays, patients, events, flags, bucket_days)
    out = base.join(stats, "hadm_id", "left")
    return out.select(
        "hadm_id", "subject_id", "race", "sex", "age",
        F.coalesce(F.col("n_micro_events"), F.lit(0)).cast("long").alias("n_micro_events"),
        *[F.coalesce(F.col(name), F.lit(0)).cast("int").alias(name) for name in flags],
        "length_of_stay_days",
    )


def episode_keyword_flags(
    stays: DataFrame, patients: DataFrame, events: DataFrame,
    flags: Mapping[str, Sequence[str]],
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Long table (hadm_id, flag, value) of caller-given keyword flags per stay id.

    Every distinct staged stay id gets every flag; stays without pairs get 0.
    """
    names = list(flags)
    stats = stay_event_stats(stays, patients, events, flags, bucket_days)
    ids = stays.select("hadm_id").distinct()
    wide = ids.join(stats.drop("n_micro_events"), "hadm_id", "left")
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(n).alias("flag"), F.coalesce(F.col(n), F.lit(0)).cast("int").alias("value"))
            for n in names
        ])
    ).alias("_f")
    return wide.select("hadm_id", stacked).select("hadm_id", "_f.flag", "_f.value")
