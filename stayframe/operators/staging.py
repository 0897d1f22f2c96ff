"""Staging: typed, filtered views of the raw text tables.

Staging never deduplicates. Repeated and re-sent records are kept so that the
feature table counts exactly what was delivered; dedicated jobs report or remove
repeats when a caller wants that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.functions.scalars import (
    blank_to_null,
    day_number,
    encode_sex,
    epoch_seconds,
    is_blank,
    lenient_int,
    normalize_label,

    trim_spaces,
)

# Normalised labels that mean "no result" and are dropped from culture events.
DROPPED_LABELS = ("", "cancelled")

STAGED_ADMISSION_COLUMNS = (
    "subject_id", "hadm_id", "admittime", "dischtime", "admitday", "dischday", "race",
    "length_of_stay_days",
)


def filter_required(df: DataFrame, columns) -> DataFrame:
    """Keep rows whose named fields are neither NULL nor ''."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~is_blank(c)
    return df.filter(cond)


def filter_labels(df: DataFrame, column: str, sentinels=DROPPED_LABELS) -> DataFrame:
    """Drop NULL labels and labels equal to a sentinel after normalising."""
    # NULL labels count as sentinels, so that each label is worked out once.
    return df.filter(~F.coalesce(normalize_label(column).isin(*sentinels), F.lit(True)))


def admission_checks(df: DataFrame) -> DataFrame:
    """Adds the parsed pieces staging needs: ids, epoch seconds and day numbers."""
    return df.select(
        "*",
        lenient_int("subject_id").alias("_subject_id"),
        lenient_int("hadm_id").alias("_hadm_id"),
        epoch_seconds("admittime").alias("_admit_s"),
        epoch_seconds("dischtime").alias("_disch_s"),
        day_number("admittime").alias("_admitday"),
        day_number("dischtime").alias("_dischday"),
    )


def _admission_kept(df: DataFrame):
    return (
        ~is_blank("hadm_id")
        & ~is_blank("admittime")
        & ~is_blank("dischtime")
        & F.col("_admit_s").isNotNull()
        & F.col("_disch_s").isNotNull()
        & (F.col("_disch_s") >= F.col("_admit_s"))
        & (F.col("_dischday") >= F.col("_admitday"))
    )


def stage_admissions(raw: DataFrame) -> DataFrame:
    """Typed stays with day numbers and length of stay in days.

    A record is kept when it has a stay id, both times parse, and discharge is
    not before admission (zero-length stays are kept). A blank patient id is
    kept as NULL: such a stay appears in the feature table but matches no event.
    """
    checked = admission_checks(raw)
    return checked.filter(_admission_kept(checked)).select(
        F.col("_subject_id").alias("subject_id"),
        F.col("_hadm_id").alias("hadm_id"),
        F.col("admittime"),
        F.col("dischtime"),
        F.col("_admitday").alias("admitday"),
        F.col("_dischday").alias("dischday"),
        blank_to_null("race").alias("race"),
        ((F.col("_disch_s") - F.col("_admit_s")).cast("double") / F.lit(86400.0)).alias(
            "length_of_stay_days"
        ),
    )


def admission_rejects(raw: DataFrame) -> DataFrame:
    """Every raw stay record that stage_admissions drops, with the first failing reason.

    Together with stage_admissions it accounts for every input row exactly once.
    """
    checked = admission_checks(raw)
    reason = (
        F.when(is_blank("hadm_id"), F.lit("no_hadm_id"))
        .when(is_blank("admittime"), F.lit("no_admittime"))
        .when(is_blank("dischtime"), F.lit("no_dischtime"))
        .when(F.col("_admit_s").isNull(), F.lit("bad_admittime"))
        .when(F.col("_disch_s").isNull(), F.lit("bad_dischtime"))
        .when(
            (F.col("_disch_s") < F.col("_admit_s")) | (F.col("_dischday") < F.col("_admitday")),
            F.lit("negative_length"),
        )
    )
    return (
        checked.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*raw.columns, "reason")
    )


def stage_patients(raw: DataFrame) -> DataFrame:
    """Typed id, coded sex and age; repeated and conflicting rows are all kept."""
    return filter_required(raw, ["subject_id"]).select(
        lenient_int("subject_id").alias("subject_id"),
        encode_sex("gender").alias("sex"),
        lenient_int("anchor_age").alias("anchor_age"),
    )


def stage_micro_events(raw: DataFrame) -> DataFrame:
    """Patient, event day and normalised organism label of each culture line.

    Blank and cancelled results are dropped. Lines with a blank patient or
    date are kept with NULLs: they are counted but never match a stay.
    """
    return filter_labels(raw, "org_name").select(
        lenient_int("subject_id").alias("subject_id"),
        day_number("chartdate").alias("event_day"),
        normalize_label("org_name").alias("org_name_l"),
    )


def micro_event_drop_reason(org_name_col="org_name"):
    """Why staging drops a culture line ('blank_org' or 'cancelled'); NULL when kept."""
    label = normalize_label(org_name_col)
    return (
        F.when(label.isNull() | (label == F.lit("")), F.lit("blank_org"))
        .when(label == F.lit("cancelled"), F.lit("cancelled"))
    )


def stage_observations(raw: DataFrame) -> DataFrame:
    """Patient, day, normalised measurement name and trimmed raw value.

    value_num is left NULL here; observation_numeric_values fills it.
    """
    return filter_required(raw, ["subject_id", "chartdate", "result_name"]).select(
        lenient_int("subject_id").alias("subject_id"),
        day_number("chartdate").alias("obs_date"),
        normalize_label("result_name").alias("result_name_l"),
        F.lit(None).cast("double").alias("value_num"),
        F.coalesce(trim_spaces("result_value"), F.lit("")).alias("value_raw"),
    )


# An optional sign, digits, and optionally a point followed by digits; nothing else.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def observation_numeric_values(staged: DataFrame) -> DataFrame:
    """Fill value_num where value_raw is a plain decimal number, else NULL."""
    raw = F.col("value_raw")
    return staged.withColumn(
        "value_num",
        F.when(raw.rlike(PLAIN_DECIMAL_PATTERN), raw.try_cast("double")).otherwise(
            F.lit(None).cast("double")
        ),
    ).select("subject_id", "obs_date", "result_name_l", "value_num", "value_raw")


