"""Staging and stay-feature jobs over a folder of raw tables.

Each job takes a SparkSession and the folder holding the raw tables and returns
a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.operators import episodes, integrity, observations, readmissions, staging
from stayframe.sources.tables import read_raw


def staged_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_admissions(read_raw(spark, data_dir, "admissions"))


def staged_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_patients(read_raw(spark, data_dir, "patients"))


def staged_micro_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_micro_events(read_raw(spark, data_dir, "micro_events"))


def staged_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_observations(read_raw(spark, data_dir, "omr"))


def observation_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.observation_numeric_values(staged_observations(spark, data_dir))


#: Measurements that observation_pivot gives a column each.
MEASUREMENTS = (
    "blood pressure", "blood pressure sitting", "blood pressure lying", "blood pressure standing (1 min)",
    "weight (lbs)", "weight", "bmi (kg/m2)", "bmi", "height (inches)", "egfr",
)


def observation_pivot(spark: SparkSession, data_dir: str, names: Sequence[str] = MEASUREMENTS) -> DataFrame:
    return observations.daily_measurements(staged_observations(spark, data_dir), names)


def stay_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return readmissions.stay_readmissions(staged_admissions(spark, data_dir), staged_patients(spark, data_dir))


def stays_with_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.stays_with_demographics(
        staged_admissions(spark, data_dir), staged_patients(spark, data_dir)
    )


def stay_event_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes.stay_event_matches(
        staged_admissions(spark, data_dir),
        staged_patients(spark, data_dir),
        staged_micro_events(spark, data_dir),
    )


def episode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship stay feature table (one row per base row)."""
    return episodes.episode_features(
        staged_admissions(spark, data_dir),
        staged_patients(spark, data_dir),
        staged_micro_events(spark, data_dir),
    )


# Example flag lists for the generic keyword-flag job.
EXAMPLE_KEYWORD_FLAGS: dict[str, tuple[str, ...]] = {
    "has_klebsiella": ("klebsiella",),
    "has_candida": ("candida", "yeast"),
    "has_cdiff": ("clostridium difficile", "c. diff"),
    "has_ecoli": ("escherichia coli", "e. coli"),
}


def episode_keyword_flags(
    spark: SparkSession, data_dir: str,
    flags: Mapping[str, Sequence[str]] = EXAMPLE_KEYWORD_FLAGS,
) -> DataFrame:
    return episodes.episode_keyword_flags(
        staged_admissions(spark, data_dir),
        staged_patients(spark, data_dir),
        staged_micro_events(spark, data_dir),
        flags,
    )


def event_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.event_match_coverage(
        staged_micro_events(spark, data_dir), staged_admissions(spark, data_dir)
    )


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.overlapping_stays(staged_admissions(spark, data_dir))


def duplicate_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.duplicate_patient_ids(staged_patients(spark, data_dir))


def duplicate_feature_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.duplicate_feature_stays(
        episode_features(spark, data_dir), staged_admissions(spark, data_dir)
    )


def micro_events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.dedup_by_key(read_raw(spark, data_dir, "micro_events"), "microevent_id")
