"""Data-quality reports over the staged and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayframe.operators import profile
from stayframe.plans import features
from stayframe.plans.modelling import los_target

TOP_K = 20


def sanity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sanity_report(features.episode_features(spark, data_dir))


def staged_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_shapes([
        ("stg_admissions", features.staged_admissions(spark, data_dir)),
        ("stg_patients", features.staged_patients(spark, data_dir)),
        ("stg_micro_events", features.staged_micro_events(spark, data_dir)),
        ("stg_omr", features.staged_observations(spark, data_dir)),
        ("feat_admission_micro_los", features.episode_features(spark, data_dir)),
    ])


def top_stays_by_events(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    feats = features.episode_features(spark, data_dir).select(
        "hadm_id", "subject_id", "n_micro_events", "has_ecoli", "has_staph_aureus", "has_flu"
    )
    return profile.top_rows(feats, "n_micro_events", k, ["hadm_id", "subject_id"])


def top_organisms(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    return profile.top_labels(features.staged_micro_events(spark, data_dir), "org_name_l", k)


def organism_patient_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.label_reach(features.staged_micro_events(spark, data_dir), "org_name_l", "subject_id")


def los_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_quantiles(los_target(spark, data_dir), ["length_of_stay_days", "log_los"])


def los_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_tail(los_target(spark, data_dir), ["length_of_stay_days", "log_los"])


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))
