"""Readmission predictors and labels of hospital stays.

A patient may hold a large share of all stays. Stays are therefore compared through a
small table of 30-day periods per patient instead of with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayframe.functions.scalars import epoch_seconds

PERIOD = 30 * 86400


def _agreed(column: str):
    """The one value that all non-NULL rows share, or NULL."""
    return F.when(F.min(column) == F.max(column), F.min(column)).alias(column)


def stay_readmissions(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per stay: age, sex, earlier stays, length in days and readmission within 30 days.

    Rows of one patient and stay id are one stay, from the earliest admission to the latest
    discharge. A readmission begins at the discharge or up to 30 days later, both included.
    """
    merged = stays.where("subject_id IS NOT NULL").groupBy("subject_id", "hadm_id").agg(
        F.min(epoch_seconds("admittime")).alias("begin"), F.max(epoch_seconds("dischtime")).alias("end"))
    merged = merged.withColumn("period", F.floor(F.col("begin") / PERIOD))
    begins = merged.groupBy("subject_id", "period", "begin").agg(F.count(F.lit(1)).alias("n"))
    periods = begins.groupBy("subject_id", "period").agg(
        F.sum("n").alias("n"), F.min("begin").alias("first"),
        F.max(F.struct("begin", "n")).alias("last"))
    before = Window.partitionBy("subject_id").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    periods = periods.select("subject_id", "period", "first", "last",
                             F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("subject_id", "period").orderBy("begin").rangeBetween(Window.unboundedPreceding, -1)
    counted = merged.join(periods.select("subject_id", "period", "earlier"), ["subject_id", "period"]).select(
        "subject_id", "hadm_id", "begin", "end", F.floor(F.col("end") / PERIOD).alias("period"),
        (F.col("earlier") + F.count(F.lit(1)).over(within)).alias("prior_admits"))
    same = periods.select("subject_id", "period", "last")
    following = periods.select("subject_id", (F.col("period") - 1).alias("period"), "first")
    # A stay without length begins at its own discharge and must not count as its readmission.
    others = F.col("last.n") - (F.col("begin") == F.col("end")).cast("int")
    soon = ((F.col("last.begin") > F.col("end")) | ((F.col("last.begin") == F.col("end")) & (others > 0))
            | (F.col("first") <= F.col("end") + PERIOD))
    people = patients.groupBy("subject_id").agg(_agreed("anchor_age"), _agreed("sex"))
    return (counted.join(same, ["subject_id", "period"], "left").join(following, ["subject_id", "period"], "left")
            .join(people, "subject_id", "left").select(
                "hadm_id", "subject_id", F.col("anchor_age").alias("age"), "sex",
                F.col("prior_admits").cast("long").alias("prior_admits"),
                ((F.col("end") - F.col("begin")) / F.lit(86400.0)).alias("los_days"),
                F.coalesce(soon, F.lit(False)).cast("int").alias("readmit_30d")))
