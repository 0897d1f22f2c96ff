"""Outpatient measurements in wide form."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.operators.staging import observation_numeric_values

#: Two plain decimals around a slash, such as 121/78.
PRESSURE_PATTERN = r"^([+-]?[0-9]+(?:\.[0-9]+)?)/([+-]?[0-9]+(?:\.[0-9]+)?)\z"


def column_name(measurement: str) -> str:
    """'bmi (kg/m2)' -> 'bmi_kg_m2'."""
    return re.sub(r"[^a-z0-9]+", "_", measurement).strip("_")


def daily_measurements(staged: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per patient and day with the mean value of each named measurement.

    A blood pressure written a/b counts with a in its own column and with b in one that
    ends in _diastolic. Days without any value of these names have a row of NULLs.
    """
    value = F.col("value_num")
    part = [F.regexp_extract("value_raw", PRESSURE_PATTERN, i).try_cast("double") for i in (1, 2)]
    aggs = []
    for name in names:
        of_name = F.col("result_name_l") == name
        pressure = name.startswith("blood pressure")
        aggs.append(F.avg(F.when(of_name, F.coalesce(value, part[0]) if pressure else value)).alias(column_name(name)))
        if pressure:
            aggs.append(F.avg(F.when(of_name, part[1])).alias(f"{column_name(name)}_diastolic"))
    return observation_numeric_values(staged).groupBy("subject_id", "obs_date").agg(*aggs)
