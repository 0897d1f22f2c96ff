"""Named tables in a folder of Parquet files.

A data folder holds one `<name>.parquet` per table. Raw tables are kept as
text exactly as delivered; typed tables keep their stored types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("admissions", "patients", "micro_events", "omr")
COHORT_TABLES = ("cohort", "outcomes", "notes")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def as_text(df: DataFrame) -> DataFrame:
    """Every column as STRING, values untouched ('' and 'NA' stay text)."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table as all-text columns with no missing-value detection."""
    return as_text(read_table(spark, data_dir, name))


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, data_dir, name) for name in RAW_TABLES}
