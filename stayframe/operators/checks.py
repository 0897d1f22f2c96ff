"""Table validation: each check returns its violations as a DataFrame, and a
raising wrapper stops a job on the first failed check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CheckFailed(ValueError):
    """A validation check failed; the message names the check."""


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required column names absent from the table, sorted."""
    return sorted(set(required) - set(df.columns))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys on more than one row (NULL keys count as equal) with their row counts."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def require_columns(df: DataFrame, required: Sequence[str], table: str) -> None:
    missing = missing_columns(df, required)
    if missing:
        raise CheckFailed(f"missing_columns: {table} lacks {', '.join(missing)}")


def require_unique(df: DataFrame, key: str, table: str) -> None:
    if not duplicate_keys(df, key).isEmpty():
        raise CheckFailed(f"duplicate_id: {table} has a {key} on more than one row")


def require_non_empty(df: DataFrame, table: str) -> None:
    if df.isEmpty():
        raise CheckFailed(f"empty_join: {table} has no rows")


def require_not_null(df: DataFrame, column: str, check: str) -> None:
    if not null_rows(df, column).isEmpty():
        raise CheckFailed(f"{check}: a row has no {column}")
