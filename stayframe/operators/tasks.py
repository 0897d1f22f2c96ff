"""How many tasks a shuffle gets, where the usual number would let each grow with the table."""

from __future__ import annotations

from pyspark.sql import SparkSession


def tasks_for(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Spark's usual number of shuffle partitions, or more if they would hold over rows_per_task rows."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_task))
