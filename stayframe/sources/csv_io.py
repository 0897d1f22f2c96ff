"""Headed CSV folders: loss-free text round trips and typed loads.

Spark's CSV defaults trim white space on write, escape quotes with a
backslash and split quoted line breaks on read. The options here write
RFC-4180 style (doubled quotes, every value quoted) and read multi-line
records, so blanks, quotes, commas, tabs, line breaks and non-ASCII text come
back unchanged. multiLine reading keeps a file in one split, so files are
written with at most ROWS_PER_FILE rows; callers with single-line data can turn
it off for parallel reads of large files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ROWS_PER_FILE = 250_000

_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "lineSep": "\n",
}
_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "mode": "FAILFAST",
}

# Whole-field texts that a typed load reads as missing, compared exactly.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a headed CSV folder (one or more files per partition) to a new path."""
    df.write.mode("errorifexists").options(**_WRITE_OPTIONS).option("maxRecordsPerFile", rows_per_file).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                  multi_line: bool = True) -> DataFrame:
    """Every column as text with no missing-value detection: a blank stays ''."""
    reader = spark.read.options(**_READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if columns is not None:
        reader = reader.schema(StructType([StructField(c, StringType()) for c in columns]))
    df = reader.csv(path)
    # An empty quoted field and an empty unquoted one both read as NULL; raw
    # text never holds NULL, so both mean ''.
    return df.select([F.coalesce(F.col(c), F.lit("")).alias(c) for c in df.columns])


def read_csv_typed(spark: SparkSession, path: str, schema: str, na_tokens=NA_TOKENS,
                   multi_line: bool = True) -> DataFrame:
    """Read the columns of `schema` by their header names; a missing-value token becomes NULL."""
    target = StructType.fromDDL(schema)
    text = read_csv_text(spark, path, multi_line=multi_line)
    cols = []
    for f in target.fields:
        c = F.col(f.name)
        v = F.when(c.isin(*na_tokens), F.lit(None)).otherwise(c)
        cols.append((v if isinstance(f.dataType, StringType) else v.try_cast(f.dataType)).alias(f.name))
    return text.select(cols)
