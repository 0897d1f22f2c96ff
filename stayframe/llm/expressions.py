"""Small helpers for column expressions over whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once per row, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def blank_separated_words(text: Column) -> Column:
    """Words between blanks (space, tab to carriage return); null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda word: word != "")


def count_of(items: Column, test: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, test)).cast("long")


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def fold_of(key: Column, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its key as text; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def texts_of(docs: DataFrame, id_column: str, text_column: str, keep_rows: bool) -> DataFrame:
    """Columns id and text of docs and, on request, row with the whole row, whatever its columns are called."""
    rows = [F.struct(*(docs[c] for c in docs.columns)).alias("row")] if keep_rows else []
    return docs.select(F.col(id_column).alias("id"), *rows, F.col(text_column).alias("text"))
