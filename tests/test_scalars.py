"""Lenient integers, time parsing and label normalisation on edge cases."""

import pytest
from pyspark.sql import functions as F

from stayframe.functions import scalars as S

INT_CASES = [
    (" 12", 12), ("12abc", 12), ("3.7", 3), ("abc", 0), ("", None), ("64.0", 64), ("\t7", 7),
    ("+5", 5), ("-8x", -8), ("12 34", 12), ("\u300012", 0), ("\x0112", 0), (" ", 0),
    ("99999999999999999999", 2**63 - 1), ("-99999999999999999999", -(2**63)), (None, None),
]


def test_lenient_int(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(INT_CASES)], "i int, s string")
    got = {r["i"]: r["v"] for r in df.select("i", S.lenient_int("s").alias("v")).collect()}
    assert [got[i] for i in range(len(INT_CASES))] == [w for _, w in INT_CASES]


TIME_CASES = [
    ("2000-01-01 23:59:59", 2451544, 946771199),
    ("1970-01-01", 2440587, 0),
    ("2155-02-30 00:00:00", None, None),
    ("2155-03-02", None, None),
    ("2150-01-05T07:53", None, None),
    ("2150-01-05 07:53:24.5  ", None, None),
    ("unknown", None, None),
    (" 2150-01-05", None, None),
    ("2150-13-01", None, None),
]


def test_day_number_and_seconds(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TIME_CASES)], "i int, t string")
    rows = {r["i"]: (r["d"], r["s"]) for r in df.select(
        "i", S.day_number("t").alias("d"), S.epoch_seconds("t").alias("s")).collect()}
    assert rows[0] == (2451544, 946771199)
    assert rows[1] == (2440587, 0)
    assert rows[2] == rows[3] and rows[2][0] is not None
    assert rows[4][0] == rows[5][0] and rows[5][1] - rows[4][1] == 24
    for i in (6, 7, 8):
        assert rows[i] == (None, None)


def test_dates_without_time_follow_the_pattern(spark):
    # Made-up near misses of yyyy-MM-dd, alone and at midnight.
    days = ["2155-01-31", "2155-02-30", "2156-02-29", "0000-01-01", "9999-12-31", "2155-01-1T", "2155-01-1 ", "2155-01- 1", "2155-01-T1", "2155-1 -01",
            "2155-1-011", "+155-01-01", " 155-01-01", "12155-01-1", "2155-00-10", "2155-01-00", "2155-01-32", "2155/01/01", "21\u0665\u0665-01-01", ""]
    df = spark.createDataFrame([(d + t,) for d in days for t in ("", " 00:00:00", "T00:00:00", " 00:00:0")], "t string")
    by_pattern = F.when(S.time_parses("t"), F.unix_date(S._date_of_valid(F.col("t"))) + S.UNIX_EPOCH_JULIAN_DAY)
    rows = df.select("t", S.day_number("t").alias("got"), by_pattern.alias("want")).collect()
    assert [r for r in rows if r["got"] != r["want"]] == []
    assert sum(r["got"] is not None for r in rows) == 15


@pytest.mark.parametrize("raw,want", [("  ESCHERICHIA COLI  ", "escherichia coli"),
                                      ("escherichia coli\t", "escherichia coli\t"),
                                      ("\u00a0YEAST", "\u00a0yeast"), (" Cancelled ", "cancelled"),
                                      ("İX", "İx")])
def test_normalize_label(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "s string").select(S.normalize_label("s")).collect()[0][0]
    assert got == want


def test_contains_any_is_plain_and_case_sensitive(spark):
    df = spark.createDataFrame([("pseudomonas fluorescens",), ("exxcoli",), ("E. coli",)], "s string")
    got = [r[0] for r in df.select(S.contains_any(F.col("s"), ["flu", "e. coli"])).collect()]
    assert got == [True, False, False]


def test_line_ends_and_control_characters(spark):
    from pyspark.sql import functions as F

    from stayframe.functions.scalars import lenient_int, time_parses

    # Made-up broken values.
    row = spark.createDataFrame([(" \x0112", "2150-01-05\n")], "a string, b string").select(lenient_int(F.col("a")), time_parses(F.col("b"))).first()
    assert tuple(row) == (0, False)
