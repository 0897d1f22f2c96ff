"""Scalar column functions for raw clinical text.

All raw columns arrive as text. These helpers give that text a type without
ever failing a job on a bad value: a blank becomes NULL, junk becomes a
documented fallback. They are plain Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Julian day number of 1970-01-01, the day Spark's unix_date counts from.
UNIX_EPOCH_JULIAN_DAY = 2440587
SECONDS_PER_DAY = 86400

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# yyyy-MM-dd, optionally ' ' or 'T' and HH:mm[:ss[.fff]], then optional trailing spaces.
TIME_TEXT_PATTERN = (
    r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)? *\z"
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL or the empty string; a single space is not blank."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """'' becomes NULL; every other text, including ' ', is kept."""
    return F.nullif(col_of(c), F.lit(""))


def lenient_int(c: Column | str) -> Column:
    """Text to BIGINT without ever failing.

    Leading white space is skipped and the longest optionally signed digit
    prefix is taken: ' 12' -> 12, '12abc' -> 12, '3.7' -> 3, '64.0' -> 64.
    Text without such a prefix gives 0; a blank gives NULL; a prefix too long
    for a BIGINT saturates at the nearest bound. Text that begins with a digit takes a
    cast fast path; only what that can't read pays for the regular expression.
    """
    c = col_of(c)
    digits = F.regexp_extract(c, r"^\s*([+-]?[0-9]+)", 1)
    parsed = digits.try_cast("long")
    saturated = F.when(digits.startswith("-"), F.lit(-(2**63))).otherwise(F.lit(2**63 - 1))
    prefix_rule = (
        F.when(digits == F.lit(""), F.lit(0).cast("long"))
        .when(parsed.isNull(), saturated.cast("long"))
        .otherwise(parsed)
    )
    fast = F.when((c >= F.lit("0")) & (c < F.lit(":")), c.try_cast("long"))
    return F.when(is_blank(c), F.lit(None).cast("long")).otherwise(F.coalesce(fast, prefix_rule))


def strict_int(c: Column | str) -> Column:
    """Text to BIGINT only when the whole trimmed text is an integer, else NULL."""
    return F.trim(col_of(c)).try_cast("long")


def time_parses(c: Column | str) -> Column:
    """True when the text is a date or date-time in the accepted layout."""
    c = col_of(c)
    return c.isNotNull() & c.rlike(TIME_TEXT_PATTERN)


def _date_of_valid(c: Column) -> Column:
    # A day past the month's end rolls over: 2155-02-30 is 2155-03-02.
    year = F.substring(c, 1, 4).cast("int")
    month = F.substring(c, 6, 2).cast("int")
    day = F.substring(c, 9, 2).cast("int")
    return F.date_add(F.make_date(year, month, F.lit(1)), day - F.lit(1))


def parse_date(c: Column | str) -> Column:
    """DATE of a time text, NULL when it does not parse."""
    c = col_of(c)
    return F.when(time_parses(c), _date_of_valid(c))


def _date_without_time(c: Column) -> Column:
    # Dates alone or at midnight, read by a cast; NULL for other text and for days that roll over.
    # With its dashes and last digit in place, a text that casts has the full yyyy-MM-dd.
    whole = (F.length(c) == F.lit(10)) | ((F.length(c) == F.lit(19)) & c.endswith(F.lit(" 00:00:00")))
    dashes = (F.substring(c, 5, 1) == F.lit("-")) & (F.substring(c, 8, 1) == F.lit("-"))
    return F.when(whole & dashes & F.substring(c, 10, 1).between("0", "9"), F.substring(c, 1, 10).try_cast("date"))


def day_number(c: Column | str) -> Column:
    """Julian day number (BIGINT) of a time text's date; NULL when it does not parse.

    Dates without a time of day take a cast fast path; other text pays for the regular expression.
    """
    c = col_of(c)
    date = F.coalesce(_date_without_time(c), F.when(time_parses(c), _date_of_valid(c)))
    return F.unix_date(date).cast("long") + F.lit(UNIX_EPOCH_JULIAN_DAY)


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a time text, fractions dropped.

    The text carries no zone, so the value does not depend on the session time
    zone. NULL when the text does not parse; a date alone means midnight.
    """
    c = col_of(c)
    text = F.rtrim(c)
    has_minutes = F.length(text) >= F.lit(16)
    has_seconds = F.length(text) >= F.lit(19)
    hours = F.when(has_minutes, F.substring(c, 12, 2).cast("long")).otherwise(F.lit(0).cast("long"))
    minutes = F.when(has_minutes, F.substring(c, 15, 2).cast("long")).otherwise(F.lit(0).cast("long"))
    seconds = F.when(has_seconds, F.substring(c, 18, 2).cast("long")).otherwise(F.lit(0).cast("long"))
    days = F.unix_date(_date_of_valid(c)).cast("long")
    return F.when(
        time_parses(c),
        days * F.lit(SECONDS_PER_DAY) + hours * F.lit(3600) + minutes * F.lit(60) + seconds,
    )


def duration_days(start: Column | str, end: Column | str) -> Column:
    """(whole seconds of end - whole seconds of start) / 86400 as DOUBLE."""
    return (epoch_seconds(end) - epoch_seconds(start)).cast("double") / F.lit(float(SECONDS_PER_DAY))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(col_of(c))


def ascii_lower(c: Column | str) -> Column:
    """Lower-case A-Z only; other letters are left as they are."""
    c = col_of(c)
    # Without other letters, the faster lower() does the same.
    return F.when(F.length(c) == F.octet_length(c), F.lower(c)).otherwise(F.translate(c, _UPPER, _LOWER))


def normalize_label(c: Column | str) -> Column:
    """Trim spaces, then lower-case ASCII letters."""
    return ascii_lower(trim_spaces(c))


def contains_any(c: Column | str, keywords: Iterable[str]) -> Column:
    """True when the text holds any keyword as a plain, case-sensitive substring."""
    c = col_of(c)
    keywords = list(keywords)
    if not keywords:
        return F.lit(False)
    cond = c.contains(keywords[0])
    for k in keywords[1:]:
        cond = cond | c.contains(k)
    return F.coalesce(cond, F.lit(False))


def encode_category(c: Column | str, codes: Sequence[tuple[str, int]]) -> Column:
    """Map exact text values to integer codes; anything else becomes NULL."""
    c = col_of(c)
    expr = None
    for text, code in codes:
        cond = c == F.lit(text)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(None)).cast("int")


# Sex is coded 1 for exactly 'M' and 0 for exactly 'F'; case and spaces matter.
SEX_CODES = (("M", 1), ("F", 0))


def encode_sex(c: Column | str) -> Column:
    return encode_category(c, SEX_CODES)


def indicator(predicate: Column) -> Column:
    """1 when the predicate holds, 0 when it is false or NULL."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def fill_default(c: Column | str, value) -> Column:
    return F.coalesce(col_of(c), F.lit(value))


def log1p_transform(c: Column | str) -> Column:
    return F.log1p(col_of(c))


def is_missing_number(c: Column | str) -> Column:
    """True for NULL or NaN."""
    c = col_of(c)
    return c.isNull() | F.isnan(c.cast("double"))
