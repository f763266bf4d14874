"""Column expressions shared by every job: null-safe arithmetic and date parsing.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. The arithmetic never raises under ANSI mode: a NULL operand,
a zero divisor or the logarithm of a non-positive number gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the row date: the first ten characters of the quote's date text.
ROW_DATE_FORMAT = "yyyy-MM-dd"
# Pattern of the eight-digit date in a daily file's name.
FILE_DATE_FORMAT = "yyyyMMdd"
# Pattern of a local midnight with its offset, such as 2015-01-02 00:00:00-05:00.
INSTANT_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so it is missing rather than a value that poisons sums."""
    return F.nanvl(as_col(c), F.lit(None).cast("double"))


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b as a double; NULL for a NULL operand or a zero divisor."""
    return F.try_divide(as_col(a), as_col(b))


def safe_log(x: str | Column) -> Column:
    """Natural logarithm; NULL for NULL or non-positive input."""
    return F.log(as_col(x))


def log_ratio(a: str | Column, b: str | Column) -> Column:
    return safe_log(safe_div(a, b))


def row_date(text: str | Column) -> Column:
    """Calendar date as written in the first ten characters; NULL if it does not parse."""
    return F.try_to_date(F.substring(as_col(text), 1, 10), ROW_DATE_FORMAT)


def first_eight_digits(path: str | Column) -> Column:
    """The first run of eight digits in a path's base name, or '' when there is none."""
    return F.regexp_extract(F.substring_index(as_col(path), "/", -1), r"(\d{8})", 1)


def file_date(path: str | Column) -> Column:
    """The date a daily file is named for; NULL for undated names or impossible dates."""
    return F.try_to_date(first_eight_digits(path), FILE_DATE_FORMAT)


def utc_instant(text: str | Column) -> Column:
    """A timestamp text with its UTC offset, as an instant; NULL if it does not parse or has no offset.

    A `T` between date and time, fractions of a second and `Z` are understood too.
    """
    text = as_col(text)
    with_offset = text.rlike(r"\d:\d{2}(\.\d+)?\s*(Z|[+-]\d{2}:?\d{2})$")
    return F.coalesce(F.try_to_timestamp(text, F.lit(INSTANT_FORMAT)), F.when(with_offset, F.try_to_timestamp(text)))


def compact_date(value: str | Column) -> Column:
    """Parses 20150102, given as text or integer."""
    return F.try_to_date(as_col(value).cast("string"), FILE_DATE_FORMAT)


def year_month_start(value: str | Column) -> Column:
    """Parses 192607 (text or integer) to the first day of that month."""
    return F.try_to_date(F.trim(as_col(value).cast("string")), "yyyyMM")


def date_tokens(d: str | Column) -> dict[str, Column]:
    """Zero-padded YYYY, MM, DD and YYYYMMDD texts of a date (month and day of month)."""
    d = as_col(d)
    return {
        "YYYY": F.date_format(d, "yyyy"),
        "MM": F.date_format(d, "MM"),
        "DD": F.date_format(d, "dd"),
        "YYYYMMDD": F.date_format(d, "yyyyMMdd"),
    }
