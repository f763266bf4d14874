"""The calendar of a daily price folder: which dates have a delivered file.

A listing has one row per file: path, size_bytes and modified_at. It comes
from a stored listing table or from `list_files`, which lists a folder with
Spark's binaryFile source without reading file contents. A file fits the
folder when its path is the folder followed by a name without '/' that ends in
the file suffix, and it is not empty; its date is the first eight consecutive
digits of its name as yyyyMMdd. Undated names and impossible dates are ignored.
"""

from __future__ import annotations

import datetime as dt
import re
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions import date_tokens, file_date

# The folder and suffix of the daily vendor price files.
PRICE_FOLDER = "prices/"
PRICE_SUFFIX = ".prices.csv.gz"
# The default path template of a daily price file.
PRICE_TEMPLATE = "prices/{YYYYMMDD}.prices.csv.gz"
# Earliest date a calendar range may start at without a warning.
CALENDAR_FLOOR = dt.date(2000, 1, 3)
POLICIES = ("warn", "raise")


class CalendarRangeWarning(UserWarning):
    """A requested range leaves the calendar's bounds."""


def list_files(spark: SparkSession, folder: str, glob: str = "*" + PRICE_SUFFIX) -> DataFrame:
    """Lists `folder` as (path, size_bytes, modified_at) without opening any file."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .load(folder)
        .select(
            F.col("path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )


def fits_folder(path: Column, folder: str = PRICE_FOLDER, suffix: str = PRICE_SUFFIX) -> Column:
    pattern = "^" + re.escape(folder) + "[^/]*" + re.escape(suffix) + "$"
    return path.rlike(pattern)


def dated_files(listing: DataFrame, folder: str = PRICE_FOLDER, suffix: str = PRICE_SUFFIX) -> DataFrame:
    """The listing's fitting, dated, non-empty files, with their file_date added."""
    return (
        listing.where(fits_folder(F.col("path"), folder, suffix) & (F.col("size_bytes") > 0))
        .withColumn("file_date", file_date("path"))
        .where(F.col("file_date").isNotNull())
    )


def file_calendar(listing: DataFrame, folder: str = PRICE_FOLDER, suffix: str = PRICE_SUFFIX) -> DataFrame:
    """(file_date, path) for every fitting, dated, non-empty file; two files of one date give two rows."""
    return dated_files(listing, folder, suffix).select("file_date", "path")


def sorted_calendar(listing: DataFrame, **kw) -> DataFrame:
    return file_calendar(listing, **kw).orderBy("file_date", "path")


def calendar_bounds(listing: DataFrame, **kw) -> DataFrame:
    """One row: first_date, last_date, files and distinct dates; nulls and zeros when nothing fits."""
    return file_calendar(listing, **kw).agg(
        F.min("file_date").alias("first_date"),
        F.max("file_date").alias("last_date"),
        F.count("*").alias("files"),
        F.count_distinct("file_date").alias("dates"),
    )


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if re.fullmatch(r"\d{8}", text):
        return dt.datetime.strptime(text, "%Y%m%d").date()
    return dt.date.fromisoformat(text[:10])


def check_range(
    listing: DataFrame,
    start,
    end,
    policy: str = "warn",
    floor=CALENDAR_FLOOR,
    **kw,
) -> tuple[dt.date, dt.date]:
    """Applies the out-of-bounds policy to [start, end]; returns the two dates.

    Out of bounds means start before `floor` or end after the last calendar
    date. 'warn' warns naming the calendar bounds, 'raise' raises ValueError.
    Reads one aggregated row from the calendar.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown out-of-bounds policy {policy!r}; use one of {POLICIES}")
    start, end, floor = _as_date(start), _as_date(end), _as_date(floor)
    bounds = calendar_bounds(listing, **kw).first()
    first, last = bounds["first_date"], bounds["last_date"]
    if start < floor or last is None or end > last:
        message = f"{start} to {end} reaches beyond the price files, which run from {first} to {last} (earliest allowed start: {floor})"
        if policy == "raise":
            raise ValueError(message)
        warnings.warn(message, CalendarRangeWarning, stacklevel=2)
    return start, end


def calendar_range(
    listing: DataFrame,
    start,
    end,
    policy: str = "warn",
    floor=CALENDAR_FLOOR,
    **kw,
) -> DataFrame:
    """Distinct calendar dates in [start, end], ascending, after the bounds policy."""
    start, end = check_range(listing, start, end, policy, floor, **kw)
    return (
        file_calendar(listing, **kw)
        .where(F.col("file_date").between(F.lit(start), F.lit(end)))
        .select("file_date")
        .distinct()
        .orderBy("file_date")
    )


_TOKEN = re.compile(r"\{(\w+)\}")


def fill_template(template: str, tokens: dict[str, Column]) -> Column:
    """The template with every known {NAME} replaced by its column; other text unchanged."""
    parts: list[Column] = []
    pos = 0
    for m in _TOKEN.finditer(template):
        if m.group(1) not in tokens:
            continue
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        parts.append(tokens[m.group(1)])
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def dated_paths(calendar_dates: DataFrame, template: str = PRICE_TEMPLATE, **extra: str) -> DataFrame:
    """Per date: yyyy, mm, dd, yyyymmdd tokens and the filled-in path.

    Extra NAME=value tokens are added to the four date tokens and may override them.
    """
    tokens = date_tokens("file_date")
    tokens.update({k: F.lit(str(v)) for k, v in extra.items()})
    return calendar_dates.select(
        "file_date",
        tokens["YYYY"].alias("yyyy"),
        tokens["MM"].alias("mm"),
        tokens["DD"].alias("dd"),
        tokens["YYYYMMDD"].alias("yyyymmdd"),
        fill_template(template, tokens).alias("path"),
    )
