"""Jobs over the listing of the daily price folder: calendar, bounds, ranges and paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.sources.calendar import (
    CALENDAR_FLOOR,
    PRICE_TEMPLATE,
    calendar_bounds,
    calendar_range,
    dated_paths,
    sorted_calendar,
)
from tickframe.sources.tables import read_stored


def _listing(spark: SparkSession, base: str) -> DataFrame:
    return read_stored(spark, base, "price_files")


def _last_date(listing: DataFrame):
    """The last file's date, or the calendar's floor when there is no file."""
    return calendar_bounds(listing).first()["last_date"] or CALENDAR_FLOOR


def price_file_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Every fitting daily price file with the date its name carries, in date then path order."""
    return sorted_calendar(_listing(spark, base))


def price_calendar_bounds(spark: SparkSession, base: str) -> DataFrame:
    """First and last available file date, with file and distinct-date counts."""
    return calendar_bounds(_listing(spark, base))


def price_calendar_range(spark: SparkSession, base: str, start=CALENDAR_FLOOR, end=None, policy="warn") -> DataFrame:
    """Available dates in [start, end] (default: from the floor to the last file), with the bounds policy."""
    listing = _listing(spark, base)
    end = end if end is not None else _last_date(listing)
    return calendar_range(listing, start, end, policy=policy)


def dated_file_paths(
    spark: SparkSession, base: str, start=CALENDAR_FLOOR, end=None, template=PRICE_TEMPLATE, **extra
) -> DataFrame:
    """Date tokens and the filled-in file path for each available date in [start, end]."""
    listing = _listing(spark, base)
    end = end if end is not None else _last_date(listing)
    dates = calendar_range(listing, start, end, policy="warn")
    return dated_paths(dates, template, **extra).orderBy("file_date")


_CALENDAR_SQL = r"""
WITH cal AS (
  SELECT CAST(try_strptime(regexp_extract(regexp_replace(path, '^.*/', ''), '(\d{8})', 1), '%Y%m%d') AS DATE)
           AS file_date, path
  FROM price_files
  WHERE regexp_full_match(path, '^prices/[^/]*\.prices\.csv\.gz$') AND size_bytes > 0
), calendar AS (SELECT * FROM cal WHERE file_date IS NOT NULL)
"""

PRICE_FILE_CALENDAR_SQL = _CALENDAR_SQL + "SELECT file_date, path FROM calendar ORDER BY file_date, path"

PRICE_CALENDAR_BOUNDS_SQL = _CALENDAR_SQL + (
    "SELECT min(file_date) AS first_date, max(file_date) AS last_date, "
    "count(*) AS files, count(DISTINCT file_date) AS dates FROM calendar"
)

PRICE_CALENDAR_RANGE_SQL = _CALENDAR_SQL + (
    "SELECT DISTINCT file_date FROM calendar WHERE file_date BETWEEN DATE '2000-01-03' "
    "AND (SELECT max(file_date) FROM calendar) ORDER BY file_date"
)

DATED_FILE_PATHS_SQL = _CALENDAR_SQL + (
    "SELECT file_date, strftime(file_date, '%Y') AS yyyy, strftime(file_date, '%m') AS mm, "
    "strftime(file_date, '%d') AS dd, strftime(file_date, '%Y%m%d') AS yyyymmdd, "
    "'prices/' || strftime(file_date, '%Y%m%d') || '.prices.csv.gz' AS path "
    "FROM (SELECT DISTINCT file_date FROM calendar WHERE file_date BETWEEN DATE '2000-01-03' "
    "AND (SELECT max(file_date) FROM calendar)) ORDER BY file_date"
)
