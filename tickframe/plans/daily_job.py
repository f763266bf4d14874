"""The daily feature job: nine return and volatility columns per ticker for a run date.

For run date D the job sees only the files dated in [D - 90 days, D]: its
history is the quote rows delivered in those files, cleaned as in
`tickframe.operators.series` (the latest of those files wins per ticker and
row date). Features are computed per ticker over that history and the rows
dated D are the output, written as D's gzip CSV.

A range of run dates runs in one pass: each delivered row is copied to every
run date whose lookback holds its file (at most 91), and the windows are
partitioned by (ticker, run date). That equals one run per date, including
the corrections and late rows a run cannot see yet.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions import file_date
from tickframe.operators.returns import RETURN_FEATURES, add_return_features
from tickframe.operators.series import dated_quotes, latest_delivery
from tickframe.plans.quote_features import PANEL_INPUTS, feature_table
from tickframe.plans.quote_sql import PANEL_COLUMNS_SQL, dated_quotes_sql, features_sql, latest_delivery_sql
from tickframe.session import path_exists, run_dir, shared_dir
from tickframe.sources.csv_options import CSV_READ
from tickframe.sources.calendar import CALENDAR_FLOOR, PRICE_FOLDER, _as_date, check_range, dated_files, list_files
from tickframe.sources.daily_files import (
    PARTITION,
    day_folder,
    read_daily_csv,
    read_daily_partitions,
    write_daily_partitions,
    write_day_csv,
)
from tickframe.sources.tables import read_stored

LOOKBACK_DAYS = 90
CARRIED = ["stock_splits", "exchange_code", "industry_tag"]

# Schema of the job's output files.
FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close")],
        T.StructField("volume", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("exchange_code", T.LongType()),
        T.StructField("source_file", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in RETURN_FEATURES],
    ]
)
assert [f.name for f in FEATURE_SCHEMA.fields] == PANEL_INPUTS + RETURN_FEATURES


def lookback_rows(
    quotes: DataFrame,
    start: dt.date,
    end: dt.date,
    tickers: Sequence[str] | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Dated quote rows delivered in files dated [start - lookback, end], optionally for some tickers.

    The files are found in a scan of their one column; naming them in a filter
    lets a stored table skip the row groups of other files.
    """
    lo = start - dt.timedelta(days=lookback_days)
    in_range = file_date("source_file").between(F.lit(lo), F.lit(end))
    names = [r[0] for r in quotes.select("source_file").where(in_range).distinct().collect()]
    df = dated_quotes(quotes.where(F.col("source_file").isin(names)), CARRIED)
    if tickers is not None:
        df = df.where(F.col("ticker").isin(list(tickers)))
    return df


def daily_features(
    quotes: DataFrame,
    start,
    end=None,
    tickers: Sequence[str] | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Feature rows dated D for every run date D in [start, end], each from D's own lookback.

    `tickers=None` runs every ticker; a list keeps exact matches only.
    """
    start = _as_date(start)
    end = _as_date(end) if end is not None else start
    rows = lookback_rows(quotes, start, end, tickers, lookback_days).dropDuplicates()
    fd = F.col("file_date")
    if start == end:
        runs = rows.withColumn("run_date", F.lit(start))
    else:
        first = F.greatest(fd, F.lit(start))
        last = F.least(F.date_add(fd, lookback_days), F.lit(end))
        runs = rows.withColumn("run_date", F.explode(F.sequence(first, last)))
    series = latest_delivery(runs, keys=("ticker", "run_date"), dedupe=False)
    featured = add_return_features(series, keys=("ticker", "run_date"))
    return feature_table(featured.where(F.col("row_date") == F.col("run_date")))


def check_lookback(listing: DataFrame, run_date: dt.date, end: dt.date | None = None, policy="warn") -> None:
    """Warns (or raises) when the lookback starts before the calendar floor or a run date follows the last file."""
    end = end or run_date
    check_range(listing, run_date - dt.timedelta(days=LOOKBACK_DAYS), end, policy=policy, floor=CALENDAR_FLOOR)


def run_daily_job(
    spark: SparkSession,
    price_folder: str,
    run_date,
    tickers: Sequence[str],
    output_folder: str,
) -> str:
    """Files to files: the daily job as run each evening on a folder of vendor price files.

    Lists the folder, keeps the files dated in the lookback, reads only those,
    and writes the run date's gzip CSV. Returns the written folder.
    """
    run_date = _as_date(run_date)
    # Names are matched relative to the folder; reads use the full paths.
    listing = list_files(spark, price_folder).withColumns(
        {"full_path": F.col("path"), "path": F.concat(F.lit(PRICE_FOLDER), F.substring_index("path", "/", -1))}
    )
    check_lookback(listing, run_date)
    lo = run_date - dt.timedelta(days=LOOKBACK_DAYS)
    in_lookback = dated_files(listing).where(F.col("file_date").between(F.lit(lo), F.lit(run_date)))
    # The lookback holds at most 91 dates of files, so the path list is small.
    paths = [r["full_path"] for r in in_lookback.select("full_path").collect()]
    quotes = read_daily_csv(spark, paths)
    result = daily_features(quotes, run_date, run_date, tickers)
    return write_day_csv(result, output_folder, run_date)


def latest_file_date(quotes: DataFrame) -> dt.date:
    """The newest file date among the delivered quote rows; without any, a day for which every job's output is empty."""
    return dated_quotes(quotes).agg(F.max("file_date")).first()[0] or dt.date(1970, 1, 1)


def most_traded(quotes: DataFrame, run_date: dt.date, k: int = 5) -> list[str]:
    """The k tickers with the largest total volume delivered in run_date's lookback (ties by name)."""
    rows = lookback_rows(quotes, run_date, run_date)
    top = rows.groupBy("ticker").agg(F.sum("volume").alias("v")).orderBy(F.desc_nulls_last("v"), "ticker").limit(k)
    return [r["ticker"] for r in top.collect()]


def _job_inputs(spark, base, run_date, tickers):
    quotes = read_stored(spark, base, "quotes")
    run_date = _as_date(run_date) if run_date is not None else latest_file_date(quotes)
    if tickers is None:
        tickers = most_traded(quotes, run_date)
    return quotes, run_date, tickers


def daily_price_features(
    spark: SparkSession, base: str, run_date=None, tickers: Sequence[str] | None = None, output: str | None = None
) -> DataFrame:
    """The daily job on stored quotes, written as the run date's gzip CSV and read back.

    Defaults: the latest delivered file date and its five most traded tickers.
    """
    quotes, run_date, tickers = _job_inputs(spark, base, run_date, tickers)
    check_lookback(read_stored(spark, base, "price_files"), run_date)
    output = output or run_dir(spark, "daily_price_features")
    target = write_day_csv(daily_features(quotes, run_date, run_date, tickers), output, run_date)
    return spark.read.schema(FEATURE_SCHEMA).options(**CSV_READ).csv(target)


def daily_features_all_tickers(spark: SparkSession, base: str, run_date=None, output: str | None = None) -> DataFrame:
    """The daily job for every ticker at once (default run date: the latest delivered file)."""
    quotes = read_stored(spark, base, "quotes")
    run_date = _as_date(run_date) if run_date is not None else latest_file_date(quotes)
    output = output or run_dir(spark, "daily_features_all_tickers")
    target = write_day_csv(daily_features(quotes, run_date, run_date, None), output, run_date)
    return spark.read.schema(FEATURE_SCHEMA).options(**CSV_READ).csv(target)


def daily_price_features_range(
    spark: SparkSession,
    base: str,
    start=None,
    end=None,
    tickers: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """The daily job over a range of run dates in one pass, one gzip CSV per run date.

    Defaults: the 31 days ending at the latest delivered file date, for that
    date's five most traded tickers.
    """
    quotes, end, tickers = _job_inputs(spark, base, end, tickers)
    start = _as_date(start) if start is not None else end - dt.timedelta(days=30)
    output = output or run_dir(spark, "daily_price_features_range")
    write_daily_partitions(daily_features(quotes, start, end, tickers), output)
    return read_daily_partitions(spark, output, FEATURE_SCHEMA).drop(PARTITION)


def _job_key(tickers: Sequence[str] | None, lookback_days: int) -> str:
    text = "|".join(sorted(tickers)) if tickers is not None else "*"
    return hashlib.sha1(f"{text}#{lookback_days}".encode()).hexdigest()[:16]


def backfill_daily_features(
    spark: SparkSession,
    quotes: DataFrame,
    start,
    end,
    tickers: Sequence[str] | None,
    output_folder: str,
    chunk_days: int = 31,
    lookback_days: int = LOOKBACK_DAYS,
) -> list[dt.date]:
    """Restartable backfill of the daily output for every date in [start, end].

    Each run date goes to its own partition as gzip CSV with header; only the
    partitions of the dates run are replaced. Completed dates are recorded in
    `<output>/_completed`, so a stopped job resumes with the dates still
    pending and a second run finds nothing to do. A date last run for other
    tickers counts as pending. Work is done in chunks of
    `chunk_days` run dates, one Spark job each, so a stop loses at most one
    chunk. Returns the dates run.
    """
    start, end = _as_date(start), _as_date(end)
    key = _job_key(tickers, lookback_days)
    manifest = f"{output_folder.rstrip('/')}/_completed"
    done = _completed_days(spark, manifest, key)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    pending = [d for d in days if d not in done]
    for i in range(0, len(pending), chunk_days):
        chunk = pending[i : i + chunk_days]
        result = daily_features(quotes, chunk[0], chunk[-1], tickers, lookback_days).where(F.col("date").isin(chunk))
        # A reliable checkpoint in the shared folder: the write and the row check reuse it.
        shared_dir(spark)
        result = result.checkpoint(eager=True)
        write_daily_partitions(result, output_folder)
        with_rows = {r[0] for r in result.select("date").distinct().collect()}
        _clear_empty_days(spark, output_folder, [d for d in chunk if d not in with_rows])
        marks = spark.createDataFrame([(d, key, time.time_ns()) for d in chunk], "run_date date, job_key string, marked_ns long")
        marks.write.mode("append").parquet(manifest)
    return pending


def _completed_days(spark: SparkSession, manifest: str, key: str) -> set[dt.date]:
    if not path_exists(spark, manifest):
        return set()
    newest = spark.read.parquet(manifest).groupBy("run_date").agg(F.max_by("job_key", "marked_ns").alias("job_key"))
    return {r["run_date"] for r in newest.where(F.col("job_key") == key).collect()}


def _clear_empty_days(spark: SparkSession, folder: str, days: Sequence[dt.date]) -> None:
    """Run dates without rows must not keep output of an earlier run: an existing folder gets a header-only file."""
    for d in days:
        if path_exists(spark, day_folder(folder, d)):
            write_day_csv(spark.createDataFrame([], FEATURE_SCHEMA), folder, d)


def daily_feature_backfill(
    spark: SparkSession,
    base: str,
    start=None,
    end=None,
    tickers: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Backfills the daily output over a range into a date-partitioned folder and reads the folder back.

    Defaults as in `daily_price_features_range`.
    """
    quotes, end, tickers = _job_inputs(spark, base, end, tickers)
    start = _as_date(start) if start is not None else end - dt.timedelta(days=30)
    output = output or run_dir(spark, "daily_feature_backfill")
    backfill_daily_features(spark, quotes, start, end, tickers, output)
    return read_daily_partitions(spark, output, FEATURE_SCHEMA)


def daily_features_sql(start_sql: str, end_sql: str, tickers_sql: str | None) -> str:
    """Reference SQL of `daily_features`: one explicit history per run date.

    The arguments are SQL expressions for the first and last run date and a
    query giving the ticker list (None: every ticker).
    """
    picked = f"AND d.ticker IN ({tickers_sql})" if tickers_sql else ""
    return f"""WITH dated AS ({dated_quotes_sql(CARRIED)}),
params AS (SELECT {start_sql} AS start_d, {end_sql} AS end_d),
hist AS (
  SELECT DISTINCT d.* FROM dated d, params p
  WHERE d.file_date BETWEEN p.start_d - {LOOKBACK_DAYS} AND p.end_d {picked}
),
run_dates AS (
  SELECT CAST(unnest(generate_series(start_d, end_d, INTERVAL 1 DAY)) AS DATE) AS run_date FROM params
),
runs AS (
  SELECT h.*, r.run_date FROM hist h JOIN run_dates r
    ON h.file_date BETWEEN r.run_date - {LOOKBACK_DAYS} AND r.run_date
),
series AS ({latest_delivery_sql("runs", keys=("ticker", "run_date"), extras=CARRIED)}),
featured AS ({features_sql("series", keys=("ticker", "run_date"))})
SELECT {PANEL_COLUMNS_SQL} FROM featured WHERE row_date = run_date"""


# The registered runs' parameters in SQL: the latest file date among dated quote
# rows, and the five tickers with the largest volume delivered in its lookback.
_LATEST_FILE_DATE_SQL = f"(SELECT max(file_date) FROM ({dated_quotes_sql()}))"
_MOST_TRADED_SQL = f"""
SELECT ticker FROM ({dated_quotes_sql()})
WHERE file_date BETWEEN {_LATEST_FILE_DATE_SQL} - {LOOKBACK_DAYS} AND {_LATEST_FILE_DATE_SQL}
GROUP BY ticker ORDER BY sum(volume) DESC NULLS LAST, ticker LIMIT 5"""

DAILY_PRICE_FEATURES_SQL = daily_features_sql(_LATEST_FILE_DATE_SQL, _LATEST_FILE_DATE_SQL, _MOST_TRADED_SQL)
DAILY_FEATURES_ALL_TICKERS_SQL = daily_features_sql(_LATEST_FILE_DATE_SQL, _LATEST_FILE_DATE_SQL, None)
DAILY_PRICE_FEATURES_RANGE_SQL = daily_features_sql(
    f"{_LATEST_FILE_DATE_SQL} - 30", _LATEST_FILE_DATE_SQL, _MOST_TRADED_SQL
)
DAILY_FEATURE_BACKFILL_SQL = (
    f"SELECT *, strftime(date, '%Y%m%d') AS file_date FROM ({DAILY_PRICE_FEATURES_RANGE_SQL})"
)
