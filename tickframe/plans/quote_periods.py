"""Quotes over longer spans: every delivered version of a day, and monthly price bars.

Both pick one row per key with a single aggregate (the greatest row in delivery
order), so a row that was delivered many times is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators.series import SERIES_EXTRAS, dated_quotes
from tickframe.plans.quote_sql import dated_quotes_sql
from tickframe.session import run_dir
from tickframe.sources.tables import read_stored

PRICES = ["open", "high", "low", "close", "volume", "dividends"]
VERSION_VALUES = [*PRICES, "stock_splits", "brand_name", "industry", "country", "exchange_code"]


def quote_versions(quotes: DataFrame) -> DataFrame:
    """One row per ticker, row date and file date that delivered it, with the span in which it was current.

    Rows without a ticker, a row date or a file date are left out. Of several
    rows in one day's files, the greatest source_file counts, then the greatest values.
    """
    rows = dated_quotes(quotes.where("trim(ticker) <> ''"), SERIES_EXTRAS).where(F.col("file_date").isNotNull())
    rows = rows.withColumnRenamed("industry_tag", "industry")
    one = rows.groupBy("ticker", F.col("row_date").alias("day"), "file_date").agg(
        F.max(F.struct("source_file", *VERSION_VALUES)).alias("row")
    )
    order = Window.partitionBy("ticker", "day").orderBy("file_date")
    return one.select(
        "ticker",
        F.col("day").alias("date"),
        F.row_number().over(order).cast("bigint").alias("version"),
        F.col("file_date").alias("valid_from"),
        F.lead("file_date").over(order).alias("valid_to"),
        *[F.col(f"row.{c}").alias(c) for c in [*VERSION_VALUES, "source_file"]],
    )


def quote_version_history(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The version table of all stored quotes, written and read back: what any past run could see."""
    versions = quote_versions(read_stored(spark, base, "quotes"))
    output = output or run_dir(spark, "quote_version_history")
    versions.write.mode("overwrite").parquet(output)
    return spark.read.schema(versions.schema).parquet(output)


def monthly_bars(quotes: DataFrame) -> DataFrame:
    """Open, high, low, close, sums and log return per ticker and calendar month; splits are not applied."""
    latest = dated_quotes(quotes).groupBy("ticker", "row_date").agg(F.max(F.struct("file_date", "source_file", *PRICES)).alias("row"))
    days = latest.select("ticker", "row_date", *[F.col(f"row.{c}").alias(c) for c in PRICES])
    previous = F.lag("close").over(Window.partitionBy("ticker").orderBy("row_date"))
    days = days.withColumn("log_return", F.log(F.try_divide(F.col("close") + F.col("dividends"), previous)))
    known = lambda c: F.when(F.col(c).isNotNull(), F.col("row_date"))
    return days.groupBy("ticker", F.trunc("row_date", "month").alias("month")).agg(
        F.count("*").alias("sessions"),
        F.min_by("open", known("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", known("close")).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("dividends").alias("dividends"),
        F.sum("log_return").alias("log_return"),
    )


def monthly_price_bars(spark: SparkSession, base: str) -> DataFrame:
    """Monthly price bars of every ticker, to set beside monthly factor returns."""
    return monthly_bars(read_stored(spark, base, "quotes"))


def _down(columns: list[str]) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in columns)


QUOTE_VERSION_HISTORY_SQL = f"""WITH dated AS ({dated_quotes_sql(SERIES_EXTRAS)}),
one AS (
  SELECT *, industry_tag AS industry FROM dated WHERE trim(ticker) <> '' AND file_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, row_date, file_date ORDER BY {_down(["source_file", *[c if c != "industry" else "industry_tag" for c in VERSION_VALUES]])}) = 1
)
SELECT ticker, row_date AS date, row_number() OVER w AS version, file_date AS valid_from, lead(file_date) OVER w AS valid_to,
       {", ".join(VERSION_VALUES)}, source_file
FROM one WINDOW w AS (PARTITION BY ticker, row_date ORDER BY file_date)"""

MONTHLY_PRICE_BARS_SQL = f"""WITH dated AS ({dated_quotes_sql()}),
days AS (
  SELECT * FROM dated
  QUALIFY row_number() OVER (PARTITION BY ticker, row_date ORDER BY {_down(["file_date", "source_file", *PRICES])}) = 1
),
returns AS (
  SELECT *, (close + dividends) / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY row_date), 0) AS ratio FROM days
)
SELECT ticker, CAST(date_trunc('month', row_date) AS DATE) AS month, count(*) AS sessions,
       arg_min(open, row_date) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, row_date) FILTER (WHERE close IS NOT NULL) AS close, CAST(sum(volume) AS BIGINT) AS volume,
       sum(dividends) AS dividends, sum(CASE WHEN ratio > 0 THEN ln(ratio) END) AS log_return
FROM returns GROUP BY ticker, date_trunc('month', row_date)"""
