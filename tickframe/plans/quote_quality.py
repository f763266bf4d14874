"""Delivery checks on the daily quote files: inventory, late rows and exact repeats.

These jobs look at the rows as delivered, before the series is cleaned.
Exact repeats collapse first in an aggregate with a map-side partial step, so
a file or a group of copies holding a large share of the rows is counted in
pieces on every task rather than in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions import file_date, row_date
from tickframe.sources.tables import read_stored


def file_inventory(quotes: DataFrame) -> DataFrame:
    """Per delivered file: its date, rows, distinct rows, tickers, rows of another day, rows with a broken date."""
    copies = quotes.groupBy(*quotes.columns).agg(F.count("*").alias("copies"))
    dated = copies.withColumns({"file_date": file_date("source_file"), "row_date": row_date("date")})
    other_day = F.col("row_date").isNotNull() & (F.col("row_date") != F.col("file_date"))
    return dated.groupBy("source_file", "file_date").agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct("ticker").alias("tickers"),
        F.coalesce(F.sum(F.when(other_day, F.col("copies"))), F.lit(0)).alias("other_day_rows"),
        F.coalesce(F.sum(F.when(F.col("row_date").isNull(), F.col("copies"))), F.lit(0)).alias("bad_date_rows"),
    )


def quote_file_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Row counts, repeats, tickers and misdated rows per delivered price file."""
    return file_inventory(read_stored(spark, base, "quotes"))


def late_rows(quotes: DataFrame) -> DataFrame:
    """Rows delivered in a file of another day, with how late they came and whether they correct a row.

    A late row is a correction when the same ticker and row date was already
    delivered in a file with an earlier date.
    """
    # Repeats of a delivery give the same late row; collapsing the four needed
    # columns first (with a map-side step) keeps groups of copies small.
    rows = (
        quotes.where(F.col("ticker").isNotNull())
        .select(
            "source_file",
            "ticker",
            file_date("source_file").alias("file_date"),
            row_date("date").alias("row_date"),
        )
        .where(F.col("row_date").isNotNull())
        .distinct()
    )
    first_delivery = F.min("file_date").over(Window.partitionBy("ticker", "row_date"))
    flagged = rows.withColumn("first_file_date", first_delivery)
    late = flagged.where(F.col("row_date") != F.col("file_date"))
    return late.select(
        "source_file",
        "file_date",
        "ticker",
        F.col("row_date").alias("date"),
        F.datediff("file_date", "row_date").alias("days_late"),
        (F.col("first_file_date") < F.col("file_date")).alias("correction"),
    ).distinct()


def late_quote_rows(spark: SparkSession, base: str) -> DataFrame:
    """Quote rows that arrived in a later day's file: late deliveries and corrections."""
    return late_rows(read_stored(spark, base, "quotes"))


def repeated_rows(quotes: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL equals NULL, NaN equals NaN) that occur more than once."""
    groups = quotes.groupBy(*quotes.columns).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)
    return groups.select("source_file", "ticker", "date", "close", "copies")


def repeated_quote_rows(spark: SparkSession, base: str) -> DataFrame:
    """Quote rows delivered more than once with identical values, with their copy counts."""
    return repeated_rows(read_stored(spark, base, "quotes"))


_FILE_DATE_SQL = (
    r"CAST(try_strptime(regexp_extract(regexp_replace(source_file, '^.*/', ''), '(\d{8})', 1), '%Y%m%d') AS DATE)"
)
_ROW_DATE_SQL = "CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE)"

QUOTE_FILE_INVENTORY_SQL = f"""
WITH g AS (SELECT *, count(*) AS copies FROM quotes GROUP BY ALL),
d AS (SELECT *, {_FILE_DATE_SQL} AS file_date, {_ROW_DATE_SQL} AS row_date FROM g)
SELECT source_file, any_value(file_date) AS file_date, CAST(sum(copies) AS BIGINT) AS rows,
       count(*) AS distinct_rows, count(DISTINCT ticker) AS tickers,
       CAST(coalesce(sum(copies) FILTER (WHERE row_date IS NOT NULL AND row_date <> file_date), 0) AS BIGINT)
         AS other_day_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE row_date IS NULL), 0) AS BIGINT) AS bad_date_rows
FROM d GROUP BY source_file"""

LATE_QUOTE_ROWS_SQL = f"""
WITH r AS (
  SELECT source_file, ticker, {_FILE_DATE_SQL} AS file_date, {_ROW_DATE_SQL} AS row_date
  FROM (SELECT DISTINCT * FROM quotes WHERE ticker IS NOT NULL)
), f AS (
  SELECT *, min(file_date) OVER (PARTITION BY ticker, row_date) AS first_file_date FROM r WHERE row_date IS NOT NULL
)
SELECT DISTINCT source_file, file_date, ticker, row_date AS date,
       CAST(file_date - row_date AS INTEGER) AS days_late, first_file_date < file_date AS correction
FROM f WHERE row_date <> file_date"""

REPEATED_QUOTE_ROWS_SQL = """
SELECT source_file, ticker, date, close, copies
FROM (SELECT *, count(*) AS copies FROM quotes GROUP BY ALL) WHERE copies > 1"""
