"""The clean quote series: one row per ticker and row date, the latest delivery winning.

Daily vendor files re-send rows: exact repeats, late deliveries of an earlier
day and corrections with new values. Every job over quotes works on the same
series:

* rows with a NULL ticker, or whose row date (first ten characters of the date
  text, yyyy-MM-dd) does not parse, are left out; NaN prices are NULL;
* exact repeats count once;
* per ticker and row date the row from the latest file wins, ordered by the
  file's date (eight digits in its name), then its path.

Two different rows for one ticker and row date inside the same file are
resolved by a fixed rule, so results never depend on physical order: the row
with more filled price fields wins, then the larger volume, close, open, high,
low and dividends, then the larger date text.

Plan: exact repeats collapse in a hash aggregate with a map-side partial step,
so a hot group of copies never reaches one task whole. The winner is then
picked with `lead` over a window partitioned by the series key and ordered by
row date, file date, path and the tie-break columns; the feature windows that
follow share that partitioning and a prefix of that ordering, so Spark adds no
further shuffle or sort. After the repeats collapse, a key holds at most one
row per delivered version of a day, which bounds every window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions import file_date, nan_to_null, row_date

# Price fields whose completeness and values break ties inside one file, in tie-break order.
TIE_BREAK_VALUES = ["volume", "close", "open", "high", "low", "dividends"]
# Columns every series needs: its key, the delivery, and the tie-break fields.
SERIES_CORE = ["ticker", "date", "source_file", "open", "high", "low", "close", "volume", "dividends"]
# Other quote columns, used last in the tie-break when a job carries them.
SERIES_EXTRAS = ["stock_splits", "exchange_code", "industry_tag", "brand_name", "country"]


def normalize_doubles(df: DataFrame) -> DataFrame:
    """Every double column with NaN turned into NULL; other columns unchanged."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(nan_to_null(F.col(f.name)).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def dated_quotes(quotes: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Quote rows with a ticker and a parsable row date, NaN as NULL, plus row_date and file_date."""
    wanted = list(dict.fromkeys([*SERIES_CORE, *columns]))
    df = quotes.select(*wanted).where(F.col("ticker").isNotNull())
    df = normalize_doubles(df)
    return (
        df.withColumn("row_date", row_date("date"))
        .where(F.col("row_date").isNotNull())
        .withColumn("file_date", file_date("source_file"))
    )


def delivery_order(df: DataFrame, same_file: Sequence[str] = ()) -> list[Column]:
    """Ordering inside one key and row date; the last row is the one that wins.

    `same_file` names the columns whose greatest values decide first between different rows of one file.
    """
    filled = sum(F.col(c).isNotNull().cast("int") for c in TIE_BREAK_VALUES)
    extras = [F.col(c) for c in SERIES_EXTRAS if c in df.columns]
    return [
        F.col("row_date"),
        F.col("file_date"),
        F.col("source_file"),
        *[F.col(c) for c in same_file],
        filled,
        *[F.col(c) for c in TIE_BREAK_VALUES],
        F.col("date"),
        *extras,
    ]


def latest_delivery(
    df: DataFrame, keys: Sequence[str] = ("ticker",), dedupe: bool = True, same_file: Sequence[str] = ()
) -> DataFrame:
    """One row per key and row_date: exact repeats once, the latest delivery winning.

    `df` carries row_date, file_date and the series columns (see `dated_quotes`);
    `dedupe=False` when the caller already collapsed exact repeats; `same_file`
    as in `delivery_order`.
    """
    unique = df.dropDuplicates() if dedupe else df
    w = Window.partitionBy(*keys).orderBy(*delivery_order(unique, same_file))
    nxt = F.lead("row_date").over(w)
    return unique.withColumn("_next_day", nxt).where(~F.col("_next_day").eqNullSafe(F.col("row_date"))).drop(
        "_next_day"
    )


def latest_rows(df: DataFrame) -> DataFrame:
    """The rows of `latest_delivery` per ticker and row_date, for jobs without windows after it.

    Rows are compared before they move, so each is shuffled once at most and repeats not at all.
    `df` has no columns besides those that order deliveries.
    """
    filled, *rest = delivery_order(df)[3:]
    others = [c for c in df.columns if c not in ("ticker", "row_date", "file_date", "source_file")]
    order = F.struct("file_date", "source_file", filled.alias("_filled"), *rest)
    latest = df.groupBy("ticker", "row_date").agg(F.max(order).alias("_row"))
    return latest.select("ticker", "row_date", "_row.file_date", "_row.source_file", *[f"_row.{c}" for c in others])


def quote_series(quotes: DataFrame, columns: Sequence[str] = (), same_file: Sequence[str] = ()) -> DataFrame:
    """The clean series over the whole quote history, keyed by ticker and row_date.

    `columns` names extra quote columns to carry (stock_splits, exchange_code,
    industry_tag, brand_name, country); `same_file` as in `delivery_order`.
    """
    return latest_delivery(dated_quotes(quotes, columns), ("ticker",), same_file=same_file)
