"""Declared schemas of the datasets the jobs read, so no read infers types."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of one daily vendor price file, prices/YYYYMMDD.prices.csv.gz, in file order.
QUOTE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("industry_tag", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("exchange_code", T.LongType()),
    ]
)

# A stored quote row also records the file it was delivered in.
QUOTE_SCHEMA = T.StructType(QUOTE_FILE_SCHEMA.fields + [T.StructField("source_file", T.StringType())])

# The long price history file: the daily columns without exchange or delivery file.
HISTORY_SCHEMA = T.StructType([f for f in QUOTE_FILE_SCHEMA.fields if f.name != "exchange_code"])

# Typed price history: the date text becomes a UTC instant.
TYPED_HISTORY_SCHEMA = T.StructType(
    [T.StructField("date", T.TimestampType())] + [f for f in HISTORY_SCHEMA.fields if f.name != "date"]
)

RATE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("curve_id", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("maturity", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

ZERO_CURVE_SCHEMA = T.StructType(
    [
        T.StructField("curve_id", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("days", T.LongType()),
        T.StructField("rate", T.DoubleType()),
    ]
)

# Column names that the vendor's files use, and ours.
VENDOR_NAMES = {"stock splits": "stock_splits"}
# Texts that stand for a missing number in the vendor's files.
MISSING_TOKENS = ["NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"]
# Columns the daily feature job drops.
QUOTE_DROPPED = ["country", "brand_name"]


def double_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
