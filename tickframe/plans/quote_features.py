"""Return and volatility features over each ticker's whole quote history.

Every job here reads the stored quotes, builds the clean series (see
`tickframe.operators.series`) and adds the daily features of
`tickframe.operators.returns`. One feature per job keeps the output narrow;
Catalyst prunes the window expressions a job does not select.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.returns import RETURN_FEATURES, add_return_features
from tickframe.operators.series import quote_series
from tickframe.plans.quote_sql import PANEL_COLUMNS_SQL, PANEL_EXTRAS, series_with_features_sql
from tickframe.sources.tables import read_stored

# Input columns of a feature table, in output order, before the nine features.
PANEL_INPUTS = [
    "date",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "ticker",
    "industry",
    "dividends",
    "stock_splits",
    "exchange_code",
    "source_file",
]


def feature_table(featured: DataFrame) -> DataFrame:
    """Row date as `date`, industry_tag renamed industry, country and brand_name dropped."""
    cols = []
    for c in PANEL_INPUTS:
        if c == "date":
            cols.append(F.col("row_date").alias("date"))
        elif c == "industry":
            cols.append(F.col("industry_tag").alias("industry"))
        else:
            cols.append(F.col(c))
    return featured.select(*cols, *RETURN_FEATURES)


def feature_history(quotes: DataFrame) -> DataFrame:
    """All nine features for every ticker and row date of the quote history."""
    series = quote_series(quotes, PANEL_EXTRAS)
    return feature_table(add_return_features(series))


def single_feature(quotes: DataFrame, feature: str) -> DataFrame:
    """(ticker, date, feature) over the whole history; only the windows it needs are computed."""
    series = quote_series(quotes)
    featured = add_return_features(series, features=[feature])
    return featured.select("ticker", F.col("row_date").alias("date"), feature)


def previous_close(spark: SparkSession, base: str) -> DataFrame:
    """Each ticker's previous close over its whole quote history."""
    return single_feature(read_stored(spark, base, "quotes"), "previous_close")


def simple_return(spark: SparkSession, base: str) -> DataFrame:
    """Dividend-inclusive simple daily return for every ticker and date."""
    return single_feature(read_stored(spark, base, "quotes"), "simple_return")


def log_return(spark: SparkSession, base: str) -> DataFrame:
    """Dividend-inclusive log daily return for every ticker and date."""
    return single_feature(read_stored(spark, base, "quotes"), "log_return")


def overnight_log_return(spark: SparkSession, base: str) -> DataFrame:
    """Dividend-inclusive log return from the previous close to the open."""
    return single_feature(read_stored(spark, base, "quotes"), "overnight_log_ret")


def intraday_log_return(spark: SparkSession, base: str) -> DataFrame:
    """Log return from open to close on the same day, without dividends."""
    return single_feature(read_stored(spark, base, "quotes"), "today_log_ret")


def volatility_p21(spark: SparkSession, base: str) -> DataFrame:
    """21-row rolling sample volatility of dividend-inclusive log returns."""
    return single_feature(read_stored(spark, base, "quotes"), "volatility_p21")


def volatility_p60(spark: SparkSession, base: str) -> DataFrame:
    """60-row rolling sample volatility of dividend-inclusive log returns."""
    return single_feature(read_stored(spark, base, "quotes"), "volatility_p60")


def overnight_volatility_p21(spark: SparkSession, base: str) -> DataFrame:
    """21-row rolling sample volatility of overnight log returns."""
    return single_feature(read_stored(spark, base, "quotes"), "overnight_volatility_p21")


def today_volatility_p21(spark: SparkSession, base: str) -> DataFrame:
    """21-row rolling sample volatility of open-to-close log returns."""
    return single_feature(read_stored(spark, base, "quotes"), "today_volatility_p21")


def _single_sql(feature: str) -> str:
    return series_with_features_sql() + f"SELECT ticker, row_date AS date, {feature} FROM featured"


PREVIOUS_CLOSE_SQL = _single_sql("previous_close")
SIMPLE_RETURN_SQL = _single_sql("simple_return")
LOG_RETURN_SQL = _single_sql("log_return")
OVERNIGHT_LOG_RETURN_SQL = _single_sql("overnight_log_ret")
INTRADAY_LOG_RETURN_SQL = _single_sql("today_log_ret")
VOLATILITY_P21_SQL = _single_sql("volatility_p21")
VOLATILITY_P60_SQL = _single_sql("volatility_p60")
OVERNIGHT_VOLATILITY_P21_SQL = _single_sql("overnight_volatility_p21")
TODAY_VOLATILITY_P21_SQL = _single_sql("today_volatility_p21")

FEATURE_HISTORY_SQL = series_with_features_sql(PANEL_EXTRAS) + f"SELECT {PANEL_COLUMNS_SQL} FROM featured"
