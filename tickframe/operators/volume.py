"""Per-ticker log price returns and volume-lag features over the long price history.

The history file is one long table for many tickers, physically newest
first. Its date text carries a UTC offset; rows are ordered per ticker by the
UTC instant, so "preceding" always means the next earlier instant, whatever
the file order. Features:

* log_returns = ln(close / preceding close), without dividends;
* volume_change = volume / preceding volume - 1;
* lagged_volume = preceding row's volume;
* lagged_volume_change = preceding row's volume_change.

Nothing is filled unless asked: with `fill=True` a missing volume first takes
the ticker's next later known volume, as pandas' pct_change does on a
newest-first file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import log_ratio, safe_div, utc_instant
from tickframe.operators.series import normalize_doubles
from tickframe.schemas import HISTORY_SCHEMA

VOLUME_FEATURES = ["log_returns", "volume", "volume_change", "lagged_volume", "lagged_volume_change"]
# Columns that order rows sharing a ticker and instant, so every run picks the same predecessor.
HISTORY_TIE_BREAK = ["open", "high", "low", "close", "volume", "dividends", "stock_splits", "brand_name", "industry_tag"]


def typed_history(history: DataFrame) -> DataFrame:
    """Every row, repeats kept: the date as a UTC instant (NULL if it does not parse), NaN as NULL."""
    typed = history.withColumn("date", utc_instant("date"))
    return normalize_doubles(typed).select(*[f.name for f in HISTORY_SCHEMA.fields])


def history_series(history: DataFrame, country: str | None = None) -> DataFrame:
    """Rows with a ticker and a parsable instant, exact repeats once, optionally one country (exact match)."""
    df = history
    if country is not None:
        df = df.where(F.col("country") == F.lit(country))
    df = df.where(F.col("ticker").isNotNull()).dropDuplicates()
    return typed_history(df).where(F.col("date").isNotNull())


def _order(descending: bool = False) -> list[Column]:
    keys = ["date", *HISTORY_TIE_BREAK, "country"]
    if descending:
        return [F.col(k).desc_nulls_last() for k in keys]
    return [F.col(k).asc_nulls_first() for k in keys]


def add_volume_features(
    series: DataFrame,
    features: Sequence[str] = VOLUME_FEATURES,
    fill: bool = False,
    key: str = "ticker",
) -> DataFrame:
    """Adds the requested volume features per ticker in instant order."""
    w = Window.partitionBy(key).orderBy(*_order())
    df = series
    volume = F.col("volume")
    if fill:
        later = Window.partitionBy(key).orderBy(*_order(True)).rowsBetween(Window.unboundedPreceding, 0)
        df = df.withColumn("_filled", F.last("volume", ignorenulls=True).over(later))
        volume = F.col("_filled")
    wanted = set(features)
    cols = {}
    if "log_returns" in wanted:
        cols["log_returns"] = log_ratio(F.col("close"), F.lag("close").over(w))
    if wanted & {"volume_change", "lagged_volume_change"}:
        cols["volume_change"] = safe_div(volume, F.lag(volume).over(w)) - 1
    if "lagged_volume" in wanted:
        cols["lagged_volume"] = F.lag("volume").over(w)
    df = df.withColumns(cols)
    if "lagged_volume_change" in wanted:
        df = df.withColumn("lagged_volume_change", F.lag("volume_change").over(w))
    if "volume_change" not in wanted and "volume_change" in df.columns and "volume_change" not in series.columns:
        df = df.drop("volume_change")
    return df.drop("_filled") if fill else df


def feature_slice(features: DataFrame, ticker: str, lo, hi) -> DataFrame:
    """Rows of one ticker with instant in [lo 00:00 UTC, hi 00:00 UTC], both ends included."""
    lo_ts = utc_instant(F.lit(f"{lo} 00:00:00+00:00"))
    hi_ts = utc_instant(F.lit(f"{hi} 00:00:00+00:00"))
    return features.where((F.col("ticker") == F.lit(ticker)) & F.col("date").between(lo_ts, hi_ts))


def long_features(features: DataFrame, names: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """One row per row and feature, value as double; rows whose value is NULL are left out."""
    wide = features.select(*ids, *[F.col(n).cast("double").alias(n) for n in names])
    return wide.unpivot(list(ids), list(names), "feature", "value").where(F.col("value").isNotNull())
