"""Jobs over the long price history: typed load, sorted view, volume features and their statistics.

The single-ticker jobs (volume_features and the plot tables) compute the
features over the whole history of the country first and cut to the ticker
and period afterwards, so the first row of the period has lags from before it.
Their default ticker is the country's ticker with the most rows and their
default period the last full calendar year before that ticker's final year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.operators.volume import (
    VOLUME_FEATURES,
    add_volume_features,
    feature_slice,
    history_series,
    long_features,
    typed_history,
)
from tickframe.schemas import HISTORY_SCHEMA, TYPED_HISTORY_SCHEMA
from tickframe.session import run_dir, use_utc, ship_package
from tickframe.sources.tables import read_stored

DEFAULT_COUNTRY = "usa"
OUTPUT = ["ticker", "date", *VOLUME_FEATURES]
PAIR_FEATURES = ["volume", "lagged_volume", "volume_change", "lagged_volume_change"]


def _history(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    history = read_stored(spark, base, "price_history")
    return history.select(*[F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMA.fields])


def price_history_load(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The history typed under the declared schema, written as Parquet and read back; repeats kept."""
    typed = typed_history(_history(spark, base))
    output = output or run_dir(spark, "price_history_load")
    typed.write.mode("overwrite").parquet(output)
    return spark.read.schema(TYPED_HISTORY_SCHEMA).parquet(output)


def history_sorted(spark: SparkSession, base: str) -> DataFrame:
    """The typed history ordered by ticker, then instant, missing values last (a range-partitioned sort)."""
    typed = typed_history(_history(spark, base))
    return typed.orderBy(F.col("ticker").asc_nulls_last(), F.col("date").asc_nulls_last())


def _single(spark: SparkSession, base: str, feature: str, fill: bool = False) -> DataFrame:
    series = history_series(_history(spark, base))
    return add_volume_features(series, [feature], fill=fill).select("ticker", "date", feature)


def close_log_returns(spark: SparkSession, base: str) -> DataFrame:
    """Per-ticker log close-to-close return (no dividends) over the history of all countries."""
    return _single(spark, base, "log_returns")


def volume_change(spark: SparkSession, base: str) -> DataFrame:
    """Per-ticker fractional change in volume; missing volumes are not filled."""
    return _single(spark, base, "volume_change")


def volume_change_filled(spark: SparkSession, base: str) -> DataFrame:
    """Per-ticker volume change after a missing volume takes the next later known volume."""
    return _single(spark, base, "volume_change", fill=True)


def lagged_volume(spark: SparkSession, base: str) -> DataFrame:
    """The preceding observation's volume per ticker."""
    return _single(spark, base, "lagged_volume")


def lagged_volume_change(spark: SparkSession, base: str) -> DataFrame:
    """The preceding observation's volume change per ticker."""
    return _single(spark, base, "lagged_volume_change")


def country_features(history: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """All volume features for every ticker of one country (exact match) over its whole history."""
    return add_volume_features(history_series(history, country)).select(*OUTPUT)


def volume_features_all_tickers(spark: SparkSession, base: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Volume-lag and log-return features for every ticker of one country."""
    return country_features(_history(spark, base), country)


def default_slice(history: DataFrame, country: str = DEFAULT_COUNTRY) -> tuple[str, dt.date, dt.date]:
    """The country's ticker with the most rows (ties by name) and the last full year before its final year."""
    series = history_series(history, country)
    top = (
        series.groupBy("ticker")
        .agg(F.count("*").alias("n"), F.max("date").alias("last"))
        .orderBy(F.desc("n"), "ticker")
        .first()
    )
    if top is None:
        return "", dt.date(1, 1, 1), dt.date(9999, 12, 31)
    year = top["last"].year - 1
    return top["ticker"], dt.date(year, 1, 1), dt.date(year, 12, 31)


def _sliced(spark, base, country, ticker, lo, hi) -> DataFrame:
    history = _history(spark, base)
    if ticker is None or lo is None or hi is None:
        own = history if ticker is None else history.where(F.col("ticker") == ticker)
        usual = default_slice(own, country)
        ticker, lo, hi = (given if given is not None else default for given, default in zip((ticker, lo, hi), usual))
    return feature_slice(country_features(history, country), ticker, lo, hi)


def volume_features(spark: SparkSession, base: str, country=DEFAULT_COUNTRY, ticker=None, lo=None, hi=None) -> DataFrame:
    """One ticker's volume features over an inclusive period, computed on the country's whole history."""
    return _sliced(spark, base, country, ticker, lo, hi)


def volume_features_complete(
    spark: SparkSession, base: str, country=DEFAULT_COUNTRY, ticker=None, lo=None, hi=None
) -> DataFrame:
    """The volume-feature slice without rows that miss any feature."""
    return _sliced(spark, base, country, ticker, lo, hi).dropna(how="any", subset=VOLUME_FEATURES)


def feature_series(spark: SparkSession, base: str, country=DEFAULT_COUNTRY, ticker=None, lo=None, hi=None) -> DataFrame:
    """Five feature series of the slice in long form (ticker, date, feature, value), as drawn in line plots."""
    return long_features(_sliced(spark, base, country, ticker, lo, hi), VOLUME_FEATURES, ["ticker", "date"])


def feature_return_pairs(
    spark: SparkSession, base: str, country=DEFAULT_COUNTRY, ticker=None, lo=None, hi=None
) -> DataFrame:
    """Log return against each volume feature for the slice, as drawn in scatter plots."""
    sliced = _sliced(spark, base, country, ticker, lo, hi).where(F.col("log_returns").isNotNull())
    pairs = long_features(sliced, PAIR_FEATURES, ["ticker", "date", "log_returns"])
    return pairs.select("ticker", "date", "log_returns", "feature", "value")


def feature_correlations(features: DataFrame) -> DataFrame:
    """Per ticker and volume feature: pairs with a log return and their Pearson correlation.

    One aggregation per ticker computes all four; the correlation is NULL
    below two pairs or when either side has no variance.
    """
    y = F.col("log_returns")
    aggs = []
    for f in PAIR_FEATURES:
        x = F.col(f).cast("double")
        both = y.isNotNull() & x.isNotNull()
        xs, ys = F.when(both, x), F.when(both, y)
        aggs += [
            F.count(F.when(both, 1)).alias(f"{f}__n"),
            F.corr(xs, ys).alias(f"{f}__r"),
            F.var_samp(xs).alias(f"{f}__vx"),
            F.var_samp(ys).alias(f"{f}__vy"),
        ]
    wide = features.groupBy("ticker").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"{f}__n").alias("pairs"),
                F.when(
                    (F.col(f"{f}__n") >= 2) & (F.col(f"{f}__vx") > 0) & (F.col(f"{f}__vy") > 0), F.col(f"{f}__r")
                ).alias("correlation"),
            )
            for f in PAIR_FEATURES
        ]
    )
    return wide.select("ticker", F.inline(rows))


def volume_feature_correlation(spark: SparkSession, base: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Correlation of log returns with each volume feature, per ticker of one country."""
    return feature_correlations(country_features(_history(spark, base), country))


_REGRESSION_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("rows", T.LongType()),
        *[T.StructField(f"b{i}", T.DoubleType()) for i in range(5)],
        T.StructField("r2", T.DoubleType()),
    ]
)
_X = PAIR_FEATURES


def _solve_fits(batches):
    """Per ticker row of centred sums: least-squares coefficients and r2 (NULL when not unique)."""
    import numpy as np
    import pandas as pd

    k = len(_X)
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            row = {"ticker": r.ticker, "rows": int(r.n), **{f"b{i}": None for i in range(5)}, "r2": None}
            if r.n >= 6:
                s = np.array([[getattr(r, f"s_{i}_{j}" if i <= j else f"s_{j}_{i}") for j in range(k)] for i in range(k)])
                c = np.array([getattr(r, f"s_{i}_y") for i in range(k)])
                d = np.sqrt(np.diag(s))
                if np.all(d > 0):
                    scaled = s / np.outer(d, d)
                    if np.linalg.matrix_rank(scaled, tol=1e-10) == k:
                        b = np.linalg.solve(s, c)
                        means = np.array([getattr(r, f"m_{i}") for i in range(k)])
                        row.update({f"b{i + 1}": float(b[i]) for i in range(k)})
                        row["b0"] = float(r.m_y - b @ means)
                        if r.s_y_y > 0:
                            row["r2"] = float(1 - (r.s_y_y - b @ c) / r.s_y_y)
            out.append(row)
        yield pd.DataFrame(out, columns=[f.name for f in _REGRESSION_SCHEMA.fields])


def volume_regressions(features: DataFrame) -> DataFrame:
    """Per ticker, the least-squares fit of log returns on the four volume features.

    The normal equations are built from centred sums in Spark (means from a
    window over the ticker partition, then one aggregation), so no ticker's
    rows are ever gathered; only the 4x4 solve per ticker runs in Python.
    """
    from pyspark.sql import Window

    cols = ["log_returns", *_X]
    used = features.select("ticker", *[F.col(c).cast("double").alias(c) for c in cols]).dropna(subset=cols)
    w = Window.partitionBy("ticker")
    centred = used.select(
        "ticker",
        *[(F.col(c) - F.avg(c).over(w)).alias(f"d_{c}") for c in cols],
        *[F.col(c) for c in cols],
    )
    names = {c: ("y" if c == "log_returns" else str(_X.index(c))) for c in cols}
    aggs = [F.count("*").alias("n"), F.avg("log_returns").alias("m_y")]
    aggs += [F.avg(c).alias(f"m_{names[c]}") for c in _X]
    for i, a in enumerate(_X):
        for b in _X[i:]:
            aggs.append(F.sum(F.col(f"d_{a}") * F.col(f"d_{b}")).alias(f"s_{names[a]}_{names[b]}"))
        aggs.append(F.sum(F.col(f"d_{a}") * F.col("d_log_returns")).alias(f"s_{names[a]}_y"))
    aggs.append(F.sum(F.col("d_log_returns") * F.col("d_log_returns")).alias("s_y_y"))
    sums = centred.groupBy("ticker").agg(*aggs)
    ship_package(features.sparkSession)
    fits = sums.mapInPandas(_solve_fits, _REGRESSION_SCHEMA)
    every = features.select("ticker").distinct().join(fits, "ticker", "left")
    return every.withColumn("rows", F.coalesce("rows", F.lit(0).cast("bigint")))


def volume_return_regression(spark: SparkSession, base: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Least-squares fit of log returns on the four volume features, per ticker of one country."""
    return volume_regressions(country_features(_history(spark, base), country))


# Reference SQL ----------------------------------------------------------------

_DOUBLES = ["open", "high", "low", "close", "dividends", "stock_splits"]
_TYPED = ", ".join(
    ["timezone('UTC', try_strptime(date, '%Y-%m-%d %H:%M:%S%z')) AS date"]
    + [
        f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END AS {f.name}" if f.name in _DOUBLES else f.name
        for f in HISTORY_SCHEMA.fields
        if f.name != "date"
    ]
)
_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in ["date", "open", "high", "low", "close", "volume", "dividends", "stock_splits", "brand_name", "industry_tag", "country"]
)
_ORDER_DESC = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ["date", "open", "high", "low", "close", "volume", "dividends", "stock_splits", "brand_name", "industry_tag", "country"]
)


def _features_sql(country: str | None, fill: bool = False) -> str:
    where = f"AND country = '{country}'" if country else ""
    vol = "filled" if fill else "volume"
    fill_col = (
        f", last_value(volume IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY {_ORDER_DESC} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled"
        if fill
        else ""
    )
    return f"""WITH series AS (
  SELECT * {fill_col} FROM (
    SELECT {_TYPED} FROM (SELECT DISTINCT * FROM price_history WHERE ticker IS NOT NULL {where})
  ) WHERE date IS NOT NULL
), feat AS (
  SELECT *,
         CASE WHEN close / nullif(lag(close) OVER w, 0) > 0 THEN ln(close / nullif(lag(close) OVER w, 0)) END
           AS log_returns,
         {vol} / nullif(lag({vol}) OVER w, 0) - 1 AS volume_change,
         lag(volume) OVER w AS lagged_volume
  FROM series WINDOW w AS (PARTITION BY ticker ORDER BY {_ORDER})
), featured AS (
  SELECT *, lag(volume_change) OVER (PARTITION BY ticker ORDER BY {_ORDER}) AS lagged_volume_change FROM feat
)
"""


PRICE_HISTORY_LOAD_SQL = f"SELECT {_TYPED} FROM price_history"
HISTORY_SORTED_SQL = PRICE_HISTORY_LOAD_SQL + " ORDER BY ticker ASC NULLS LAST, date ASC NULLS LAST"
CLOSE_LOG_RETURNS_SQL = _features_sql(None) + "SELECT ticker, date, log_returns FROM featured"
VOLUME_CHANGE_SQL = _features_sql(None) + "SELECT ticker, date, volume_change FROM featured"
VOLUME_CHANGE_FILLED_SQL = _features_sql(None, fill=True) + "SELECT ticker, date, volume_change FROM featured"
LAGGED_VOLUME_SQL = _features_sql(None) + "SELECT ticker, date, lagged_volume FROM featured"
LAGGED_VOLUME_CHANGE_SQL = _features_sql(None) + "SELECT ticker, date, lagged_volume_change FROM featured"

_OUT = "ticker, date, log_returns, volume, volume_change, lagged_volume, lagged_volume_change"
VOLUME_FEATURES_ALL_TICKERS_SQL = _features_sql(DEFAULT_COUNTRY) + f"SELECT {_OUT} FROM featured"

_SLICE = f""", pick AS (
  SELECT ticker, year(max(date)) - 1 AS y FROM featured GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 1
), sliced AS (
  SELECT {_OUT} FROM featured f JOIN pick p USING (ticker)
  WHERE f.date BETWEEN make_timestamp(p.y, 1, 1, 0, 0, 0) AND make_timestamp(p.y, 12, 31, 0, 0, 0)
)
"""
VOLUME_FEATURES_SQL = _features_sql(DEFAULT_COUNTRY) + _SLICE + "SELECT * FROM sliced"
VOLUME_FEATURES_COMPLETE_SQL = (
    _features_sql(DEFAULT_COUNTRY)
    + _SLICE
    + "SELECT * FROM sliced WHERE log_returns IS NOT NULL AND volume IS NOT NULL AND volume_change IS NOT NULL "
    "AND lagged_volume IS NOT NULL AND lagged_volume_change IS NOT NULL"
)
FEATURE_SERIES_SQL = (
    _features_sql(DEFAULT_COUNTRY)
    + _SLICE
    + "SELECT ticker, date, feature, value FROM (UNPIVOT (SELECT ticker, date, CAST(log_returns AS DOUBLE) AS log_returns, "
    "CAST(volume AS DOUBLE) AS volume, CAST(volume_change AS DOUBLE) AS volume_change, "
    "CAST(lagged_volume AS DOUBLE) AS lagged_volume, CAST(lagged_volume_change AS DOUBLE) AS lagged_volume_change "
    "FROM sliced) ON log_returns, volume, volume_change, lagged_volume, lagged_volume_change "
    "INTO NAME feature VALUE value)"
)
FEATURE_RETURN_PAIRS_SQL = (
    _features_sql(DEFAULT_COUNTRY)
    + _SLICE
    + "SELECT ticker, date, log_returns, feature, value FROM (UNPIVOT (SELECT ticker, date, log_returns, "
    "CAST(volume AS DOUBLE) AS volume, CAST(lagged_volume AS DOUBLE) AS lagged_volume, "
    "CAST(volume_change AS DOUBLE) AS volume_change, CAST(lagged_volume_change AS DOUBLE) AS lagged_volume_change "
    "FROM sliced WHERE log_returns IS NOT NULL) ON volume, lagged_volume, volume_change, lagged_volume_change "
    "INTO NAME feature VALUE value)"
)
VOLUME_FEATURE_CORRELATION_SQL = _features_sql(DEFAULT_COUNTRY) + """
, pairs AS (
  SELECT ticker, feature, value, log_returns FROM (UNPIVOT (SELECT ticker, log_returns,
    CAST(volume AS DOUBLE) AS volume, CAST(lagged_volume AS DOUBLE) AS lagged_volume,
    CAST(volume_change AS DOUBLE) AS volume_change, CAST(lagged_volume_change AS DOUBLE) AS lagged_volume_change
    FROM featured) ON volume, lagged_volume, volume_change, lagged_volume_change INTO NAME feature VALUE value)
  WHERE log_returns IS NOT NULL
), tickers AS (SELECT DISTINCT ticker FROM featured),
names AS (SELECT unnest(['volume', 'lagged_volume', 'volume_change', 'lagged_volume_change']) AS feature),
stats AS (
  SELECT ticker, feature, count(*) AS n, corr(value, log_returns) AS r,
         var_samp(value) AS vx, var_samp(log_returns) AS vy
  FROM pairs GROUP BY ticker, feature
)
SELECT t.ticker, nm.feature, coalesce(s.n, 0) AS pairs,
       CASE WHEN s.n >= 2 AND s.vx > 0 AND s.vy > 0 THEN s.r END AS correlation
FROM tickers t CROSS JOIN names nm LEFT JOIN stats s ON s.ticker = t.ticker AND s.feature = nm.feature"""
