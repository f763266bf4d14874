"""Volatility that forgets old returns gradually, portfolios sorted by volatility, and a forecast of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators.returns import ROLLING, add_decayed_volatility, add_return_features
from tickframe.operators.series import quote_series
from tickframe.plans.forecast import fit_least_squares, predict
from tickframe.plans.quote_sql import series_with_features_sql
from tickframe.session import shared_dir
from tickframe.sources.tables import read_stored

VOLATILITIES = list(ROLLING)
# Rows ahead of a forecast: by then the 21-row window holds none of the returns known today.
HORIZON = 21


def sorted_portfolios(quotes: DataFrame, n: int = 5) -> DataFrame:
    """(month, portfolio, tickers, mean_return): next month's mean return of n portfolios sorted by volatility.

    Portfolios form on the last day of each month with quotes, from the tickers
    with a 60-row volatility that day: 1 holds the calmest, n the most volatile.
    `month` is the first day of the month after, for which each ticker compounds
    its simple returns. Tickers without a return there don't count, and a
    portfolio without any gets no row.

    Tickers are first reduced to one row per month, in the tasks that hold their series.
    """
    shared_dir(quotes.sparkSession)
    series = quote_series(quotes, same_file=("close", "dividends"))
    featured = add_return_features(series, features=["simple_return", "volatility_p60"])
    months = featured.groupBy("ticker", F.trunc("row_date", "month").alias("month")).agg(
        F.max("row_date").alias("last_date"),
        F.max_by("volatility_p60", "row_date").alias("volatility"),
        (F.product(F.col("simple_return") + 1) - 1).alias("month_return"),
    )
    months = months.checkpoint()
    formation = months.groupBy("month").agg(F.max("last_date").alias("last_date"))
    held = months.join(formation, ["month", "last_date"]).where(F.col("volatility").isNotNull())
    by_month = Window.partitionBy("month")
    rank = F.row_number().over(by_month.orderBy("volatility", "ticker"))
    portfolio = F.ceil(n * rank / F.count("*").over(by_month)).cast("int")
    held = held.select("ticker", F.add_months("month", 1).alias("month"), portfolio.alias("portfolio"))
    returns = months.where(F.col("month_return").isNotNull()).select("ticker", "month", "month_return")
    return held.join(returns, ["ticker", "month"]).groupBy("month", "portfolio").agg(
        F.count("*").alias("tickers"), F.avg("month_return").alias("mean_return")
    )


def volatility_portfolios(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The next month's mean return of n portfolios sorted by volatility at each month's end."""
    return sorted_portfolios(read_stored(spark, base, "quotes"), n)


def forecast_rows(quotes: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """(ticker, date, the four volatilities, target, split) for rows where all four are known.

    `target` is the ticker's 21-row volatility HORIZON rows later. Rows after
    the cutoff date are 'test'; those whose target lies at or before it are
    'train'; the rest, whose target would look past the cutoff, is 'gap'. By
    default the cutoff ends the first four fifths of all row dates.
    """
    series = quote_series(quotes, same_file=("close", "open", "dividends"))
    w = Window.partitionBy("ticker").orderBy("row_date")
    ahead = {"target": F.lead("volatility_p21", HORIZON).over(w), "_target_date": F.lead("row_date", HORIZON).over(w)}
    rows = add_return_features(series, features=VOLATILITIES).withColumns(ahead)
    rows = rows.select("ticker", F.col("row_date").alias("date"), *VOLATILITIES, *ahead)
    shared_dir(quotes.sparkSession)
    rows = rows.checkpoint()
    if cutoff is None:
        # One value per market day, some 250 a year.
        dates = sorted(r[0] for r in rows.select("date").distinct().collect())
        cutoff = dates[-(-4 * len(dates) // 5) - 1] if dates else dt.date.max
    cut = F.lit(cutoff)
    known = F.col("target").isNotNull() & (F.col("_target_date") <= cut)
    split = F.when(F.col("date") > cut, "test").when(known, "train").otherwise("gap")
    complete = rows.dropna(subset=VOLATILITIES)
    return complete.withColumn("split", split).drop("_target_date")


def forecast_volatility(quotes: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """`forecast_rows` with `prediction`, a least-squares combination of the four volatilities fitted on 'train' rows.

    Without enough train rows for a unique fit, today's 21-row volatility is the
    prediction. A forecast below zero becomes zero.
    """
    rows = forecast_rows(quotes, cutoff)
    fit = fit_least_squares(rows.where(F.col("split") == "train"), VOLATILITIES, "target")
    fitted = F.greatest(F.coalesce("predicted", "volatility_p21"), F.lit(0.0))
    return predict(rows, fit, VOLATILITIES).withColumn("prediction", fitted).drop("predicted")


def volatility_forecast(spark: SparkSession, base: str, cutoff: dt.date | None = None) -> DataFrame:
    """Every ticker's volatility over its next 21 sessions, forecast from its current ones, with the true value where known."""
    scored = forecast_volatility(read_stored(spark, base, "quotes"), cutoff)
    return scored.select("ticker", "date", "volatility_p21", "target", "split", "prediction")


def decayed_volatility(quotes: DataFrame, decay: float = 0.94) -> DataFrame:
    """(ticker, date, log_return, ewm_volatility) for every series row, see `add_decayed_volatility`."""
    series = quote_series(quotes, same_file=("close", "dividends"))
    weighted = add_decayed_volatility(add_return_features(series, features=["log_return"]), decay)
    return weighted.select("ticker", F.col("row_date").alias("date"), "log_return", "ewm_volatility")


def exponential_volatility(spark: SparkSession, base: str, decay: float = 0.94) -> DataFrame:
    """Exponentially weighted volatility of daily log returns for every ticker and date."""
    return decayed_volatility(read_stored(spark, base, "quotes"), decay)


VOLATILITY_PORTFOLIOS_SQL = series_with_features_sql(same_file=("close", "dividends")) + """,
formation AS (SELECT date_trunc('month', row_date) AS m, max(row_date) AS row_date FROM series GROUP BY m),
held AS (
  SELECT ticker, m + INTERVAL 1 MONTH AS m,
         ceil(5 * row_number() OVER (PARTITION BY m ORDER BY volatility_p60, ticker) / count(*) OVER (PARTITION BY m)) AS portfolio
  FROM featured JOIN formation USING (row_date) WHERE volatility_p60 IS NOT NULL
),
returns AS (
  SELECT ticker, date_trunc('month', row_date) AS m, product(1 + simple_return) - 1 AS r
  FROM featured WHERE simple_return IS NOT NULL GROUP BY ALL
)
SELECT CAST(m AS DATE) AS month, CAST(portfolio AS INTEGER) AS portfolio, count(*) AS tickers, avg(r) AS mean_return
FROM held JOIN returns USING (ticker, m) GROUP BY ALL"""

# All that volatility_forecast returns but the prediction.
VOLATILITY_FORECAST_ROWS_SQL = series_with_features_sql(same_file=("close", "open", "dividends")) + """,
dates AS (SELECT row_date, row_number() OVER (ORDER BY row_date) AS i, count(*) OVER () AS n FROM (SELECT DISTINCT row_date FROM series)),
cut AS (SELECT row_date AS c FROM dates WHERE i = ceil(4 * n / 5)),
ahead AS (
  SELECT *, lead(volatility_p21, 21) OVER w AS target, lead(row_date, 21) OVER w AS target_date
  FROM featured WINDOW w AS (PARTITION BY ticker ORDER BY row_date)
)
SELECT ticker, row_date AS date, volatility_p21, target,
       CASE WHEN row_date > c THEN 'test' WHEN target IS NOT NULL AND target_date <= c THEN 'train' ELSE 'gap' END AS split
FROM ahead, cut
WHERE volatility_p21 + volatility_p60 + overnight_volatility_p21 + today_volatility_p21 IS NOT NULL"""
