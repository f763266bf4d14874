"""Reports over the clean quote series: summaries per ticker, per date and per exchange group.

Per-ticker work shares the series' ticker partitioning. Per-date work
aggregates with map-side partial aggregation (counts, sums, approximate
quantiles) or, for top-k, Spark's window group limit, which keeps only k rows
per date in each task before the shuffle; so a date or a ticker that holds a
large share of the rows never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators.returns import add_return_features
from tickframe.operators.series import dated_quotes, quote_series
from tickframe.operators.sizing import broadcast_if_small
from tickframe.plans.quote_features import feature_history
from tickframe.plans.quote_sql import PANEL_COLUMNS_SQL, PANEL_EXTRAS, dated_quotes_sql, series_with_features_sql
from tickframe.session import run_dir
from tickframe.sources.tables import read_stored

# Relative accuracy parameter of Spark's approximate percentiles (error about 1/accuracy of n).
QUANTILE_ACCURACY = 10_000


def _quotes(spark: SparkSession, base: str) -> DataFrame:
    return read_stored(spark, base, "quotes")


def write_feature_history(features: DataFrame, folder: str) -> None:
    """Writes the feature history as Parquet partitioned by row date; large dates are split over tasks."""
    features.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(folder)


def panel_return_features(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """All nine features for every ticker and date, written partitioned by date and read back."""
    features = feature_history(_quotes(spark, base))
    output = output or run_dir(spark, "panel_return_features")
    write_feature_history(features, output)
    return spark.read.schema(features.schema).parquet(output).select(*features.columns)


def return_summary(quotes: DataFrame) -> DataFrame:
    """Per ticker: span, sessions, count, mean and sample volatility of log returns, dividends paid."""
    featured = add_return_features(quote_series(quotes), features=["log_return"])
    return featured.groupBy("ticker").agg(
        F.min("row_date").alias("first_date"),
        F.max("row_date").alias("last_date"),
        F.count("*").alias("sessions"),
        F.count("log_return").alias("returns"),
        F.avg("log_return").alias("mean_log_return"),
        F.stddev_samp("log_return").alias("vol_log_return"),
        F.sum("dividends").alias("dividends_paid"),
    )


def ticker_return_summary(spark: SparkSession, base: str) -> DataFrame:
    """Span, session count, mean and volatility of daily log returns per ticker."""
    return return_summary(_quotes(spark, base))


def _vol21(quotes: DataFrame) -> DataFrame:
    featured = add_return_features(quote_series(quotes), features=["volatility_p21"])
    return featured.select("ticker", F.col("row_date").alias("date"), "volatility_p21")


def top_volatile(quotes: DataFrame, k: int = 10) -> DataFrame:
    """Per date, the k tickers with the greatest 21-row volatility, ties by ticker; rank 1 to k."""
    vol = _vol21(quotes).where(F.col("volatility_p21").isNotNull())
    w = Window.partitionBy("date").orderBy(F.desc("volatility_p21"), F.asc("ticker"))
    ranked = vol.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("date", "rank", "ticker", "volatility_p21")


def top_volatile_tickers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every date, the k most volatile tickers by 21-row volatility."""
    return top_volatile(_quotes(spark, base), k)


def volatility_quantiles(quotes: DataFrame) -> DataFrame:
    """Per date: tickers with a 21-row volatility and its approximate 10th, 50th and 90th percentiles."""
    vol = _vol21(quotes).where(F.col("volatility_p21").isNotNull())
    q = F.percentile_approx("volatility_p21", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    out = vol.groupBy("date").agg(F.count("*").alias("tickers"), q.alias("q"))
    return out.select("date", "tickers", *[F.col("q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])


def volatility_cross_section(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of 21-row volatility across tickers, per date."""
    return volatility_quantiles(_quotes(spark, base))


def ticker_counts(quotes: DataFrame) -> DataFrame:
    """Per market date: tickers traded, total volume, dividend rows and split rows."""
    series = quote_series(quotes, ["stock_splits"])
    splits = F.col("stock_splits").isNotNull() & (F.col("stock_splits") != 0)
    return series.groupBy(F.col("row_date").alias("date")).agg(
        F.count("*").alias("tickers"),
        F.sum("volume").alias("total_volume"),
        F.count(F.when(F.col("dividends") > 0, 1)).alias("dividend_rows"),
        F.count(F.when(splits, 1)).alias("split_rows"),
    )


def daily_ticker_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many tickers traded per date, their total volume and the dividend and split events."""
    return ticker_counts(_quotes(spark, base))


def total_return(quotes: DataFrame) -> DataFrame:
    """Per ticker, 1.0 on the first row, then compounded by (1 + simple_return); NULL returns leave it unchanged."""
    featured = add_return_features(quote_series(quotes), features=["simple_return"])
    w = Window.partitionBy("ticker").orderBy("row_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.lit(1.0) + F.coalesce(F.col("simple_return"), F.lit(0.0))
    return featured.select("ticker", F.col("row_date").alias("date"), F.product(growth).over(w).alias("tr_index"))


def total_return_index(spark: SparkSession, base: str) -> DataFrame:
    """Dividend-inclusive total return index per ticker, compounding daily simple returns from 1.0."""
    return total_return(_quotes(spark, base))


def volume_quantiles(quotes: DataFrame) -> DataFrame:
    """Per ticker: sessions with a volume and the approximate median and 90th percentile volume."""
    series = quote_series(quotes).where(F.col("volume").isNotNull())
    q = F.percentile_approx("volume", [0.5, 0.9], QUANTILE_ACCURACY)
    out = series.groupBy("ticker").agg(F.count("*").alias("sessions"), q.alias("q"))
    return out.select("ticker", "sessions", F.col("q")[0].alias("median_volume"), F.col("q")[1].alias("p90_volume"))


def volume_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of daily volume per ticker."""
    return volume_quantiles(_quotes(spark, base))


def exchange_groups(exchanges: DataFrame) -> DataFrame:
    """Distinct (exchange_group, exchange_code) pairs with a named group; a code may sit in two groups."""
    return exchanges.where(F.col("exchange_group").isNotNull()).select("exchange_group", "exchange_code").distinct()


def group_daily_returns(quotes: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Equal-weighted mean simple return per exchange group and date.

    The grouping is reference data, broadcast after a size check, so a hot
    exchange code never concentrates a shuffle; the aggregation is partial per task.
    """
    featured = add_return_features(quote_series(quotes, ["exchange_code"]), features=["simple_return"])
    groups = broadcast_if_small(exchange_groups(exchanges))
    joined = featured.where(F.col("simple_return").isNotNull()).join(groups, "exchange_code")
    return joined.groupBy("exchange_group", F.col("row_date").alias("date")).agg(
        F.count("simple_return").alias("tickers"),
        F.avg("simple_return").alias("mean_simple_return"),
    )


def exchange_group_daily_returns(spark: SparkSession, base: str) -> DataFrame:
    """Mean daily simple return per exchange group and date."""
    return group_daily_returns(_quotes(spark, base), read_stored(spark, base, "exchanges"))


def session_gaps(quotes: DataFrame, min_days: int = 1) -> DataFrame:
    """Runs of market days on which a ticker has no quote, between its first and last day.

    Market days are the distinct row dates of the series; they are numbered
    once (a calendar of days, a few hundred per year) and broadcast, so each
    ticker's gaps come from one lag over its own days.
    """
    days = dated_quotes(quotes).select("ticker", "row_date").distinct()
    market = days.select("row_date").distinct()
    numbered = market.withColumn("day_no", F.row_number().over(Window.orderBy("row_date")))
    numbered = broadcast_if_small(numbered)
    indexed = days.join(numbered, "row_date")
    w = Window.partitionBy("ticker").orderBy("day_no")
    steps = indexed.withColumn("prev_no", F.lag("day_no").over(w))
    gaps = steps.where(F.col("day_no") - F.col("prev_no") - 1 >= F.lit(max(min_days, 1)))
    starts = numbered.select(F.col("day_no").alias("s_no"), F.col("row_date").alias("gap_start"))
    ends = numbered.select(F.col("day_no").alias("e_no"), F.col("row_date").alias("gap_end"))
    return (
        gaps.join(starts, F.col("s_no") == F.col("prev_no") + 1)
        .join(ends, F.col("e_no") == F.col("day_no") - 1)
        .select("ticker", "gap_start", "gap_end", (F.col("day_no") - F.col("prev_no") - 1).cast("bigint").alias("missed_days"))
    )


def ticker_session_gaps(spark: SparkSession, base: str, min_days: int = 1) -> DataFrame:
    """Gaps in each ticker's quotes, counted in market days."""
    return session_gaps(_quotes(spark, base), min_days)


_FEATURED = series_with_features_sql()

TICKER_RETURN_SUMMARY_SQL = _FEATURED + """
SELECT ticker, min(row_date) AS first_date, max(row_date) AS last_date, count(*) AS sessions,
       count(log_return) AS returns, avg(log_return) AS mean_log_return,
       stddev_samp(log_return) AS vol_log_return, sum(dividends) AS dividends_paid
FROM featured GROUP BY ticker"""

TOP_VOLATILE_TICKERS_SQL = _FEATURED + """
SELECT date, rank, ticker, volatility_p21 FROM (
  SELECT row_date AS date, CAST(row_number() OVER (PARTITION BY row_date
           ORDER BY volatility_p21 DESC, ticker ASC) AS INTEGER) AS rank, ticker, volatility_p21
  FROM featured WHERE volatility_p21 IS NOT NULL
) WHERE rank <= 10"""

VOLATILITY_CROSS_SECTION_SQL = _FEATURED + """
, ranked AS (
  SELECT row_date AS date, volatility_p21 AS v,
         row_number() OVER (PARTITION BY row_date ORDER BY volatility_p21) AS rn,
         count(*) OVER (PARTITION BY row_date) AS n
  FROM featured WHERE volatility_p21 IS NOT NULL
)
SELECT date, max(n) AS tickers,
       max(v) FILTER (WHERE rn = greatest(1, ceil(0.1 * n))) AS p10,
       max(v) FILTER (WHERE rn = greatest(1, ceil(0.5 * n))) AS p50,
       max(v) FILTER (WHERE rn = greatest(1, ceil(0.9 * n))) AS p90
FROM ranked GROUP BY date"""

DAILY_TICKER_COUNTS_SQL = series_with_features_sql(["stock_splits"]) + """
SELECT row_date AS date, count(*) AS tickers, CAST(sum(volume) AS BIGINT) AS total_volume,
       count(*) FILTER (WHERE dividends > 0) AS dividend_rows,
       count(*) FILTER (WHERE stock_splits IS NOT NULL AND stock_splits <> 0) AS split_rows
FROM featured GROUP BY row_date"""

TOTAL_RETURN_INDEX_SQL = _FEATURED + """
SELECT ticker, row_date AS date,
       product(1.0 + coalesce(simple_return, 0.0)) OVER (PARTITION BY ticker ORDER BY row_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tr_index
FROM featured"""

VOLUME_PERCENTILES_SQL = _FEATURED + """
, ranked AS (
  SELECT ticker, volume, row_number() OVER (PARTITION BY ticker ORDER BY volume) AS rn,
         count(*) OVER (PARTITION BY ticker) AS n
  FROM featured WHERE volume IS NOT NULL
)
SELECT ticker, max(n) AS sessions,
       max(volume) FILTER (WHERE rn = greatest(1, ceil(0.5 * n))) AS median_volume,
       max(volume) FILTER (WHERE rn = greatest(1, ceil(0.9 * n))) AS p90_volume
FROM ranked GROUP BY ticker"""

EXCHANGE_GROUP_DAILY_RETURNS_SQL = series_with_features_sql(["exchange_code"]) + """
, groups AS (SELECT DISTINCT exchange_group, exchange_code FROM exchanges WHERE exchange_group IS NOT NULL)
SELECT g.exchange_group, f.row_date AS date, count(f.simple_return) AS tickers,
       avg(f.simple_return) AS mean_simple_return
FROM featured f JOIN groups g ON f.exchange_code = g.exchange_code WHERE f.simple_return IS NOT NULL
GROUP BY g.exchange_group, f.row_date"""

TICKER_SESSION_GAPS_SQL = f"""
WITH days AS (SELECT DISTINCT ticker, row_date FROM ({dated_quotes_sql()})),
market AS (SELECT row_date, row_number() OVER (ORDER BY row_date) AS day_no FROM (SELECT DISTINCT row_date FROM days)),
steps AS (
  SELECT d.ticker, m.day_no, lag(m.day_no) OVER (PARTITION BY d.ticker ORDER BY m.day_no) AS prev_no
  FROM days d JOIN market m USING (row_date)
)
SELECT s.ticker, a.row_date AS gap_start, b.row_date AS gap_end, s.day_no - s.prev_no - 1 AS missed_days
FROM steps s JOIN market a ON a.day_no = s.prev_no + 1 JOIN market b ON b.day_no = s.day_no - 1
WHERE s.day_no - s.prev_no - 1 >= 1"""

PANEL_RETURN_FEATURES_SQL = series_with_features_sql(PANEL_EXTRAS) + f"SELECT {PANEL_COLUMNS_SQL} FROM featured"
