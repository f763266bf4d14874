"""Market-wide jobs over the quote series: factor exposures and rolling market betas.

* Factor exposures: each ticker's monthly total return (daily dividend-
  inclusive log returns summed within the month) minus the risk-free rate of
  a factor file, regressed on that file's market, size and value factors.
  One row per ticker and factor file.
* Rolling market beta: each ticker's 60-row beta of daily simple returns to
  the equal-weighted mean simple return of all tickers that day.

Both regressions are solved inside Spark: covariances come from grouped or
windowed aggregates, and the 3 x 3 normal equations of the exposures are
solved by Cramer's rule as column expressions, so no group of rows is ever
gathered and no Python runs on executors. The monthly factor table and the
daily market table have one row per month or market day; they are broadcast
behind a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators.factors import monthly_rows
from tickframe.operators.returns import add_return_features
from tickframe.operators.series import quote_series
from tickframe.operators.sizing import broadcast_if_small
from tickframe.sources.tables import read_stored

FACTORS = ["mkt_rf", "smb", "hml"]
# Smallest |det| of the factors' correlation matrix for which the fit counts as unique.
MIN_NORMALISED_DET = 1e-12
BETA_ROWS = 60


def monthly_returns(quotes: DataFrame) -> DataFrame:
    """(ticker, month, sessions, monthly_return): compounded dividend-inclusive return of each calendar month.

    A month's return is exp(sum of its daily log returns) - 1 over the days
    that have one; its first day's return is measured from the previous
    month's last close.
    """
    daily = add_return_features(quote_series(quotes), features=["log_return"])
    return (
        daily.withColumn("month", F.trunc("row_date", "month"))
        .groupBy("ticker", "month")
        .agg(F.count("log_return").alias("sessions"), F.sum("log_return").alias("_log"))
        .where(F.col("sessions") > 0)
        .select("ticker", "month", "sessions", (F.exp("_log") - 1).alias("monthly_return"))
    )


def _det3(m: list[list[Column]]) -> Column:
    return (
        m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
        - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
        + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0])
    )


def solve3(cov: list[list[Column]], rhs: list[Column]) -> tuple[list[Column], Column]:
    """Cramer's rule for a 3 x 3 system: the three solution columns and the system's determinant."""
    det = _det3(cov)
    out = []
    for k in range(3):
        replaced = [[rhs[i] if j == k else cov[i][j] for j in range(3)] for i in range(3)]
        out.append(F.try_divide(_det3(replaced), det))
    return out, det


def factor_exposures_of(monthly: DataFrame, factors: DataFrame, min_months: int = 12) -> DataFrame:
    """Per ticker and factor file: months used, alpha, the three loadings and R^2 of the monthly fit.

    The dependent value is the monthly return minus rf / 100; months with any
    NULL are left out. Loadings are NULL with fewer than `min_months` months
    or when the factors are collinear over them.
    """
    f = broadcast_if_small(factors.select("file_name", "month", *FACTORS, "rf"))
    joined = monthly.join(f, "month").withColumn("excess", F.col("monthly_return") - F.col("rf") / 100)
    used = joined.dropna(subset=["excess", *FACTORS])
    names = [*FACTORS, "excess"]
    aggs = [F.count("*").alias("months"), *[F.avg(c).alias(f"m_{c}") for c in names]]
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}_{b}"))
    sums = used.groupBy("ticker", "file_name").agg(*aggs)

    def c(a: str, b: str) -> Column:
        i, j = sorted([names.index(a), names.index(b)])
        return F.col(f"c_{names[i]}_{names[j]}")

    cov = [[c(a, b) for b in FACTORS] for a in FACTORS]
    rhs = [c(a, "excess") for a in FACTORS]
    betas, det = solve3(cov, rhs)
    scale = c("mkt_rf", "mkt_rf") * c("smb", "smb") * c("hml", "hml")
    ok = (F.col("months") >= min_months) & (scale > 0) & (F.abs(det) > F.lit(MIN_NORMALISED_DET) * scale)
    explained = sum(b * r for b, r in zip(betas, rhs))
    alpha = F.col("m_excess") - sum(b * F.col(f"m_{x}") for b, x in zip(betas, FACTORS))
    r2 = F.when(c("excess", "excess") > 0, F.try_divide(explained, c("excess", "excess")))
    return sums.select(
        "ticker",
        "file_name",
        "months",
        F.when(ok, alpha).alias("alpha"),
        *[F.when(ok, b).alias(f"beta_{x}") for b, x in zip(betas, FACTORS)],
        F.when(ok, r2).alias("r2"),
    )


def factor_exposures(spark: SparkSession, base: str, min_months: int = 12, file_name: str | None = None) -> DataFrame:
    """Loadings of every ticker's monthly excess returns on the market, size and value factors of one factor file.

    The default is the first factor file by name.
    """
    monthly = monthly_returns(read_stored(spark, base, "quotes"))
    lines = read_stored(spark, base, "factor_lines")
    file_name = file_name or lines.agg(F.min("file_name")).first()[0]
    factors = monthly_rows(lines.where(F.col("file_name") == file_name))
    return factor_exposures_of(monthly, factors, min_months)


def market_betas(quotes: DataFrame, rows: int = BETA_ROWS) -> DataFrame:
    """(ticker, date, simple_return, market_return, market_beta) for every series row.

    market_return is the mean simple return of all tickers with one that day;
    market_beta is covar_samp / var_samp of the ticker's and the market's
    returns over the `rows` rows ending here, NULL unless all of them have both.
    """
    # Both uses read the same projection, so Spark reuses the series' shuffles instead of repeating them.
    daily = add_return_features(quote_series(quotes), features=["simple_return"]).select(
        "ticker", "row_date", "simple_return"
    )
    market = daily.groupBy("row_date").agg(F.avg("simple_return").alias("market_return"))
    joined = daily.join(broadcast_if_small(market), "row_date")
    w = Window.partitionBy("ticker").orderBy("row_date").rowsBetween(-(rows - 1), Window.currentRow)
    pair = F.when(F.col("simple_return").isNotNull() & F.col("market_return").isNotNull(), F.lit(1))
    beta = F.try_divide(
        F.covar_samp("simple_return", "market_return").over(w),
        F.var_samp(F.when(F.col("simple_return").isNotNull(), F.col("market_return"))).over(w),
    )
    return joined.select(
        "ticker",
        F.col("row_date").alias("date"),
        "simple_return",
        "market_return",
        F.when(F.count(pair).over(w) == rows, beta).alias("market_beta"),
    )


def rolling_market_beta(spark: SparkSession, base: str, rows: int = BETA_ROWS) -> DataFrame:
    """Each ticker's 60-row beta to the equal-weighted market return, for every ticker and date."""
    return market_betas(read_stored(spark, base, "quotes"), rows)
