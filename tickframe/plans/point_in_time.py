"""Features as they were known on a past day, so that a backtest sees no later delivery.

Files bring late rows and corrections, so a volatility worked out today can
differ from the one a past run saw. Most windows are the same on both days: only
those that hold a row with a delivery after the past day are worked out anew,
from the versions of their rows that had arrived by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.returns import add_return_features
from tickframe.operators.series import dated_quotes
from tickframe.plans.quote_sql import dated_quotes_sql
from tickframe.session import shared_dir
from tickframe.sources.tables import read_stored

KNOWN = ["volatility_p21", "volatility_p60"]
# Rows that the longest volatility looks at: 60 returns and the close before the first.
LOOKBACK = 61


def delivered_days(quotes: DataFrame) -> DataFrame:
    """One row per ticker and row date, numbered from 1 by date, with its `versions` in order of delivery.

    `versions` holds the greatest row of each file date (file_date, source_file,
    close, dividends). The newest gives close, dividends and the volatilities.
    """
    rows = dated_quotes(quotes).where(F.col("file_date").isNotNull())
    version = F.struct("file_date", "source_file", "close", "dividends")
    one = rows.groupBy("ticker", "row_date", "file_date").agg(F.max(version).alias("version"))
    days = one.groupBy("ticker", "row_date").agg(F.sort_array(F.collect_list("version")).alias("versions"))
    newest = F.element_at("versions", -1)
    days = days.select("ticker", "row_date", "versions", newest["close"].alias("close"), newest["dividends"].alias("dividends"))
    return add_return_features(days, features=KNOWN)


def month_end_volatility(quotes: DataFrame) -> DataFrame:
    """(month, ticker, date, known_p21, known_p60, current_p21, current_p60) as of each month's last file date.

    `date` is the ticker's latest row date of the month that had been delivered
    by then. The known values stand on the files up to that day, the current ones
    on all files. Rows without a ticker, row date or file date are left out, and an
    empty table gives no rows.
    """
    shared_dir(quotes.sparkSession)
    by_date = "PARTITION BY ticker ORDER BY row_date"
    days = delivered_days(quotes).withColumns(
        {
            "n": F.expr(f"row_number() OVER ({by_date})"),
            "last_change": F.expr(f"max(versions[size(versions) - 1].file_date) OVER ({by_date} ROWS {LOOKBACK - 1} PRECEDING)"),
            "arrived": F.col("versions")[0]["file_date"],
            "month": F.trunc("row_date", "month"),
        }
    )
    days = days.checkpoint()
    files = days.select(F.explode("versions.file_date").alias("file_date"))
    # One row per calendar month.
    ends = files.groupBy(F.trunc("file_date", "month").alias("month")).agg(F.max("file_date").alias("as_of"))
    at = F.struct("row_date", "n", "last_change", *KNOWN)
    found = days.join(F.broadcast(ends), "month").where("arrived <= as_of").groupBy("ticker", "month", "as_of").agg(F.max(at).alias("at"))
    found = found.select("ticker", "month", "as_of", "at.*").checkpoint()

    changed = found.where("last_change > as_of").select("ticker", "month", "as_of", F.col("n").alias("end"))
    # Rows that had not arrived make the window reach further back.
    late = days.where(F.trunc("arrived", "month") > F.col("month")).select("ticker", "n", "arrived")
    missing = changed.join(late, "ticker").where("n <= end AND arrived > as_of").groupBy("ticker", "month").agg(F.count("*").alias("missing"))
    reach = changed.join(missing, ["ticker", "month"], "left").withColumn("begin", F.expr(f"greatest(1, end - {LOOKBACK - 1} - coalesce(missing, 0))"))
    window = reach.select("ticker", "month", "as_of", F.explode(F.expr("sequence(begin, end)")).alias("n"))
    seen = window.join(days.select("ticker", F.col("n").cast("long").alias("n"), "row_date", "versions"), ["ticker", "n"])
    seen = seen.withColumn("version", F.try_element_at(F.filter("versions", lambda v: v["file_date"] <= F.col("as_of")), F.lit(-1))).where("version IS NOT NULL")
    seen = add_return_features(seen.select("ticker", "month", "row_date", "version.close", "version.dividends"), ("ticker", "month"), features=KNOWN)
    anew = seen.groupBy("ticker", "month").agg(F.max(F.struct("row_date", *KNOWN)).alias("then"))

    both = found.join(anew, ["ticker", "month"], "left")
    known = {c: F.when(F.col("then").isNull(), F.col(c)).otherwise(F.col("then")[c]) for c in KNOWN}
    return both.select(
        "month",
        "ticker",
        F.col("row_date").alias("date"),
        known["volatility_p21"].alias("known_p21"),
        known["volatility_p60"].alias("known_p60"),
        F.col("volatility_p21").alias("current_p21"),
        F.col("volatility_p60").alias("current_p60"),
    )


def point_in_time_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Each ticker's volatilities at every month's end as known then, beside today's values."""
    return month_end_volatility(read_stored(spark, base, "quotes"))


def _volatilities_sql(source: str, key: str) -> str:
    """`source` with p21 and p60, the deviations of its log returns over full windows."""
    std = "CASE WHEN count(r) OVER (w ROWS {0} PRECEDING) > {0} THEN stddev_samp(r) OVER (w ROWS {0} PRECEDING) END"
    return f"""
  SELECT *, {std.format(20)} AS p21, {std.format(59)} AS p60
  FROM (SELECT *, CASE WHEN ratio > 0 THEN ln(ratio) END AS r
        FROM (SELECT *, (close + dividends) / nullif(lag(close) OVER (PARTITION BY {key} ORDER BY row_date), 0) AS ratio FROM {source}))
  WINDOW w AS (PARTITION BY {key} ORDER BY row_date)"""


_NEWEST = "ORDER BY file_date DESC, source_file DESC, close DESC NULLS LAST, dividends DESC NULLS LAST"

# Builds the whole series anew for every month's last file date.
POINT_IN_TIME_VOLATILITY_SQL = f"""WITH dated AS ({dated_quotes_sql()}),
rows_ AS (SELECT DISTINCT ticker, row_date, file_date, source_file, close, dividends FROM dated WHERE file_date IS NOT NULL),
ends AS (SELECT date_trunc('month', file_date) AS m, max(file_date) AS as_of FROM rows_ GROUP BY 1),
then_ AS (
  SELECT m, ticker, row_date, close, dividends FROM rows_ JOIN ends ON file_date <= as_of
  QUALIFY row_number() OVER (PARTITION BY m, ticker, row_date {_NEWEST}) = 1
),
now_ AS (SELECT ticker, row_date, close, dividends FROM rows_ QUALIFY row_number() OVER (PARTITION BY ticker, row_date {_NEWEST}) = 1),
known AS ({_volatilities_sql("then_", "m, ticker")}),
today AS ({_volatilities_sql("now_", "ticker")})
SELECT CAST(m AS DATE) AS month, ticker, row_date AS date, known.p21 AS known_p21, known.p60 AS known_p60, today.p21 AS current_p21, today.p60 AS current_p60
FROM known JOIN today USING (ticker, row_date) WHERE date_trunc('month', row_date) = m
QUALIFY row_number() OVER (PARTITION BY m, ticker ORDER BY row_date DESC) = 1"""
