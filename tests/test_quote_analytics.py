import pytest

from tests.oracle import assert_same_rows, duckdb_over
from tickframe.plans import quote_analytics as qa
from tickframe.sources.tables import read_stored

CASES = [
    (qa.ticker_return_summary, qa.TICKER_RETURN_SUMMARY_SQL, ["ticker"]),
    (qa.top_volatile_tickers, qa.TOP_VOLATILE_TICKERS_SQL, ["date", "rank"]),
    (qa.volatility_cross_section, qa.VOLATILITY_CROSS_SECTION_SQL, ["date"]),
    (qa.daily_ticker_counts, qa.DAILY_TICKER_COUNTS_SQL, ["date"]),
    (qa.total_return_index, qa.TOTAL_RETURN_INDEX_SQL, ["ticker", "date"]),
    (qa.volume_percentiles, qa.VOLUME_PERCENTILES_SQL, ["ticker"]),
    (qa.exchange_group_daily_returns, qa.EXCHANGE_GROUP_DAILY_RETURNS_SQL, ["exchange_group", "date"]),
    (qa.ticker_session_gaps, qa.TICKER_SESSION_GAPS_SQL, ["ticker", "gap_start"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, key):
    assert_same_rows(job(spark, sf001), duckdb_over(sf001), sql, key=key, rel=1e-9)


@pytest.mark.parametrize("job,sql,key", CASES[3:], ids=[c[0].__name__ for c in CASES[3:]])
def test_matches_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same_rows(job(spark, odd), duckdb_over(odd), sql, key=key, rel=1e-9)


def test_panel_written_by_date_and_read_back(spark, sf001, scratch):
    df = qa.panel_return_features(spark, sf001, output=scratch)
    assert_same_rows(df, duckdb_over(sf001), qa.PANEL_RETURN_FEATURES_SQL, key=["ticker", "date"])
    import os

    parts = [p for p in os.listdir(scratch) if p.startswith("date=")]
    assert len(parts) == df.select("date").distinct().count()


def test_top_k_uses_partial_group_limit(spark, sf001):
    plan = qa.top_volatile(read_stored(spark, sf001, "quotes"), 3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_session_gaps_on_hand_made_rows(spark):
    # Made-up quotes for the test: B trades every market day, A skips two of them.
    rows = [
        ("2015-01-0%d 00:00:00-05:00" % d, t, "prices/2015010%d.prices.csv.gz" % d)
        for d in (2, 5, 6, 7, 8)
        for t in ("A", "B")
        if not (t == "A" and d in (5, 6))
    ]
    df = spark.createDataFrame(rows, "date string, ticker string, source_file string")
    for c in ("open", "high", "low", "close", "dividends"):
        df = df.withColumn(c, df.date.substr(1, 0).cast("double"))
    df = df.withColumn("volume", df.date.substr(1, 0).cast("bigint"))
    gaps = [tuple(r) for r in qa.session_gaps(df).collect()]
    import datetime as dt

    assert gaps == [("A", dt.date(2015, 1, 5), dt.date(2015, 1, 6), 2)]
