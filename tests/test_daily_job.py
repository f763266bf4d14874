import datetime as dt
import gzip
import os
import warnings

import pytest

from tests.oracle import assert_same_rows, duckdb_over
from tickframe.plans import daily_job as dj
from tickframe.sources.calendar import CalendarRangeWarning
from tickframe.sources.tables import read_stored

KEY = ["ticker", "date"]


def test_daily_price_features_matches_sql(spark, sf001, scratch):
    df = dj.daily_price_features(spark, sf001, output=scratch)
    assert df.count() > 0
    assert_same_rows(df, duckdb_over(sf001), dj.DAILY_PRICE_FEATURES_SQL, key=KEY)


def test_writes_one_gzip_csv_with_header_named_by_date(spark, sf001, scratch):
    df = dj.daily_price_features(spark, sf001, run_date="20150102", tickers=["AFYYB"], output=scratch)
    folder = os.path.join(scratch, "file_date=20150102")
    files = [f for f in os.listdir(folder) if f.endswith(".csv.gz")]
    assert len(files) == 1
    with gzip.open(os.path.join(folder, files[0]), "rt") as fh:
        assert fh.readline().strip().split(",") == [f.name for f in dj.FEATURE_SCHEMA.fields]
    assert df.count() <= 1


def test_day_without_rows_gets_header_only_file(spark, sf001, scratch):
    # 2015-01-04 is a Sunday: no quotes are dated that day.
    df = dj.daily_price_features(spark, sf001, run_date="20150104", tickers=["AFYYB"], output=scratch)
    assert df.count() == 0
    folder = os.path.join(scratch, "file_date=20150104")
    files = [f for f in os.listdir(folder) if f.endswith(".csv.gz")]
    with gzip.open(os.path.join(folder, files[0]), "rt") as fh:
        assert fh.read().strip().startswith("date,open")


def test_all_tickers_matches_sql(spark, sf001, scratch):
    df = dj.daily_features_all_tickers(spark, sf001, output=scratch)
    assert_same_rows(df, duckdb_over(sf001), dj.DAILY_FEATURES_ALL_TICKERS_SQL, key=KEY)


def test_all_tickers_equals_one_run_per_ticker(spark, sf001):
    quotes = read_stored(spark, sf001, "quotes")
    day = dj.latest_file_date(quotes)
    together = dj.daily_features(quotes, day)
    tickers = [r[0] for r in together.select("ticker").distinct().collect()]
    one_by_one = None
    for t in tickers[:4]:
        part = dj.daily_features(quotes, day, tickers=[t])
        one_by_one = part if one_by_one is None else one_by_one.unionByName(part)
    expected = sorted(map(tuple, one_by_one.collect()))
    got = sorted(map(tuple, together.where(together.ticker.isin(tickers[:4])).collect()))
    assert got == expected


def test_range_matches_sql_and_equals_runs_per_date(spark, sf001, scratch):
    df = dj.daily_price_features_range(spark, sf001, output=scratch)
    assert_same_rows(df, duckdb_over(sf001), dj.DAILY_PRICE_FEATURES_RANGE_SQL, key=KEY)
    quotes = read_stored(spark, sf001, "quotes")
    end = dj.latest_file_date(quotes)
    tickers = dj.most_traded(quotes, end)
    start = end - dt.timedelta(days=6)
    ranged = sorted(map(tuple, dj.daily_features(quotes, start, end, tickers).collect()), key=str)
    single = []
    for i in range(7):
        single += [tuple(r) for r in dj.daily_features(quotes, start + dt.timedelta(days=i), None, tickers).collect()]
    assert ranged == sorted(single, key=str)


def test_backfill_resumes_and_reruns_to_same_folder(spark, sf001, scratch):
    quotes = read_stored(spark, sf001, "quotes")
    end = dj.latest_file_date(quotes)
    start = end - dt.timedelta(days=9)
    tickers = dj.most_traded(quotes, end)
    # A first run that stops after its first chunk of three dates.
    ran = dj.backfill_daily_features(spark, quotes, start, start + dt.timedelta(days=2), tickers, scratch, chunk_days=3)
    assert len(ran) == 3
    ran = dj.backfill_daily_features(spark, quotes, start, end, tickers, scratch, chunk_days=4)
    assert len(ran) == 7
    again = dj.backfill_daily_features(spark, quotes, start, end, tickers, scratch)
    assert again == []
    back = dj.read_daily_partitions(spark, scratch, dj.FEATURE_SCHEMA)
    expected = dj.daily_features(quotes, start, end, tickers)
    assert sorted(map(tuple, back.drop("file_date").collect()), key=str) == sorted(
        map(tuple, expected.collect()), key=str
    )


def test_backfill_matches_sql(spark, sf001, scratch):
    df = dj.daily_feature_backfill(spark, sf001, output=scratch)
    assert_same_rows(df, duckdb_over(sf001), dj.DAILY_FEATURE_BACKFILL_SQL, key=KEY)


def test_lookback_before_floor_warns(spark, sf001, scratch):
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        dj.daily_price_features(spark, sf001, run_date="20000115", tickers=["AFYYB"], output=scratch)
    assert any(issubclass(w.category, CalendarRangeWarning) for w in caught)


def test_files_to_files_job_reads_only_lookback(spark, scratch):
    # Made-up vendor files for the test. The 2014 file is outside the lookback;
    # it carries a row dated 2015-01-03 that would change the result if read.
    folder = os.path.join(scratch, "prices")
    os.makedirs(folder)
    header = "date,open,high,low,close,volume,brand_name,ticker,industry_tag,country,dividends,stock_splits,exchange_code\n"
    files = {"20150102": ("2015-01-02", 100.0), "20150105": ("2015-01-05", 102.0), "20140101": ("2015-01-03", 80.0)}
    for day, (d, close) in files.items():
        with gzip.open(os.path.join(folder, f"{day}.prices.csv.gz"), "wt") as fh:
            fh.write(header + f"{d} 00:00:00-05:00,{close},{close},{close},{close},10,acme,AAA,tech,usa,0,0,1\n")
    with warnings.catch_warnings():
        warnings.simplefilter("error", CalendarRangeWarning)
        out = dj.run_daily_job(spark, folder, "20150105", ["AAA"], os.path.join(scratch, "out"))
    rows = spark.read.schema(dj.FEATURE_SCHEMA).option("header", True).csv(out).collect()
    assert len(rows) == 1 and rows[0]["previous_close"] == 100.0
    assert rows[0]["simple_return"] == pytest.approx(0.02)
    assert rows[0]["source_file"].endswith("20150105.prices.csv.gz")
    with pytest.warns(CalendarRangeWarning):
        dj.run_daily_job(spark, folder, "20150110", ["AAA"], os.path.join(scratch, "out"))
