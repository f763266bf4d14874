"""Daily files come back as written, and loads into the same table keep it right. All rows are made up."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tickframe.operators.factors import monthly_rows
from tickframe.operators.returns import add_return_features
from tickframe.plans import daily_job, history_jobs, quote_ingest, quote_periods, reference_jobs
from tickframe.schemas import QUOTE_SCHEMA
from tests.oracle import assert_same_rows, duckdb_over

FIRST_DAY = dt.date(2020, 1, 1)


def quote(day: int, ticker: str, close: float, file_day: int | None = None, brand: str | None = "x"):
    date = f"{FIRST_DAY + dt.timedelta(days=day)} 00:00:00-05:00"
    source = f"prices/{FIRST_DAY + dt.timedelta(days=file_day if file_day is not None else day):%Y%m%d}.prices.csv.gz"
    return (date, close, close, close, close, 10, brand, ticker, "tech", "usa", 0.0, 0.0, 1, source)


def frame(spark, rows):
    return spark.createDataFrame(rows, QUOTE_SCHEMA)


def test_exported_text_is_unchanged(spark, scratch):
    brands = ["", None, " edge ", 'says "hi", twice', "two\nlines", "back\\slash\\", "NA", "ümlaut"]
    rows = frame(spark, [quote(i, f"T{i} ", 1.0, brand=b) for i, b in enumerate(brands)])
    quote_ingest.export_daily_csv(rows, scratch + "/out")
    back = quote_ingest.read_exported_csv(spark, scratch + "/out").orderBy("date").collect()
    assert [r["brand_name"] for r in back] == brands
    assert [r["ticker"] for r in back] == [f"T{i} " for i in range(len(brands))]


def test_daily_output_keeps_tickers_apart(spark, scratch):
    rows = frame(spark, [quote(0, "AAAAA", 1.0), quote(0, "AAAAA ", 2.0)])
    daily_job.write_day_csv(daily_job.daily_features(rows, FIRST_DAY), scratch + "/day", FIRST_DAY)
    back = spark.read.options(**daily_job.CSV_READ).schema(daily_job.FEATURE_SCHEMA).csv(scratch + "/day/file_date=20200101")
    assert {r["ticker"]: r["close"] for r in back.collect()} == {"AAAAA": 1.0, "AAAAA ": 2.0}


def test_a_later_load_replaces_the_corrected_row(spark, scratch):
    folder = scratch + "/table"
    quote_ingest.write_clean(*quote_ingest.split_quotes(frame(spark, [quote(0, "A", 1.0), quote(1, "A", 2.0), quote(1, "B", 3.0)])), folder)
    quote_ingest.write_clean(*quote_ingest.split_quotes(frame(spark, [quote(0, "A", 9.0, file_day=2)])), folder)
    # An older delivery that arrives last changes nothing.
    path, _ = quote_ingest.write_clean(*quote_ingest.split_quotes(frame(spark, [quote(0, "A", 5.0, file_day=1)])), folder)
    rows = quote_ingest.read_clean(spark, path).collect()
    assert sorted((r["date"].day, r["ticker"], r["close"]) for r in rows) == [(1, "A", 9.0), (2, "A", 2.0), (2, "B", 3.0)]


def test_backfill_for_other_tickers_and_back(spark, scratch):
    rows = frame(spark, [quote(d, t, 1.0 + d) for d in range(3) for t in "AB"])
    for ticker in ("A", "B", "A"):
        daily_job.backfill_daily_features(spark, rows, FIRST_DAY, FIRST_DAY + dt.timedelta(days=2), [ticker], scratch + "/fill")
    back = daily_job.read_daily_partitions(spark, scratch + "/fill", daily_job.FEATURE_SCHEMA)
    assert [r["ticker"] for r in back.collect()] == ["A"] * 3


def test_factor_files_from_disk_with_a_short_line(spark, scratch):
    text = "a note\n\n,Mkt-RF,SMB,HML,RF\r\n202001,  1.0, 2.0, 3.0, 0.1\r\n202002,  4.0\r\n\n Annual\n"
    spark.createDataFrame([(text,)], "v string").coalesce(1).write.option("lineSep", "\x1e").text(scratch + "/factors")
    lines = reference_jobs.read_factor_files(spark, scratch + "/factors").withColumn("line", F.regexp_replace("line", "\x1e", ""))
    rows = monthly_rows(lines).orderBy("month").collect()
    assert [(r["mkt_rf"], r["smb"], r["rf"]) for r in rows] == [(0.01, 0.02, 0.1), (0.04, None, None)]


def test_volatilities_start_on_full_windows_with_worked_values(spark):
    # The close doubles and halves in turn, so log returns are +ln 2 and -ln 2; open equals close.
    closes = [1.0 if d % 2 == 0 else 2.0 for d in range(62)]
    rows = [("A", FIRST_DAY + dt.timedelta(days=d), c, c, 0.0) for d, c in enumerate(closes)]
    series = spark.createDataFrame(rows, "ticker string, row_date date, open double, close double, dividends double")
    out = add_return_features(series).orderBy("row_date").collect()
    first = lambda name: next(i for i, r in enumerate(out, 1) if r[name] is not None)
    names = ["volatility_p21", "volatility_p60", "overnight_volatility_p21", "today_volatility_p21"]
    assert [first(n) for n in names] == [22, 61, 22, 21]
    # 11 returns of one sign and 10 of the other: squares sum to 21 (1 - (1/21)**2) ln(2)**2.
    assert math.isclose(out[21]["volatility_p21"], math.log(2) * math.sqrt(21 * (1 - 1 / 441) / 20))
    assert math.isclose(out[60]["volatility_p60"], math.log(2) * math.sqrt(60 / 59))
    assert out[20]["today_volatility_p21"] == 0.0


def test_versions_and_bars_match_their_sql(spark, sf0001):
    con = duckdb_over(sf0001)
    assert_same_rows(quote_periods.quote_version_history(spark, sf0001), con, quote_periods.QUOTE_VERSION_HISTORY_SQL)
    assert_same_rows(quote_periods.monthly_price_bars(spark, sf0001), con, quote_periods.MONTHLY_PRICE_BARS_SQL, key=["ticker", "month"])


def test_slice_parameters_apply_one_by_one(spark, sf0001):
    hi = dt.date(2100, 1, 1)
    usual = history_jobs.volume_features(spark, sf0001)
    ticker = usual.first()["ticker"]
    assert history_jobs.volume_features(spark, sf0001, ticker=ticker).count() == usual.count() > 0
    assert history_jobs.volume_features(spark, sf0001, hi=hi).count() > usual.count()
