import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_over
from tickframe.plans import volatility_jobs as vj
from tickframe.schemas import QUOTE_SCHEMA
from tickframe.sources.tables import read_stored


def made_quotes(spark, closes):
    """Invented quotes: {ticker: [(date, close), ...]}, each row delivered in its own day's file."""
    rows = []
    for ticker, series in closes.items():
        for day, close in series:
            row = dict.fromkeys((f.name for f in QUOTE_SCHEMA.fields), None)
            row |= {"ticker": ticker, "date": f"{day} 00:00:00-05:00", "open": close * 1.01, "close": close, "dividends": 0.0}
            row["source_file"] = f"prices/{day:%Y%m%d}.prices.csv.gz"
            rows.append(tuple(row[f.name] for f in QUOTE_SCHEMA.fields))
    return spark.createDataFrame(rows, QUOTE_SCHEMA)


def swinging(size, days, start=dt.date(2024, 1, 1)):
    """A close that swings by `size` each day."""
    return [(start + dt.timedelta(days=i), 100.0 * (1 + size * (i % 2))) for i in range(days)]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_portfolios_match_sql(spark, request, tables):
    base = request.getfixturevalue(tables)
    assert_same_rows(vj.volatility_portfolios(spark, base), duckdb_over(base), vj.VOLATILITY_PORTFOLIOS_SQL, key=["month", "portfolio"])


def test_calm_and_wild_tickers_part(spark):
    closes = {f"T{i}": swinging(0.01 * i, 91) for i in range(1, 5)}
    closes["T4"] = closes["T4"][:-1] + [(closes["T4"][-1][0], 208.0)]
    found = {(r.month, r.portfolio): (r.tickers, r.mean_return) for r in vj.sorted_portfolios(made_quotes(spark, closes), 2).collect()}
    # 91 days from January on end on the last of March; one row in April gives the returns.
    assert found == {}
    later = {t: [*s, (dt.date(2024, 4, 1), s[-1][1] * (1 + 0.1 * i))] for i, (t, s) in enumerate(closes.items())}
    found = {(r.month, r.portfolio): (r.tickers, r.mean_return) for r in vj.sorted_portfolios(made_quotes(spark, later), 2).collect()}
    assert found == {
        (dt.date(2024, 4, 1), 1): (2, pytest.approx(0.05)),
        (dt.date(2024, 4, 1), 2): (2, pytest.approx(0.25)),
    }


def test_later_rows_never_change_a_portfolio(spark, sf001):
    quotes = read_stored(spark, sf001, "quotes")
    later = F.col("date") >= "2015-06"
    changed = quotes.withColumn("close", F.when(later, F.col("close") * (1 + F.abs(F.hash("date", "ticker")) % 7)).otherwise(F.col("close")))
    before, after = (
        {(r.month, r.portfolio): r.mean_return for r in vj.sorted_portfolios(q).where("month < '2015-06-01'").collect()} for q in (quotes, changed)
    )
    assert before and before == after


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_forecast_rows_match_sql(spark, request, tables):
    base = request.getfixturevalue(tables)
    found = vj.volatility_forecast(spark, base)
    assert found.where("prediction IS NULL OR isnan(prediction)").isEmpty()
    assert_same_rows(found.drop("prediction"), duckdb_over(base), vj.VOLATILITY_FORECAST_ROWS_SQL, key=["ticker", "date"])


def test_forecast_beats_todays_volatility(spark, sf001):
    test = vj.volatility_forecast(spark, sf001).where("split = 'test' AND target IS NOT NULL")
    n, ours, plain = test.agg(F.count("*"), F.avg((F.col("target") - F.col("prediction")) ** 2), F.avg((F.col("target") - F.col("volatility_p21")) ** 2)).first()
    assert n >= 1000 and ours < plain


def test_forecast_learns_from_train_rows_only(spark):
    closes = {f"T{i}": [(d, c * (1 + 0.003 * ((k * k * i) % 17))) for k, (d, c) in enumerate(swinging(0.01 * i, 200))] for i in range(1, 6)}
    cut = closes["T1"][150][0]
    changed = {t: [(d, c if d <= cut else c * (1 + 0.2 * (k % 3))) for k, (d, c) in enumerate(s)] for t, s in closes.items()}
    before, after = (
        {(r.ticker, r.date): r.prediction for r in vj.forecast_volatility(made_quotes(spark, c), cut).where(F.col("date") <= cut).collect()}
        for c in (closes, changed)
    )
    assert len(before) == 5 * (151 - 60) and before == pytest.approx(after)


def test_empty_quotes(spark):
    empty = spark.createDataFrame([], QUOTE_SCHEMA)
    assert vj.sorted_portfolios(empty).collect() == []
    assert vj.forecast_volatility(empty).collect() == []
    assert vj.decayed_volatility(empty).collect() == []


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("decay", [0.94, 0.05])
def test_decayed_volatility_equals_its_recursion(spark, request, tables, decay):
    """A decay of 0.05 forgets so fast that a history spans many segments."""
    rows = vj.exponential_volatility(spark, request.getfixturevalue(tables), decay).orderBy("ticker", "date").collect()
    ticker, variance, expected = None, None, []
    for row in rows:
        if row.ticker != ticker:
            ticker, variance = row.ticker, None
        if row.log_return is not None:
            square = row.log_return**2
            variance = square if variance is None else decay * variance + (1 - decay) * square
        expected.append(-1.0 if variance is None else variance**0.5)
    assert len({(r.ticker, r.date) for r in rows}) == len(rows) > 0
    assert [-1.0 if r.ewm_volatility is None else r.ewm_volatility for r in rows] == pytest.approx(expected, rel=1e-9, abs=1e-15)
