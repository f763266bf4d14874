import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tickframe.plans import market_jobs
from tickframe.schemas import QUOTE_SCHEMA


def _weekdays(start, n):
    days, d = [], start
    while len(days) < n:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    return days


def _quotes(spark, tickers=("AAAAA", "BBBBB", "CCCCC"), n=140):
    """Made-up quote rows: smooth prices, a dividend, a missing close and an exact repeat."""
    rows = []
    for k, t in enumerate(tickers):
        for i, d in enumerate(_weekdays(dt.date(2020, 1, 1), n)):
            close = 50 + 10 * k + 3 * math.sin(i * (k + 1) / 7) + 0.05 * i
            if t == "CCCCC" and i == 30:
                close = None
            rows.append((f"{d} 00:00:00-05:00", close, close, close, close, 100, "made-up co", t, "tech", "usa",
                         0.7 if i == 50 else 0.0, 0.0, 1, f"prices/{d:%Y%m%d}.prices.csv.gz"))
    rows.append(rows[10])
    return spark.createDataFrame(rows, QUOTE_SCHEMA)


def test_monthly_returns_compound_daily_log_returns(spark):
    got = market_jobs.monthly_returns(_quotes(spark)).toPandas()
    pdf = _quotes(spark).toPandas().drop_duplicates()
    pdf["day"] = pd.to_datetime(pdf["date"].str[:10])
    pdf = pdf.sort_values(["ticker", "day"])
    prev = pdf.groupby("ticker")["close"].shift(1)
    ratio = (pdf["close"] + pdf["dividends"]) / prev
    pdf["lr"] = np.log(ratio.where(ratio > 0))
    pdf["month"] = pdf["day"].dt.to_period("M").dt.to_timestamp().dt.date
    want = pdf.groupby(["ticker", "month"])["lr"].agg(["count", "sum"]).reset_index()
    want = want[want["count"] > 0]
    assert len(got) == len(want)
    merged = got.merge(want, on=["ticker", "month"])
    assert (merged["sessions"] == merged["count"]).all()
    assert np.allclose(merged["monthly_return"], np.exp(merged["sum"]) - 1, rtol=1e-12)


def test_exposures_match_least_squares(spark):
    rng = np.random.default_rng(3)
    months = [dt.date(2000 + m // 12, m % 12 + 1, 1) for m in range(48)]
    f = rng.normal(scale=0.03, size=(48, 3))
    rf = rng.uniform(0.1, 0.4, size=48)
    y = 0.001 + f @ np.array([1.1, 0.3, -0.2]) + rf / 100 + rng.normal(scale=0.01, size=48)
    factors = spark.createDataFrame(
        [("f1.csv", months[i], *map(float, f[i]), float(rf[i])) for i in range(48)],
        "file_name string, month date, mkt_rf double, smb double, hml double, rf double",
    )
    # Made-up monthly returns: one well-fitted ticker, one with too few months, one NULL month.
    rows = [("AAAAA", months[i], 20, float(y[i])) for i in range(48)]
    rows += [("SHORT", months[i], 20, 0.01) for i in range(5)]
    rows += [("AAAAA", dt.date(1999, 1, 1), 20, 0.5), ("BBBBB", months[0], 20, None)]
    monthly = spark.createDataFrame(rows, "ticker string, month date, sessions bigint, monthly_return double")
    out = {r["ticker"]: r for r in market_jobs.factor_exposures_of(monthly, factors).collect()}
    X = np.column_stack([np.ones(48), f])
    want = np.linalg.lstsq(X, y - rf / 100, rcond=None)[0]
    a = out["AAAAA"]
    assert a["months"] == 48
    assert np.allclose([a["alpha"], a["beta_mkt_rf"], a["beta_smb"], a["beta_hml"]], want, rtol=1e-8, atol=1e-12)
    resid = y - rf / 100 - X @ want
    r2 = 1 - resid.var() / (y - rf / 100).var()
    assert abs(a["r2"] - r2) < 1e-9
    assert out["SHORT"]["months"] == 5 and out["SHORT"]["beta_mkt_rf"] is None
    assert "BBBBB" not in out


def test_market_beta_matches_brute_force(spark):
    quotes = _quotes(spark)
    got = market_jobs.market_betas(quotes, rows=20).toPandas().sort_values(["ticker", "date"])
    market = got.groupby("date")["simple_return"].mean()
    assert np.allclose(got["market_return"], got["date"].map(market), equal_nan=True)
    checked = 0
    for _, g in got.groupby("ticker"):
        g = g.reset_index(drop=True)
        for i in range(len(g)):
            w = g.iloc[max(0, i - 19): i + 1]
            if len(w) == 20 and w["simple_return"].notna().all():
                c = np.cov(w["simple_return"], w["market_return"], ddof=1)
                assert abs(g.loc[i, "market_beta"] - c[0, 1] / c[1, 1]) < 1e-9
                checked += 1
            else:
                assert pd.isna(g.loc[i, "market_beta"])
    assert checked > 200
    assert got.groupby(["ticker", "date"]).size().max() == 1


def test_queries_run_on_the_tables(spark, sf0001):
    ex = market_jobs.factor_exposures(spark, sf0001)
    assert ex.columns == ["ticker", "file_name", "months", "alpha", "beta_mkt_rf", "beta_smb", "beta_hml", "r2"]
    ex.collect()
    beta = market_jobs.rolling_market_beta(spark, sf0001)
    assert beta.where(F.col("market_beta").isNotNull()).count() > 0
