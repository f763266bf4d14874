import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from tickframe.plans import forecast


def test_fit_matches_brute_force_least_squares(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 3))
    y = 0.5 + x @ np.array([0.2, -0.1, 0.05]) + rng.normal(scale=0.01, size=400)
    rows = [tuple(float(v) for v in (*x[i], y[i])) for i in range(400)]
    # Odd rows: NULLs are left out of the fit.
    rows += [(None, 1.0, 1.0, 1.0), (1.0, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, [*forecast.PREDICTORS, forecast.TARGET])
    fit = forecast.fit_least_squares(df)
    design = np.column_stack([np.ones(400), x])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    got = [fit["intercept"], *[fit[p] for p in forecast.PREDICTORS]]
    assert np.allclose(got, want, rtol=1e-9, atol=1e-12)


def test_fit_is_none_when_not_unique(spark):
    rows = [(float(i), 2.0 * i, 1.0, float(i % 3)) for i in range(20)]
    df = spark.createDataFrame(rows, [*forecast.PREDICTORS, forecast.TARGET])
    assert forecast.fit_least_squares(df) is None
    out = forecast.predict(df, None)
    assert out.where(F.col("predicted").isNotNull()).count() == 0


def test_query_predicts_held_out_rows(spark, sf0001):
    import pandas as pd

    df = forecast.next_return_from_volume(spark, sf0001)
    assert df.columns == forecast.OUTPUT
    rows = df.collect()
    train = [r for r in rows if r["split"] == "train"]
    test = [r for r in rows if r["split"] == "test"]
    assert train and test
    assert max(r["date"] for r in train) <= min(r["date"] for r in test)
    assert [r for r in test if r["predicted"] is not None]

    # Brute force: next log return of every (ticker, instant) from the raw history with pandas.
    hist = pd.read_parquet(os.path.join(sf0001, "price_history.parquet"))
    hist = hist[hist["ticker"].notna()].drop_duplicates()
    hist["ts"] = pd.to_datetime(hist["date"], utc=True, errors="coerce")
    hist = hist[hist["ts"].notna()]
    assert not hist.duplicated(["ticker", "ts"]).any()
    hist = hist.sort_values(["ticker", "ts"])
    close = hist["close"].where(hist["close"] > 0)
    ret = np.log(close / close.groupby(hist["ticker"]).shift(1))
    hist["next"] = ret.groupby(hist["ticker"]).shift(-1)
    want = {(t, ts.tz_convert(None).to_pydatetime()): v for t, ts, v in zip(hist["ticker"], hist["ts"], hist["next"])}
    assert len(rows) == len(want)
    for r in rows:
        v = want[(r["ticker"], r["date"])]
        if pd.isna(v):
            assert r[forecast.TARGET] is None
        else:
            assert abs(r[forecast.TARGET] - v) < 1e-12

    scores = {r["split"]: r for r in forecast.held_out_scores(df).collect()}
    scored = [r for r in test if r["predicted"] is not None and r[forecast.TARGET] is not None]
    assert scores["test"]["rows"] == len(scored)
    assert 0.0 <= scores["test"]["sign_hit_rate"] <= 1.0
    assert isinstance(rows[0]["date"], dt.datetime)
