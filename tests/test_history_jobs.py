import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_over
from tickframe.functions import utc_instant
from tickframe.plans import history_jobs as hj
from tickframe.sources.tables import read_stored

CASES = [
    (hj.price_history_load, hj.PRICE_HISTORY_LOAD_SQL, None),
    (hj.close_log_returns, hj.CLOSE_LOG_RETURNS_SQL, ["ticker", "date"]),
    (hj.volume_change, hj.VOLUME_CHANGE_SQL, ["ticker", "date"]),
    (hj.volume_change_filled, hj.VOLUME_CHANGE_FILLED_SQL, ["ticker", "date"]),
    (hj.lagged_volume, hj.LAGGED_VOLUME_SQL, ["ticker", "date"]),
    (hj.lagged_volume_change, hj.LAGGED_VOLUME_CHANGE_SQL, ["ticker", "date"]),
    (hj.volume_features_all_tickers, hj.VOLUME_FEATURES_ALL_TICKERS_SQL, ["ticker", "date"]),
    (hj.volume_features, hj.VOLUME_FEATURES_SQL, ["ticker", "date"]),
    (hj.volume_features_complete, hj.VOLUME_FEATURES_COMPLETE_SQL, ["ticker", "date"]),
    (hj.feature_series, hj.FEATURE_SERIES_SQL, ["ticker", "date", "feature"]),
    (hj.feature_return_pairs, hj.FEATURE_RETURN_PAIRS_SQL, ["ticker", "date", "feature"]),
    (hj.volume_feature_correlation, hj.VOLUME_FEATURE_CORRELATION_SQL, ["ticker", "feature"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, key):
    assert_same_rows(job(spark, sf001), duckdb_over(sf001), sql, key=key, rel=1e-8)


@pytest.mark.parametrize("job,sql,key", CASES[1:7], ids=[c[0].__name__ for c in CASES[1:7]])
def test_matches_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same_rows(job(spark, odd), duckdb_over(odd), sql, key=key, rel=1e-8)


def test_sorted_history_keeps_order(spark, sf001):
    rows = hj.history_sorted(spark, sf001).select("ticker", "date").collect()
    keys = [((r[0] is None, r[0] or ""), (r[1] is None, r[1] or 0)) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == read_stored(spark, sf001, "price_history").count()


def test_offsets_compare_as_utc_instants(spark):
    # Made-up history rows for the test: midnight in New York is 05:00 UTC, after a range ending that day.
    from tickframe.operators.volume import add_volume_features, feature_slice, history_series
    from tickframe.schemas import HISTORY_SCHEMA

    rows = [
        ("2005-12-30 00:00:00-05:00", 1.0, 1.0, 1.0, 10.0, 100, "b", "T", "i", "usa", 0.0, 0.0),
        ("2005-12-31 00:00:00-05:00", 1.0, 1.0, 1.0, 11.0, None, "b", "T", "i", "usa", 0.0, 0.0),
        ("2006-01-02 00:00:00+09:00", 1.0, 1.0, 1.0, 12.0, 200, "b", "T", "i", "usa", 0.0, 0.0),
    ]
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    feats = add_volume_features(history_series(history, "usa"))
    sliced = feature_slice(feats, "T", "2005-01-01", "2005-12-31").collect()
    assert len(sliced) == 1
    filled = add_volume_features(history_series(history), ["volume_change"], fill=True)
    changes = [r["volume_change"] for r in filled.orderBy("date").collect()]
    assert changes == [None, 1.0, 0.0]
    plain = add_volume_features(history_series(history), ["volume_change"])
    assert [r["volume_change"] for r in plain.orderBy("date").collect()] == [None, None, None]


def test_regression_matches_numpy_least_squares(spark, sf001):
    feats = hj.country_features(hj._history(spark, sf001))
    fits = {r["ticker"]: r for r in hj.volume_regressions(feats).collect()}
    cols = ["log_returns", "volume", "lagged_volume", "volume_change", "lagged_volume_change"]
    pdf = feats.select("ticker", *cols).dropna().toPandas()
    assert set(fits) == set(pdf["ticker"])
    for ticker, g in pdf.groupby("ticker"):
        fit = fits[ticker]
        assert fit["rows"] == len(g)
        if len(g) < 6:
            assert fit["b0"] is None
            continue
        x = np.column_stack([np.ones(len(g))] + [g[c].astype(float) for c in cols[1:]])
        y = g["log_returns"].to_numpy()
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        got = np.array([fit[f"b{i}"] for i in range(5)])
        assert np.allclose(got, beta, rtol=1e-6, atol=1e-12)
        resid = y - x @ beta
        r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
        assert fit["r2"] == pytest.approx(r2, rel=1e-6)


def test_instants_in_every_usual_form(spark):
    forms = ["2015-01-02 00:00:00-05:00", "2015-01-02T00:00:00-05:00", "2015-01-02T00:00:00.250-05:00", "2015-01-02T05:00:00Z", "2015-01-02 00:00:00", "2015-01-02", "x"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(forms)], "i int, t string").select("i", F.unix_millis(utc_instant("t")).alias("ms"))
    whole = 1420174800000
    assert [r.ms for r in df.orderBy("i").collect()] == [whole, whole, whole + 250, whole, None, None, None]
