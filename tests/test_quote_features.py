import pytest

from tests.oracle import assert_same_rows, duckdb_over
from tickframe.plans import quote_features as qf

SINGLE = [
    (qf.previous_close, qf.PREVIOUS_CLOSE_SQL),
    (qf.simple_return, qf.SIMPLE_RETURN_SQL),
    (qf.log_return, qf.LOG_RETURN_SQL),
    (qf.overnight_log_return, qf.OVERNIGHT_LOG_RETURN_SQL),
    (qf.intraday_log_return, qf.INTRADAY_LOG_RETURN_SQL),
    (qf.volatility_p21, qf.VOLATILITY_P21_SQL),
    (qf.volatility_p60, qf.VOLATILITY_P60_SQL),
    (qf.overnight_volatility_p21, qf.OVERNIGHT_VOLATILITY_P21_SQL),
    (qf.today_volatility_p21, qf.TODAY_VOLATILITY_P21_SQL),
]


@pytest.mark.parametrize("job,sql", SINGLE, ids=[j.__name__ for j, _ in SINGLE])
def test_single_feature_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duckdb_over(sf001), sql, key=["ticker", "date"])


def test_feature_history_matches_sql_on_odd_rows(spark, odd):
    from tickframe.sources.tables import read_stored

    df = qf.feature_history(read_stored(spark, odd, "quotes"))
    assert_same_rows(df, duckdb_over(odd), qf.FEATURE_HISTORY_SQL, key=["ticker", "date"])
