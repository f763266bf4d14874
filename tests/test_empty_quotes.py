"""Every daily and history job gives an empty frame with its usual columns when no quote was delivered."""

import pytest

from tickframe.plans import daily_job, quote_analytics
from tickframe.schemas import QUOTE_SCHEMA
from tickframe.sources.tables import read_stored

JOBS = [
    daily_job.daily_price_features,
    daily_job.daily_features_all_tickers,
    daily_job.daily_price_features_range,
    daily_job.daily_feature_backfill,
    quote_analytics.panel_return_features,
]


@pytest.fixture(scope="module")
def without_quotes(spark, sf0001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([], QUOTE_SCHEMA).write.parquet(f"{base}/quotes.parquet")
    read_stored(spark, sf0001, "price_files").write.parquet(f"{base}/price_files.parquet")
    return base


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_quotes_give_no_rows(spark, sf0001, without_quotes, job):
    found = job(spark, without_quotes)
    assert found.collect() == []
    assert found.dtypes == job(spark, sf0001).dtypes
