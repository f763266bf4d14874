import gzip
import os

import pytest

from tests.oracle import assert_same_rows, duckdb_over
from tickframe.plans import quote_ingest as qi
from tickframe.plans import quote_quality as qq

CASES = [
    (qq.quote_file_inventory, qq.QUOTE_FILE_INVENTORY_SQL, ["source_file"]),
    (qq.late_quote_rows, qq.LATE_QUOTE_ROWS_SQL, ["source_file", "ticker", "date"]),
    (qq.repeated_quote_rows, qq.REPEATED_QUOTE_ROWS_SQL, None),
    (qi.price_sources_union, qi.PRICE_SOURCES_UNION_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, key):
    assert_same_rows(job(spark, sf001), duckdb_over(sf001), sql, key=key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same_rows(job(spark, odd), duckdb_over(odd), sql, key=key)


def test_ingest_matches_sql_and_quarantines(spark, odd, scratch):
    df = qi.daily_quote_ingest(spark, odd, output=scratch)
    assert_same_rows(df, duckdb_over(odd), qi.DAILY_QUOTE_INGEST_SQL, key=["ticker", "date"])
    quarantine = spark.read.parquet(os.path.join(scratch, "quarantine"))
    reasons = {r[0] for r in quarantine.select("reason").distinct().collect()}
    assert "missing_ticker" in reasons and "bad_date" in reasons
    assert any(p.startswith("file_date=") for p in os.listdir(os.path.join(scratch, "clean")))


def test_ingest_rejects_a_mismatched_schema(spark, sf001):
    from tickframe.sources.tables import read_stored

    with pytest.raises(ValueError, match="declared schema"):
        qi.check_schema(read_stored(spark, sf001, "quotes").drop("dividends"))


def test_csv_export_round_trip(spark, odd, scratch):
    df = qi.daily_csv_export(spark, odd, output=scratch)
    assert_same_rows(df, duckdb_over(odd), qi.DAILY_CSV_EXPORT_SQL)
    part = sorted(p for p in os.listdir(scratch) if p.startswith("file_date="))[0]
    files = [f for f in os.listdir(os.path.join(scratch, part)) if f.endswith(".csv.gz")]
    assert len(files) == 1
    with gzip.open(os.path.join(scratch, part, files[0]), "rt") as fh:
        assert fh.readline().startswith("date,open,high")


def test_csv_export_rerun_replaces_only_its_dates(spark, scratch):
    # Made-up quote rows for the test.
    schema = qi.QUOTE_SCHEMA
    row = ("2015-01-02 00:00:00-05:00", 1.0, 1.0, 1.0, 1.0, 5, " acme, inc ", "NA", "tech", "usa", 0.0, 0.0, 1, "f")
    other = ("2015-01-05 00:00:00-05:00",) + row[1:]
    qi.export_daily_csv(spark.createDataFrame([row, other], schema), scratch)
    changed = ("2015-01-05 00:00:00-05:00", 2.0) + row[2:]
    qi.export_daily_csv(spark.createDataFrame([changed], schema), scratch)
    back = {tuple(r)[:14] for r in qi.read_exported_csv(spark, scratch).collect()}
    assert back == {row, changed}
