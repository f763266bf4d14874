import pytest

from tests.oracle import assert_same_rows, duckdb_over
from tickframe.operators.grouping import group_map, ordered_lists, zip_by_position
from tickframe.plans import reference_jobs as rf

CASES = [
    (rf.exchange_group_lists, rf.EXCHANGE_GROUP_LISTS_SQL, ["exchange_group"]),
    (rf.exchange_group_map, rf.EXCHANGE_GROUP_MAP_SQL, None),
    (rf.factor_returns, rf.FACTOR_RETURNS_SQL, ["file_name", "month"]),
    (rf.factor_annual_returns, rf.FACTOR_ANNUAL_RETURNS_SQL, ["file_name", "year"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, key):
    assert_same_rows(job(spark, sf001), duckdb_over(sf001), sql, key=key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same_rows(job(spark, odd), duckdb_over(odd), sql, key=key)


# The two parallel 37-element lists of exchange codes and groups, and the grouping they give.
CODES = [10001, 10017, 10018, 10019, 10024, 10029, 10032, 10033, 10034, 10035, 10036, 10037, 10038,
         10039, 10040, 10041, 10042, 10020, 10046, 10055, 10116, 10199, 10227, 10244,
         10127, 10216, 10223, 10226, 10275, 10280, 10058, 10086, 10057, 10056, 10065, 10084, 10085]
GROUPS = ["NYSE", "VSE", "EURONEXT", "SWISS", "XETRA", "SCANDI", "MADRID", "SCANDI",
          "EURONEXT", "LONDON", "EURONEXT", "EURONEXT", "EURONEXT", "SCANDI", "EURONEXT", "SCANDI", "SWISS",
          "EM_EU", "EM_EU", "EM_EU", "EM_EU", "EM_EU", "EM_EU", "EM_EU",
          "ME", "ME", "ME", "ME", "ME", "ME", "ASX", "ASX", "ASX", "ASX", "ASX", "ASX", "ASX"]
EXPECTED = {
    "NYSE": [10001], "VSE": [10017], "EURONEXT": [10018, 10034, 10036, 10037, 10038, 10040],
    "SWISS": [10019, 10042], "XETRA": [10024], "SCANDI": [10029, 10033, 10039, 10041], "MADRID": [10032],
    "LONDON": [10035], "EM_EU": [10020, 10046, 10055, 10116, 10199, 10227, 10244],
    "ME": [10127, 10216, 10223, 10226, 10275, 10280], "ASX": [10058, 10086, 10057, 10056, 10065, 10084, 10085],
}


@pytest.mark.parametrize("parts", [1, 7])
def test_golden_grouping_in_list_order_under_any_partitioning(spark, parts):
    groups = spark.createDataFrame(list(enumerate(GROUPS, 1)), "pos bigint, exchange_group string")
    codes = spark.createDataFrame(list(enumerate(CODES + [99999], 1)), "pos bigint, exchange_code bigint")
    pairs = zip_by_position(groups, codes).repartition(parts).orderBy("exchange_code")
    lists = ordered_lists(pairs, "exchange_group", "exchange_code").orderBy("group_order").collect()
    assert [r["exchange_group"] for r in lists] == list(EXPECTED)
    assert {r["exchange_group"]: r["codes"] for r in lists} == EXPECTED
    assert group_map(pairs, "exchange_group", "exchange_code").first()["groups"] == EXPECTED


def test_factor_preamble_annual_block_and_crlf(spark):
    # A made-up factor file for the test: notes, a monthly block, an annual block and a footer.
    text = ["Made-up factor file\r", "Returns in percent\r", "\r", ",Mkt-RF,SMB,HML,RF\r",
            "196801,   -2.18,   -1.11,    0.13,    0.14\r", "196802,    1.00,        ,    0.10,    0.20\r",
            "196813,    9.99,    9.99,    9.99,    9.99\r", "\r", " Annual Factors: January-December \r",
            ",Mkt-RF,SMB,HML,RF\r", "  1968,   10.00,   2.00,   3.00,   4.00\r", "\r", "Copyright notice\r"]
    lines = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(text)], "file_name string, line_no bigint, line string")
    from tickframe.operators.factors import annual_rows, monthly_rows

    months = {r["month"].month: r for r in monthly_rows(lines).collect()}
    assert sorted(months) == [1, 2]
    assert months[1]["mkt_rf"] == pytest.approx(-0.0218) and months[1]["rf"] == pytest.approx(0.14)
    assert months[2]["smb"] is None
    years = annual_rows(lines).collect()
    assert [(r["year"], r["hml"], r["rf"]) for r in years] == [(1968, pytest.approx(0.03), pytest.approx(4.0))]
