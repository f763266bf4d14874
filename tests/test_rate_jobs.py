import datetime as dt

import pytest

from tests.oracle import assert_same_rows, duckdb_over
from tickframe.operators.curves import interpolate, segments
from tickframe.plans import rate_jobs as rj

CASES = [
    (rj.curve_validation, rj.CURVE_VALIDATION_SQL, ["curve_id", "as_of"]),
    (rj.curve_segments, rj.CURVE_SEGMENTS_SQL, ["curve_id", "as_of", "seg_no"]),
    (rj.zero_rate_lookup, rj.ZERO_RATE_LOOKUP_SQL, ["request_id"]),
    (rj.zero_rate_grid, rj.ZERO_RATE_GRID_SQL, ["curve_id", "as_of", "maturity"]),
    (rj.rate_request_rejects, rj.RATE_REQUEST_REJECTS_SQL, ["request_id"]),
    (rj.curve_roll_down, rj.CURVE_ROLL_DOWN_SQL, ["curve_id", "as_of", "maturity"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, key):
    assert_same_rows(job(spark, sf001), duckdb_over(sf001), sql, key=key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same_rows(job(spark, odd), duckdb_over(odd), sql, key=key)


# The 45-knot curve of 2015-01-05 used by the golden cases: the seven knots they need.
GOLDEN_KNOTS = [(7, 0.136752), (16, 0.149258), (44, 0.217175), (345, 0.434581), (436, 0.536226),
                (3544, 2.327751), (3635, 2.347729)]
GOLDEN = [(1, 0.001284146667), (7, 0.00136752), (30, 0.001832165), (44, 0.00217175),
          (365, 0.004569205604), (3635, 0.02347729), (4000, 0.024278605385)]


def test_golden_rates(spark):
    day = dt.date(2015, 1, 5)
    knots = spark.createDataFrame([("Z", day, d, r) for d, r in GOLDEN_KNOTS], rj_schema())
    requests = spark.createDataFrame(
        [(i, "Z", day, m) for i, (m, _) in enumerate(GOLDEN)]
        + [(100, "Z", day, None), (101, "Y", day, 30), (102, "Z", dt.date(2015, 1, 6), 30)],
        "request_id bigint, curve_id string, as_of date, maturity bigint",
    )
    got = {r["request_id"]: r["rate"] for r in interpolate(requests, segments(knots)).collect()}
    assert len(got) == len(GOLDEN) + 3
    for i, (_, expected) in enumerate(GOLDEN):
        assert got[i] == pytest.approx(expected, abs=1e-12)
    assert got[100] is None and got[101] is None and got[102] is None


def rj_schema():
    return "curve_id string, as_of date, days bigint, rate double"


def test_bad_curves_give_no_rate_and_a_reason(spark):
    day = dt.date(2015, 1, 5)
    knots = spark.createDataFrame(
        [("ONE", day, 7, 1.0), ("DUP", day, 7, 1.0), ("DUP", day, 7, 2.0), ("DUP", day, 9, 2.0),
         ("REP", day, 7, 1.0), ("REP", day, 7, 1.0), ("REP", day, 9, 2.0), ("NUL", day, 7, None), ("NUL", day, 9, 2.0)],
        rj_schema(),
    )
    from tickframe.operators.curves import curve_status, reject_reasons

    status = {r["curve_id"]: r["status"] for r in curve_status(knots).collect()}
    assert status == {"ONE": "too_few", "DUP": "conflict", "REP": "ok", "NUL": "too_few"}
    requests = spark.createDataFrame(
        [(1, "ONE", day, 8), (2, "DUP", day, 8), (3, "REP", day, 8), (4, "REP", day, None), (5, "rep", day, 8)],
        "request_id bigint, curve_id string, as_of date, maturity bigint",
    )
    reasons = {r["request_id"]: r["reason"] for r in reject_reasons(requests, knots).collect()}
    assert reasons == {1: "invalid_curve", 2: "invalid_curve", 4: "null_maturity", 5: "unknown_curve"}
    rates = {r["request_id"]: r["rate"] for r in interpolate(requests, segments(knots)).collect()}
    assert rates[3] == pytest.approx(0.015)


def test_lookup_plan_broadcasts_segments(spark, sf001):
    plan = rj.zero_rate_lookup(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan


def test_roll_down_passes_over_months_without_a_curve(spark):
    day = dt.date
    knots = [("A", day(2020, 1, 10), 1, 9.0), ("A", day(2020, 1, 10), 11, 9.0)]
    knots += [("A", day(2020, 1, 31), 1, 1.0), ("A", day(2020, 1, 31), 11, 2.0)]
    # February's only curve has two rates for one day, so March is compared with January.
    knots += [("A", day(2020, 2, 28), 1, 5.0), ("A", day(2020, 2, 28), 1, 6.0), ("A", day(2020, 2, 28), 11, 6.0)]
    knots += [("A", day(2020, 3, 31), 1, 2.0), ("A", day(2020, 3, 31), 11, 4.0), ("B", day(2020, 3, 31), 1, 2.0), ("B", day(2020, 3, 31), 2, 4.0)]
    df = spark.createDataFrame(knots, "curve_id string, as_of date, days bigint, rate double")
    found = [tuple(r) for r in rj.roll_down(df, [6, 21]).orderBy("maturity").collect()]
    assert found == [
        ("A", day(2020, 3, 31), 6, day(2020, 1, 31), pytest.approx(0.015), pytest.approx(0.03), pytest.approx(0.015)),
        ("A", day(2020, 3, 31), 21, day(2020, 1, 31), pytest.approx(0.03), pytest.approx(0.06), pytest.approx(0.03)),
    ]
    assert rj.roll_down(df.limit(0)).collect() == []
