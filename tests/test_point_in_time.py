import datetime as dt

import pytest

from tests.oracle import assert_same_rows, duckdb_over
from tickframe.plans import point_in_time as pit
from tickframe.schemas import QUOTE_SCHEMA


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_known_volatility_matches_a_rerun_for_every_month(spark, request, tables):
    base = request.getfixturevalue(tables)
    con = duckdb_over(base)
    assert_same_rows(pit.point_in_time_volatility(spark, base), con, pit.POINT_IN_TIME_VOLATILITY_SQL, key=["month", "ticker"])


def quote(day, close, delivered):
    """An invented quote row."""
    row = dict.fromkeys(QUOTE_SCHEMA.names) | {"ticker": "T", "date": f"{day} 00:00:00-05:00", "close": close, "dividends": 0.0}
    return tuple((row | {"source_file": f"prices/{delivered:%Y%m%d}.prices.csv.gz"})[c] for c in QUOTE_SCHEMA.names)


def test_a_later_correction_changes_only_todays_value(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(31)]
    rows = [quote(d, 100.0 + i % 3, d) for i, d in enumerate(days)]
    before = pit.month_end_volatility(spark.createDataFrame(rows, QUOTE_SCHEMA)).first()
    assert before.known_p21 == before.current_p21 > 0 and before.known_p60 is None
    # In February a row is corrected, and one more of January arrives late.
    later = dt.date(2024, 2, 5)
    rows = [r for i, r in enumerate(rows) if i != 29] + [quote(days[20], 150.0, later), quote(days[29], 90.0, later)]
    after = pit.month_end_volatility(spark.createDataFrame(rows, QUOTE_SCHEMA)).where("month = '2024-01-01'").first()
    without = pit.month_end_volatility(spark.createDataFrame(rows[:-2], QUOTE_SCHEMA)).first()
    assert after.date == days[30] and after.known_p21 == pytest.approx(without.current_p21)
    assert after.current_p21 > 2 * after.known_p21


def test_no_quotes(spark):
    assert pit.month_end_volatility(spark.createDataFrame([], QUOTE_SCHEMA)).count() == 0
