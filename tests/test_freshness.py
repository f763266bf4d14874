import datetime as dt
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tickframe.schemas import QUOTE_SCHEMA
from tickframe.streaming import freshness
from tickframe.streaming.freshness import FEATURE_ROWS, add_dates, add_files, read_freshness, start_freshness_stream
from tickframe.streaming.quote_streams import run_until_idle


def revised_rows(known, delivered):
    """Known dates with a delivered one among the last FEATURE_ROWS rows up to them."""
    series = sorted(known | delivered)
    return sum(bool(delivered & set(series[max(0, i + 1 - FEATURE_ROWS) : i + 1])) for i, day in enumerate(series) if day in known)


@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300), min_size=1))
def test_revised_rows_equal_every_window_checked(known, delivered):
    dates, revised = add_dates(np.array(sorted(known), np.int32), np.array(sorted(delivered), np.int32))
    assert dates.tolist() == sorted(known | delivered)
    assert revised == revised_rows(known, delivered)


@given(st.sets(st.integers(0, 300)), st.lists(st.sets(st.integers(0, 400), min_size=1, max_size=80), min_size=1, max_size=12))
def test_files_together_equal_one_after_the_other(known, files):
    days, starts = np.array(sum(map(sorted, files), []), np.int32), np.cumsum([0, *map(len, files)])[:-1]
    dates, latest, revised = add_files(np.array(sorted(known), np.int32), days, starts)
    for i, delivered in enumerate(files):
        assert revised[i] == revised_rows(known, delivered)
        known = known | delivered
        assert latest[i] == max(known)
    assert dates.tolist() == sorted(known)


def test_daily_files_do_not_read_the_history_again(monkeypatch):
    seen = []
    monkeypatch.setattr(freshness, "add_dates", lambda known, delivered: seen.append(len(known)) or add_dates(known, delivered))
    days = np.array([*range(5000, 6000), 5990, *range(6000, 6100)], np.int32)
    _, _, revised = add_files(np.arange(5000, dtype=np.int32), days, np.arange(len(days)))
    assert seen == [10] and revised.sum() == 10


def expected(rows):
    files = defaultdict(lambda: defaultdict(set))
    for name, ticker, date in rows:
        digits = name.rsplit("/", 1)[-1][:8]
        if ticker is not None and digits.isdigit() and date[:4].isdigit():
            files[digits, name][ticker].add(dt.date.fromisoformat(date[:10]))
    known, found = defaultdict(set), set()
    for _, name in sorted(files):
        for ticker, days in files[_, name].items():
            revised = revised_rows(known[ticker], days)
            known[ticker] |= days
            found.add((name, ticker, max(known[ticker]), revised))
    return found


def test_stream_restarted_between_files(spark, scratch):
    """Invented deliveries: daily rows, a late row, a re-sent one, repeats, and rows or files without a date."""
    start, deliveries = dt.date(2024, 1, 1), []
    for i in range(70):
        day = start + dt.timedelta(days=i)
        name = f"prices/{day:%Y%m%d}.prices.csv.gz"
        rows = [(name, "AAA", f"{day} 00:00:00-05:00")]
        rows += [(name, "BBB", f"{day} 00:00:00-05:00")] * 3 if i != 4 else []
        if i == 68:
            rows += [(name, "BBB", "2024-01-05 00:00:00-05:00"), (name, "AAA", "2024-03-01 00:00:00-05:00")]
        if i == 69:
            rows += [(name, None, f"{day}"), (name, "CCC", "01/02/2015"), (name, "AAA ", "2024-01-01")]
        deliveries.append(rows)
    deliveries.append([("prices/latest.csv", "AAA", "2024-06-01")])
    batches = [sum(deliveries[:60], []), *deliveries[60:]]

    def stream():
        return spark.readStream.schema(QUOTE_SCHEMA).parquet(f"{scratch}/incoming")

    for rows in batches:
        table = spark.createDataFrame([(date, ticker, name) for name, ticker, date in rows], "date string, ticker string, source_file string")
        table.repartition(2).write.mode("append").parquet(f"{scratch}/incoming")
        run_until_idle(start_freshness_stream(stream(), f"{scratch}/tables", available_now=True))
    found = [tuple(r) for r in read_freshness(spark, f"{scratch}/tables").collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(sum(batches, []))
    assert ("prices/20240309.prices.csv.gz", "BBB", dt.date(2024, 3, 9), 60) in found
