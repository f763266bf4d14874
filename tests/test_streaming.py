import datetime as dt
import math

from pyspark.sql import functions as F

from tickframe.operators.curves import interpolate, segments
from tickframe.plans.quote_features import feature_history
from tickframe.plans.quote_ingest import split_quotes
from tickframe.schemas import QUOTE_SCHEMA, RATE_REQUEST_SCHEMA, ZERO_CURVE_SCHEMA
from tickframe.streaming import quote_streams
from tickframe.streaming.quote_streams import (
    QuoteTables,
    clean_quotes,
    current_features,
    deliveries,
    feature_batch,
    quarantine,
    read_quote_stream,
    run_until_idle,
    start_feature_stream,
    start_quote_ingest,
)
from tickframe.streaming.rate_stream import priced_requests, start_rate_lookup


def _weekdays(start: dt.date, n: int) -> list[dt.date]:
    days, d = [], start
    while len(days) < n:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    return days


def _row(ticker, day, close, file_day, dividends=0.0, volume=1000, date_text=None):
    return (
        date_text or f"{day:%Y-%m-%d} 00:00:00-05:00",
        close * 0.99, close * 1.01, close * 0.98, close, volume, "made-up co", ticker, "tech", "usa",
        dividends, 0.0, 40117, f"prices/{file_day:%Y%m%d}.prices.csv.gz",
    )


def made_up_deliveries():
    """Invented daily deliveries with late rows, a correction, repeats, bad rows and a long halt."""
    days = _weekdays(dt.date(2020, 1, 1), 160)
    rows = []
    for i, d in enumerate(days):
        rows.append(_row("AAAAA", d, 100 + math.sin(i) * 5 + i * 0.1, d, dividends=0.5 if i == 40 else 0.0))
        if i < 70 or i > 140:
            # CCCCC halts for 70 sessions, longer than the context span.
            rows.append(_row("CCCCC", d, 50 + math.cos(i) * 2, d))
        if i % 3:
            rows.append(_row("NA", d, 20.0 + i % 7, d))
    late = days[100]
    rows.append(_row("BBBBB", late, 30.0, days[103]))
    rows.append(_row("AAAAA", days[120], 111.0, days[125], volume=5))
    rows.append(_row("AAAAA", days[50], 99.0, days[50]))
    rows.append(_row("AAAAA", days[50], 99.0, days[50]))
    rows.append(_row(None, days[10], 1.0, days[10]))
    rows.append(_row("  ", days[11], 1.0, days[11]))
    rows.append(_row("AAAAA", days[12], 1.0, days[12], date_text="01/17/2020"))
    nan_close = list(_row("NA", days[20], 1.0, days[20]))
    nan_close[4] = float("nan")
    rows.append(tuple(nan_close))
    return rows, days


def _deliver(spark, rows, folder, phase, keep):
    df = spark.createDataFrame([r for r in rows if keep(r)], QUOTE_SCHEMA)
    (
        df.withColumn("_file", F.regexp_extract("source_file", "([^/]+)$", 1))
        .repartition("_file")
        .write.mode("overwrite")
        .option("header", True)
        .option("compression", "gzip")
        .option("ignoreTrailingWhiteSpace", False)
        .option("ignoreLeadingWhiteSpace", False)
        .partitionBy("_file")
        .csv(f"{folder}/phase={phase}")
    )


def _file_day(r):
    return dt.datetime.strptime(r[-1][7:15], "%Y%m%d").date()


def _same(a, b, digits=9):
    def rounded(df):
        return df.select(*[F.round(c, digits).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])

    a, b = rounded(a.select(*b.columns)), rounded(b)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_and_features_follow_deliveries_across_restarts(spark, scratch):
    rows, days = made_up_deliveries()
    incoming, root = f"{scratch}/incoming", f"{scratch}/tables"
    cut = days[110]
    phases = [lambda r: _file_day(r) < cut, lambda r: _file_day(r) >= cut]
    for phase, keep in enumerate(phases):
        _deliver(spark, rows, incoming, phase, keep)
        run_until_idle(start_quote_ingest(spark, incoming, root, max_files_per_trigger=40, available_now=True), 600)
        run_until_idle(start_feature_stream(spark, incoming, root, max_files_per_trigger=40, available_now=True), 600)
    tables = QuoteTables(root)
    everything = spark.createDataFrame(rows, QUOTE_SCHEMA)
    clean, bad = split_quotes(everything)
    _same(clean_quotes(spark, tables), clean)
    assert sorted(r["reason"] for r in quarantine(spark, tables).collect()) == sorted(
        r["reason"] for r in bad.collect()
    )
    _same(current_features(spark, tables), feature_history(everything))


def test_a_replayed_batch_changes_nothing(spark, scratch):
    rows, days = made_up_deliveries()
    incoming, root = f"{scratch}/incoming", f"{scratch}/tables"
    cut = days[130]
    for phase, keep in enumerate([lambda r: _file_day(r) < cut, lambda r: _file_day(r) >= cut]):
        _deliver(spark, rows, incoming, phase, keep)
        run_until_idle(start_feature_stream(spark, incoming, root, max_files_per_trigger=1000, available_now=True), 600)
    tables = QuoteTables(root)
    before = current_features(spark, tables).collect()
    # The last batch held every phase-1 file; a restart after a failure before its commit feeds them again.
    last = spark.read.schema(QUOTE_SCHEMA).option("header", True).csv(f"{incoming}/phase=1")
    feature_batch(spark, tables)(last, 1)
    after = current_features(spark, tables)
    _same(after, spark.createDataFrame(before, after.schema))
    _same(after, feature_history(spark.createDataFrame(rows, QUOTE_SCHEMA)))


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def _batches(spark, root):
    """The made-up deliveries in three batches, the second one last."""
    rows, days = made_up_deliveries()
    tables, parts = QuoteTables(root), [[], [], []]
    for r in rows:
        parts[0 if _file_day(r) < days[60] else 2 if _file_day(r) < days[120] else 1].append(r)
    for i, part in enumerate(parts):
        feature_batch(spark, tables)(spark.createDataFrame(part, QUOTE_SCHEMA), i)
    return spark.createDataFrame(rows, QUOTE_SCHEMA), tables


def test_current_features_are_read_without_moving_rows(spark, scratch):
    everything, tables = _batches(spark, scratch)
    current = current_features(spark, tables)
    assert _shuffles(current) == 0
    _same(current, feature_history(everything))


def test_repeats_are_collapsed_before_crowded_windows(spark, scratch, monkeypatch):
    monkeypatch.setattr(quote_streams, "CROWDED_ROWS", 10)
    everything, tables = _batches(spark, scratch)
    _same(current_features(spark, tables), feature_history(everything))


def test_clean_quotes_move_each_row_once(spark, scratch):
    everything, tables = _batches(spark, scratch)
    clean = clean_quotes(spark, tables)
    assert _shuffles(clean) == 1
    _same(clean, split_quotes(everything)[0])


def test_quote_stream_reads_declared_columns(spark, scratch):
    rows, _ = made_up_deliveries()
    _deliver(spark, rows[:5], f"{scratch}/in", 0, lambda r: True)
    stream = read_quote_stream(spark, f"{scratch}/in")
    assert stream.isStreaming and stream.columns == QUOTE_SCHEMA.names


def test_rate_stream_prices_each_request_once(spark, scratch):
    as_of = dt.date(2015, 1, 5)
    knots = spark.createDataFrame(
        [("USD.DISC", as_of, 7, 0.10), ("USD.DISC", as_of, 30, 0.20), ("USD.DISC", as_of, 365, 1.0),
         ("EUR.DISC", as_of, 30, -0.1), ("EUR.DISC", as_of, 30, -0.2), ("EUR.DISC", as_of, 90, 0.0),
         ("ONE.KNOT", as_of, 30, 0.5)],
        ZERO_CURVE_SCHEMA,
    )
    utc = dt.timezone.utc
    # Made-up requests: repeats across deliveries, unknown curves, a NULL maturity, extrapolation.
    requests = [
        (1, "USD.DISC", as_of, 30, dt.datetime(2015, 1, 5, 9, tzinfo=utc)),
        (2, "USD.DISC", as_of, 1, dt.datetime(2015, 1, 5, 10, tzinfo=utc)),
        (3, "USD.DISC", as_of, 1000, dt.datetime(2015, 1, 6, 9, tzinfo=utc)),
        (4, "EUR.DISC", as_of, 60, dt.datetime(2015, 1, 6, 9, tzinfo=utc)),
        (5, "usd.disc", as_of, 60, dt.datetime(2015, 1, 7, 9, tzinfo=utc)),
        (6, "USD.DISC", as_of, None, dt.datetime(2015, 1, 7, 9, tzinfo=utc)),
        (7, "ONE.KNOT", as_of, 30, dt.datetime(2015, 1, 8, 9, tzinfo=utc)),
    ]
    deliveries = [requests[:3] + [requests[0]], [requests[2]] + requests[3:], [requests[6], requests[1]]]
    incoming, root = f"{scratch}/incoming", f"{scratch}/tables"
    for i, part in enumerate(deliveries):
        spark.createDataFrame(part, RATE_REQUEST_SCHEMA).coalesce(1).write.parquet(f"{incoming}/d{i}")
        run_until_idle(start_rate_lookup(spark, incoming, knots, root, available_now=True), 600)
    got = {r["request_id"]: r for r in priced_requests(spark, root).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7]
    want = interpolate(spark.createDataFrame(requests, RATE_REQUEST_SCHEMA).drop("requested_at"), segments(knots))
    for r in want.collect():
        a, b = got[r["request_id"]]["rate"], r["rate"]
        assert (a is None and b is None) or abs(a - b) < 1e-15
    assert abs(got[1]["rate"] - 0.002) < 1e-15
    assert got[4]["rate"] is None and got[5]["rate"] is None and got[6]["rate"] is None
