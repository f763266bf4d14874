import datetime as dt

import pyarrow as pa
import pyarrow.feather as feather
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.schemas import QUOTE_SCHEMA, RATE_REQUEST_SCHEMA
from tickframe.sources.readers import file_format, read_table, scan_drifting_csv, scan_feather

UTC = dt.timezone.utc

# Made-up requests for the test: a repeat, NULL cells and a trailing space in a curve name.
REQUESTS = [
    (1, "USD.DISC", dt.date(2015, 1, 5), 30, dt.datetime(2015, 1, 5, 9, 0, tzinfo=UTC)),
    (1, "USD.DISC", dt.date(2015, 1, 5), 30, dt.datetime(2015, 1, 5, 9, 0, tzinfo=UTC)),
    (2, "EUR.DISC ", dt.date(2015, 1, 5), None, dt.datetime(2015, 1, 6, 10, 30, tzinfo=UTC)),
    (3, None, dt.date(2015, 2, 2), -5, dt.datetime(2015, 2, 2, 23, 59, 59, tzinfo=UTC)),
]


def _rows(df):
    return sorted(
        (tuple(r) for r in df.collect()),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )


@pytest.fixture()
def requests(spark):
    return spark.createDataFrame(REQUESTS, RATE_REQUEST_SCHEMA)


def _write_csv(df, path, compression=None):
    w = df.write.mode("overwrite").option("header", True).option("ignoreTrailingWhiteSpace", False)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def test_suffix_picks_format():
    assert file_format("/x/a.csv") == "csv"
    assert file_format("/x/b.CSV") == "csv"
    assert file_format("/x/c.csv.gz") == "csv"
    assert file_format("/x/d.Parquet") == "parquet"
    assert file_format("/x/e.feather") == "feather"
    with pytest.raises(ValueError, match="unsupported file type"):
        file_format("/x/f.json")


def test_every_format_reads_back_the_same_rows(spark, requests, scratch):
    _write_csv(requests, f"{scratch}/a.csv")
    _write_csv(requests, f"{scratch}/b.CSV")
    _write_csv(requests, f"{scratch}/c.csv.gz", "gzip")
    requests.write.parquet(f"{scratch}/d.parquet")
    table = pa.Table.from_pylist(
        [dict(zip(RATE_REQUEST_SCHEMA.names, r)) for r in REQUESTS],
        schema=pa.schema(
            [("request_id", pa.int64()), ("curve_id", pa.string()), ("as_of", pa.date32()),
             ("maturity", pa.int64()), ("requested_at", pa.timestamp("us", tz="UTC"))]
        ),
    )
    feather.write_feather(table, f"{scratch}/e.feather")
    want = _rows(requests)
    for name in ["a.csv", "b.CSV", "c.csv.gz", "d.parquet", "e.feather"]:
        df = read_table(spark, f"{scratch}/{name}", RATE_REQUEST_SCHEMA)
        assert df.schema == RATE_REQUEST_SCHEMA, name
        assert _rows(df) == want, name


def test_missing_path_and_unknown_type_fail_clearly(spark, scratch):
    with pytest.raises(FileNotFoundError, match="file does not exist: .*nothing.parquet"):
        read_table(spark, f"{scratch}/nothing.parquet")
    with pytest.raises(FileNotFoundError, match="file does not exist"):
        read_table(spark, f"{scratch}/nothing.csv", RATE_REQUEST_SCHEMA)
    with pytest.raises(ValueError, match="unsupported file type"):
        read_table(spark, f"{scratch}/table.json")


def test_feather_folder_scan_keeps_every_row_and_its_file(spark, requests, scratch):
    schema = pa.schema([("request_id", pa.int64()), ("curve_id", pa.string()), ("as_of", pa.date32()),
                        ("maturity", pa.int64()), ("requested_at", pa.timestamp("us", tz="UTC"))])
    by_month = {}
    for r in REQUESTS:
        by_month.setdefault(r[2].month, []).append(dict(zip(RATE_REQUEST_SCHEMA.names, r)))
    for month, rows in by_month.items():
        feather.write_feather(pa.Table.from_pylist(rows, schema=schema), f"{scratch}/m{month}.feather")
    df = scan_feather(spark, scratch, RATE_REQUEST_SCHEMA)
    assert df.columns == [*RATE_REQUEST_SCHEMA.names, "path"]
    assert _rows(df.drop("path")) == _rows(requests)
    paths = {r["request_id"]: r["path"] for r in df.collect()}
    assert paths[1].endswith("m1.feather") and paths[3].endswith("m2.feather")
    assert scan_feather(spark, scratch).drop("path").count() == len(REQUESTS)


def _quote(ticker, day, close, source, dividends=0.0):
    return (f"{day} 00:00:00-05:00", close - 1, close + 1, close - 2, close, 1000, "made-up co", ticker,
            "tech", "usa", dividends, 0.0, 40117, source)


def test_drifting_headers_are_aligned_by_name(spark, scratch):
    # Made-up quote rows: a repeat, a NULL close, a trailing space in a ticker.
    rows = [
        _quote("AAAAA", "2015-01-02", 10.0, "prices/20150102.prices.csv.gz"),
        _quote("AAAAA", "2015-01-02", 10.0, "prices/20150102.prices.csv.gz"),
        _quote("BBBB ", "2015-01-02", 20.0, "prices/20150102.prices.csv.gz", dividends=0.5),
        _quote("AAAAA", "2015-01-05", 11.0, "prices/20150105.prices.csv.gz"),
        _quote("BBBB ", "2015-01-06", 21.0, "prices/20150106.prices.csv.gz"),
    ]
    rows[3] = rows[3][:4] + (None,) + rows[3][5:]
    quotes = spark.createDataFrame(rows, QUOTE_SCHEMA)
    cols = QUOTE_SCHEMA.names
    layouts = {
        "20150102": cols,
        "20150105": cols[::-1],
        "20150106": [c for c in cols if c != "dividends"],
    }
    for day, layout in layouts.items():
        part = quotes.where(F.col("source_file").contains(day)).select(*layout)
        _write_csv(part.coalesce(1), f"{scratch}/{day}", "gzip")
    open(f"{scratch}/empty.prices.csv.gz", "wb").close()

    with pytest.raises(ValueError, match="differs from the declared columns"):
        scan_drifting_csv(spark, scratch, QUOTE_SCHEMA)
    df = scan_drifting_csv(spark, scratch, QUOTE_SCHEMA, align_by_name=True)
    assert df.schema == QUOTE_SCHEMA
    want = [r if "20150106" not in r[-1] else r[:10] + (None,) + r[11:] for r in rows]
    assert _rows(df) == sorted(want, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_drifting_scan_equals_a_plain_read_without_drift(spark, scratch):
    quotes = spark.createDataFrame([_quote("NA", "2015-01-02", 5.0, "prices/20150102.prices.csv.gz")], QUOTE_SCHEMA)
    _write_csv(quotes, f"{scratch}/one", "gzip")
    df = scan_drifting_csv(spark, scratch, QUOTE_SCHEMA)
    assert _rows(df) == _rows(quotes)


def test_unknown_header_names_fail(spark, scratch):
    quotes = spark.createDataFrame([_quote("AAAAA", "2015-01-02", 5.0, "prices/20150102.prices.csv.gz")], QUOTE_SCHEMA)
    _write_csv(quotes.withColumnRenamed("close", "last"), f"{scratch}/renamed", "gzip")
    with pytest.raises(ValueError, match="outside the schema"):
        scan_drifting_csv(spark, scratch, QUOTE_SCHEMA, align_by_name=True)


def test_missing_number_tokens_are_null(spark, tmp_path):
    """Made-up rows: `NA` is a missing volume but a real ticker."""
    (tmp_path / "a.csv").write_text("ticker,volume,close\nNA,NA,1.5\nAAA,12,nan\nBBB,,2\n")
    found = read_table(spark, str(tmp_path / "a.csv"), T.StructType().add("ticker", "string").add("volume", "long").add("close", "double"))
    assert sorted((r.ticker, r.volume) for r in found.collect()) == [("AAA", 12), ("BBB", None), ("NA", None)]
    assert found.dtypes == [("ticker", "string"), ("volume", "bigint"), ("close", "double")]
