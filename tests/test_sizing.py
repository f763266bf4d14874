import pytest

from tickframe.operators.sizing import broadcast_if_small


@pytest.mark.parametrize(
    "rows, limits, small",
    [
        ([], {}, True),
        ([(1, "a", ["b"])] * 5, {}, True),
        ([(1, "a", ["b"])] * 5, {"max_rows": 4}, False),
        ([(1, "a" * 1000, ["b"]), (2, None, None)], {"max_bytes": 1000}, False),
        ([(1, "a", ["b" * 1000])], {"max_bytes": 1000}, False),
    ],
)
def test_broadcast_needs_few_rows_and_few_bytes(spark, capsys, rows, limits, small):
    df = spark.createDataFrame(rows, "`a.b` long, text string, parts array<string>")
    broadcast_if_small(df, **limits).explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == small
