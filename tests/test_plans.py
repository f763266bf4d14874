import os

from tickframe.plans.quote_features import feature_history


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_feature_history_shuffles_twice_and_runs_no_python(spark, sf0001, capsys):
    quotes = spark.read.parquet(os.path.join(sf0001, "quotes.parquet"))
    plan = _plan(feature_history(quotes), capsys)
    # One exchange collapses exact repeats (after a map-side partial step), one partitions by ticker;
    # the tie-break, lag and every rolling window reuse the second.
    assert plan.count("Exchange (") == 2
    assert "hashpartitioning(ticker" in plan
    assert "PythonEval" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(ticker)]" in plan
