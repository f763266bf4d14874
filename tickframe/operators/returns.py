"""Daily return and rolling volatility features over a keyed, date-ordered series.

The nine features of the daily job, each computed separately so that a
dividend day keeps them consistent with their definitions:

* previous_close: close of the key's preceding row;
* simple_return = (close + dividends) / previous_close - 1;
* log_return = ln((close + dividends) / previous_close);
* overnight_log_ret = ln((open + dividends) / previous_close);
* today_log_ret = ln(close / open), which needs no preceding row;
* volatility_p21, volatility_p60: sample standard deviation (n - 1) of
  log_return over the 21 or 60 rows ending at this one;
* overnight_volatility_p21, today_volatility_p21: the same over 21 rows.

A rolling value needs a full window of non-NULL values; windows count rows,
not days, and nothing is annualised. All windows share one partitioning and
ordering, so they run in the stage that built the series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import log_ratio, safe_div

RETURN_FEATURES = [
    "previous_close",
    "simple_return",
    "log_return",
    "volatility_p21",
    "volatility_p60",
    "overnight_log_ret",
    "today_log_ret",
    "overnight_volatility_p21",
    "today_volatility_p21",
]

# Rolling volatilities: output column, input return column, window length in rows.
ROLLING = {
    "volatility_p21": ("log_return", 21),
    "volatility_p60": ("log_return", 60),
    "overnight_volatility_p21": ("overnight_log_ret", 21),
    "today_volatility_p21": ("today_log_ret", 21),
}

# Which returns each feature needs.
_NEEDS = {
    "simple_return": {"previous_close"},
    "log_return": {"previous_close"},
    "overnight_log_ret": {"previous_close"},
    "volatility_p21": {"previous_close", "log_return"},
    "volatility_p60": {"previous_close", "log_return"},
    "overnight_volatility_p21": {"previous_close", "overnight_log_ret"},
    "today_volatility_p21": {"today_log_ret"},
}


def rolling_std(x: str, w: Window, n: int) -> Column:
    """Sample standard deviation over the n rows ending here; NULL unless all n are non-NULL."""
    frame = w.rowsBetween(-(n - 1), Window.currentRow)
    return F.when(F.count(x).over(frame) == n, F.stddev_samp(x).over(frame))


def add_return_features(
    series: DataFrame,
    keys: Sequence[str] = ("ticker",),
    order: str = "row_date",
    features: Sequence[str] = RETURN_FEATURES,
) -> DataFrame:
    """Adds the requested features (default: all nine, in their standard order).

    `series` has one row per key and `order` value, with open, close and dividends.
    """
    wanted = list(features)
    needed = set(wanted)
    for f in wanted:
        needed |= _NEEDS.get(f, set())
    w = Window.partitionBy(*keys).orderBy(order)
    df = series
    if "previous_close" in needed:
        df = df.withColumn("previous_close", F.lag("close").over(w))
    simple = {
        "simple_return": safe_div(F.col("close") + F.col("dividends"), F.col("previous_close")) - 1,
        "log_return": log_ratio(F.col("close") + F.col("dividends"), F.col("previous_close")),
        "overnight_log_ret": log_ratio(F.col("open") + F.col("dividends"), F.col("previous_close")),
        "today_log_ret": log_ratio(F.col("close"), F.col("open")),
    }
    df = df.withColumns({name: expr for name, expr in simple.items() if name in needed})
    rolling = {
        name: rolling_std(src, w, n) for name, (src, n) in ROLLING.items() if name in needed
    }
    if rolling:
        df = df.withColumns(rolling)
    helpers = [c for c in needed - set(wanted) if c not in series.columns]
    return df.drop(*helpers)


def add_decayed_volatility(
    df: DataFrame, decay: float = 0.94, returns: str = "log_return", keys: Sequence[str] = ("ticker",), order: str = "row_date"
) -> DataFrame:
    """Adds ewm_volatility: the square root of a variance that forgets old returns by `decay` (between 0 and 1) a step.

    The variance starts at the first return's square; each later return r makes
    it decay * variance + (1 - decay) * r**2. Rows without a return keep the
    value before them, NULL before the first.

    Unrolled, that is a sum of squares weighted by powers of `decay`. Their
    range would overflow over a long history, so the sum runs over segments of
    returns, and what the segments before leave over is added.
    """
    length = max(1, int(200 / -math.log(decay)))
    rows = Window.partitionBy(*keys).orderBy(order)
    past = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.count(returns).over(past) - 1
    df = df.withColumns({"_segment": F.floor(step / length), "_slot": F.pmod(step, F.lit(length))})
    first = (F.col("_segment") == 0) & (F.col("_slot") == 0)
    square = F.when(first, 1.0).otherwise(1 - decay) * F.col(returns) ** 2
    within = Window.partitionBy(*keys, "_segment").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_sum", F.sum(square * F.pow(F.lit(decay), -F.col("_slot"))).over(within) * F.pow(F.lit(decay), F.col("_slot")))
    ends = F.when((F.col("_slot") == length - 1) & F.col(returns).isNotNull(), F.struct("_segment", "_sum"))
    df = df.withColumn("_ends", F.collect_list(ends).over(past))
    before = F.filter("_ends", lambda end: end["_segment"] < F.col("_segment"))
    left_over = F.aggregate(before, F.lit(0.0), lambda total, end: total * decay**length + end["_sum"])
    variance = F.col("_sum") + left_over * F.pow(F.lit(decay), F.col("_slot") + 1)
    return df.withColumn("ewm_volatility", F.sqrt(variance)).drop("_segment", "_slot", "_sum", "_ends")
