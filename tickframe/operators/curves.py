"""Zero-rate curves: validation, piecewise-linear segments and interpolation for tables of requests.

A curve is the set of knots (days, rate in percent) of one (curve_id, as_of).
Knots with a NULL rate are ignored and exact repeats count once. A curve is
invalid when one `days` holds two different rates, or when fewer than two
knots remain.

For sorted knots d1 < ... < dn a curve has n - 1 segments. Segment i covers
t1 < m <= t2; the first also covers every m <= d1 and the last every m > dn,
so each maturity has exactly one segment and the end segments extend their
lines without clamping. The rate is (r1 + (r2 - r1) / (t2 - t1) * (m - t1)) / 100.

Requests meet segments in a hash join on (curve_id, as_of) with the range as
an extra condition. The segment table is broadcast behind a size check, so a
curve that takes a large share of the requests never concentrates a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import nan_to_null
from tickframe.operators.sizing import broadcast_if_small

CURVE_KEY = ["curve_id", "as_of"]
# Default maturities, in days, of the curve surface table.
STANDARD_GRID = [1, 7, 30, 91, 182, 365, 730, 1095, 1825, 3650, 7300]


def curve_status(knots: DataFrame) -> DataFrame:
    """Per (curve_id, as_of): knot counts and 'ok', 'conflict' or 'too_few'."""
    k = knots.withColumn("rate", nan_to_null("rate"))
    pairs = k.groupBy(*CURVE_KEY, "days", "rate").agg(F.count("*").alias("copies"))
    per_day = pairs.groupBy(*CURVE_KEY, "days").agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("pairs"),
        F.sum(F.when(F.col("rate").isNull(), F.col("copies")).otherwise(0)).alias("nulls"),
        F.count("rate").alias("rates"),
    )
    per_curve = per_day.groupBy(*CURVE_KEY).agg(
        F.sum("rows").alias("knots"),
        F.sum("nulls").alias("null_rates"),
        (F.sum("rows") - F.sum("pairs")).alias("repeated_knots"),
        F.count(F.when(F.col("rates") > 0, 1)).alias("distinct_days"),
        F.max("rates").alias("_most_rates"),
    )
    status = (
        F.when(F.col("_most_rates") > 1, F.lit("conflict"))
        .when(F.col("distinct_days") < 2, F.lit("too_few"))
        .otherwise(F.lit("ok"))
    )
    return per_curve.select(
        *CURVE_KEY,
        F.col("knots").cast("bigint"),
        F.col("null_rates").cast("bigint"),
        F.col("repeated_knots").cast("bigint"),
        F.col("distinct_days").cast("bigint"),
        status.alias("status"),
    )


def valid_knots(knots: DataFrame) -> DataFrame:
    """The distinct (curve, days, rate) knots with a rate, of every valid curve."""
    distinct = (
        knots.withColumn("rate", nan_to_null("rate"))
        .where(F.col("rate").isNotNull())
        .select(*CURVE_KEY, "days", "rate")
        .distinct()
    )
    per_day = distinct.groupBy(*CURVE_KEY, "days").agg(F.count("*").alias("_rates"))
    ok = (
        per_day.groupBy(*CURVE_KEY)
        .agg(F.max("_rates").alias("_most"), F.count("*").alias("_days"))
        .where((F.col("_most") == 1) & (F.col("_days") >= 2))
        .select(*CURVE_KEY)
    )
    return distinct.join(ok, CURVE_KEY, "left_semi")


def month_end_curves(knots: DataFrame) -> DataFrame:
    """(curve_id, as_of) of each curve_id's last valid curve in every calendar month that has one."""
    month = F.trunc("as_of", "month").alias("_month")
    return valid_knots(knots).groupBy("curve_id", month).agg(F.max("as_of").alias("as_of")).drop("_month")


def segments(knots: DataFrame) -> DataFrame:
    """One row per consecutive knot pair of every valid curve, with the end segments marked open."""
    valid = valid_knots(knots)
    w = Window.partitionBy(*CURVE_KEY).orderBy("days")
    seg = valid.withColumns(
        {
            "seg_no": F.row_number().over(w).cast("bigint"),
            "t2": F.lead("days").over(w),
            "r2": F.lead("rate").over(w),
            "_n": F.count("*").over(Window.partitionBy(*CURVE_KEY)),
        }
    ).where(F.col("t2").isNotNull())
    return seg.select(
        *CURVE_KEY,
        "seg_no",
        F.col("days").alias("t1"),
        "t2",
        F.col("rate").alias("r1"),
        "r2",
        ((F.col("r2") - F.col("r1")) / (F.col("t2") - F.col("t1"))).alias("slope"),
        (F.col("seg_no") == 1).alias("open_below"),
        (F.col("seg_no") == F.col("_n") - 1).alias("open_above"),
    )


def covers(m) -> F.Column:
    """Whether the joined segment is the one for maturity m."""
    inner = (F.col("t1") < m) & (m <= F.col("t2"))
    return inner | (F.col("open_below") & (m <= F.col("t1"))) | (F.col("open_above") & (m > F.col("t2")))


def interpolate(requests: DataFrame, segs: DataFrame, maturity: str = "maturity") -> DataFrame:
    """`requests` with a `rate` column: the interpolated decimal rate, NULL without a valid curve or maturity.

    Every request row is kept exactly once (a left join with a condition that
    matches at most one segment).
    """
    m = F.col(maturity)
    s = broadcast_if_small(
        segs.select(*[F.col(c).alias(f"_s_{c}") if c in CURVE_KEY else F.col(c) for c in segs.columns])
    )
    cond = [requests[c] == s[f"_s_{c}"] for c in CURVE_KEY] + [covers(m)]
    joined = requests.join(s, on=cond[0] & cond[1] & cond[2], how="left")
    rate = (F.col("r1") + (F.col("r2") - F.col("r1")) / (F.col("t2") - F.col("t1")) * (m - F.col("t1"))) / 100
    return joined.select(*requests.columns, rate.alias("rate"))


def grid_requests(knots: DataFrame, grid: Sequence[int] = STANDARD_GRID) -> DataFrame:
    """(curve_id, as_of, maturity) for every valid curve and grid maturity (an explode of the grid)."""
    curves = valid_knots(knots).select(*CURVE_KEY).distinct()
    return curves.withColumn("maturity", F.explode(F.array(*[F.lit(int(g)).cast("bigint") for g in grid])))


def reject_reasons(requests: DataFrame, knots: DataFrame) -> DataFrame:
    """Each request that gets no rate, with the first reason that applies.

    null_maturity, unknown_curve (no knot row has that curve_id),
    no_curve_on_date (no knot row for that curve_id on as_of) or invalid_curve.
    """
    ids = broadcast_if_small(knots.select(F.col("curve_id").alias("_id")).distinct())
    status = broadcast_if_small(
        curve_status(knots).select(F.col("curve_id").alias("_cid"), F.col("as_of").alias("_asof"), "status")
    )
    r = requests.join(ids, requests["curve_id"] == ids["_id"], "left")
    r = r.join(status, (r["curve_id"] == status["_cid"]) & (r["as_of"] == status["_asof"]), "left")
    reason = (
        F.when(F.col("maturity").isNull(), F.lit("null_maturity"))
        .when(F.col("_id").isNull(), F.lit("unknown_curve"))
        .when(F.col("status").isNull(), F.lit("no_curve_on_date"))
        .when(F.col("status") != "ok", F.lit("invalid_curve"))
    )
    return r.select("request_id", "curve_id", "as_of", reason.alias("reason")).where(F.col("reason").isNotNull())
