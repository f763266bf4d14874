"""Jobs over the stored zero curves and rate requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators.curves import (
    CURVE_KEY,
    STANDARD_GRID,
    curve_status,
    grid_requests,
    interpolate,
    month_end_curves,
    reject_reasons,
    segments,
)
from tickframe.sources.tables import read_stored

REQUEST_COLUMNS = ["request_id", "curve_id", "as_of", "maturity"]


def _curves(spark: SparkSession, base: str) -> DataFrame:
    return read_stored(spark, base, "zero_curves")


def _requests(spark: SparkSession, base: str) -> DataFrame:
    """Rate requests, exact repeats once."""
    return read_stored(spark, base, "rate_requests").select(*REQUEST_COLUMNS).distinct()


def curve_validation(spark: SparkSession, base: str) -> DataFrame:
    """Knot counts and usability status of every zero curve."""
    return curve_status(_curves(spark, base))


def invalid_curves(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine of curves that cannot be used for interpolation."""
    return curve_validation(spark, base).where(F.col("status") != "ok")


def curve_segments(spark: SparkSession, base: str) -> DataFrame:
    """Piecewise-linear segments of every valid zero curve."""
    return segments(_curves(spark, base))


def price_requests(requests: DataFrame, knots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(priced, rejects): one rate per request (NULL when it cannot be priced) and the reasons for NULLs."""
    priced = interpolate(requests, segments(knots))
    return priced, reject_reasons(requests, knots)


def zero_rate_lookup(spark: SparkSession, base: str) -> DataFrame:
    """The zero rate for every request by linear interpolation on its curve."""
    priced, _ = price_requests(_requests(spark, base), _curves(spark, base))
    return priced.select(*REQUEST_COLUMNS, "rate")


def rate_request_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Requests that get no zero rate, with the reason."""
    return reject_reasons(_requests(spark, base), _curves(spark, base))


def zero_rate_grid(spark: SparkSession, base: str, grid: Sequence[int] = STANDARD_GRID) -> DataFrame:
    """Every valid curve evaluated on a grid of maturities: the curve surface table."""
    knots = _curves(spark, base)
    surface = interpolate(grid_requests(knots, grid), segments(knots))
    return surface.select("curve_id", "as_of", "maturity", "rate")


def roll_down(knots: DataFrame, grid: Sequence[int] = STANDARD_GRID) -> DataFrame:
    """Per month-end curve and grid maturity: its rate, that of the month-end curve before it, and the change.

    The curve before is the last valid one of the nearest earlier month that
    has one. A curve_id's first month-end curve has none and gets no row.
    """
    ends = month_end_curves(knots)
    wanted = ends.withColumn("maturity", F.explode(F.lit(list(grid)).cast("array<bigint>")))
    rates = interpolate(wanted, segments(knots.join(ends, CURVE_KEY, "left_semi")))
    w = Window.partitionBy("curve_id", "maturity").orderBy("as_of")
    beside = rates.withColumns({"previous_as_of": F.lag("as_of").over(w), "previous_rate": F.lag("rate").over(w)})
    return beside.where(F.col("previous_as_of").isNotNull()).select(
        *CURVE_KEY, "maturity", "previous_as_of", "previous_rate", "rate", (F.col("rate") - F.col("previous_rate")).alias("change")
    )


def curve_roll_down(spark: SparkSession, base: str, grid: Sequence[int] = STANDARD_GRID) -> DataFrame:
    """How each curve's rates moved from one month's end to the next, maturity by maturity."""
    return roll_down(_curves(spark, base), grid)


_KNOTS_SQL = """
knots AS (SELECT curve_id, as_of, days, CASE WHEN isnan(rate) THEN NULL ELSE rate END AS rate FROM zero_curves),
status AS (
  SELECT curve_id, as_of, count(*) AS knots, count(*) FILTER (WHERE rate IS NULL) AS null_rates,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT days, rate FROM knots k2
                     WHERE k2.curve_id = k.curve_id AND k2.as_of = k.as_of)) AS repeated_knots,
         count(DISTINCT days) FILTER (WHERE rate IS NOT NULL) AS distinct_days,
         CASE WHEN EXISTS (SELECT 1 FROM knots k3 WHERE k3.curve_id = k.curve_id AND k3.as_of = k.as_of
                           AND k3.rate IS NOT NULL GROUP BY days HAVING count(DISTINCT rate) > 1) THEN 'conflict'
              WHEN count(DISTINCT days) FILTER (WHERE rate IS NOT NULL) < 2 THEN 'too_few' ELSE 'ok' END AS status
  FROM knots k GROUP BY curve_id, as_of
),
valid AS (
  SELECT DISTINCT k.curve_id, k.as_of, k.days, k.rate FROM knots k JOIN status s USING (curve_id, as_of)
  WHERE s.status = 'ok' AND k.rate IS NOT NULL
),
segs AS (
  SELECT * FROM (
    SELECT curve_id, as_of, row_number() OVER w AS seg_no, days AS t1, lead(days) OVER w AS t2, rate AS r1,
           lead(rate) OVER w AS r2, count(*) OVER (PARTITION BY curve_id, as_of) AS n
    FROM valid WINDOW w AS (PARTITION BY curve_id, as_of ORDER BY days)
  ) WHERE t2 IS NOT NULL
)"""

_INTERPOLATE_SQL = """
LEFT JOIN segs s ON s.curve_id = r.curve_id AND s.as_of = r.as_of
  AND ((s.t1 < r.maturity AND r.maturity <= s.t2) OR (s.seg_no = 1 AND r.maturity <= s.t1)
       OR (s.seg_no = s.n - 1 AND r.maturity > s.t2))"""

_RATE_SQL = "(s.r1 + (s.r2 - s.r1) / (s.t2 - s.t1) * (r.maturity - s.t1)) / 100"

CURVE_VALIDATION_SQL = "WITH " + _KNOTS_SQL + """
SELECT curve_id, as_of, knots, null_rates, repeated_knots, distinct_days, status FROM status"""

CURVE_SEGMENTS_SQL = "WITH " + _KNOTS_SQL + """
SELECT curve_id, as_of, seg_no, t1, t2, r1, r2, (r2 - r1) / (t2 - t1) AS slope,
       seg_no = 1 AS open_below, seg_no = n - 1 AS open_above
FROM segs"""

ZERO_RATE_LOOKUP_SQL = "WITH " + _KNOTS_SQL + f""",
requests AS (SELECT DISTINCT request_id, curve_id, as_of, maturity FROM rate_requests)
SELECT r.request_id, r.curve_id, r.as_of, r.maturity, {_RATE_SQL} AS rate
FROM requests r {_INTERPOLATE_SQL}"""

ZERO_RATE_GRID_SQL = "WITH " + _KNOTS_SQL + f""",
requests AS (
  SELECT curve_id, as_of, CAST(unnest([{", ".join(str(g) for g in STANDARD_GRID)}]) AS BIGINT) AS maturity
  FROM status WHERE status = 'ok'
)
SELECT r.curve_id, r.as_of, r.maturity, {_RATE_SQL} AS rate
FROM requests r {_INTERPOLATE_SQL}"""

CURVE_ROLL_DOWN_SQL = "WITH " + _KNOTS_SQL + f""",
ends AS (SELECT curve_id, max(as_of) AS as_of FROM status WHERE status = 'ok' GROUP BY curve_id, date_trunc('month', as_of)),
steps AS (SELECT *, lag(as_of) OVER (PARTITION BY curve_id ORDER BY as_of) AS previous_as_of FROM ends),
requests AS (SELECT *, CAST(unnest([{", ".join(str(g) for g in STANDARD_GRID)}]) AS BIGINT) AS maturity FROM ends),
rates AS (SELECT r.curve_id, r.as_of, r.maturity, {_RATE_SQL} AS rate FROM requests r {_INTERPOLATE_SQL})
SELECT n.curve_id, n.as_of, n.maturity, p.as_of AS previous_as_of, p.rate AS previous_rate, n.rate, n.rate - p.rate AS change
FROM steps JOIN rates n USING (curve_id, as_of)
JOIN rates p ON p.curve_id = steps.curve_id AND p.as_of = steps.previous_as_of AND p.maturity = n.maturity"""

RATE_REQUEST_REJECTS_SQL = "WITH " + _KNOTS_SQL + """,
requests AS (SELECT DISTINCT request_id, curve_id, as_of, maturity FROM rate_requests),
ids AS (SELECT DISTINCT curve_id FROM zero_curves),
reasons AS (
  SELECT r.request_id, r.curve_id, r.as_of,
         CASE WHEN r.maturity IS NULL THEN 'null_maturity'
              WHEN i.curve_id IS NULL THEN 'unknown_curve'
              WHEN s.status IS NULL THEN 'no_curve_on_date'
              WHEN s.status <> 'ok' THEN 'invalid_curve' END AS reason
  FROM requests r LEFT JOIN ids i ON i.curve_id = r.curve_id
  LEFT JOIN status s ON s.curve_id = r.curve_id AND s.as_of = r.as_of
)
SELECT * FROM reasons WHERE reason IS NOT NULL"""
