"""Reference SQL (DuckDB dialect) for the jobs over the quote series.

The statements restate the series rules independently of the DataFrame code:
views named after the stored tables (quotes, exchanges, ...) are the input.
Tests compare each job with its statement.
"""

from __future__ import annotations

from collections.abc import Sequence

# Price fields checked for NaN, and the tie-break order inside one file.
_DOUBLES = ["open", "high", "low", "close", "dividends", "stock_splits"]
_TIE_VALUES = ["volume", "close", "open", "high", "low", "dividends"]
_CORE = ["ticker", "date", "source_file", "open", "high", "low", "close", "volume", "dividends"]
_EXTRAS = ["stock_splits", "exchange_code", "industry_tag", "brand_name", "country"]


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in _DOUBLES else c


def dated_quotes_sql(extras: Sequence[str] = ()) -> str:
    """CTE body: quote rows with ticker, parsable row date, NaN as NULL, plus row_date and file_date."""
    cols = list(dict.fromkeys([*_CORE, *[e for e in _EXTRAS if e in extras]]))
    return f"""
SELECT * FROM (
  SELECT *,
         CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) AS row_date,
         CAST(try_strptime(regexp_extract(regexp_replace(source_file, '^.*/', ''), '(\\d{{8}})', 1), '%Y%m%d')
              AS DATE) AS file_date
  FROM (SELECT {", ".join(_clean(c) for c in cols)} FROM quotes WHERE ticker IS NOT NULL)
) WHERE row_date IS NOT NULL"""


def latest_delivery_sql(
    source: str, keys: Sequence[str] = ("ticker",), extras: Sequence[str] = (), same_file: Sequence[str] = ()
) -> str:
    """CTE body: one row per key and row_date of `source`, the latest delivery winning.

    `same_file` names the columns whose greatest values decide first between different rows of one file.
    """
    first = "".join(f"{c} DESC NULLS LAST, " for c in same_file)
    filled = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in _TIE_VALUES)
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in [*_TIE_VALUES, "date", *[e for e in _EXTRAS if e in extras]])
    part = ", ".join([*keys, "row_date"])
    return f"""
SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY {part}
            ORDER BY file_date DESC NULLS LAST, source_file DESC, {first}({filled}) DESC, {ties}) AS rn_
  FROM (SELECT DISTINCT * FROM {source})
) WHERE rn_ = 1"""


def features_sql(source: str, keys: Sequence[str] = ("ticker",)) -> str:
    """CTE body: `source` plus the nine return and volatility features per key in row-date order."""
    part = ", ".join(keys)
    ratio = "CASE WHEN {a} / nullif(previous_close, 0) > 0 THEN ln({a} / nullif(previous_close, 0)) END"
    vol = "CASE WHEN count({x}) OVER w{n} = {n} THEN stddev_samp({x}) OVER w{n} END"
    return f"""
SELECT *,
       {vol.format(x="log_return", n=21)} AS volatility_p21,
       {vol.format(x="log_return", n=60)} AS volatility_p60,
       {vol.format(x="overnight_log_ret", n=21)} AS overnight_volatility_p21,
       {vol.format(x="today_log_ret", n=21)} AS today_volatility_p21
FROM (
  SELECT *,
         (close + dividends) / nullif(previous_close, 0) - 1 AS simple_return,
         {ratio.format(a="(close + dividends)")} AS log_return,
         {ratio.format(a="(open + dividends)")} AS overnight_log_ret,
         CASE WHEN close / nullif(open, 0) > 0 THEN ln(close / nullif(open, 0)) END AS today_log_ret
  FROM (SELECT *, lag(close) OVER (PARTITION BY {part} ORDER BY row_date) AS previous_close FROM {source})
)
WINDOW w21 AS (PARTITION BY {part} ORDER BY row_date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW),
       w60 AS (PARTITION BY {part} ORDER BY row_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)"""


def series_with_features_sql(extras: Sequence[str] = (), same_file: Sequence[str] = ()) -> str:
    """WITH clause defining `dated`, `series` and `featured` over the whole quote history."""
    return f"""WITH dated AS ({dated_quotes_sql(extras)}),
series AS ({latest_delivery_sql("dated", extras=extras, same_file=same_file)}),
featured AS ({features_sql("series")})
"""


PANEL_COLUMNS_SQL = """row_date AS date, open, high, low, close, volume, ticker, industry_tag AS industry,
       dividends, stock_splits, exchange_code, source_file, previous_close, simple_return, log_return,
       volatility_p21, volatility_p60, overnight_log_ret, today_log_ret, overnight_volatility_p21,
       today_volatility_p21"""

PANEL_EXTRAS = ["stock_splits", "exchange_code", "industry_tag"]
