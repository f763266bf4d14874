"""Column helpers: null-safe arithmetic, date parsing and date tokens."""

from tickframe.functions.columns import (
    as_col,
    compact_date,
    date_tokens,
    file_date,
    first_eight_digits,
    log_ratio,
    nan_to_null,
    row_date,
    safe_div,
    safe_log,
    utc_instant,
    year_month_start,
)

__all__ = [
    "as_col",
    "compact_date",
    "date_tokens",
    "file_date",
    "first_eight_digits",
    "log_ratio",
    "nan_to_null",
    "row_date",
    "safe_div",
    "safe_log",
    "utc_instant",
    "year_month_start",
]
