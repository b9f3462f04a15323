"""Column expressions shared by the operators and jobs: dates, text, numbers and lookups."""

from fundmart.functions.dates import (
    calendar_columns,
    month_start,
    parse_date,
    parse_month,
    weekday_monday0,
    year_month_text,
)
from fundmart.functions.numeric import (
    exact_decimal,
    is_missing_number,
    is_valid_price,
    lenient_double,
    round_mean,
    round_ratio,
    round_sum,
    safe_ratio,
)
from fundmart.functions.text import first_chars, lookup, normalize_label, strip_ws, words

__all__ = [
    "calendar_columns",
    "exact_decimal",
    "first_chars",
    "is_missing_number",
    "is_valid_price",
    "lenient_double",
    "lookup",
    "month_start",
    "normalize_label",
    "parse_date",
    "parse_month",
    "round_mean",
    "round_ratio",
    "round_sum",
    "safe_ratio",
    "strip_ws",
    "weekday_monday0",
    "words",
    "year_month_text",
]
