"""Column expressions shared by the jobs: text normalisation, keys, dates and safe arithmetic."""

from tarmac.functions.text import normalize, alphanumeric, airline_key, strip_suffix, joined_label
from tarmac.functions.dates import (
    parse_start_date,
    try_parse_start_date,
    period_year,
    period_month,
    month_index,
    index_to_period,
    month_label,
    month_start,
)
from tarmac.functions.numeric import safe_divide, in_millions, round_half_away, null_non_finite, surrogate_key

__all__ = [
    "normalize",
    "alphanumeric",
    "airline_key",
    "strip_suffix",
    "joined_label",
    "parse_start_date",
    "try_parse_start_date",
    "period_year",
    "period_month",
    "month_index",
    "index_to_period",
    "month_label",
    "month_start",
    "safe_divide",
    "in_millions",
    "round_half_away",
    "null_non_finite",
    "surrogate_key",
]
