"""Column expressions shared by the operators: text, time and number rules."""

from hirepath.functions.numbers import (
    days_half_up,
    mean_days_half_up,
    plain_number,
    ratio_half_even,
    ratio_half_up,
)
from hirepath.functions.text import WHITESPACE, is_missing, strip_text
from hirepath.functions.times import (
    duration_seconds,
    is_present,
    parse_time,
    seconds_to_days,
    year_week,
)

__all__ = [
    "WHITESPACE",
    "days_half_up",
    "duration_seconds",
    "is_missing",
    "is_present",
    "mean_days_half_up",
    "parse_time",
    "plain_number",
    "ratio_half_even",
    "ratio_half_up",
    "seconds_to_days",
    "strip_text",
    "year_week",
]
