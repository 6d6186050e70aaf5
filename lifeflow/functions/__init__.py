"""Column expressions shared by the jobs: text, dates and money.

Each function takes and returns a ``Column`` built from Spark built-ins, so it
stays inside whole-stage code generation and never calls into Python per row.
"""

from lifeflow.functions.dates import (
    month_start,
    parse_text_date,
    parse_text_timestamp,
    readable_text_timestamp,
    utc_date,
    utc_midnight,
    whole_years_between,
)
from lifeflow.functions.money import round_half_up_cents, to_money
from lifeflow.functions.text import (
    clean_code,
    default_zero,
    map_exact,
    null_if_blank_code,
    null_if_sentinel,
    title_case_words,
    trim_lower,
)

__all__ = [
    "clean_code",
    "default_zero",
    "map_exact",
    "month_start",
    "null_if_blank_code",
    "null_if_sentinel",
    "parse_text_date",
    "parse_text_timestamp",
    "readable_text_timestamp",
    "round_half_up_cents",
    "title_case_words",
    "to_money",
    "trim_lower",
    "utc_date",
    "utc_midnight",
    "whole_years_between",
]
