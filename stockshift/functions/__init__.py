"""Column expressions shared by the operators; all are built-in Spark functions."""

from stockshift.functions.text import (
    ascii_digits,
    code_to_long,
    trimmed_code_to_long,
    strip_white,
    literal_remove,
    first_match,
    spread_null_key,
)
from stockshift.functions.nested import sort_key, sorted_collect
from stockshift.functions.dates import at_midnight, day_month, base64_plain, ntz_literal

__all__ = [
    "ascii_digits",
    "code_to_long",
    "trimmed_code_to_long",
    "strip_white",
    "literal_remove",
    "first_match",
    "sort_key",
    "sorted_collect",
    "at_midnight",
    "day_month",
    "base64_plain",
    "ntz_literal",
    "spread_null_key",
]
