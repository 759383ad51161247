"""Text expressions: digit checks, code casts, white space and literal removal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_digits(c) -> Column:
    """True when the text is one or more ASCII digits (NULL stays NULL)."""
    return _col(c).rlike(r"^[0-9]+\z")


def code_to_long(c) -> Column:
    """Integer value of an all-digit code; NULL for anything else or overflow."""
    c = _col(c)
    return F.when(ascii_digits(c), c.try_cast("bigint"))


def trimmed_code_to_long(c) -> Column:
    """Integer value of a code that is all digits once surrounding blanks go."""
    return code_to_long(F.trim(_col(c)))


def strip_white(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces too)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def literal_remove(text, token) -> Column:
    """Text with every literal occurrence of token removed; text when token is ''."""
    text, token = _col(text), _col(token)
    return F.when(token == F.lit(""), text).otherwise(F.replace(text, token, F.lit("")))


def first_match(text, pattern: str) -> Column:
    """Leftmost match of a Java regular expression, '' when there is none."""
    return F.coalesce(F.regexp_extract(_col(text), pattern, 0), F.lit(""))


def spread_null_key(key, salt, numeric: bool = False) -> Column:
    """A join key whose NULLs become distinct values that match nothing.

    NULL keys never match in an equi-join, but they still hash to one
    partition; a large share of NULLs would land in one task.  Replacing each
    NULL with a per-row value (a negative number, or text starting with
    U+0000) spreads them out and keeps the join result the same.
    """
    key, salt = _col(key), _col(salt)
    if numeric:
        return F.coalesce(key, -F.abs(salt.cast("bigint")) - F.lit(1))
    return F.coalesce(key, F.concat(F.lit("\u0000"), salt.cast("string")))
