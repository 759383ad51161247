"""Date and binary helpers with the ERP's text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def at_midnight(c) -> Column:
    """A DATE as a TIMESTAMP_NTZ at 00:00."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("timestamp_ntz")


def day_month(c, pattern: str) -> Column:
    """date_format with an explicit pattern (``dd/MM``, ``dd/MM/yy``, ``dd/MMM`` ...)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, pattern)


def base64_plain(c) -> Column:
    """Standard base64 with padding and without the MIME line breaks."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.base64(c), "[\r\n]", "")


def ntz_literal(value) -> Column:
    """A wall-clock TIMESTAMP_NTZ literal, independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
