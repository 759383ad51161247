"""Ordered, NULL-keeping collection of nested lines.

``collect_list`` drops NULL values and has no defined order.  Wrapping each
value in a struct that starts with explicit sort keys keeps NULLs and lets
``array_sort`` put the elements in a stable order; a final ``transform``
drops the keys again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sort_key(cols: Sequence, nulls_last: bool = True) -> list[Column]:
    """Sort-key fields: for each column a NULL flag, then the value.

    With the flag first, NULLs sort last (or first) whatever the engine's
    own NULL ordering for struct fields is.
    """
    out = []
    for i, c in enumerate(cols):
        c = F.col(c) if isinstance(c, str) else c
        flag = c.isNull() if nulls_last else c.isNotNull()
        out.append(flag.alias(f"_k{i}n"))
        out.append(c.alias(f"_k{i}"))
    return out


def sorted_collect(order_cols: Sequence, value: Column, nulls_last: bool = True) -> Column:
    """Aggregate: array of ``value`` ordered by ``order_cols``, NULL values kept."""
    keyed = F.struct(F.struct(*sort_key(order_cols, nulls_last)).alias("k"), value.alias("v"))
    return F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["v"])
