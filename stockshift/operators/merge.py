"""Write modes for keyed tables without a table format.

Each mode returns the next state of a table as a DataFrame; the caller writes
it as a new version.  Conflicts inside one batch are settled by an explicit
order: the first row of a key supplies inserted columns, the last supplies
updated ones.  Per-key winners come from ``min``/``max`` over a struct whose
first fields are the order, which Spark aggregates partially before the
shuffle, so a hot key never lands in one task whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockshift.functions.nested import sort_key


def winner_per_key(df: DataFrame, key: Sequence[str], order: Sequence, last: bool = False,
                   payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the first (or last) row by ``order``, NULLs last."""
    payload = list(payload) if payload is not None else [c for c in df.columns if c not in key]
    s = F.struct(F.struct(*sort_key(order)).alias("_o"), F.struct(*[F.col(c) for c in payload]).alias("_p"))
    agg = F.max(s) if last else F.min(s)
    return df.groupBy(*key).agg(agg.alias("_w")).select(*key, *[F.col(f"_w._p.{c}").alias(c) for c in payload])


def insert_ignore(target: DataFrame, rows: DataFrame, key: Sequence[str], order: Sequence) -> DataFrame:
    """Add rows whose key is new; existing rows win, and within the batch the first wins."""
    first = winner_per_key(rows, key, order)
    new = first.join(target.select(*key), list(key), "left_anti")
    return target.unionByName(new, allowMissingColumns=True)


def upsert(target: DataFrame, rows: DataFrame, key: Sequence[str], order: Sequence,
           updates: Mapping[str, str], updates_to_new: bool = True) -> DataFrame:
    """Insert new keys; on a match set only the ``updates`` columns.

    ``rows`` holds the values to insert; ``updates`` maps a target column to
    the ``rows`` column that sets it on a match.  For a key repeated in the
    batch the first row is inserted and, when ``updates_to_new``, the last
    row's update values then apply to it as well.  Matching uses markers, not
    ``coalesce``, so an update can set a column to NULL.
    """
    key = list(key)
    ins_cols = [c for c in rows.columns if c not in key]
    upd_src = sorted(set(updates.values()))
    upd_fields = [F.col(c) for c in upd_src] or [F.lit(None).alias("_none")]
    agg = rows.groupBy(*key).agg(
        F.min(F.struct(F.struct(*sort_key(order)).alias("_o"), F.struct(*[F.col(c) for c in ins_cols]).alias("_p"))).alias("_f"),
        F.max(F.struct(F.struct(*sort_key(order)).alias("_o"), F.struct(*upd_fields).alias("_p"))).alias("_l"),
        F.count(F.lit(1)).alias("_n"),
    ).withColumn("_in_s", F.lit(True))
    t = target.withColumn("_in_t", F.lit(True))
    j = t.join(agg, key, "full_outer")
    out_cols = list(dict.fromkeys(list(target.columns) + ins_cols))
    sel: list[Column] = []
    for c in out_cols:
        if c in key:
            sel.append(F.col(c))
            continue
        new_val = F.col(f"_f._p.{c}") if c in ins_cols else F.lit(None)
        if c in updates and updates_to_new:
            new_val = F.when(F.col("_n") > 1, F.col(f"_l._p.{updates[c]}")).otherwise(new_val)
        old_val = F.col(c) if c in target.columns else F.lit(None)
        if c in updates:
            old_val = F.when(F.col("_in_s").isNotNull(), F.col(f"_l._p.{updates[c]}")).otherwise(old_val)
        sel.append(F.when(F.col("_in_t").isNull(), new_val).otherwise(old_val).alias(c))
    return j.select(*sel)


def delete_where(target: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows where ``predicate`` is true; a NULL predicate keeps the row."""
    return target.filter(~F.coalesce(predicate, F.lit(False)))


def replace_where(target: DataFrame, rows: DataFrame, predicate: Column, key: Sequence[str], order: Sequence) -> DataFrame:
    """Delete a slice of the table, then insert the new rows of that slice."""
    return insert_ignore(delete_where(target, predicate), rows, key, order)


def replace_children(target: DataFrame, rows: DataFrame, parents: DataFrame, fk: str, parent_key: str = "id") -> DataFrame:
    """Replace every child row of the given parents with ``rows``."""
    keep = target.join(parents.select(F.col(parent_key).alias(fk)).distinct(), fk, "left_anti")
    return keep.unionByName(rows, allowMissingColumns=True)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select exactly the columns of ``schema`` (a StructType or DDL text), cast, NULL for missing ones."""
    if isinstance(schema, str):
        from pyspark.sql.types import _parse_datatype_string

        schema = _parse_datatype_string(schema)
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def split_rejects(rows: DataFrame, rules: Sequence[tuple[str, Column]], reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, rejects); rejects carry the first failing rule's reason.

    A rule is ``(reason, fails)``; ``fails`` NULL counts as passing.
    """
    reason = F.lit(None).cast("string")
    for name, fails in reversed(list(rules)):
        reason = F.when(F.coalesce(fails, F.lit(False)), F.lit(name)).otherwise(reason)
    tagged = rows.withColumn(reason_col, reason)
    return tagged.filter(F.col(reason_col).isNull()).drop(reason_col), tagged.filter(F.col(reason_col).isNotNull())
