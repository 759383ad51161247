"""Intermediate tables and document keys shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockshift.sources.tables import TableStore

LOWER_FROM = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_TO = LOWER_FROM.lower()


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor, and the
    planner knows their real size.
    """
    return TableStore.fresh(df.sparkSession, label).write("rows", df)


def text_key(text: Column) -> Column:
    """Second half of a document's key, so rows that share an id but not a text stay apart."""
    return F.xxhash64(text)


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on (doc_id, text_key); missing ids match each other."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def is_document(docs: DataFrame, keys: DataFrame) -> Column:
    """Join condition between texts and ``keys`` (doc_id, text_key) found for them.

    It needs no key column beside those of ``docs``, so none of theirs can clash with it.
    """
    return docs["doc_id"].eqNullSafe(keys["doc_id"]) & (text_key(docs["text"]) == keys["text_key"])
