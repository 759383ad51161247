"""Benchmark passages inside training documents, by winnowing.

A window is ``window`` consecutive words.  Its fingerprint is the smallest hash
among the k-word runs inside it, so two equal windows always have equal
fingerprints, and neighbouring windows mostly share theirs.  Documents that share
no fingerprint with the benchmark are done after one join of a few distinct
values per document.  In the others, each window that meets a benchmark
fingerprint is compared word by word, and its words are marked.

Everything here is DataFrame expressions and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockshift.llm.tables import LOWER_FROM, LOWER_TO, saved, same_document, text_key

_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased; none for a missing text."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), LOWER_FROM, LOWER_TO), _BETWEEN), lambda w: w != "")


def windows(rows: DataFrame, window: int, k: int, with_words: bool) -> DataFrame:
    """One row per window of ``tokens``: the other columns, ``at`` (first word), ``fingerprint`` and, if asked, its ``words``.

    Words are hashed once.  The runs and their minimum are plain column expressions
    over one row per word, which Spark compiles.
    """
    others = [c for c in rows.columns if c != "tokens"]
    hashed = rows.withColumn("hashes", F.transform("tokens", lambda w: F.xxhash64(w)))
    placed = hashed.select(*others, *["tokens"][: int(with_words)], "hashes", F.posexplode("hashes").alias("at", "own"))
    runs = [F.xxhash64(*[F.get("hashes", F.col("at") + i + j) for j in range(k)]) for i in range(window - k + 1)]
    fingerprint = (F.least(*runs) if len(runs) > 1 else runs[0]).alias("fingerprint")
    text = [F.slice("tokens", F.col("at") + 1, window).alias("words")] if with_words else []
    return placed.filter(F.col("at") <= F.size("hashes") - window).select(*others, "at", fingerprint, *text)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 5) -> DataFrame:
    """One row per document: doc_id, text_key, n_words, n_hit, items (sorted item ids as text).

    ``n_hit`` counts the words inside any occurrence of a benchmark window.  An item
    with fewer words than ``window`` is one shorter window; one without words has none.
    Missing texts have no words.  Rows that repeat id and text get equal results.
    """
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    tokenised = lambda rows: rows.select("doc_id", "text_key", words(F.col("text")).alias("tokens"))
    items = benchmark.select("item_id", words(F.col("text")).alias("tokens")).filter(F.size("tokens") > 0).withColumn("length", F.least(F.size("tokens"), F.lit(window)))
    hits, owners = [], []
    for length in sorted(r[0] for r in items.select("length").distinct().collect()):  # at most ``window`` numbers
        run = min(k, length)
        wanted = saved(windows(items.filter(F.col("length") == length), length, run, True).select("item_id", "fingerprint", "words").distinct(), "benchmark-windows")
        owners.append(wanted)
        passages = saved(wanted.select("fingerprint", "words").distinct(), "benchmark-passages")  # a plain table, so Spark can split a frequent passage
        prints = passages.select("fingerprint").distinct()
        shared = windows(tokenised(texts), length, run, False).join(prints, "fingerprint", "left_semi").select("doc_id", "text_key").distinct()
        shared = saved(shared, "contamination-candidates")
        near = texts.join(shared, same_document(texts, shared), "left_semi").dropDuplicates(["doc_id", "text_key"])
        found = windows(tokenised(near), length, run, True).join(passages, ["fingerprint", "words"], "left_semi")
        hits.append(found.select("doc_id", "text_key", "at", "words"))
    counted = tokenised(texts).select("doc_id", "text_key", F.size("tokens").cast("long").alias("n_words"))
    nothing = F.array().cast("array<string>")
    if not hits:
        return counted.select("*", F.lit(0).cast("long").alias("n_hit"), nothing.alias("items"))
    hit = saved(reduce(DataFrame.union, hits), "contamination-hits")
    covered = hit.select("doc_id", "text_key", F.explode(F.sequence("at", F.col("at") + F.size("words") - 1)).alias("word")).distinct()
    named = hit.select("doc_id", "text_key", "words").distinct().join(reduce(DataFrame.union, owners).select("item_id", "words").distinct(), "words")
    marks = (covered.groupBy("doc_id", "text_key").agg(F.count("*").alias("n_hit"), F.lit(None).cast("array<string>").alias("items"))
             .union(named.groupBy("doc_id", "text_key").agg(F.lit(None).cast("long"), F.array_sort(F.collect_set(F.col("item_id").cast("string")))))
             .groupBy("doc_id", "text_key").agg(F.max("n_hit").alias("n_hit"), F.max("items").alias("items")))
    return counted.join(marks, same_document(counted, marks), "left").select(
        counted["doc_id"], counted["text_key"], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", nothing).alias("items"))
