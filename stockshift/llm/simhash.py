"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has one bit per hash bit that is set in over half of a text's
word-shingle hashes.  Fingerprints that differ in at most ``distance`` bits are
linked.  To find them, the 64 bits are cut into ``distance + 3`` blocks: a close
pair differs in at most ``distance`` of these, so it agrees on three whole blocks
and meets in the bucket of those three.  Pairs of a bucket are then verified by
their real bit distance.

A bucket with many fingerprints is not paired up.  Each of its fingerprints
names every value within half the distance of itself, and the ones that name
the same value are linked through it.  That finds the same links with rows in
proportion to the bucket's size.

Exact copies share a fingerprint and count once, so a large group of copies adds
no links.  Texts without words (missing and empty ones too) have fingerprint
zero and are linked like any other.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockshift.llm.components import connected_components
from stockshift.llm.tables import saved, text_key

_HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of one text as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    joined, last = b" ".join(words), min(shingle, len(words)) - 1
    spans = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist()))
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(spans), _HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans[at : at + _HASHES_AT_ONCE]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _neighbourhood(value: Column, free_bits: Column, reach: int) -> Column:
    """``value`` with up to ``reach`` of its ``free_bits`` flipped."""
    flips = [F.array(F.lit(0).cast("long"))]
    for _ in range(reach):
        flips.append(F.flatten(F.transform(flips[-1], lambda seen: F.transform(free_bits, lambda bit: seen.bitwiseXOR(bit)))))
    return F.transform(F.array_distinct(F.concat(*flips)), lambda flip: value.bitwiseXOR(flip))


def links(fingerprints: DataFrame, distance: int = 2, paired_up_to: int = 64) -> DataFrame:
    """Links (a, b), a < b, that connect all distinct ``fingerprint`` values within ``distance`` bits.

    Every returned pair is within ``distance``.  Buckets over ``paired_up_to``
    fingerprints return enough such pairs to connect the same groups, not all.
    An odd ``distance`` has no midpoint for every pair, so there all buckets are paired.
    """
    blocks = distance + 3
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in kept) for kept in combinations(range(blocks), 3)]
    keys = fingerprints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bucket"))
        for i, m in enumerate(masks)])).alias("k")).select("fingerprint", "k.*")
    sizes = keys.groupBy("blocks", "bucket").agg(F.count("*").alias("n")).filter("n > 1")
    shared = saved(keys.join(sizes, ["blocks", "bucket"]), "simhash-buckets")

    small = shared if distance % 2 else shared.filter(F.col("n") <= paired_up_to)
    a, b = (small.select("blocks", "bucket", F.col("fingerprint").alias(side)) for side in "ab")
    pairs = a.join(b, ["blocks", "bucket"]).filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")
    if distance % 2:
        return pairs.distinct()
    free = [F.array(*[F.lit(_signed(1 << bit)) for bit in range(64) if not m >> bit & 1]) for m in masks]
    free_bits = reduce(lambda rest, i: F.when(F.col("blocks") == i, free[i]).otherwise(rest), range(1, len(free)), free[0])
    named = (shared.filter(F.col("n") > paired_up_to)
             .select("fingerprint", F.explode(_neighbourhood(F.col("fingerprint"), free_bits, distance // 2)).alias("middle")))
    nearest = named.groupBy("middle").agg(F.min("fingerprint").alias("a"), F.collect_set("fingerprint").alias("near"))
    through = nearest.select("a", F.explode("near").alias("b")).filter("a < b")
    return pairs.union(through).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: doc_id, text_key, fingerprint (long), component_id, keep.

    ``component_id`` is the smallest doc_id of the group (missing only if no member
    has one).  ``keep`` is true for the rows of one document of each group: the one
    with the smallest id; rows that repeat both id and text are all marked.
    """
    prints = saved(docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                               fingerprint_column(F.col("text"), shingle).alias("fingerprint")), "simhash")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    distinct = saved(prints.groupBy("fingerprint").agg(first), "simhash-distinct")
    roots = connected_components(links(distinct, distance))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    leaders = grouped.groupBy("root").agg(F.min("first").alias("leader"))
    groups = saved(grouped.join(leaders, "root").select("fingerprint", "leader"), "simhash-groups")
    return prints.join(groups, "fingerprint").select(
        "doc_id", "text_key", "fingerprint", F.col("leader.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("leader.doc_id")) & (F.col("text_key") == F.col("leader.text_key"))).alias("keep"))
