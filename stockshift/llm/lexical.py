"""Ranked search by terms over bit-sliced Bloom signatures.

The index holds documents in blocks.  Each document has a Bloom signature of its terms
and of how often they occur, in steps: once, twice, three times and so on.  A block stores
signatures as slices: one bitmap over its documents for each signature bit.  The slices of
a term, taken together, show every document that holds it so often, and a few that don't.
So weighted sums over slices are upper bounds of scores.

A search takes the documents with the highest bounds, scores them from their texts, and so
learns a score that the last hit must reach.  It then scores every document whose
bound reaches it.  No other document can be among the hits.

Scores are integers, like BM25 with k1 = 1.2 and b = 0.25.  For a term in ``df`` of ``N``
documents, w = floor(1000 ln((2N + 2) / (2df + 1))).  A document of ``n`` terms has
m = 75 + 25 n N div L, with ``L`` terms in all documents.  Each query term that occurs
``tf`` times adds w (10^9 tf div (1000 tf + 12 m)).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stockshift.llm.hashing import mix, span_hashes
from stockshift.llm.tables import LOWER_FROM, LOWER_TO, is_document, saved, text_key

BLOCK_DOCS = 2048
BLOCK_BYTES = 4 << 20
QUERIES_AT_ONCE = 256
TERMS_AT_ONCE = 512
STEPS = np.array([1, 2, 3, 4, 5, 6, 8, 10, 13, 17, 22, 30, 45, 70, 120, 250, 1000])
_HASHES = 7
_BITS_PER_ENTRY = 12
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")
_IS_TERM = np.isin(np.arange(256), [*range(48, 58), *range(97, 123), *range(128, 256)])
_BLOCK = "doc_ids array<long>, text_keys array<long>, sizes array<long>, width long, slices binary, terms array<string>, holders array<long>"


class SearchIndex(NamedTuple):
    blocks: DataFrame  # document ids, sizes and signature slices
    terms: DataFrame  # term, df
    docs: int  # documents with a term
    size: int  # terms of all documents


def _lowered(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").lower()  # bytes.lower changes A-Z only


def _rows_of(hashes: np.ndarray, step: np.ndarray | int, width: int) -> np.ndarray:
    """The slices that an entry (term hash and step) sets, one column for each hash function."""
    seed = mix(hashes + np.uint64(0x9E3779B97F4A7C15) * np.asarray(step + 1, np.uint64))
    return np.stack([mix(seed + np.uint64(i)) % np.uint64(width) for i in range(_HASHES)], axis=-1).astype(np.int64)


def _slices(owner: np.ndarray, hashes: np.ndarray, counts: np.ndarray, docs: int) -> tuple[int, bytes]:
    """Number of slices, and their bitmaps; (owner, hash) pairs come with their counts."""
    steps = np.searchsorted(STEPS, counts, "right")
    entry = np.repeat(np.arange(len(owner)), steps)
    step = np.arange(len(entry)) - np.repeat(np.cumsum(steps) - steps, steps)
    fullest = int(np.bincount(owner, steps, docs).max()) if len(owner) else 0
    width = max(64, _BITS_PER_ENTRY * fullest)
    bits = np.zeros((width, -(-docs // 8) * 8), np.uint8)
    for rows in _rows_of(hashes[entry], step, width).T:
        bits[rows, owner[entry]] = 1
    return width, np.packbits(bits, axis=1, bitorder="little").tobytes()


def _index_blocks(doc_ids: list, keys: list, texts: list[bytes]) -> Iterator[tuple]:
    """Rows of ``_BLOCK``.  Documents with about as many entries share one, so long ones don't widen the others' signatures."""
    buf = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], _IS_TERM[buf], [False]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    owner = np.searchsorted(np.cumsum([0, *[len(t) + 1 for t in texts]]), starts, "right") - 1
    sizes = np.bincount(owner, minlength=len(texts))
    hashes = span_hashes(buf, starts, ends)[0] if len(starts) else np.empty(0, np.uint64)
    order = np.lexsort((hashes, owner))
    new = np.append(True, (np.diff(owner[order]) != 0) | (np.diff(hashes[order]) != 0))[: len(order)]
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(order)))
    owner, hashes, spelled = owner[order][first], hashes[order][first], order[first]
    _, at, holders = np.unique(hashes, return_index=True, return_counts=True)
    data = buf.tobytes()
    terms = [data[a:b].decode("utf-8", "replace") for a, b in zip(starts[spelled[at]].tolist(), ends[spelled[at]].tolist())]
    entries = np.bincount(owner, np.searchsorted(STEPS, counts, "right"), len(texts))
    kinds = np.ceil(np.log2(np.maximum(entries, 32))).astype(int)
    for kind in np.unique(kinds[sizes > 0]):
        chosen = np.flatnonzero((kinds == kind) & (sizes > 0))
        place = np.full(len(texts), -1)
        place[chosen] = np.arange(len(chosen))
        mine = place[owner] >= 0
        width, slices = _slices(place[owner[mine]], hashes[mine], counts[mine], len(chosen))
        yield [doc_ids[i] for i in chosen], [keys[i] for i in chosen], sizes[chosen].tolist(), width, slices, terms, holders.tolist()
        terms, holders = [], np.empty(0, int)


def build_index(docs: DataFrame) -> SearchIndex:
    """Index ``docs`` (doc_id, text) by terms: runs of letters, digits and characters beyond ASCII, A-Z as a-z.

    Documents without a term are not indexed.  Rows that repeat an id are documents of their own.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (*[pa.list_(pa.int64())] * 3, pa.int64(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.int64()))
        names = [column.split()[0] for column in _BLOCK.split(", ")]
        ids, keys, texts, size = [], [], [], 0
        packed = lambda: (pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names) for row in _index_blocks(ids, keys, texts))
        for batch in batches:
            for doc_id, key, text in zip(*[batch[name] for name in ("doc_id", "text_key", "text")]):
                ids.append(doc_id.as_py()), keys.append(key.as_py()), texts.append(_lowered(text.as_py()))
                size += len(texts[-1])
                if len(ids) == BLOCK_DOCS or size >= BLOCK_BYTES:
                    yield from packed()
                    ids, keys, texts, size = [], [], [], 0
        yield from packed()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key"), "text")
    found = saved(rows.mapInArrow(blocks, _BLOCK), "search-index")
    total = found.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    terms = found.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.holders").alias("df"))
    return SearchIndex(found.drop("terms", "holders"), saved(terms, "search-terms"), total[0] or 0, total[1] or 0)


class _Queries(NamedTuple):
    """A block of queries: (query, term, weight) triples in the order of terms, and the score that a hit must reach."""

    ids: list[tuple[int | None, int]]
    terms: list[bytes]
    hashes: np.ndarray
    query: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    floor: np.ndarray


def _query_block(rows: list, docs: int) -> _Queries:
    """Queries from rows of item_id, item_key, term, times and df."""
    ids = sorted({(r.item_id, r.item_key) for r in rows}, key=str)
    terms = sorted({r.term.encode("utf-8", "surrogatepass") for r in rows})
    number, place = {q: i for i, q in enumerate(ids)}, {t: i for i, t in enumerate(terms)}
    triples = sorted((place[r.term.encode("utf-8", "surrogatepass")], number[r.item_id, r.item_key],
                      r.times * math.floor(1000 * math.log((2 * docs + 2) / (2 * r.df + 1)))) for r in rows)
    term, query, weight = (np.array(column) for column in zip(*triples))
    ends = np.cumsum([len(t) + 1 for t in terms]) - 1
    buf = np.frombuffer(b"\n".join([*terms, b""]), np.uint8)
    return _Queries(ids, terms, span_hashes(buf, np.append(0, ends[:-1] + 1), ends)[0], query, term, weight, np.ones(len(ids)))


def _length_factors(sizes: list[int], docs: int, size: int) -> np.ndarray:
    return np.array([75 + 25 * n * docs // size for n in sizes], np.int64)


def _bounds(queries: _Queries, sizes: list[int], width: int, slices: bytes, docs: int, size: int) -> np.ndarray:
    """Upper bound of each query's score (rows) in each document of an index block (columns)."""
    grid = np.frombuffer(slices, np.uint8).reshape(width, -1)
    factors, most = _length_factors(sizes, docs, size), np.append(STEPS - 1, 0)[:-1]
    gains = np.array([np.int64(10**9) * tf // (1000 * tf + 12 * factors) for tf in most] + [np.full(len(sizes), 10**6)], float)
    total = np.zeros((len(queries.ids), len(sizes)))
    for begin in range(0, len(queries.terms), TERMS_AT_ONCE):
        hashes = queries.hashes[begin : begin + TERMS_AT_ONCE]
        level = np.zeros((len(hashes), len(sizes)), np.int64)
        left, held = np.arange(len(hashes)), np.full((len(hashes), grid.shape[1]), 255, np.uint8)
        for step in range(len(STEPS)):
            held &= np.bitwise_and.reduce(grid[_rows_of(hashes[left], step, width)], axis=1)
            some = held.any(axis=1)
            left, held = left[some], held[some]
            if not len(left):
                break
            level[left] += np.unpackbits(held, axis=1, bitorder="little")[:, : len(sizes)]
        lo, hi = np.searchsorted(queries.term, [begin, begin + len(hashes)])
        weights = np.zeros((len(queries.ids), len(hashes)))
        weights[queries.query[lo:hi], queries.term[lo:hi] - begin] = queries.weight[lo:hi]
        total += weights @ gains[level, np.arange(len(sizes))]  # whole numbers below 2^53, so exact
    return total


def _promising(index: SearchIndex, queries: _Queries, most: int | None) -> DataFrame:
    """(query, doc_id, text_key, bound) of documents whose bound reaches the query's floor; with ``most``, each task's highest only."""
    count, size = index.docs, index.size

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = []
        for batch in batches:
            for block in batch.itertuples(index=False):
                bounds = _bounds(queries, block.sizes, block.width, block.slices, count, size)
                query, doc = np.nonzero(bounds >= queries.floor[:, None])
                rows = pd.DataFrame({"query": query, "doc_id": pd.array(block.doc_ids, "Int64")[doc], "text_key": block.text_keys[doc], "bound": bounds[query, doc]})
                if most is None:
                    yield rows
                else:
                    best = [pd.concat([*best, rows]).sort_values("bound", ascending=False, kind="stable").groupby("query").head(most)]
        yield from best

    return index.blocks.mapInPandas(found, "query int, doc_id long, text_key long, bound double")


def _scores(docs: DataFrame, pairs: DataFrame, queries: _Queries, index: SearchIndex) -> DataFrame:
    """Exact score of each (query, document) pair: item_id, item_key, query, doc_id, text_key, score."""
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        begins = np.searchsorted(by_query[0], np.arange(len(queries.ids) + 1))
        wanted = [[(queries.terms[t], int(w)) for t, w in zip(by_query[1][a:b], by_query[2][a:b])] for a, b in zip(begins[:-1], begins[1:])]
        for batch in batches:
            rows = []
            for doc_id, key, text, asked in zip(batch["doc_id"], batch["text_key"], batch["text"], batch["queries"]):
                held = Counter(_TERM_BYTES.findall(_lowered(text)))
                factor = int(_length_factors([held.total()], count, size)[0])
                for query in asked:
                    score = sum(w * (10**9 * held[t] // (1000 * held[t] + 12 * factor)) for t, w in wanted[query] if t in held)
                    rows.append((*queries.ids[query], query, doc_id, key, score))
            item_ids, *others = zip(*rows) if rows else [()] * 6
            yield pd.DataFrame(dict(zip(("item_id", "item_key", "query", "doc_id", "text_key", "score"), (pd.array(item_ids, "Int64"), *others))))

    count, size, order = index.docs, index.size, np.lexsort((queries.term, queries.query))
    by_query = queries.query[order], queries.term[order], queries.weight[order]
    chosen = saved(pairs.groupBy("doc_id", "text_key").agg(F.collect_set("query").alias("queries")), "search-candidates")
    rows = docs.join(chosen, is_document(docs, chosen)).select(chosen["doc_id"], chosen["text_key"], docs["text"], "queries")
    return rows.mapInPandas(scored, "item_id long, item_key long, query int, doc_id long, text_key long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, index: SearchIndex | None = None) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``queries`` item_id and text.  Equal scores go by
    ascending doc_id.  Rows of ``queries`` that repeat both id and text are one query; those
    that share only the id are ranked apart.  Texts that are missing or have no terms find
    nothing and are not found.  Queries are taken ``QUERIES_AT_ONCE`` at a time.
    """
    index = index or build_index(docs)
    term = F.explode(F.regexp_extract_all(F.translate("text", LOWER_FROM, LOWER_TO), F.lit(_TERM), F.lit(0))).alias("term")
    asked = queries.select("item_id", "text").distinct().select(F.col("item_id").cast("long").alias("item_id"), text_key(F.col("text")).alias("item_key"), term)
    asked = saved(asked.groupBy("item_id", "item_key", "term").agg(F.count("*").alias("times")).join(index.terms, "term"), "query-terms")
    blocks = -(-asked.select("item_id", "item_key").distinct().count() // QUERIES_AT_ONCE)
    best = Window.partitionBy("item_id", "item_key").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"), "text_key")
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for number in range(blocks):
        block = _query_block(asked.filter(F.pmod(F.xxhash64("item_id", "item_key"), F.lit(blocks)) == number).collect(), index.docs) if index.docs else None
        if block is None or not block.ids:
            continue
        likely = saved(_promising(index, block, k), "search-bounds")
        place = Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id", "text_key")
        first = _scores(docs, likely.withColumn("place", F.row_number().over(place)).filter(F.col("place") <= k), block, index)
        for row in first.withColumn("place", F.row_number().over(best)).filter(F.col("place") == k).select("query", "score").collect():
            block.floor[row["query"]] = max(1, row["score"])
        exact = _scores(docs, _promising(index, block, None), block, index).filter("score > 0")
        ranked = exact.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        found = found.union(saved(ranked.select("item_id", "rank", "doc_id", "score"), "search-hits"))
    return found
