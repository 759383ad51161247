"""Nearest vectors by cosine, from a multi-index over learned binary codes.

A rotation learned on a bounded sample turns each vector into a 64-bit code, one sign
per rotated axis.  Each code is filed under its four 16-bit quarters.  Two codes within
``radius`` bits of each other differ in at most a quarter of these in some quarter, so a
query that probes all values that close in each quarter meets every code within the
radius.  The vectors found are reranked by their exact cosine.

A query keeps the result only if its last neighbour is so near that a code beyond the
radius is most unlikely for anything nearer.  The other queries, whose neighbours lie
far away, go on with a wider radius.  They probe a multi-index of each block of vectors,
because a wide radius reaches too many buckets to send a query to each.  A task holds one
block and lets the queries stream past it, so its memory does not grow with their number.

Equal vectors are filed once with their smallest ids, so copies of one vector do not
crowd a bucket.  Crowded buckets are split into parts, and queries visit each part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import acos, ceil, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockshift.llm.tables import saved

_BITS = 64
_QUARTERS = 4
_BLOCK_NUMBERS = 1 << 25  # vector components that a task holds at once
_BLOCKS_AT_LEAST = 64  # blocks of a large table, so that many tasks share it
_FOUND = "query_id long, vec_id long, score double"


def learn_rotation(sample: np.ndarray, bits: int = _BITS, rounds: int = 20, seed: int = 5) -> np.ndarray:
    """Directions (dimensions x bits) whose signs keep the sample's angles, by iterative quantisation.

    Codes longer than the vectors get random directions for the remaining bits.
    """
    dims = sample.shape[1]
    draw = np.random.default_rng(seed)
    own = min(bits, dims)
    turn = np.linalg.qr(draw.normal(size=(dims, dims)))[0][:, :own]
    for _ in range(rounds if len(sample) > own else 0):
        left, _, right = np.linalg.svd(sample.T @ np.where(sample @ turn >= 0, 1.0, -1.0), full_matrices=False)
        turn = left @ right
    extra = draw.normal(size=(dims, bits - own))
    return np.concatenate([turn, extra], axis=1)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, float) for v in vectors])
    return rows / np.sqrt((rows * rows).sum(axis=1))[:, None]


def _top(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, q: np.ndarray, v: np.ndarray, k: int) -> pd.DataFrame:
    """Best ``k`` of the candidate pairs (q, v) of each query; equal scores go to the smaller id."""
    other = query_ids[q] != ids[v]
    q, v = q[other], v[other]
    score = np.concatenate([(queries[q[i : i + 65536]] * vectors[v[i : i + 65536]]).sum(axis=1) for i in range(0, len(q), 65536)] or [np.empty(0)])
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    best = rank < k
    return pd.DataFrame({"query_id": query_ids[q[best]], "vec_id": ids[v[best]], "score": score[best]})


def _probe(queries: pd.DataFrame, filed: pd.DataFrame, radius: int, k: int) -> pd.DataFrame:
    """Candidates of one index part within ``radius`` bits, as each query's best ``k``."""
    if queries.empty or filed.empty:
        return pd.DataFrame(columns=["query_id", "vec_id", "score"])
    filed = filed.sort_values("value", kind="stable", ignore_index=True)
    values, wanted = filed["value"].to_numpy(), queries["value"].to_numpy()
    first, last = np.searchsorted(values, wanted), np.searchsorted(values, wanted, "right")
    codes, asked = filed["code"].to_numpy().view(np.uint64), queries["code"].to_numpy().view(np.uint64)
    ids, vectors, query_ids = filed["vec_id"].to_numpy(), _unit(filed["embedding"]), queries["query_id"].to_numpy()
    units, out = _unit(queries["embedding"]), []
    step = 256
    for at in range(0, len(queries), step):
        sizes = (last - first)[at : at + step]
        q = np.repeat(np.arange(at, at + len(sizes)), sizes)
        v = np.arange(len(q)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[q]
        near = np.bitwise_count(codes[v] ^ asked[q]) <= radius
        out.append(_top(query_ids, units, ids, vectors, q[near], v[near], k))
    return pd.concat(out)


def _bits_for(score: float) -> float:
    """Code distance that a vector with at least this cosine is most unlikely to exceed: the mean and two deviations."""
    share = acos(max(-1.0, min(1.0, score))) / pi
    return _BITS * share + 2 * sqrt(_BITS * share * (1 - share))


def _widen(queries: pd.DataFrame, shelf: tuple[np.ndarray, np.ndarray, np.ndarray], radius: int, k: int) -> pd.DataFrame:
    """Each query's best ``k`` in one shelf of vectors (ids, codes, vectors), from the shelf's own multi-index.

    The radius grows until the last of ``k`` vectors found is so near that anything nearer
    would have been met too.  A quarter's buckets are probed through the list of its values.
    """
    ids, vectors, units = shelf[0], _unit(shelf[2]), _unit(queries["embedding"])
    codes, asked = (c.view(np.uint64) for c in (shelf[1], queries["code"].to_numpy()))
    quarters = lambda c: np.ascontiguousarray(c).view(np.uint16).reshape(-1, _QUARTERS)
    index = [np.unique(column, return_inverse=True) for column in quarters(codes).T]
    out = []
    for query_id, code, own, unit in zip(queries["query_id"].to_numpy(), asked, quarters(asked), units):
        reach = radius
        apart = [np.bitwise_count(values ^ value) for (values, _), value in zip(index, own)]
        while True:
            met = np.zeros(len(ids), bool)
            for (_, bucket), far in zip(index, apart):
                met |= (far <= reach // _QUARTERS)[bucket]
            at = np.flatnonzero(met)
            at = at[(np.bitwise_count(codes[at] ^ code) <= reach) & (ids[at] != query_id)]
            score = (vectors[at] * unit).sum(axis=1)
            last = np.partition(score, -k)[-k] if len(at) >= k else -1.0
            if reach >= min(_BITS, _bits_for(last) if len(at) >= k else _BITS):
                break
            reach = min(_BITS, ceil(_bits_for(last)) if len(at) >= k else reach + 2 * _QUARTERS)
        best = np.flatnonzero(score >= last)
        best = best[np.lexsort((ids[at[best]], -score[best]))[:k]]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at[best]], "score": score[best]}))
    return pd.concat(out)


def search_blocks(batches: Iterator[pd.DataFrame], radius: int, k: int, shelf_rows: int) -> Iterator[pd.DataFrame]:
    """Each query's best ``k`` in its block, batch by batch.

    Rows (id, code, embedding, asks, block) come by block, its vectors before its queries.
    Only the vectors are held, on shelves of about ``shelf_rows``.
    """
    number, waiting, shelves = None, [], []
    for batch in batches:
        for (block, asks), rows in batch.groupby(["block", "asks"]):
            if block != number:
                number, waiting, shelves = block, [], []
            if not asks:
                waiting.append((rows["id"].to_numpy(), rows["code"].to_numpy(), np.stack(rows["embedding"].to_list())))
            if waiting and (asks or sum(len(ids) for ids, *_ in waiting) >= shelf_rows):
                shelves.append(tuple(map(np.concatenate, zip(*waiting))))
                waiting = []
            if asks and shelves:
                found = pd.concat([_widen(rows.rename(columns={"id": "query_id"}), shelf, radius, k) for shelf in shelves])
                yield found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, radius: int = 7, max_sample: int = 5000,
            part_rows: int = 20000) -> DataFrame:
    """Each query's ``k`` nearest other rows: query_id, rank (from 1), vec_id, score (cosine).

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries among them.  Rows
    whose vector is missing, empty, zero, or holds missing or non-finite numbers take no
    part, nor do rows without an id or of another length than the smallest id's.  The rotation is
    learned on at most ``max_sample`` vectors; all are indexed.
    """
    numbers = F.col("embedding")
    usable = (F.col("vec_id").isNotNull() & numbers.isNotNull()
              & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0))
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.filter(F.coalesce(usable, F.lit(False))).select("vec_id", numbers.cast(kind).alias("embedding"), is_query.alias("asks"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_sample).select("embedding").toPandas()
    if sample.empty:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    width = int(sample["embedding"].map(len).mode()[0])
    rotation = learn_rotation(_unit(sample["embedding"][sample["embedding"].map(len) == width]))

    @F.pandas_udf("long")
    def code(embeddings: pd.Series) -> pd.Series:
        signs = _unit(embeddings) @ rotation >= 0
        return pd.Series(np.packbits(signs, axis=1, bitorder="little").view("<i8").ravel())

    rows = saved(rows.filter(F.size("embedding") == width).withColumn("code", code("embedding")), "vector-codes")
    queries = rows.filter("asks").select(F.col("vec_id").alias("query_id"), "code", "embedding").dropDuplicates(["query_id"])
    same = Window.partitionBy("code", "embedding").orderBy("vec_id")
    kept = saved(rows.select("vec_id", "code", "embedding").withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1).drop("copy"), "distinct-vectors")

    quarter = lambda i: F.shiftrightunsigned(F.col("code"), 16 * i).bitwiseAND(F.lit(0xFFFF)).cast("int")
    filed = kept.select("*", F.posexplode(F.array(*[quarter(i) for i in range(_QUARTERS)])).alias("quarter", "value"))
    parts = filed.groupBy("quarter", "value").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"))
    flips = [0] + [sum(1 << b for b in bits) for n in range(1, radius // _QUARTERS + 1) for bits in combinations(range(16), n)]
    probes = (queries.select("*", F.posexplode(F.array(*[quarter(i) for i in range(_QUARTERS)])).alias("quarter", "own"))
              .select("*", F.explode(F.array(*[F.lit(f) for f in flips])).alias("flip"))
              .withColumn("value", F.col("own").bitwiseXOR(F.col("flip"))).drop("own", "flip"))
    tasks = max(1, -(-4 * kept.count() // part_rows))
    place = lambda part: F.pmod(F.xxhash64("quarter", "value", part), F.lit(tasks)).alias("task")
    tag = F.shiftleft(F.col("quarter"), 16).bitwiseOR(F.col("value")).cast("long")
    split = filed.join(parts, ["quarter", "value"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    visits = probes.join(parts, ["quarter", "value"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    key = (tag * (1 << 24) + F.col("part")).alias("value")
    near = (visits.select("query_id", "code", "embedding", key, place("part")).groupBy("task")
            .cogroup(split.select("vec_id", "code", "embedding", key, place("part")).groupBy("task"))
            .applyInPandas(lambda q, v: _probe(q, v, radius, k), _FOUND))
    near = saved(_best(near, k), "near-neighbours")

    share = next((c / 1000 for c in range(1000) if _bits_for(c / 1000) <= radius), 1.0)
    settled = near.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("last")).filter((F.col("n") == k) & (F.col("last") >= share)).select("query_id")
    settled = saved(settled, "settled-queries")
    rest = queries.join(settled, "query_id", "left_anti")
    count = kept.count()
    blocks = max(1, -(-count * width // _BLOCK_NUMBERS), min(_BLOCKS_AT_LEAST, -(-count // part_rows)))
    held = kept.select(F.col("vec_id").alias("id"), "code", "embedding", F.lit(False).alias("asks"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    asked = rest.select(F.col("query_id").alias("id"), "code", "embedding", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    far = (held.union(asked).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "asks")
           .mapInPandas(lambda batches: search_blocks(batches, radius, k, part_rows), _FOUND))
    both = near.join(settled, "query_id", "left_semi").select("query_id", "vec_id", "score").union(far)
    return _best(both, k).select("query_id", "rank", "vec_id", "score")
