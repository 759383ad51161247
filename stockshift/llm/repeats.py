"""Removal of passages that recur anywhere in the corpus, with Aho-Corasick automata.

A passage is ``window`` consecutive words.  Documents are dealt into buckets of a few
megabytes, and three steps run over them:

1. Candidates.  Each window names the smallest hash among its short word runs.  A
   window can only recur if that value does.
2. Confirmation.  Windows with a recurring value are counted over the whole corpus,
   once for each bucket, so a passage that is everywhere counts a few times only.
3. Location.  Each bucket compiles an automaton of the recurring passages that occur
   in it.  It streams its documents through it and marks the words of every occurrence.

A passage is five codes, one for each fifth of its words, and an automaton reads a
document once for each offset of these fifths.  The codes hold 105 bits of hash when
passages are counted and 70 when they are located within a bucket, so different passages
are not confused.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockshift.llm.hashing import gram_hashes, sliding, span_hashes

TILES = 5
_BUCKET_BYTES = 4 << 20
_CODES = (1 << 21) - 1


class _Bucket:
    """The words of many texts in one buffer, with the hashes of their word runs."""

    def __init__(self, texts: pd.Series, window: int):
        split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
        self.window, self.tile = window, window // TILES
        self.joined = b" ".join(b" ".join(words) for words in split if words)
        self.last = np.cumsum([len(words) for words in split])
        self.first = np.concatenate([[0], self.last[:-1]]).astype(np.int64)
        buf = np.frombuffer(self.joined, np.uint8)
        gaps = np.flatnonzero(buf == 32)
        self.starts, self.ends = np.concatenate([[0], gaps + 1]), np.append(gaps, len(buf))
        n = int(self.last[-1])
        self.room = np.repeat(self.last, self.last - self.first) - np.arange(n)  # words up to the end of the document
        words = span_hashes(buf, self.starts, self.ends)[0] if n else np.empty(0, np.uint64)
        self.tiles = gram_hashes(words, self.tile)
        self.inside = self.room[: len(self.tiles)] >= self.tile

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The smallest tile hash of each window (zero if it leaves its document), and all tiles that are the smallest of one."""
        width = self.window - self.tile + 1
        lowest = sliding(np.minimum, self.tiles, width)
        lowest = np.where(self.room[: len(lowest)] >= self.window, lowest, np.uint64(0))
        if not len(lowest):
            return lowest, lowest
        around = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
        return lowest, self.tiles[(sliding(np.maximum, around, width) == self.tiles) & self.inside]

    def codes(self) -> np.ndarray:
        return np.where(self.inside, self.tiles % np.uint64(_CODES) + np.uint64(1), np.uint64(0)).astype(np.uint64)


def _counted(low: np.ndarray, high: np.ndarray, often: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (low, high) pairs, and whether each occurs twice or is marked as ``often``."""
    order = np.lexsort((high, low))
    low, high = low[order], high[order]
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    at = np.flatnonzero(new)
    repeated = np.diff(np.append(at, len(low))) > 1
    if often is not None and len(at):
        repeated |= np.logical_or.reduceat(often[order], at)
    return low[at], high[at], repeated


_KEYS = "shard int, bucket int, low binary, high binary, often binary"


def _dealt(bucket: int, low: np.ndarray, high: np.ndarray, shards: int) -> pd.DataFrame:
    """The distinct keys of one bucket, packed into one row for each shard that gets some."""
    low, high, often = _counted(low, high)
    shard = (low ^ (low >> np.uint64(32))) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order])) + 1 if len(order) else []
    parts = [p for p in np.split(order, cuts) if len(p)]
    return pd.DataFrame({"shard": [int(shard[p[0]]) for p in parts], "bucket": bucket, "low": [low[p].tobytes() for p in parts],
                         "high": [high[p].tobytes() for p in parts], "often": [often[p].tobytes() for p in parts]})


def _recurring(keys: DataFrame) -> DataFrame:
    """For each bucket, those of its keys that occur at least twice in the corpus: bucket, low, high."""
    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        low, high, often = (np.frombuffer(b"".join(rows[c]), t) for c, t in (("low", "<u8"), ("high", "<u8"), ("often", "?")))
        each = rows["low"].map(len).to_numpy() // 8
        found_low, found_high, repeated = _counted(low, high, often)
        same = np.searchsorted(found_low, low)
        while True:  # step over pairs that share the first half only
            off = found_high[same] != high
            if not off.any():
                break
            same = same + off
        kept, owner = repeated[same], np.repeat(np.arange(len(rows)), each)
        low, high, owner = low[kept], high[kept], owner[kept]
        cuts = np.searchsorted(owner, np.arange(len(rows) + 1))
        parts = [(int(b), low[i:j].tobytes(), high[i:j].tobytes()) for b, i, j in zip(rows["bucket"], cuts[:-1], cuts[1:]) if j > i]
        return pd.DataFrame(parts, columns=["bucket", "low", "high"])

    return keys.groupBy("shard").applyInPandas(shard, "bucket int, low binary, high binary")


def _u8(blobs: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), "<u8")


def _letters(codes: np.ndarray) -> str:
    """Two letters for each code, from an alphabet of 128, since automata search a node's letters one by one."""
    return np.stack([codes & np.uint64(127), codes >> np.uint64(7) & np.uint64(127)], axis=-1).astype(np.uint8).tobytes().decode("ascii")


def _occurrences(bucket: _Bucket, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """First words of all windows that are one of the packed passages."""
    text = _letters(np.stack([low, low >> np.uint64(21), low >> np.uint64(42), high, high >> np.uint64(21)], axis=1))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for i in range(0, len(text), 2 * TILES):
        automaton.add_word(text[i : i + 2 * TILES])
    if not len(automaton):
        return np.empty(0, np.int64)
    automaton.make_automaton()
    codes, found = bucket.codes(), []
    for offset in range(bucket.tile):
        ends = np.fromiter((end for end, _ in automaton.iter(_letters(codes[offset :: bucket.tile])) if end % 2), np.int64)
        found.append(offset + bucket.tile * (ends // 2 - TILES + 1))
    starts = np.concatenate(found)
    return starts[bucket.room[starts] >= bucket.window]


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept (the other words, joined by one space).

    Each word goes that lies in a window whose words also start anywhere else, in the
    same document too.  Words are separated by ASCII white space.  ``window`` is a
    multiple of five.  A missing text has no words; copies of a row are documents of
    their own, so they repeat each other.
    """
    if window % TILES or window <= 0:
        raise ValueError(f"window must be a multiple of {TILES}")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size // _BUCKET_BYTES) + 1
    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)).cast("int").alias("bucket")
    # Ids travel as text, because pandas turns whole numbers with gaps into floats.
    dealt = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", bucket).repartition(buckets, "bucket")

    def candidates(rows: pd.DataFrame) -> pd.DataFrame:
        chosen = _Bucket(rows["text"], window).anchors()[1]
        return _dealt(int(rows["bucket"].iloc[0]), chosen, np.zeros_like(chosen), buckets)

    def passages(rows: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or values.empty:
            return pd.DataFrame(columns=["shard", "bucket", "low", "high", "often"])
        bucket, wanted = _Bucket(rows["text"], window), np.sort(_u8(values["low"]))
        lowest = bucket.anchors()[0]
        near = np.minimum(np.searchsorted(wanted, lowest), len(wanted) - 1)
        at, tile, codes = np.flatnonzero((wanted[near] == lowest) & (lowest > 0)), bucket.tile, bucket.codes()
        c = [codes[at + i * tile] for i in range(TILES)]
        return _dealt(int(rows["bucket"].iloc[0]), c[0] | c[1] << np.uint64(21) | c[2] << np.uint64(42), c[3] | c[4] << np.uint64(21), buckets)

    def removed(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        bucket = _Bucket(rows["text"], window)
        n = int(bucket.last[-1])
        change = np.zeros(n + 1, np.int32)
        if len(found):
            starts = _occurrences(bucket, _u8(found["low"]), _u8(found["high"]))
            np.add.at(change, starts, 1)
            np.add.at(change, starts + window, -1)
        kept = np.cumsum(change[:n]) == 0
        texts = []
        for first, last in zip(bucket.first.tolist(), bucket.last.tolist()):
            turns = np.flatnonzero(np.diff(np.concatenate([[0], kept[first:last].view(np.int8), [0]])))
            runs = (bucket.joined[bucket.starts[first + a] : bucket.ends[first + b - 1]] for a, b in zip(turns[::2].tolist(), turns[1::2].tolist()))
            texts.append(b" ".join(runs).decode("utf-8", "surrogatepass"))
        total = np.concatenate([[0], np.cumsum(~kept)])
        return pd.DataFrame({"doc_id": rows["doc_id"], "n_words": bucket.last - bucket.first,
                             "n_removed": total[bucket.last] - total[bucket.first], "kept": texts})

    groups = dealt.groupBy("bucket")
    values = _recurring(groups.applyInPandas(candidates, _KEYS))
    found = _recurring(groups.cogroup(values.groupBy("bucket")).applyInPandas(passages, _KEYS))
    out = groups.cogroup(found.groupBy("bucket")).applyInPandas(removed, "doc_id string, n_words long, n_removed long, kept string")
    return out.withColumn("doc_id", F.col("doc_id").cast("long"))
