"""Best-fit packing of documents into fixed-length sequences by a grouping genetic algorithm.

A solution is a list of sequences, each a list of pieces.  Crossover takes the
fullest sequences of one parent whole, drops the other parent's sequences that hold
one of their pieces, and puts the displaced pieces back by best fit.  Blocks of
pieces are solved apart from each other.  Each block evolves on several islands,
which hand their best solution to a neighbour between epochs.  A block ends as soon
as it uses the fewest sequences that its tokens allow.  The least filled sequence of
each block is then opened, and their pieces are packed again together.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockshift.llm.tables import saved
from stockshift.llm.tokens import encoder

_BLOCK_SEQUENCES = 32  # a block has tokens for about as many at least, so that few are opened again
_PIECES = "piece_key long, doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of every document with ``end_id`` after them, cut only if longer than ``capacity``.

    A missing or empty text gives one piece that holds only ``end_id``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        key = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, ids = [], []
                for doc_id, coded in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist())):
                    coded += end_id.to_bytes(4, "little")
                    for n, begin in enumerate(range(0, len(coded), 4 * capacity)):
                        piece = coded[begin : begin + 4 * capacity]
                        rows.append((key, doc_id, n, begin // 4, len(piece) // 4, zlib.crc32(piece)))
                        ids.append(piece)
                        key += 1
                columns = list(zip(*rows))
                offsets = np.concatenate([[0], np.cumsum(columns[4])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns, types), lists],
                                                 ["piece_key", "doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, _PIECES)


class _Bins:
    """Sequences under construction, with the open ones found by the room they have left."""

    def __init__(self, capacity: int):
        self.bins, self._by_room, self._mask, self._capacity = [], {}, 0, capacity

    def add(self, items: list[int], room: int) -> None:
        self.bins.append(items)
        self._by_room.setdefault(room, []).append(len(self.bins) - 1)
        self._mask |= 1 << room

    def best_fit(self, item: int, size: int) -> None:
        """Put the item where it leaves the least room, or in a new sequence."""
        fitting = self._mask >> size
        if not fitting:
            return self.add([item], self._capacity - size)
        room = size + (fitting & -fitting).bit_length() - 1
        stack = self._by_room[room]
        chosen = stack.pop()
        if not stack:
            self._mask ^= 1 << room
        self.bins[chosen].append(item)
        self._by_room.setdefault(room - size, []).append(chosen)
        self._mask |= 1 << (room - size)


def _fill(order, sizes, capacity: int, whole=()) -> list[list[int]]:
    packed = _Bins(capacity)
    for items in whole:
        packed.add(list(items), capacity - sum(sizes[i] for i in items))
    for i in order:
        packed.best_fit(i, sizes[i])
    return packed.bins


def evolve(sizes: list[int], capacity: int, seed: int = 0, guest: list[list[int]] | None = None,
           population: int = 6, generations: int = 12) -> list[list[int]]:
    """Bins of item numbers, as few as found; sizes are from 1 to ``capacity``."""
    draw, fewest = random.Random(seed), -(-sum(sizes) // capacity)
    worth = lambda bins: (len(bins), -sum(sum(sizes[i] for i in b) ** 2 for b in bins))
    by_size = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    herd = [_fill(by_size, sizes, capacity)] + ([guest] if guest else [])
    while len(herd) < population and min(map(len, herd)) > fewest:
        herd.append(_fill(sorted(by_size, key=lambda i: -sizes[i] * draw.uniform(0.7, 1.3)), sizes, capacity))
    for _ in range(generations):
        herd.sort(key=worth)
        if len(herd[0]) <= fewest:
            break
        giver, taker = draw.sample(herd[: max(2, population // 2)], 2)
        full = sorted(giver, key=lambda b: -sum(sizes[i] for i in b))[: max(1, int(len(giver) * draw.uniform(0.3, 0.8)))]
        taken = {i for b in full for i in b}
        kept = [b for b in taker if taken.isdisjoint(b)]
        placed = taken.union(*kept)
        child = _fill([i for i in by_size if i not in placed], sizes, capacity, full + kept)
        herd = [*herd[: population - 1], child]
    return min(herd, key=worth)


def _solve(rows: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """Each island's best solution of each block: adds bin and the block's count of bins."""
    def island(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("piece_key", ignore_index=True)
        guest = [list(v) for v in part.groupby("guest").indices.values()] if part["guest"].notna().all() else None
        number, home = int(part["block"][0]), int(part["island"][0])
        bins = evolve(part["length"].tolist(), capacity, hash((number, home, epoch)), guest)
        part["bin"] = 0
        part["offset"] = 0
        order, which = np.concatenate([np.asarray(b) for b in bins]), np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        lengths = part["length"].to_numpy()[order]
        ends = np.cumsum(lengths)
        firsts = np.concatenate([[0], np.cumsum([len(b) for b in bins])[:-1]])
        part.loc[order, "bin"] = which
        part.loc[order, "offset"] = ends - lengths - (ends - lengths)[firsts][which]
        part["bins"] = len(bins)
        part["fewest"] = -(-int(part["length"].sum()) // capacity)
        return part.drop(columns="guest")

    return rows.groupBy("block", "island").applyInPandas(
        island, "piece_key long, length long, block long, island int, bin long, offset long, bins long, fewest long")


def pack(pieces: DataFrame, capacity: int = 4096, block_size: int = 4000, islands: int = 2, epochs: int = 2, level: int = 0) -> DataFrame:
    """(piece_key, sequence_id, offset) for every row of ``pieces`` (piece_key, length).

    ``level`` counts how often the pieces have been packed before; it keeps sequence ids apart.
    """
    small = pieces.filter(F.col("length") < capacity).select("piece_key", "length")
    full = pieces.filter(F.col("length") >= capacity).select("piece_key", (-1 - F.col("piece_key")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    count, tokens = small.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    blocks = max(1, min(-(-count // block_size), -(-tokens // (_BLOCK_SEQUENCES * capacity))))
    rows = small.select("*", F.pmod(F.xxhash64("piece_key"), F.lit(blocks)).alias("block"), F.lit(None).cast("long").alias("guest"))
    rows, done = rows.withColumn("island", F.lit(0)), []
    for epoch in range(epochs + 1):
        solved = saved(_solve(rows, capacity, epoch), "packing-epoch")
        best = solved.groupBy("block").agg(F.min(F.struct("bins", "island")).alias("best"), F.min("fewest").alias("least"))
        over = F.lit(epoch == epochs) | (F.col("best.bins") <= F.col("least"))
        done.append(solved.join(best.filter(over), "block").filter(F.col("island") == F.col("best.island"))
                    .select("piece_key", (F.lit(level << 56) + F.col("block") * (1 << 24) + F.col("bin")).alias("sequence_id"), "offset", "length", "block"))
        going = solved.join(best.filter(~over).select("block"), "block")
        if epoch == epochs or going.isEmpty():
            break
        homes = going if epoch else going.drop("island").withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
        rows = homes.select("piece_key", "length", "block", F.col("bin").alias("guest"), F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"))
    placed = reduce(DataFrame.union, done)
    if blocks > 1:
        filled = placed.groupBy("block", "sequence_id").agg(F.sum("length").alias("filled"))
        least = saved(filled.groupBy("block").agg(F.min_by("sequence_id", "filled").alias("sequence_id")).select("sequence_id"), "least-filled")
        opened = saved(placed.join(least, "sequence_id", "left_semi").select("piece_key", "length"), "opened-pieces")
        full = full.union(pack(opened, capacity, block_size, islands, epochs, level + 1))
        placed = placed.join(least, "sequence_id", "left_anti")
    return full.union(placed.select("piece_key", "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece, with its token ids and its place.

    Columns: doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset.
    ``start`` counts the document's ids before the piece, ``offset`` the sequence's.
    Rows that repeat an id are documents of their own.
    """
    pieces = saved(tokenised_pieces(docs, tokenizer, capacity, end_id), "pieces")
    return pieces.join(saved(pack(pieces, capacity), "packing"), "piece_key").drop("piece_key")
