"""Token ids in bit-packed binary files.

A file is a row of blocks and ends with an index.  A block holds whole documents:

* header: ``<QQQ`` documents, ids, bits per id
* doc ids as ``<i8``, ids per document as ``<u8``
* the ids, each in the fewest bits that the vocabulary needs, lowest bit first

The index lists each block's byte offset in the file and its id count as ``<u8``
pairs, then the number of blocks as ``<u8``.  So a reader can seek to one block and
unpack it with numpy.  A newline follows each part; Spark's text writer sets it,
which also makes the files safe to write when tasks are retried.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockshift.llm.tables import saved
from stockshift.llm.tokens import encoder
from stockshift.sources.tables import checkpoint_root

BLOCK_IDS = 1 << 18
BLOCKS_PER_FILE = 63
_HEADER = struct.Struct("<QQQ")


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    return np.packbits(spread, bitorder="little").tobytes()


def unpack_bits(data: bytes, count: int, bits: int) -> np.ndarray:
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    spread = np.zeros((count, 32), np.uint8)
    spread[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(spread, axis=1, bitorder="little").view("<u4").ravel()


def write_block(doc_ids: list[int], coded: list[bytes], bits: int) -> bytes:
    ids = np.frombuffer(b"".join(coded), "<u4")
    return b"".join([_HEADER.pack(len(coded), len(ids), bits), np.array(doc_ids, "<i8").tobytes(),
                     np.array([len(c) // 4 for c in coded], "<u8").tobytes(), pack_bits(ids, bits)])


def read_block(data: memoryview) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Doc ids, ids per document and all ids of the block that ``data`` starts with."""
    docs, count, bits = _HEADER.unpack_from(data)
    body = data[_HEADER.size :]
    return (np.frombuffer(body, "<i8", docs), np.frombuffer(body, "<u8", docs, 8 * docs),
            unpack_bits(body[16 * docs : 16 * docs + -(-count * bits // 8)], count, bits))


def block_index(data: memoryview) -> np.ndarray:
    """Byte offset and id count of each block of a whole file."""
    blocks = int(np.frombuffer(data, "<u8", 1, len(data) - 9)[0])
    return np.frombuffer(data, "<u8", 2 * blocks, len(data) - 9 - 16 * blocks).reshape(blocks, 2)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, vocabulary: int, end_id: int) -> None:
    """Write the ids of all ``docs`` (doc_id, text) to files below ``path``, in ascending doc_id order.

    File names sort in that order.  ``end_id`` follows each document; a missing text is
    empty.  A missing doc_id comes first and is stored as the smallest 64-bit number.
    """
    bits = max(1, (vocabulary - 1).bit_length())

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        index, at, waiting, coded, size = [], 0, [], [], 0
        one = lambda part: pa.RecordBatch.from_arrays([pa.array([part], pa.binary())], ["value"])

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal at, size
            if coded:
                block = write_block(waiting, coded, bits)
                index.append((at, size))
                at += len(block) + 1
                yield one(block)
                waiting.clear(), coded.clear()
                size = 0
            if index and (last or len(index) == BLOCKS_PER_FILE):
                yield one(np.array(index, "<u8").tobytes() + len(index).to_bytes(8, "little"))
                index.clear()
                at = 0

        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                part = batch.slice(begin, 200)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist())):
                    waiting.append(-(1 << 63) if doc_id is None else doc_id)
                    coded.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= BLOCK_IDS:
                        yield from flush(False)
        yield from flush(True)

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(parts, "value binary")
     .select(F.col("value").cast("string")).write.option("maxRecordsPerFile", BLOCKS_PER_FILE + 1).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it, in file order.  Files follow each
    other by their smallest doc_id, then by name.
    """
    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("path", "content")

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                data, before = memoryview(content), 0
                for at, count in block_index(data):
                    doc_ids, sizes, ids = read_block(data[int(at) :])
                    ends = np.cumsum(sizes).astype(np.int64)
                    raw = memoryview(ids.astype("<u4").tobytes())
                    yield pd.DataFrame({
                        "path": name, "doc_id": pd.Series(doc_ids).astype("Int64").mask(doc_ids == -(1 << 63)),
                        "within": before + ends - sizes.astype(np.int64), "n_tokens": sizes.astype(np.int64),
                        "ids_crc32": [zlib.crc32(raw[4 * (e - s) : 4 * e]) for e, s in zip(ends.tolist(), sizes.tolist())]})
                    before += int(count)

    rows = saved(files.mapInPandas(documents, "path string, doc_id long, within long, n_tokens long, ids_crc32 long"), "token-documents")
    totals = rows.groupBy("path").agg(F.sum("n_tokens").alias("ids"), F.min("doc_id").alias("first"))
    before = Window.orderBy(F.col("first").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return rows.join(starts, "path").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def token_file_documents(docs: DataFrame, tokenizer: str, vocabulary: int, end_id: int) -> DataFrame:
    """Write ``docs`` to a new folder below the shared one, and return what the files hold."""
    spark = docs.sparkSession
    path = f"{checkpoint_root(spark)}/token-files/{uuid.uuid4().hex}"
    write_token_files(docs, path, tokenizer, vocabulary, end_id)
    return read_token_files(spark, path)
