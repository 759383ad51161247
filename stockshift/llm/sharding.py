"""Shards by jump consistent hashing, in DataFrame expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of ``key``; one more shard takes keys only into itself.

    The key seeds a chain of jumps to ever higher shard numbers.  The last one
    below ``shards`` is the key's shard, so a larger count changes the outcome only
    for keys whose next jump lands on a new shard.  A missing key has a fixed shard.
    """
    def jump(at: Column) -> Column:
        luck = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 11) + 1) / F.lit(float(1 << 53))
        return F.least(F.floor((at["next"] + 1) / luck), F.lit(shards).cast("long"))

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    first = F.struct(F.lit(0).cast("long").alias("shard"), jump(start).alias("next"))
    step = lambda at, _: F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), jump(at).alias("next"))).otherwise(at)
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), first, step, lambda at: at["shard"].cast("int"))


def assign_shards(docs: DataFrame, shards: int, parts: int = 64) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes plus 8, ``slot`` numbers the rows of a shard
    without gaps from 0, and ``grown_shard`` is the shard after one more is added.
    A missing text counts as empty.  Rows that repeat an id share its shard and get
    slots of their own.  Shards are numbered in ``parts`` parts each, dealt by
    document and text, so no task sorts a whole shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"), jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
        ).withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(parts)).cast("int"))
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("place", F.row_number().over(within)).join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"), "grown_shard"))
