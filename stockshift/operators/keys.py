"""Counters and id generation without one task seeing all rows.

* :func:`sequence_offsets` / :func:`with_sequence` number live records of
  several tables with one counter in load order.  Records are cut into
  fixed-size position buckets; only the per-bucket live counts (one row per
  million records) go through a single window, and each bucket is ranked on
  its own, so no task ever holds more than one bucket.
* :func:`consecutive_ids` hands out consecutive ids in any total order:
  range-partition on the order, number rows inside each partition, add the
  running total of earlier partitions.  The partition table has one row per
  partition, which bounds the broadcast.
* :func:`next_id` is ``max(id) + gap``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockshift.sources.tables import checkpoint_root

BUCKET_RECORDS = 1 << 20


def _ordered(cols: Sequence):
    out = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.asc_nulls_last())
    return out


def sequence_offsets(parts: Sequence[DataFrame], bucket: int = BUCKET_RECORDS) -> DataFrame:
    """Live rows before each (table position, record bucket).

    ``parts`` are live rows (each with ``record``) of the tables in load
    order.  Result columns: ``_seq_t``, ``_seq_b``, ``_seq_off``.
    """
    counts = None
    for i, df in enumerate(parts):
        c = (
            df.select(F.lit(i).alias("_seq_t"), F.floor(F.col("record") / F.lit(bucket)).cast("bigint").alias("_seq_b"))
            .groupBy("_seq_t", "_seq_b")
            .agg(F.count(F.lit(1)).alias("_seq_n"))
        )
        counts = c if counts is None else counts.unionByName(c)
    before = Window.orderBy("_seq_t", "_seq_b").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_seq_t", "_seq_b", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_off"))


def with_sequence(df: DataFrame, table_pos: int, offsets: DataFrame, out_col: str = "nomor",
                  bucket: int = BUCKET_RECORDS) -> DataFrame:
    """Add the load-order counter to the live rows of table ``table_pos``."""
    offs = offsets.filter(F.col("_seq_t") == table_pos).select("_seq_b", "_seq_off")
    within = Window.partitionBy("_seq_b").orderBy("record")
    return (
        df.withColumn("_seq_b", F.floor(F.col("record") / F.lit(bucket)).cast("bigint"))
        .join(offs, "_seq_b")
        .withColumn(out_col, F.col("_seq_off") + F.row_number().over(within))
        .drop("_seq_b", "_seq_off")
    )


def consecutive_ids(df: DataFrame, order: Sequence, start, out_col: str = "id",
                    partitions: int | None = None) -> DataFrame:
    """Ids ``start, start+1, ...`` following ``order`` (which must be a total order).

    The ranged, numbered rows are checkpointed, so the count pass and the
    numbering see exactly the same partitions even if executors are lost.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _ordered(order)
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_cid_p", F.spark_partition_id())
        .withColumn("_cid_m", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_cid_p").agg(F.count(F.lit(1)).alias("_cid_n"), F.min("_cid_m").alias("_cid_m0"))
    before = Window.orderBy("_cid_p").rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.select("_cid_p", "_cid_m0", F.coalesce(F.sum("_cid_n").over(before), F.lit(0)).alias("_cid_off"))
    start_col = start if not isinstance(start, int) else F.lit(start)
    return (
        tagged.join(F.broadcast(offs), "_cid_p")
        .withColumn(out_col, (start_col + F.col("_cid_off") + (F.col("_cid_m") - F.col("_cid_m0"))).cast("bigint"))
        .drop("_cid_p", "_cid_m", "_cid_m0", "_cid_off")
    )


def next_id(ids: DataFrame, gap: int = 10, id_col: str = "id") -> DataFrame:
    """One row: ``next_id = max(id) + gap``, NULL for an empty input."""
    return ids.agg((F.max(id_col) + F.lit(gap)).cast("bigint").alias("next_id"))
