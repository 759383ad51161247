"""Relational database tables through Spark's JDBC source.

Reads are split into ranges of a numeric key (``partitionColumn`` with the
key's bounds), so each task reads its own slice; writes go out in batches from
every partition.  The driver only looks up the key bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None,
                batch_size: int = 10000) -> None:
    """Write ``df`` to ``table``; every partition inserts its own rows in batches."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.mode(mode).save()


def read_table(spark: SparkSession, url: str, table: str, key: str, partitions: int = 8,
               bounds: tuple[int, int] | None = None, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` ranges of ``key``; bounds are looked up when not given."""
    def reader():
        r = spark.read.format("jdbc").option("url", url)
        for k, v in (properties or {}).items():
            r = r.option(k, v)
        return r

    if bounds is None:
        b = reader().option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}").load()
        lo, hi = b.select(F.col("lo").cast("bigint"), F.col("hi").cast("bigint")).first()
        if lo is None:
            return reader().option("dbtable", table).load()
        bounds = (lo, hi)
    return (
        reader().option("dbtable", table)
        .option("partitionColumn", key)
        .option("lowerBound", str(bounds[0]))
        .option("upperBound", str(bounds[1] + 1))
        .option("numPartitions", str(partitions))
        .load()
    )
