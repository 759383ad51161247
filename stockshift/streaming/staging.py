"""Streams of extract rows: item staging with a running counter, and sales lines.

Item staging numbers live rows 1, 2, 3, ... across batches.  A batch takes all
files that wait, in the order of their names.  It is written to its own
``batch_id=<n>`` folder of the sink and goes on from the last number of the
batch before, which ``<sink>-last`` holds, so a batch replayed after a crash
overwrites its own folder with the same numbers instead of adding rows.
Sales lines use the file sink, whose commit log gives exactly-once output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.config import DEFAULT_CONFIG, SiteConfig
from stockshift.operators.items import STAGED_ITEM_COLUMNS, stage_item_defaults, item_sizes
from stockshift.operators.keys import sequence_offsets, with_sequence
from stockshift.operators.masterdata import sales_lines
from stockshift.sources.extracts import live


def _file_stream(spark: SparkSession, source_dir: str, file_glob: str, max_files: int | None) -> DataFrame:
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source_dir).schema
    stream = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files:
        stream = stream.option("maxFilesPerTrigger", str(max_files))
    return stream.parquet(source_dir)


def _positions(batch: DataFrame) -> DataFrame:
    """``record``: position inside the batch, files by name, rows as stored."""
    from pyspark.sql import Window

    counts = batch.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return batch.join(F.broadcast(offs), "_file").withColumn("record", F.col("_off") + F.col("_row") + 1).drop("_off")


def stage_items_stream(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                       file_glob: str = "*.parquet", max_files: int | None = None,
                       cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stage item files as they arrive; returns the sink's rows once caught up."""
    stream = _file_stream(spark, source_dir, file_glob, max_files).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        before = s.read.parquet(f"{sink}-last/{batch_id - 1}").first()[0] if batch_id else 0
        rows = live(_positions(batch))
        offsets = sequence_offsets([rows.select("record")])
        numbered = with_sequence(rows, 0, offsets).withColumn("nomor", F.col("nomor") + F.lit(before))
        staged = stage_item_defaults(item_sizes(numbered, cfg)).select(
            "nomor", *[c for c in STAGED_ITEM_COLUMNS if c != "record"])
        target = f"{sink}/batch_id={batch_id}"
        staged.write.mode("overwrite").parquet(target)
        last = s.read.schema(staged.schema).parquet(target).agg(F.coalesce(F.max("nomor"), F.lit(before)).alias("last"))
        last.write.mode("overwrite").parquet(f"{sink}-last/{batch_id}")

    q = (stream.writeStream.foreachBatch(stage_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(sink).drop("batch_id")


def sales_lines_stream(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                       file_glob: str = "*.parquet", max_files: int | None = None,
                       cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sales lines of till journal files as they arrive; returns the sink's rows once caught up."""
    out = sales_lines(live(_file_stream(spark, source_dir, file_glob, max_files)), cfg)
    q = (out.writeStream.format("parquet").option("path", sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(sink)
