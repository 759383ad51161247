"""Stream jobs over a data folder, with sink and progress below a fresh store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockshift.sources.tables import TableStore, is_folder
from stockshift.streaming import staging


def _source(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Folder and file names of exactly one table, stored as one file or as a folder of files."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if is_folder(spark, path):
        return {"source_dir": path, "file_glob": "*.parquet"}
    return {"source_dir": data_dir, "file_glob": f"{name}.parquet"}


def stage_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.fresh(spark, "items-stream")
    return staging.stage_items_stream(spark, sink=f"{store.root}/staged_inv", checkpoint=f"{store.root}/_progress",
                                      **_source(spark, data_dir, "inv"))


def sales_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore.fresh(spark, "sales-stream")
    return staging.sales_lines_stream(spark, sink=f"{store.root}/sales_lines", checkpoint=f"{store.root}/_progress",
                                      **_source(spark, data_dir, "till_journal"))
