"""Report exports written in parallel by every partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_json(df: DataFrame, path: str) -> None:
    """JSON Lines, one object per row, nested lines included and NULLs written as null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)


def flatten_movement_lines(report: DataFrame) -> DataFrame:
    """One row per named line of each report row; a row without one keeps a NULL line."""
    keys = [c for c in report.columns if c != "lines"]
    named = F.filter(F.col("lines"), lambda x: x["name"].isNotNull())
    return report.select(*keys, F.explode_outer(named).alias("_l")).select(
        *keys,
        F.col("_l.name").alias("product_name"),
        F.col("_l.id").alias("product_id"),
        F.col("_l.qty").alias("qty"),
    )


def export_sheet(rows: DataFrame, path: str) -> None:
    """CSV with a header row; values keep their blanks (Spark trims them by default)."""
    (rows.write.mode("errorifexists").option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def read_sheet(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.schema(schema).option("header", "true").option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
