"""Product image files named ``<id>.jpg`` at any folder depth.

A real image tree is listed once with Spark's ``binaryFile`` source
(``recursiveFileLookup``); the same functions accept any DataFrame with
``path``, ``length`` and ``content`` (for example a saved listing).  The
match on names uses only ``path`` and ``length``, so file contents are read
only for the files that win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.functions.dates import base64_plain


def _file_name():
    return F.regexp_extract(F.col("path"), r"([^/]*)$", 1)


def scan_images(spark: SparkSession, root: str) -> DataFrame:
    """List every ``*.jpg`` below ``root`` with its content."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.jpg")
        .load(root)
    )


def image_scan(files: DataFrame) -> DataFrame:
    """Non-empty files named by a numeric id followed by ``.jpg`` (lower case)."""
    digits = F.regexp_extract(_file_name(), r"^([0-9]+)\.jpg\z", 1)
    return files.filter((F.col("length") > 0) & (digits != "")).select(
        "path", digits.try_cast("bigint").alias("id"), "length", "content")


def attach_product_images(products: DataFrame, files: DataFrame) -> DataFrame:
    """Per product with a file named exactly ``<id>.jpg``: the smallest path, base64 encoded."""
    named = files.filter(F.col("length") > 0).select(
        "path", F.regexp_extract(_file_name(), r"^(0|[1-9][0-9]*)\.jpg\z", 1).alias("_digits"))
    named = named.filter(F.col("_digits") != "").withColumn("id", F.col("_digits").try_cast("bigint"))
    first = named.join(products.select("id").distinct(), "id", "left_semi").groupBy("id").agg(
        F.min("path").alias("path"))
    content = files.select(F.col("path").alias("_path"), "content")
    j = first.join(content, first["path"] == content["_path"], "inner")
    encoded = base64_plain(F.col("content"))
    return j.select("id", "path", encoded.alias("image"), encoded.alias("image_medium"))


def set_template_images(templates: DataFrame, images: DataFrame) -> DataFrame:
    """Templates with ``image`` and ``image_medium`` set where a file matched; others unchanged."""
    i = images.select(F.col("id").alias("_i_id"), F.col("image").alias("_img"), F.col("image_medium").alias("_med"))
    j = templates.join(i, templates["id"] == i["_i_id"], "left")
    old_img = F.col("image") if "image" in templates.columns else F.lit(None).cast("string")
    old_med = F.col("image_medium") if "image_medium" in templates.columns else F.lit(None).cast("string")
    return j.withColumns({
        "image": F.when(F.col("_i_id").isNotNull(), F.col("_img")).otherwise(old_img),
        "image_medium": F.when(F.col("_i_id").isNotNull(), F.col("_med")).otherwise(old_med),
    }).drop("_i_id", "_img", "_med")
