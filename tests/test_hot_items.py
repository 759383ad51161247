"""A popular item's lines are split over tasks, and reports number no moves."""

import pytest
from pyspark.sql import functions as F

from stockshift.operators.stock import classify_receipt_lines
from stockshift.plans.views import RunViews

LOW_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def low_limits(spark):
    before = {k: spark.conf.get(k, None) for k in LOW_LIMITS}
    for k, v in LOW_LIMITS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_hot_item_is_split(spark, low_limits, tmp_path):
    spark.range(1, 101).write.parquet(str(tmp_path / "ids"))
    item = F.when(F.col("id") % 10 < 9, F.lit(7)).otherwise(F.col("id") % 200 + 1)
    lines = spark.range(0, 40000, 1, 8).select(
        F.col("id").alias("nomor"), (F.col("id") % 1000).cast("string").alias("ponum"),
        item.cast("string").alias("invcode"), F.lit(1).cast("decimal(18,2)").alias("qty"))
    headers = spark.range(1000).select(F.col("id").cast("string").alias("ponum"))
    good, _ = classify_receipt_lines(lines, headers, spark.read.parquet(str(tmp_path / "ids")))
    rows = good.select("nomor").collect()
    want = [n for n in range(40000) if n % 10 < 9 or n % 200 + 1 <= 100]
    assert sorted(r.nomor for r in rows) == want
    kept = good.select("nomor")
    kept.collect()
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan


def test_report_moves_match_numbered_moves(spark, odd):
    views = RunViews(spark, odd).pin_catalogue()
    plain, numbered = views.unnumbered_moves.drop("id"), views.moves.drop("id")
    assert plain.count() > 0
    assert plain.exceptAll(numbered).isEmpty() and numbered.exceptAll(plain).isEmpty()
