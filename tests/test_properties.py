"""Properties: partitioning never changes results; every line is either moved or rejected."""

import pytest
from pyspark.sql import functions as F

from stockshift.plans import catalogue, sources, stock
from stockshift.plans.views import RunViews


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job", [stock.return_moves, sources.load_sequence, catalogue.product_variants,
                                 stock.match_pickings, stock.received_moves])
def test_shuffle_partitions_do_not_change_results(spark, odd, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(job(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(job(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_receipt_lines_are_moved_or_rejected(spark, odd):
    v = RunViews(spark, odd)
    live = v.x.live("rcv2").count()
    assert v.receipt_moves.count() + v.receipt_line_rejects.count() == live
    assert v.receipt_moves.select("id").distinct().count() == v.receipt_moves.count()


def test_every_item_in_exactly_one_product(spark, odd):
    v = RunViews(spark, odd)
    exploded = v.rollup.select(F.explode("product").alias("p"))
    assert exploded.count() == v.x.live("inv").count()
    total = v.rollup.agg(F.sum("onhand")).first()[0]
    assert total == v.x.live("inv").agg(F.sum("lqoh")).first()[0]


def test_return_move_ids_are_consecutive(spark, odd):
    from stockshift.config import DEFAULT_CONFIG

    ids = sorted(r["id"] for r in RunViews(spark, odd).return_moves.select("id").collect())
    assert ids == list(range(DEFAULT_CONFIG.return_move_base, DEFAULT_CONFIG.return_move_base + len(ids)))
