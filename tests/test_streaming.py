"""Streams resume from their progress without losing, repeating or renumbering rows."""

import decimal
import os
import tempfile
import time

from pyspark.sql import functions as F

from stockshift.streaming import sales_lines_stream, stage_items_stream

D = decimal.Decimal
INV = "code string, desc1 string, mclscode string, sellprc decimal(18,2), costprc decimal(18,2), " \
      "lqoh decimal(18,2), qoh decimal(18,2), deleted boolean"
TILL = "norcp string, cuscode string, ddate date, flag string, code string, deleted boolean"


def _write_file(spark, rows, schema, path):
    tmp = path + ".tmp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), path)


def test_item_stream_numbers_continue_after_restart(spark):
    base = tempfile.mkdtemp(prefix="stockshift-stream-")
    src, sink, ckpt = os.path.join(base, "src"), os.path.join(base, "sink"), os.path.join(base, "ckpt")
    os.makedirs(src)
    first = [("1", "BOOT 38", "MA1", D(1), D(1), D(1), D(1), False),
             ("2", "GONE", "MA1", D(1), D(1), D(1), D(1), True),
             ("3", "CAP S", "MA1", D(1), D(1), D(1), D(1), False)]
    _write_file(spark, first, INV, os.path.join(src, "inv_1.parquet"))
    out1 = stage_items_stream(spark, src, sink, ckpt)
    assert sorted((r["nomor"], r["code"]) for r in out1.collect()) == [(1, "1"), (2, "3")]
    time.sleep(1.1)
    second = [("4", "COAT XL", "MA1", D(1), D(1), D(1), D(1), False),
              ("4", "COAT XL", "MA1", D(1), D(1), D(1), D(1), False)]
    _write_file(spark, second, INV, os.path.join(src, "inv_2.parquet"))
    out2 = stage_items_stream(spark, src, sink, ckpt)
    got = sorted((r["nomor"], r["code"], r["size"], r["size_index"]) for r in out2.collect())
    assert got == [(1, "1", "38", 38), (2, "3", "S", 7), (3, "4", "XL", 10), (4, "4", "XL", 10)]
    out3 = stage_items_stream(spark, src, sink, ckpt)
    assert out3.count() == 4


def test_sales_stream_is_exactly_once(spark):
    base = tempfile.mkdtemp(prefix="stockshift-stream-")
    src, sink, ckpt = os.path.join(base, "src"), os.path.join(base, "sink"), os.path.join(base, "ckpt")
    os.makedirs(src)
    rows = [("0100000001", None, None, f, "123", d) for f, d in
            [("PLU", False), ("RTN", False), ("D%1", False), ("D01", False), ("plu", False), ("PLU ", False),
             ("PLU", True), ("TTL", False)]]
    _write_file(spark, rows, TILL, os.path.join(src, "till_journal_1.parquet"))
    assert sorted(r["flag"] for r in sales_lines_stream(spark, src, sink, ckpt).collect()) == ["D%1", "PLU", "RTN"]
    time.sleep(1.1)
    _write_file(spark, rows[:1], TILL, os.path.join(src, "till_journal_2.parquet"))
    out = sales_lines_stream(spark, src, sink, ckpt)
    assert sorted(r["flag"] for r in out.collect()) == ["D%1", "PLU", "PLU", "RTN"]


def test_stream_jobs_read_exactly_their_own_table(spark, sf001):
    """A table kept as a folder gives the rows of the single file, whatever order its files were written in."""
    from stockshift.plans import streams

    folder = tempfile.mkdtemp(prefix="stockshift-split-")
    items = spark.read.parquet(f"{sf001}/inv.parquet").toPandas()
    os.makedirs(f"{folder}/inv.parquet")
    cut = len(items) // 3
    for part in (2, 0, 1):
        rows = items.iloc[part * cut : (part + 1) * cut if part < 2 else None]
        _write_file(spark, rows.astype(object).where(rows.notna(), None).values.tolist(),
                    spark.read.parquet(f"{sf001}/inv.parquet").schema, f"{folder}/inv.parquet/part-{part}.parquet")
    os.symlink(f"{sf001}/till_journal.parquet", f"{folder}/inventory.parquet")
    split, whole = (sorted(map(str, streams.stage_items_stream(spark, d).collect())) for d in (folder, sf001))
    assert split == whole
