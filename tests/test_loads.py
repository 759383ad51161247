"""Loads: reruns change nothing, receipts and returns load in either order, staging skips missing files."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from stockshift.plans.catalogue import load_catalogue_into
from stockshift.plans.sources import stage_extracts_into
from stockshift.plans.stock import full_sync_into, load_receipts_into, load_returns_into, reset_stock_documents_into
from stockshift.plans.views import RunViews
from stockshift.sources.tables import TableStore


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="stockshift-store-"))


def test_catalogue_rerun_changes_nothing(spark, sf001):
    store = _store(spark)
    first = _rows(load_catalogue_into(RunViews(spark, sf001), store))
    snap = {t: _rows(store.read(t)) for t, _ in first}
    second = _rows(load_catalogue_into(RunViews(spark, sf001), store))
    assert first == second
    assert all(_rows(store.read(t)) == snap[t] for t in snap)
    variants = store.read("product_product")
    templates = store.read("product_template").select(F.col("id").alias("product_tmpl_id"))
    assert variants.join(templates, "product_tmpl_id", "left_anti").count() == 0


def test_receipts_and_returns_in_either_order(spark, sf001):
    a, b = _store(spark), _store(spark)
    load_receipts_into(RunViews(spark, sf001), a)
    load_returns_into(RunViews(spark, sf001), a)
    load_returns_into(RunViews(spark, sf001), b)
    load_receipts_into(RunViews(spark, sf001), b)
    for t in ("stock_picking", "stock_move"):
        assert _rows(a.read(t)) == _rows(b.read(t))
    out1 = _rows(load_receipts_into(RunViews(spark, sf001), a))
    out2 = _rows(load_receipts_into(RunViews(spark, sf001), a))
    assert out1 == out2
    assert _rows(a.read("stock_picking")) == _rows(b.read("stock_picking"))
    moves, pickings = a.read("stock_move"), a.read("stock_picking")
    assert moves.join(pickings.select(F.col("id").alias("picking_id")), "picking_id", "left_anti").count() == 0


def test_reset_matches_the_two_loads(spark, sf001):
    a, b = _store(spark), _store(spark)
    load_receipts_into(RunViews(spark, sf001), a)
    load_returns_into(RunViews(spark, sf001), a)
    counts = dict(_rows(reset_stock_documents_into(RunViews(spark, sf001), b)))
    assert _rows(a.read("stock_picking")) == _rows(b.read("stock_picking"))
    assert counts["receipt_pickings"] + counts["return_pickings"] == b.read("stock_picking").count()
    assert counts["receipt_moves"] + counts["return_moves"] == b.read("stock_move").count()


def test_full_sync_rerun_same_counts(spark, sf001):
    store = _store(spark)
    first = dict(_rows(full_sync_into(RunViews(spark, sf001), store)))
    second = dict(_rows(full_sync_into(RunViews(spark, sf001), store)))
    assert first == second
    assert len(first) == 13


def test_staging_skips_missing_file_and_numbers_consecutively(spark, sf001):
    folder = tempfile.mkdtemp(prefix="stockshift-extracts-")
    for t in ("sup", "store", "rcv1"):
        shutil.copy(os.path.join(sf001, f"{t}.parquet"), folder)
    store = _store(spark)
    stats = {r["table_name"]: r for r in stage_extracts_into(RunViews(spark, folder), store,
                                                             ["sup", "retst1", "store", "rcv1"]).collect()}
    assert set(stats) == {"sup", "store", "rcv1"}
    assert stats["sup"]["first_nomor"] == 1
    assert stats["store"]["first_nomor"] == stats["sup"]["last_nomor"] + 1
    assert stats["rcv1"]["first_nomor"] == stats["store"]["last_nomor"] + 1
    for t, s in stats.items():
        assert s["last_nomor"] - s["first_nomor"] + 1 == s["row_count"]
    sup = store.read("staged_sup")
    assert sup.filter(F.col("valdord") != 0).count() == 0


def test_document_options(spark, sf001):
    from stockshift.operators import stock as stk

    v = RunViews(spark, sf001)
    plain = v.receipt_documents
    dropped = stk.receipt_documents(v.receipt_headers, v.receipt_lines, v.cfg, drop_empty_lines=True)
    empty = plain.filter(F.size(F.filter("lines", lambda x: x["id"].isNotNull())) == 0).count()
    assert empty > 0
    assert dropped.filter(F.size("lines") == 0).count() == empty
    rd = stk.return_documents(v.return_headers, v.return_lines, drop_empty_lines=True)
    assert rd.filter(F.size("lines") == 0).count() == v.return_documents.filter(
        F.exists("lines", lambda x: x["product_id"].isNull() & x["qty"].isNull()) & (F.size("lines") == 1)).count()
    from stockshift.operators.stock import classify_receipt_lines, receipt_moves

    good, _ = classify_receipt_lines(v.receipt_lines, v.receipt_headers, v.variants.select("id"))
    m = receipt_moves(good, v.receipt_pickings, v.cfg, uom_qty_from_line=True)
    assert m.filter(F.col("product_uom_qty") != F.col("product_qty")).count() == 0


def test_colliding_returns_keep_their_lines_in_rejects(spark, odd):
    v = RunViews(spark, odd)
    counts = v.return_rejects.agg(F.sum("lines")).first()[0] or 0
    assert v.return_reject_lines.count() == counts
    kept = v.return_pickings.select("id")
    assert v.return_reject_lines.join(kept, "id", "left_semi").count() == 0


def test_receipt_headers_are_documents_or_rejects(spark, odd):
    v = RunViews(spark, odd)
    assert v.receipt_headers.count() + v.receipt_header_rejects.count() == v.x.live("rcv1").count()
    assert v.receipt_header_rejects.filter(F.col("ponum").rlike("^ *[0-9]+ *$")).count() == 0


def _with_half_the_receipts(spark, data_dir):
    """The folder again, with every second receipt header only."""
    folder = tempfile.mkdtemp(prefix="stockshift-half-")
    for name in os.listdir(data_dir):
        if name != "rcv1.parquet":
            os.symlink(os.path.join(data_dir, name), os.path.join(folder, name))
    some = spark.read.parquet(f"{data_dir}/rcv1.parquet").filter(F.xxhash64("ponum") % 2 == 0)
    some.coalesce(1).write.parquet(f"{folder}/rcv1.parquet")
    return folder


def test_full_sync_keeps_ids_unique_when_receipts_arrive_later(spark, sf001):
    store = _store(spark)
    full_sync_into(RunViews(spark, _with_half_the_receipts(spark, sf001)), store)
    before = {r["name"]: r["id"] for r in store.read("stock_picking").collect()}
    full_sync_into(RunViews(spark, sf001), store)
    after = {r["name"]: r["id"] for r in store.read("stock_picking").collect()}
    assert len(after) > len(before) and len(set(after.values())) == len(after)
    assert all(after[name] == i for name, i in before.items())
    moves = store.read("stock_move")
    assert moves.select("id").distinct().count() == moves.count()


def test_returns_give_way_to_receipts_that_take_their_ids(spark, odd):
    store = _store(spark)
    load_returns_into(RunViews(spark, _with_half_the_receipts(spark, odd)), store)
    load_receipts_into(RunViews(spark, odd), store)
    pickings = store.read("stock_picking")
    assert pickings.select("id").distinct().count() == pickings.count()
    displaced = store.read("displaced_returns")
    assert displaced.count() > 0 and displaced.join(pickings, "name", "left_semi").count() == 0
    assert store.read("picking_sequence").first()[0] > pickings.agg(F.max("id")).first()[0]


def _content(store, tables):
    return {t: _rows(store.read(t)) for t in tables}


def test_a_stopped_load_changes_nothing_and_can_be_repeated(spark, odd, monkeypatch):
    half, full, store = RunViews(spark, _with_half_the_receipts(spark, odd)), RunViews(spark, odd), _store(spark)
    load_receipts_into(half, store)
    load_returns_into(half, store)
    tables, before = store.tables(), _content(store, store.tables())
    unbroken = TableStore(spark, tempfile.mkdtemp(prefix="stockshift-copy-") + "/store")
    shutil.copytree(store.root, unbroken.root)
    write = TableStore.write
    for load, stops in ((load_receipts_into, ("displaced_returns", "stock_picking", "stock_move", "picking_sequence")), (load_returns_into, ("stock_move",))):
        for stop in stops:
            def stopped(self, name, df):
                if name == stop:
                    raise InterruptedError(name)
                return write(self, name, df)

            monkeypatch.setattr(TableStore, "write", stopped)
            with pytest.raises(InterruptedError):
                load(full, store)
            monkeypatch.undo()
            assert _content(store, tables) == before
        load(full, store)
        load(full, unbroken)
        before = _content(store, tables)
        assert before == _content(unbroken, tables)


def test_displaced_returns_wait_until_their_id_is_free(spark, odd):
    half, full, store = RunViews(spark, _with_half_the_receipts(spark, odd)), RunViews(spark, odd), _store(spark)
    tables = ("stock_picking", "stock_move", "displaced_returns", "displaced_return_moves")
    load_returns_into(half, store)
    load_receipts_into(half, store)
    first = _content(store, tables)
    load_receipts_into(full, store)
    second = _content(store, tables)
    load_receipts_into(full, store)
    assert second["displaced_returns"] and second == _content(store, tables)
    load_receipts_into(half, store)
    assert first == _content(store, tables)
