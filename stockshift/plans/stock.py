"""Stock document jobs: receipts, returns, the received-stock flow and their loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.config import DEFAULT_CONFIG, SiteConfig
from stockshift.operators import checks
from stockshift.operators import received as rec
from stockshift.operators.keys import next_id
from stockshift.operators.masterdata import opening_stock
from stockshift.operators.merge import conform, delete_where, replace_children, upsert
from stockshift.operators.reports import MOVE_SCHEMA, PICKING_SCHEMA
from stockshift.plans.catalogue import load_catalogue_into
from stockshift.plans.views import RunViews
from stockshift.sources.tables import TableStore

PICKINGS = PICKING_SCHEMA
MOVES = MOVE_SCHEMA
QUANTS = "product_id bigint, location_id bigint, quantity decimal(18,2), reserved_quantity decimal(18,2)"
PARTNER_COLUMNS = ("id", "name", "display_name", "supplier", "active", "company_id", "write_uid",
                   "invoice_warn", "invoice_warn_msg", "picking_warn", "picking_warn_msg")


def receipt_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return RunViews(spark, data_dir).receipt_documents


def received_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return RunViews(spark, data_dir).received_documents


def return_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return RunViews(spark, data_dir).return_documents


def receipt_pickings(spark: SparkSession, data_dir: str) -> DataFrame:
    return RunViews(spark, data_dir).receipt_pickings


def return_pickings(spark: SparkSession, data_dir: str) -> DataFrame:
    return RunViews(spark, data_dir).return_pickings


def receipt_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return RunViews(spark, data_dir).receipt_moves


def return_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return RunViews(spark, data_dir).return_moves


def receipt_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return RunViews(spark, data_dir).receipt_line_rejects


def return_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return RunViews(spark, data_dir).return_rejects


def next_picking_id(spark: SparkSession, data_dir: str, gap: int = 10) -> DataFrame:
    """The next picking id to hand out: highest receipt or return picking id plus ``gap``."""
    return next_id(RunViews(spark, data_dir).pickings.select("id"), gap)


def placeholder_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    v = RunViews(spark, data_dir)
    return rec.placeholder_partners(v.received_headers, v.x.table("res_partner"), v.cfg).select(*PARTNER_COLUMNS)


def match_pickings(spark: SparkSession, data_dir: str) -> DataFrame:
    return RunViews(spark, data_dir).matched_pickings


def received_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return RunViews(spark, data_dir).received_moves


def stock_quants(spark: SparkSession, data_dir: str) -> DataFrame:
    return RunViews(spark, data_dir).stock_quants


def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock position after migration: opening stock plus received quants per variant."""
    v = RunViews(spark, data_dir)
    return checks.stock_on_hand(v.variants, opening_stock(v.x.live("inv")), v.stock_quants)


def short_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    v = RunViews(spark, data_dir)
    return checks.short_deliveries(v.x.live("rcv2"), v.receipt_headers)


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    v = RunViews(spark, data_dir)
    names = ("sup", "store", "inv", "rcv1", "rcv2", "retst1", "retst2", "till_journal")
    return checks.dangling_references({n: v.x.live(n) for n in names})


# --- loads -------------------------------------------------------------------

def _stats(pickings: DataFrame, moves: DataFrame, qty_col: str, cols: list[str]) -> DataFrame:
    m = moves.groupBy(F.col("picking_id").alias("_pid")).agg(
        F.count(F.lit(1)).alias("moves"), F.sum(qty_col).alias("qty"))
    j = pickings.join(m, pickings["id"] == m["_pid"], "left")
    return j.select(*cols, F.coalesce(F.col("moves"), F.lit(0)).alias("moves"),
                    F.col("qty").cast("decimal(28,2)").alias("qty"))


def _replace_documents(store: TableStore, prefix: str, pickings: DataFrame, moves: DataFrame):
    """Replace the pickings of one kind and their moves; ids stay unique across kinds.

    Where a receipt and a return would share an id, the receipt keeps it.  The return and
    its moves wait in ``displaced_returns`` and ``displaced_return_moves``, and come back as
    soon as no receipt has the id.
    """
    is_return = F.col("name").startswith("RET")
    old_p, old_m = store.read("stock_picking", PICKINGS), store.read("stock_move", MOVES)
    new, new_moves = conform(pickings, PICKINGS), conform(moves, MOVES)
    replaced = F.col("name").startswith(prefix)
    kept = delete_where(old_p, replaced)
    if prefix == "RET":
        waiting, waiting_moves = new, new_moves
    else:
        waiting = kept.filter(is_return).unionByName(store.read("displaced_returns", PICKINGS))
        kept = delete_where(kept, is_return)
        waiting_moves = (old_m.join(_parents(old_p.filter(is_return)), "picking_id", "left_semi").select(*new_moves.columns)
                         .unionByName(store.read("displaced_return_moves", MOVES)))
    kept_moves = old_m.join(_parents(old_p.filter(replaced | is_return)), "picking_id", "left_anti").select(*new_moves.columns)
    if prefix != "RET":
        kept, kept_moves = kept.unionByName(new), kept_moves.unionByName(new_moves)
    taken = _parents(kept)
    displaced = store.write("displaced_returns", waiting.join(taken, waiting["id"] == taken["picking_id"], "left_semi"))
    gone = _parents(displaced)
    store.write("displaced_return_moves", waiting_moves.join(gone, "picking_id", "left_semi").select(*new_moves.columns))
    returns = waiting.join(gone, waiting["id"] == gone["picking_id"], "left_anti")
    return_moves = waiting_moves.join(gone, "picking_id", "left_anti").select(*new_moves.columns)
    return (store.write("stock_picking", kept.unionByName(returns)),
            store.write("stock_move", kept_moves.unionByName(return_moves)))


def _parents(pickings: DataFrame) -> DataFrame:
    return pickings.select(F.col("id").alias("picking_id"))


def _write_next_picking_id(views: RunViews, store: TableStore) -> None:
    """The next free id is above every stored picking and every picking that the extracts still hold."""
    ids = store.read("stock_picking", PICKINGS).select("id").union(views.pickings.select("id"))
    store.write("picking_sequence", next_id(ids, views.cfg.next_id_gap))


def load_receipts_into(views: RunViews, store: TableStore) -> DataFrame:
    """Replace the receipt pickings and their moves in ``store``; returns stay.

    Rejected lines go to ``receipt_line_rejects``; the next free picking id
    goes to ``picking_sequence``.  All tables change together, and rerunning gives the same ones.
    """
    cfg = views.cfg
    views.pin_catalogue()
    with store.all_or_nothing():
        written_p, written_m = _replace_documents(store, cfg.receipt_prefix, views.receipt_pickings, views.receipt_moves)
        store.write("receipt_line_rejects", views.receipt_line_rejects)
        store.write("receipt_header_rejects", views.receipt_header_rejects)
        _write_next_picking_id(views, store)
    mine = written_p.filter(F.col("name").startswith(cfg.receipt_prefix))
    return _stats(mine, written_m, "product_qty", ["id", "name", "partner_id", "scheduled_date"])


def load_returns_into(views: RunViews, store: TableStore) -> DataFrame:
    """Replace the return pickings (names starting RET) and their moves in ``store``, all tables together."""
    views.pin_catalogue().pin("receipt_pickings")
    with store.all_or_nothing():
        written_p, written_m = _replace_documents(store, "RET", views.return_pickings, views.return_moves)
        store.write("return_rejects", views.return_rejects)
        store.write("return_reject_lines", views.return_reject_lines)
        store.write("return_line_rejects", views.return_line_rejects)
        _write_next_picking_id(views, store)
    mine = written_p.filter(F.col("name").startswith("RET"))
    return _stats(mine, written_m, "product_uom_qty", ["id", "name", "location_dest_id", "scheduled_date"])


def reset_stock_documents_into(views: RunViews, store: TableStore) -> DataFrame:
    """Overwrite pickings and moves with a full reload of receipts and returns."""
    views.pin_catalogue().pin("receipt_pickings")
    parts = {
        "receipt_pickings": views.receipt_pickings, "receipt_moves": views.receipt_moves,
        "return_pickings": views.return_pickings, "return_moves": views.return_moves,
    }
    with store.all_or_nothing():
        store.write("stock_picking", views.pickings)
        store.write("stock_move", views.moves)
        store.write("receipt_line_rejects", views.receipt_line_rejects)
        store.write("receipt_header_rejects", views.receipt_header_rejects)
        store.write("return_rejects", views.return_rejects)
        store.write("return_reject_lines", views.return_reject_lines)
        store.write("return_line_rejects", views.return_line_rejects)
        _write_next_picking_id(views, store)
    p, m = store.read("stock_picking"), store.read("stock_move")
    is_ret = F.col("name").startswith("RET")
    counts = {
        "receipt_pickings": p.filter(~is_ret).count(),
        "return_pickings": p.filter(is_ret).count(),
        "receipt_moves": m.filter(F.col("create_date").isNotNull()).count(),
        "return_moves": m.filter(F.col("create_date").isNull()).count(),
    }
    return views.spark.createDataFrame([(k, counts[k]) for k in parts], "kind string, row_count bigint")


def full_sync_into(views: RunViews, store: TableStore) -> DataFrame:
    """Catalogue load, then the received-stock flow into partners, pickings, moves and quants."""
    cfg = views.cfg
    catalogue_counts = load_catalogue_into(views, store)
    with store.all_or_nothing():
        variant_ids = store.read("product_product").select("id")
        partners = store.read("res_partner") if store.exists("res_partner") else views.x.table("res_partner")
        store.write("res_partner", rec.placeholder_partners(views.received_headers, partners, cfg))
        old_p = store.read("stock_picking", PICKINGS)
        # New names go on above the highest stored id; stored pickings keep theirs.
        taken = old_p.agg(F.max("id")).first()[0] or 0
        matched = views.matched_pickings.withColumn("id", F.col("id") + F.lit(max(0, taken + 1 - cfg.matched_picking_base)))
        found = upsert(conform(old_p, PICKINGS), conform(matched, PICKINGS).withColumn("_pp", F.col("partner_id")),
                       ["name"], ["id"], {"partner_id": "_pp"}, updates_to_new=False).drop("_pp")
        pickings = store.write("stock_picking", conform(found, PICKINGS))
        by_name = pickings.select("id", "name")
        matched_ids = by_name.join(matched.select("name"), "name", "left_semi").select("id")
        old_m = store.read("stock_move", MOVES)
        kept = old_m.join(matched_ids.withColumnRenamed("id", "picking_id"), "picking_id", "left_anti").agg(F.max("id")).first()[0] or 0
        moves, rejects = rec.received_moves(views.received_headers, views.x.live("rcv2"), by_name, variant_ids,
                                            max(cfg.received_move_base, kept + 1), cfg)
        store.write("stock_move", conform(replace_children(old_m, conform(moves, MOVES), matched_ids, "picking_id"), MOVES))
        store.write("received_line_rejects", rejects)
        store.write("stock_quant", conform(rec.stock_quants(views.received_headers, views.x.live("rcv2"), variant_ids, cfg), QUANTS))
    rows = [tuple(r) for r in catalogue_counts.collect()]
    rows += [(t, store.read(t).count()) for t in ("res_partner", "stock_picking", "stock_move", "stock_quant")]
    return views.spark.createDataFrame(rows, "table_name string, row_count bigint")


def load_receipts(spark: SparkSession, data_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return load_receipts_into(RunViews(spark, data_dir, cfg), TableStore.fresh(spark, "receipts"))


def load_returns(spark: SparkSession, data_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return load_returns_into(RunViews(spark, data_dir, cfg), TableStore.fresh(spark, "returns"))


def reset_stock_documents(spark: SparkSession, data_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return reset_stock_documents_into(RunViews(spark, data_dir, cfg), TableStore.fresh(spark, "reset"))


def full_sync(spark: SparkSession, data_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return full_sync_into(RunViews(spark, data_dir, cfg), TableStore.fresh(spark, "full-sync"))
