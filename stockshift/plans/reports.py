"""Report jobs over the pickings and moves of one run.

Pickings are the receipt and return pickings, moves the receipt and return
moves; partner and location names come from the ERP tables as given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockshift.config import DEFAULT_CONFIG
from stockshift.operators import reports as rep
from stockshift.operators.merge import conform
from stockshift.operators.reports import MOVE_SCHEMA, PICKING_SCHEMA
from stockshift.plans.views import RunViews
from stockshift.sources.tables import TableStore


def _v(spark, data_dir) -> RunViews:
    return RunViews(spark, data_dir)


def _pinned(spark, data_dir) -> RunViews:
    """Views whose catalogue is computed once, for reports that read pickings, moves and products."""
    return RunViews(spark, data_dir).pin_catalogue()


def movement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _pinned(spark, data_dir)
    return rep.movement_report(v.pickings, v.unnumbered_moves, v.x.table("stock_location"), v.x.table("res_partner"),
                               v.templates)


def movement_report_from(views: RunViews, store: TableStore) -> DataFrame:
    """The movement report over the pickings and moves that earlier loads left in ``store``."""
    views.pin_catalogue()
    return rep.movement_report(store.read("stock_picking", PICKING_SCHEMA), store.read("stock_move", MOVE_SCHEMA),
                               views.x.table("stock_location"), views.x.table("res_partner"), views.templates)


def returns_report_from(views: RunViews, store: TableStore) -> DataFrame:
    """The returns report over the pickings and moves that earlier loads left in ``store``."""
    return rep.returns_report(store.read("stock_picking", PICKING_SCHEMA), store.read("stock_move", MOVE_SCHEMA),
                              views.x.table("stock_location"), views.x.table("res_partner"))


def movement_report_via_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _pinned(spark, data_dir)
    return rep.movement_report(v.pickings, v.unnumbered_moves, v.x.table("stock_location"), v.x.table("res_partner"),
                               v.templates, variants=v.variants)


def returns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _pinned(spark, data_dir)
    return rep.returns_report(conform(v.return_pickings, PICKING_SCHEMA), v.unnumbered_return_moves, v.x.table("stock_location"), v.x.table("res_partner"))


def daily_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _v(spark, data_dir)
    return rep.daily_partners(v.pickings, v.x.table("res_partner"))


def daily_partners_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _v(spark, data_dir)
    return rep.daily_partners_flat(v.pickings, v.x.table("res_partner"))


def receipt_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _v(spark, data_dir)
    return rep.receipt_calendar(v.pickings, v.cfg.vendor_location_id, v.cfg.receipt_picking_dest_id)


def receipt_calendar_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _v(spark, data_dir)
    return rep.receipt_calendar_flat(v.pickings, v.cfg.vendor_location_id, v.cfg.receipt_picking_dest_id)


def products_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Templates counted by the first digit of their id (the report's historic grouping)."""
    v = _v(spark, data_dir)
    return rep.products_per_vendor(v.templates, v.x.table("res_partner"), prefix_len=1)


def products_per_vendor_prefix3(spark: SparkSession, data_dir: str, prefix_len: int = DEFAULT_CONFIG.prefix_len,
                                code_width: int = DEFAULT_CONFIG.code_width) -> DataFrame:
    """Templates counted per supplier code, leading zeros restored to the id first."""
    v = _v(spark, data_dir)
    return rep.products_per_vendor(v.templates, v.x.table("res_partner"), prefix_len=prefix_len, code_width=code_width)


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _pinned(spark, data_dir)
    return rep.table_freshness({
        "product_product": v.variants,
        "product_template": v.templates,
        "stock_picking": v.pickings,
        "stock_move": v.unnumbered_moves,
    })


def item_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale and return activity per item code from the till journal."""
    v = _v(spark, data_dir)
    return rep.item_sales_summary(v.x.live("till_journal"), v.x.live("inv"))


def supplier_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods receipts per supplier code with line counts and quantities."""
    v = _v(spark, data_dir)
    return rep.supplier_receipts(v.x.live("rcv1"), v.x.live("rcv2"))


def returns_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store returns per store code with line counts and returned quantity."""
    v = _v(spark, data_dir)
    return rep.returns_per_store(v.x.live("retst1"), v.x.live("retst2"))
