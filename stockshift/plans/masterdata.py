"""Master data jobs: partners from suppliers, warehouses, locations, opening
stock, sales lines and the attachment clean-up.  Jobs that change an ERP table
write the new state to a fresh store and return it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockshift.config import DEFAULT_CONFIG, SiteConfig
from stockshift.operators import masterdata as md
from stockshift.plans.views import RunViews
from stockshift.sources.tables import TableStore

SUPPLIER_PARTNER_COLUMNS = ("id", "name", "display_name", "company_id", "create_date", "supplier", "active", "write_uid")
VENDOR_COLUMNS = ("id", "name", "display_name", "supplier", "active", "company_id", "write_uid",
                  "picking_warn", "invoice_warn", "purchase_warn")
IGNORE_COLUMNS = ("id", "name", "display_name", "supplier", "active", "company_id", "write_uid",
                  "invoice_warn", "invoice_warn_msg", "picking_warn", "picking_warn_msg", "purchase_warn")
LOCATION_COLUMNS = ("id", "name", "complete_name", "usage", "location_id", "active", "parent_path")


def _write(spark, label: str, table: str, df: DataFrame, rejects: dict[str, DataFrame] | None = None) -> DataFrame:
    store = TableStore.fresh(spark, label)
    for name, r in (rejects or {}).items():
        store.write(name, r)
    return store.write(table, df)


def import_suppliers(spark: SparkSession, data_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    v = RunViews(spark, data_dir, cfg)
    sup = v.x.live("sup")
    out = md.import_suppliers(sup, v.x.table("res_partner"), cfg)
    return _write(spark, "suppliers", "res_partner", out, {"supplier_rejects": md.supplier_source(sup)[1]}).select(
        *SUPPLIER_PARTNER_COLUMNS)


def import_vendors(spark: SparkSession, data_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    v = RunViews(spark, data_dir, cfg)
    sup = v.x.live("sup")
    out = md.import_vendors(sup, v.x.table("res_partner"), cfg)
    return _write(spark, "vendors", "res_partner", out, {"supplier_rejects": md.supplier_source(sup)[1]}).select(
        *VENDOR_COLUMNS)


def vendor_partners_ignore(spark: SparkSession, data_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    v = RunViews(spark, data_dir, cfg)
    sup = v.x.live("sup")
    out = md.vendor_partners_ignore(sup, v.x.table("res_partner"), cfg)
    return _write(spark, "vendors", "res_partner", out, {"supplier_rejects": md.supplier_source(sup)[1]}).select(
        *IGNORE_COLUMNS)


def import_warehouses(spark: SparkSession, data_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    v = RunViews(spark, data_dir, cfg)
    wh, bad = md.warehouses(v.x.live("store"), cfg)
    return _write(spark, "warehouses", "stock_warehouse", wh, {"store_rejects": bad})


def seed_locations(spark: SparkSession, data_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    v = RunViews(spark, data_dir, cfg)
    out = md.seed_locations(v.x.table("stock_location"), md.location_seed(spark, cfg))
    return _write(spark, "locations", "stock_location", out).select(*LOCATION_COLUMNS)


def opening_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.opening_stock(RunViews(spark, data_dir).x.live("inv"))


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.sales_lines(RunViews(spark, data_dir).x.live("till_journal"))


def purge_web_attachments(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_CONFIG.web_content_prefix) -> DataFrame:
    v = RunViews(spark, data_dir)
    return _write(spark, "attachments", "attachments", md.purge_web_attachments(v.x.table("attachments"), prefix))
