"""The complete migration into one store, later loads into it, and stored queries over it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.config import DEFAULT_CONFIG, SiteConfig
from stockshift.functions.text import spread_null_key
from stockshift.operators import masterdata as md
from stockshift.operators.merge import conform
from stockshift.plans.catalogue import CATALOGUE_SCHEMAS, load_catalogue_into
from stockshift.plans.sources import saved_query
from stockshift.plans.stock import MOVES, PICKINGS, load_receipts_into, load_returns_into
from stockshift.plans.views import RunViews
from stockshift.sources.tables import TableStore

# Table, column that refers to another table, and that table.
REFERENCES = (
    ("product_product", "product_tmpl_id", "product_template"),
    ("stock_picking", "partner_id", "res_partner"),
    ("stock_move", "picking_id", "stock_picking"),
    ("stock_move", "product_id", "product_product"),
)
MIGRATED = ("res_partner", "stock_warehouse", "stock_location", *CATALOGUE_SCHEMAS, "stock_picking", "stock_move")


def load_master_data_into(views: RunViews, store: TableStore) -> None:
    """Suppliers as partners, stores as warehouses, and the site's locations, with their rejects.

    Partners and locations that the store holds are updated; without any, those of the data folder are.
    """
    now = lambda name: store.read(name) if store.exists(name) else views.x.table(name)
    sup = views.x.live("sup")
    warehouses, bad = md.warehouses(views.x.live("store"), views.cfg)
    with store.all_or_nothing():
        store.write("res_partner", md.import_suppliers(sup, now("res_partner"), views.cfg))
        store.write("supplier_rejects", md.supplier_source(sup)[1])
        store.write("stock_warehouse", warehouses)
        store.write("store_rejects", bad)
        store.write("stock_location", md.seed_locations(now("stock_location"), md.location_seed(views.spark, views.cfg)))


def count_orphans(store: TableStore, tables: Sequence[str] = MIGRATED) -> DataFrame:
    """Per table of the store: its rows, and those with a reference that finds no row."""
    out = None
    for name in tables:
        rows, lost = store.read(name), F.lit(False)
        for table, column, target in REFERENCES:
            if table == name:
                ids = store.read(target).select(F.col("id").alias(f"_{column}"))
                rows = rows.withColumn("_key", spread_null_key(column, "id", numeric=True))
                rows = rows.join(ids, rows["_key"] == ids[f"_{column}"], "left").drop("_key")
                lost = lost | (F.col(column).isNotNull() & F.col(f"_{column}").isNull())
        counted = rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.count_if(lost).alias("orphans"))
        out = counted if out is None else out.unionByName(counted)
    return out


def migrate_all_into(views: RunViews, store: TableStore) -> DataFrame:
    """Migrate everything into ``store`` and check its references.

    Master data, catalogue, receipts and returns are committed one after the other.  Each
    step gives the same tables when it runs again, so a run that stopped is simply repeated.
    """
    load_master_data_into(views, store)
    load_catalogue_into(views, store, enriched=True)
    load_receipts_into(views, store)
    load_returns_into(views, store)
    return count_orphans(store)


def migrate_all(spark: SparkSession, data_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """The complete migration into a fresh store: rows and orphans per table."""
    return migrate_all_into(RunViews(spark, data_dir, cfg), TableStore.fresh(spark, "migration"))


# --- later extracts ----------------------------------------------------------

def document_states(store: TableStore, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per stock document of the store: id, and its state with the number and quantity of its moves."""
    pickings = store.read("stock_picking", PICKINGS)
    moves = store.read("stock_move", MOVES).groupBy(F.col("picking_id").alias("id")).agg(
        F.count(F.lit(1)).alias("moves"), F.sum("product_qty").alias("received"), F.sum("product_uom_qty").alias("returned"))
    qty = F.when(F.col("name").startswith(cfg.receipt_prefix), F.col("received")).otherwise(F.col("returned"))
    return pickings.join(moves, "id", "left").select("id", F.struct(
        "name", "partner_id", "location_dest_id", "scheduled_date",
        F.coalesce("moves", F.lit(0)).alias("moves"), qty.cast("decimal(28,2)").alias("qty")).alias("state"))


def reload_changes_into(views: RunViews, store: TableStore) -> DataFrame:
    """Load the receipts and returns of ``views``, and list the stock documents that this changed.

    One row per document that was added, changed or removed, with its state before and after.
    The comparison reads the table versions of before and after the load, so nothing is copied.
    """
    before = document_states(store, views.cfg).withColumnRenamed("state", "before")
    load_receipts_into(views, store)
    load_returns_into(views, store)
    after = document_states(store, views.cfg).withColumnRenamed("state", "after")
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return before.join(after, "id", "full_outer").filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        "id", change.alias("change"), "before", "after")


# --- stored queries ----------------------------------------------------------

def run_store_query(store: TableStore, text: str, args: dict | None = None) -> DataFrame:
    """Run SQL text with named arguments (``:name``) over the tables of a store."""
    for name in store.tables():
        store.read(name).createOrReplaceTempView(name)
    return store.spark.sql(text, args=args or {})


def category_movements_from(views: RunViews, store: TableStore, from_date: str | None = None, to_date: str | None = None) -> DataFrame:
    """Goods received and returned per month and category, from the tables of a migrated store."""
    return run_store_query(store, saved_query("category_movements"), {"from_date": from_date, "to_date": to_date})


def category_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same after a migration into a fresh store."""
    views, store = RunViews(spark, data_dir), TableStore.fresh(spark, "migration")
    migrate_all_into(views, store)
    return category_movements_from(views, store)
