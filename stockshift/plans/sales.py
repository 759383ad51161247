"""Sales jobs: sale orders from the till journal, baskets, sell-through by size and the age of stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.config import DEFAULT_CONFIG, SiteConfig
from stockshift.operators import sales
from stockshift.operators.masterdata import opening_stock, sales_lines
from stockshift.plans.views import RunViews
from stockshift.sources.tables import TableStore

ORDERS = "name string, partner_id string, dateorder date"
ORDER_LINES = "id bigint, order_name string, product_id bigint, flag string"


def _till_lines(views: RunViews) -> DataFrame:
    return sales_lines(views.x.live("till_journal"), views.cfg, "record")


def load_sales_into(views: RunViews, store: TableStore) -> DataFrame:
    """Turn the till journal into ``sale_order`` and ``sale_order_line``; one row per order with its line counts.

    Orders of the journal replace stored ones of the same name, with all their lines; other
    stored orders stay.  Lines without a receipt number or a known item go to
    ``sale_line_rejects`` with the reason.
    """
    lines = _till_lines(views)
    good, bad = sales.classify_sales(lines, views.variant_ids)
    new = sales.sale_orders(lines)
    with store.all_or_nothing():
        orders = store.write("loaded_orders", new)
        names = orders.select("name")
        kept = store.read("sale_order", ORDERS).join(names, "name", "left_anti")
        kept_lines = store.read("sale_order_line", ORDER_LINES).join(names.withColumnRenamed("name", "order_name"), "order_name", "left_anti")
        store.write("sale_order", kept.unionByName(orders))
        store.write("sale_order_line", kept_lines.unionByName(sales.sale_order_lines(good)))
        rejects = store.write("sale_line_rejects", bad.select("record", "name", "flag", "code", "reason"))
    mine = store.read("sale_order_line").join(names.withColumnRenamed("name", "order_name"), "order_name", "left_semi")
    return sales.order_totals(orders, mine, rejects)


def load_sales(spark: SparkSession, data_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sale orders of the till journal in a fresh store."""
    return load_sales_into(RunViews(spark, data_dir, cfg), TableStore.fresh(spark, "sales"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers buy on the same till receipt, for offers and shelf plans."""
    v = RunViews(spark, data_dir)
    variants = TableStore.fresh(spark, "variants").write("rows", v.variants.select("id", "product_tmpl_id"))
    baskets = sales.basket_products(_till_lines(v), variants)
    return sales.bought_together(TableStore.fresh(spark, "baskets").write("rows", baskets))


def size_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sizes of a product sell out, for buyers who plan the next order."""
    v = RunViews(spark, data_dir).pin_catalogue()
    return sales.size_sell_through(v.variants, v.templates, v.staged_items, v.x.live("rcv2"), _till_lines(v), opening_stock(v.x.live("inv")))


def stock_ageing(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """How old the opening stock is, by the receipts it came from.

    Ages count up to ``as_of``, by default the date of the latest receipt.
    """
    v = RunViews(spark, data_dir)
    headers = v.x.live("rcv1")
    day = as_of or headers.agg(F.max("podate")).first()[0]
    stock = sales.opening_by_variant(opening_stock(v.x.live("inv"))).join(v.variant_ids, "id", "left_semi")
    return sales.stock_ageing(stock, headers, v.x.live("rcv2"), F.lit(day).cast("date"))
