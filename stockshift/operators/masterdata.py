"""Master data: suppliers as partners, stores as warehouses, the location seed,
opening stock, till journal sales lines and attachment clean-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.config import DEFAULT_CONFIG, SiteConfig
from stockshift.functions.dates import ntz_literal
from stockshift.functions.text import trimmed_code_to_long
from stockshift.operators.merge import delete_where, insert_ignore, split_rejects, upsert, winner_per_key


def _lit_long(v):
    return F.lit(v).cast("bigint")


def supplier_source(sup_live: DataFrame):
    """(good, rejects) supplier rows; good rows get ``id`` from the numeric code."""
    t = sup_live.withColumn("id", trimmed_code_to_long("code"))
    good, bad = split_rejects(t, [("supplier code is not a number", F.col("id").isNull())])
    return good, bad.select("record", "code", "descr", "reason")


def import_suppliers(sup_live: DataFrame, partners: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Upsert suppliers; a match updates only name and display_name (apostrophes removed)."""
    good, _ = supplier_source(sup_live)
    rows = good.select(
        "id", "record",
        F.replace(F.col("descr"), F.lit("'"), F.lit("")).alias("name"),
    ).withColumns({
        "display_name": F.col("name"),
        "company_id": _lit_long(cfg.company_id),
        "create_date": ntz_literal(cfg.run_ts),
        "supplier": F.lit(None).cast("boolean"),
        "active": F.lit(None).cast("boolean"),
        "write_uid": F.lit(None).cast("bigint"),
    })
    merged = upsert(partners, rows, ["id"], ["record"],
                    {"name": "name", "display_name": "name"}, updates_to_new=True)
    return merged.drop("record")


def import_vendors(sup_live: DataFrame, partners: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Upsert suppliers as active vendors; a match sets active, company and writer only."""
    good, _ = supplier_source(sup_live)
    rows = good.select(
        "id", "record",
        F.col("descr").alias("name"),
        F.col("descr").alias("display_name"),
        F.lit(True).alias("supplier"),
        F.lit(True).alias("active"),
        _lit_long(cfg.company_id).alias("company_id"),
        F.lit(None).cast("bigint").alias("write_uid"),
        *[F.lit("no-message").alias(c) for c in ("picking_warn", "invoice_warn", "purchase_warn")],
        F.lit(True).alias("_t"), _lit_long(cfg.company_id).alias("_c"), _lit_long(1).alias("_w"),
    )
    merged = upsert(partners, rows, ["id"], ["record"],
                    {"active": "_t", "company_id": "_c", "write_uid": "_w"}, updates_to_new=False)
    return merged.drop("record", "_t", "_c", "_w")


def vendor_partners_ignore(sup_live: DataFrame, partners: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Insert suppliers missing from partners as active vendors; existing partners stay."""
    good, _ = supplier_source(sup_live)
    rows = good.select(
        "id", "record",
        F.col("descr").alias("name"),
        F.lit(None).cast("string").alias("display_name"),
        F.lit(True).alias("supplier"),
        F.lit(True).alias("active"),
        _lit_long(cfg.company_id).alias("company_id"),
        F.lit(None).cast("bigint").alias("write_uid"),
        *[F.lit("no-message").alias(c) for c in
          ("invoice_warn", "invoice_warn_msg", "picking_warn", "picking_warn_msg", "purchase_warn")],
    )
    return insert_ignore(partners, rows, ["id"], ["record"]).drop("record")


def warehouses(store_live: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG):
    """(warehouses, rejects): one warehouse per numeric store code, first row wins."""
    t = store_live.withColumn("_code", trimmed_code_to_long("code"))
    good, bad = split_rejects(t, [("store code is not a number", F.col("_code").isNull())])
    rows = good.select(
        (F.col("_code") + 1).alias("id"), "record",
        F.col("descr").alias("name"),
        F.substring(F.col("nickname"), 2, 4).alias("code"),
        F.lit("ship_only").alias("delivery_steps"),
        F.lit("one_step").alias("reception_steps"),
        _lit_long(cfg.warehouse_lot_stock_id).alias("lot_stock_id"),
        _lit_long(cfg.warehouse_view_location_id).alias("view_location_id"),
        _lit_long(cfg.company_id).alias("company_id"),
    )
    first = winner_per_key(rows, ["id"], ["record"])
    return first.drop("record"), bad.select("record", "code", "descr", "reason")


def location_seed(spark: SparkSession, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return spark.createDataFrame(
        list(cfg.location_seed),
        "id bigint, parent_path string, insert_name string, insert_complete_name string, "
        "update_name string, update_complete_name string",
    )


def seed_locations(locations: DataFrame, seed: DataFrame) -> DataFrame:
    """Upsert the internal locations; a match changes only name and complete_name."""
    rows = seed.select(
        "id", "parent_path",
        F.col("insert_name").alias("name"),
        F.col("insert_complete_name").alias("complete_name"),
        F.lit(True).alias("active"),
        F.lit("internal").alias("usage"),
        "update_name", "update_complete_name",
    )
    merged = upsert(locations, rows, ["id"], ["id"],
                    {"name": "update_name", "complete_name": "update_complete_name"}, updates_to_new=False)
    return merged.drop("update_name", "update_complete_name")


def opening_stock(inv_live: DataFrame) -> DataFrame:
    """Items with positive on-hand quantity as opening stock lines."""
    return inv_live.filter(F.col("qoh") > 0).select(F.col("code").alias("id"), F.col("qoh").alias("qty"))


def sales_lines(journal_live: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG, *more: str) -> DataFrame:
    """Sale, return and literal-discount lines of the till journal as order lines, with ``more`` of its columns."""
    return journal_live.filter(F.col("flag").isin(*cfg.sales_flags)).select(
        F.col("norcp").alias("name"),
        F.col("cuscode").alias("partner_id"),
        F.col("ddate").alias("dateorder"),
        "norcp", "flag", "code", *more,
    )


def purge_web_attachments(attachments: DataFrame, prefix: str = "/web/content/") -> DataFrame:
    """Attachments without those whose URL starts with ``prefix`` (NULL URLs stay)."""
    return delete_where(attachments, F.col("url").startswith(prefix))
