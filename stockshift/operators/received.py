"""Received-stock flow: staged receipt headers matched to pickings by name,
their received quantities as moves from location 1 to 11, and stock quants.

Every operator works on flat header x line pairs.  Per-name winners (first
and last header row) are min/max aggregates; move ids come from
:func:`consecutive_ids`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockshift.config import DEFAULT_CONFIG, SiteConfig
from stockshift.functions.dates import at_midnight
from stockshift.functions.nested import sorted_collect
from stockshift.functions.text import code_to_long, spread_null_key, trimmed_code_to_long
from stockshift.operators.keys import consecutive_ids
from stockshift.operators.merge import split_rejects, upsert


def _lit_long(v):
    return F.lit(v).cast("bigint")


def received_headers(rcv1_live: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every live receipt header row (copies separate) with its picking name."""
    return rcv1_live.select(
        "record", "ponum", "podate",
        trimmed_code_to_long("suplier").alias("partner_id"),
        F.concat(F.lit(cfg.receipt_prefix), F.col("ponum")).alias("name"),
    )


def _pairs(headers: DataFrame, lines: DataFrame) -> DataFrame:
    l = lines.select(
        F.col("ponum").alias("_l_ponum"), F.col("invcode").alias("_l_invcode"),
        F.col("qrcv").alias("_l_qrcv"), F.col("record").alias("_l_record"),
    )
    return headers.join(l, headers["ponum"] == l["_l_ponum"], "left")


def received_documents(headers: DataFrame, lines: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """One document per staged header row with its received lines in file order."""
    pairs = _pairs(headers, lines)
    c1 = _lit_long(cfg.received_location_id)
    element = F.struct(
        F.col("_l_ponum").alias("name"),
        F.col("_l_invcode").alias("product_id"),
        F.col("podate").alias("date"),
        F.col("podate").alias("date_expected"),
        c1.alias("picking_id"), c1.alias("product_uom"),
        c1.alias("location_id"), c1.alias("location_dest_id"),
        F.col("_l_qrcv").alias("quantity_done"),
    )
    docs = pairs.groupBy("record", "ponum", "partner_id", "podate", "name").agg(
        sorted_collect(["_l_record"], element).alias("lines")
    )
    return docs.orderBy(F.col("ponum").asc_nulls_last(), F.col("record")).select(
        "record",
        c1.alias("location_id"),
        _lit_long(cfg.received_dest_id).alias("location_dest_id"),
        "partner_id", "podate", "name", "lines",
    )


def placeholder_partners(headers: DataFrame, partners: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Partners after making every supplier on a received document an active supplier."""
    ids = headers.select(F.col("partner_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    rows = ids.select(
        "id",
        F.concat(F.lit("nama"), F.col("id").cast("string")).alias("name"),
        F.lit(None).cast("string").alias("display_name"),
        F.lit(True).alias("supplier"),
        F.lit(True).alias("active"),
        _lit_long(cfg.company_id).alias("company_id"),
        F.lit(None).cast("bigint").alias("write_uid"),
        *[F.lit("no-message").alias(c) for c in ("invoice_warn", "invoice_warn_msg", "picking_warn", "picking_warn_msg")],
        F.lit(True).alias("_t"), _lit_long(cfg.company_id).alias("_c"),
    )
    merged = upsert(partners, rows, ["id"], ["id"],
                    {"supplier": "_t", "active": "_t", "company_id": "_c"}, updates_to_new=False)
    return merged.drop("_t", "_c")


def match_pickings(headers: DataFrame, base: int, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """One assigned picking per received document name, ids from ``base`` in name order."""
    h = headers.filter(F.col("name").isNotNull())
    per_name = h.groupBy("name").agg(
        F.min(F.struct("ponum", "record", "podate")).alias("_first"),
        F.max(F.struct("ponum", "record", "partner_id")).alias("_last"),
    )
    numbered = consecutive_ids(per_name, ["name"], base)
    c1 = _lit_long(cfg.received_location_id)
    return numbered.select(
        "id", "name",
        F.col("_last.partner_id").alias("partner_id"),
        at_midnight(F.col("_first.podate")).alias("scheduled_date"),
        F.lit("assigned").alias("state"),
        _lit_long(cfg.receipt_picking_type_id).alias("picking_type_id"),
        c1.alias("location_id"), c1.alias("location_dest_id"),
    )


def _classify(pairs: DataFrame, variant_ids: DataFrame):
    p = pairs.filter(F.col("_l_invcode").isNotNull()).withColumn("_item", code_to_long("_l_invcode"))
    p = p.withColumn("_jk", spread_null_key("_item", "_l_record", numeric=True))
    vids = variant_ids.select(F.col("id").alias("_v_id")).withColumn("_has_v", F.lit(True))
    p = p.join(vids, p["_jk"] == vids["_v_id"], "left").drop("_jk")
    good, bad = split_rejects(p, [
        ("unknown item", F.col("_has_v").isNull()),
        ("no quantity", F.col("_l_qrcv").isNull()),
    ])
    return good.drop("_v_id", "_has_v"), bad.drop("_v_id", "_has_v")


def received_moves(headers: DataFrame, lines: DataFrame, pickings: DataFrame, variant_ids: DataFrame,
                   base: int, cfg: SiteConfig = DEFAULT_CONFIG):
    """(moves, rejects): the last header row per name keeps its lines as moves."""
    h = headers.filter(F.col("name").isNotNull())
    last = h.groupBy("name").agg(F.max(F.struct("ponum", "record", "podate")).alias("_last")).select(
        "name", F.col("_last.ponum").alias("ponum"), F.col("_last.record").alias("record"),
        F.col("_last.podate").alias("podate"))
    good, bad = _classify(_pairs(last, lines).filter(F.col("_l_record").isNotNull()), variant_ids)
    numbered = consecutive_ids(good, ["name", "_l_record"], base, out_col="_move_id")
    p = pickings.select(F.col("name").alias("_p_name"), F.col("id").alias("picking_id"))
    moves = numbered.join(p, numbered["name"] == p["_p_name"], "left").select(
        F.col("_move_id").alias("id"),
        "picking_id",
        F.lit("test").alias("name"),
        F.col("_item").alias("product_id"),
        F.col("_l_qrcv").alias("quantity_done"),
        at_midnight("podate").alias("date"),
        at_midnight("podate").alias("date_expected"),
        _lit_long(cfg.received_location_id).alias("location_id"),
        _lit_long(cfg.received_dest_id).alias("location_dest_id"),
        _lit_long(1).alias("product_uom"),
    )
    rejects = bad.select("name", F.col("_l_record").alias("line_record"),
                         F.col("_l_invcode").alias("invcode"), F.col("_l_qrcv").alias("qrcv"), "reason")
    return moves, rejects


def stock_quants(headers: DataFrame, lines: DataFrame, variant_ids: DataFrame,
                 cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """One quant per received line of every header row, not summed."""
    good, _ = _classify(_pairs(headers, lines), variant_ids)
    return good.select(
        F.col("_item").alias("product_id"),
        _lit_long(cfg.received_location_id).alias("location_id"),
        F.col("_l_qrcv").alias("quantity"),
        F.lit(0).cast("decimal(18,2)").alias("reserved_quantity"),
    )
