"""Goods receipts and store returns as pickings (transfers) and moves (lines).

Nested documents are report shapes; pickings and moves are built from flat
header and line rows.  A picking needs only header rows (its group key and
the earliest header's file position); a move is one line row.  Header copies
multiply lines only where the documents say so (return moves).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockshift.config import DEFAULT_CONFIG, SiteConfig
from stockshift.functions.dates import at_midnight, ntz_literal
from stockshift.functions.nested import sorted_collect
from stockshift.functions.text import code_to_long, spread_null_key, trimmed_code_to_long
from stockshift.operators.keys import consecutive_ids
from stockshift.operators.merge import split_rejects, winner_per_key

RECEIPT_DOC_KEYS = ("id", "name", "partner_id", "scheduled_date")
RETURN_DOC_KEYS = ("id", "name", "location_id", "date")


def _lit_long(v):
    return F.lit(v).cast("bigint")


# --- receipts ----------------------------------------------------------------

def receipt_headers(rcv1_live: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Receipt header rows with picking fields; all live rows, ``id`` NULL when not a number."""
    return rcv1_live.select(
        "record", "ponum",
        trimmed_code_to_long("ponum").alias("id"),
        F.concat(F.lit(cfg.receipt_prefix), F.col("ponum")).alias("name"),
        trimmed_code_to_long("suplier").alias("partner_id"),
        F.col("podate").alias("scheduled_date"),
    )


def valid_receipt_headers(rcv1_live: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return receipt_headers(rcv1_live, cfg).filter(F.col("id").isNotNull())


def receipt_header_rejects(rcv1_live: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return receipt_headers(rcv1_live, cfg).filter(F.col("id").isNull()).withColumn(
        "reason", F.lit("receipt number is not a number"))


def receipt_documents(headers: DataFrame, lines: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG,
                      drop_empty_lines: bool = False) -> DataFrame:
    """Receipt documents: header groups with their lines nested.

    ``lines`` are live rcv2 rows with ``nomor``.  Each header row pairs with
    every line of its receipt number, so a header present twice repeats its
    lines; a header without lines gets one all-NULL element.
    """
    l = lines.select(
        F.col("ponum").alias("_l_ponum"), F.col("invcode").alias("_l_invcode"),
        F.col("nomor").alias("_l_nomor"), F.col("qty").alias("_l_qty"),
    )
    pairs = headers.join(l, headers["ponum"] == l["_l_ponum"], "left")
    element = F.struct(
        F.col("_l_ponum").alias("ponum"), F.col("_l_invcode").alias("product_id"),
        F.col("_l_nomor").alias("id"), F.col("_l_qty").alias("qty"),
    )
    nested = sorted_collect(["_l_nomor", "_l_ponum", "_l_invcode", "_l_qty"], element)
    if drop_empty_lines:
        nested = F.filter(nested, lambda x: x["id"].isNotNull())
    return pairs.groupBy(*RECEIPT_DOC_KEYS).agg(nested.alias("lines")).select(
        *RECEIPT_DOC_KEYS,
        _lit_long(cfg.vendor_location_id).alias("location_id"),
        _lit_long(cfg.receipt_doc_dest_id).alias("location_dest_id"),
        "lines",
    )


def receipt_document_heads(headers: DataFrame) -> DataFrame:
    """Document keys with the file position of their earliest header (no lines)."""
    return headers.groupBy(*RECEIPT_DOC_KEYS).agg(F.min("record").alias("first_record"))


def receipt_pickings(headers: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """One incoming picking per receipt id; the document whose first header comes first wins."""
    heads = receipt_document_heads(headers)
    w = winner_per_key(heads, ["id"], ["first_record"], payload=["name", "partner_id", "scheduled_date"])
    run_ts = ntz_literal(cfg.run_ts)
    return w.select(
        "id", "name", "partner_id",
        at_midnight("scheduled_date").alias("scheduled_date"),
        run_ts.alias("date"), run_ts.alias("create_date"),
        _lit_long(cfg.vendor_location_id).alias("location_id"),
        _lit_long(cfg.receipt_picking_dest_id).alias("location_dest_id"),
        _lit_long(cfg.receipt_picking_type_id).alias("picking_type_id"),
        _lit_long(cfg.company_id).alias("company_id"),
        F.lit("direct").alias("move_type"),
        F.lit("draft").alias("state"),
        F.lit("1").alias("priority"),
        F.lit(True).alias("is_locked"),
    )


def classify_receipt_lines(lines: DataFrame, headers: DataFrame, variant_ids: DataFrame):
    """(good, rejects) receipt lines; rejects carry the first failing reason.

    ``variant_ids`` holds each id once, read from a written table: adaptive execution
    then splits a popular item's lines over several tasks.
    """
    ponums = headers.select(F.col("ponum").alias("_h_ponum")).distinct().withColumn("_has_h", F.lit(True))
    vids = variant_ids.select(F.col("id").alias("_v_id")).withColumn("_has_v", F.lit(True))
    keyed = lines.withColumn("_jk", spread_null_key("ponum", "nomor"))
    t = (
        keyed.join(ponums, keyed["_jk"] == ponums["_h_ponum"], "left")
        .withColumn("_item", code_to_long("invcode"))
        .withColumn("_jk", spread_null_key("_item", "nomor", numeric=True))
    )
    t = t.join(vids, t["_jk"] == vids["_v_id"], "left").drop("_jk")
    good, bad = split_rejects(t, [
        ("no receipt", F.col("_has_h").isNull()),
        ("unknown item", F.col("_has_v").isNull()),
        ("no quantity", F.col("qty").isNull()),
    ])
    drop = ["_h_ponum", "_has_h", "_v_id", "_has_v"]
    return good.drop(*drop), bad.drop(*drop, "_item")


def receipt_line_rejects(lines: DataFrame, headers: DataFrame, variant_ids: DataFrame) -> DataFrame:
    _, bad = classify_receipt_lines(lines, headers, variant_ids)
    return bad.select("nomor", "ponum", "invcode", "qty", "reason")


def receipt_moves(good_lines: DataFrame, pickings: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG,
                  uom_qty_from_line: bool = False) -> DataFrame:
    """One move per valid receipt line, numbered by its staging number.

    ``product_uom_qty`` is the site's fixed value, or the line quantity with
    ``uom_qty_from_line``.
    """
    uom_qty = F.col("qty") if uom_qty_from_line else F.lit(cfg.receipt_uom_qty)
    p = pickings.select(F.col("id").alias("picking_id"), F.col("name").alias("_p_name"))
    l = good_lines.withColumn("picking_id", trimmed_code_to_long("ponum"))
    run_ts = ntz_literal(cfg.run_ts)
    return l.join(p, "picking_id").select(
        F.col("nomor").alias("id"),
        F.col("_p_name").alias("name"),
        "picking_id",
        F.col("_item").alias("product_id"),
        F.col("qty").alias("product_qty"),
        uom_qty.cast("decimal(18,2)").alias("product_uom_qty"),
        _lit_long(cfg.vendor_location_id).alias("location_id"),
        _lit_long(cfg.receipt_move_dest_id).alias("location_dest_id"),
        F.lit("draft").alias("state"),
        _lit_long(10).alias("sequence"),
        F.lit(0).cast("decimal(18,2)").alias("price_unit"),
        F.lit("make to stock").alias("procure_method"),
        _lit_long(1).alias("product_uom"),
        _lit_long(cfg.receipt_picking_type_id).alias("picking_type_id"),
        _lit_long(cfg.company_id).alias("company_id"),
        run_ts.alias("date"), run_ts.alias("date_expected"), run_ts.alias("create_date"),
    )


# --- returns -----------------------------------------------------------------

def return_headers(retst1_live: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Return header rows with document fields; only numeric return numbers."""
    return retst1_live.select(
        "record", "rtnum",
        (trimmed_code_to_long("rtnum") + F.lit(cfg.return_id_offset)).alias("id"),
        F.concat(F.lit(cfg.return_prefix), F.col("rtnum")).alias("name"),
        (trimmed_code_to_long("store") + F.lit(cfg.store_location_offset)).alias("location_id"),
        F.col("rtdate").alias("date"),
    ).filter(F.col("id").isNotNull())


def _return_pairs(headers: DataFrame, lines: DataFrame) -> DataFrame:
    l = lines.select(
        F.col("rtnum").alias("_l_rtnum"), F.col("invcode").alias("_l_invcode"),
        F.col("qty").alias("_l_qty"), F.col("record").alias("_l_record"),
    )
    return headers.join(l, headers["rtnum"] == l["_l_rtnum"], "left")


def return_documents(headers: DataFrame, lines: DataFrame, drop_empty_lines: bool = False) -> DataFrame:
    """Return documents with their lines nested in retst2 file order.

    A header without lines gets one all-NULL element, or an empty array with
    ``drop_empty_lines``.
    """
    pairs = _return_pairs(headers, lines)
    element = F.struct(F.col("_l_invcode").alias("product_id"), F.col("_l_qty").alias("qty"),
                       F.col("_l_record").alias("_line"))
    nested = sorted_collect(["_l_record", "record"], element)
    if drop_empty_lines:
        nested = F.filter(nested, lambda x: x["_line"].isNotNull())
    nested = F.transform(nested, lambda x: F.struct(x["product_id"].alias("product_id"), x["qty"].alias("qty")))
    return pairs.groupBy(*RETURN_DOC_KEYS).agg(nested.alias("lines"))


def return_document_heads(headers: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Document keys, earliest header position and (with lines) the matched line count."""
    if lines is None:
        return headers.groupBy(*RETURN_DOC_KEYS).agg(F.min("record").alias("first_record"))
    pairs = _return_pairs(headers, lines)
    return pairs.groupBy(*RETURN_DOC_KEYS).agg(
        F.min("record").alias("first_record"),
        F.count("_l_record").alias("lines"),
    )


def return_rejects(headers: DataFrame, lines: DataFrame, receipt_ids: DataFrame) -> DataFrame:
    """Return documents whose picking id collides with a receipt picking id."""
    heads = return_document_heads(headers, lines)
    r = receipt_ids.select(F.col("id").alias("_r_id")).distinct()
    return heads.join(r, heads["id"] == r["_r_id"], "left_semi").select(*RETURN_DOC_KEYS, "lines")


def return_reject_lines(headers: DataFrame, lines: DataFrame, receipt_ids: DataFrame) -> DataFrame:
    """The lines of return documents whose picking id collides with a receipt picking id."""
    r = receipt_ids.select(F.col("id").alias("_r_id")).distinct()
    colliding = headers.join(r, headers["id"] == r["_r_id"], "left_semi")
    pairs = _return_pairs(colliding, lines).filter(F.col("_l_record").isNotNull())
    return pairs.select(
        "id", "name", "location_id", "date", F.col("record").alias("header_record"),
        F.col("_l_record").alias("line_record"), F.col("_l_invcode").alias("invcode"), F.col("_l_qty").alias("qty"),
        F.lit("picking id taken by a receipt").alias("reason"))


def return_winners(headers: DataFrame, receipt_ids: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """The kept return document per picking id (store filter, no receipt collision)."""
    heads = return_document_heads(headers).filter(F.col("location_id") < cfg.return_location_limit)
    r = receipt_ids.select(F.col("id").alias("_r_id")).distinct()
    heads = heads.join(r, heads["id"] == r["_r_id"], "left_anti")
    return winner_per_key(heads, ["id"], ["first_record"], payload=["name", "location_id", "date"])


def return_pickings(winners: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return winners.select(
        "id",
        F.concat(F.lit(cfg.return_prefix), F.col("id").cast("string")).alias("name"),
        _lit_long(cfg.return_source_location_id).alias("location_id"),
        F.col("location_id").alias("location_dest_id"),
        at_midnight("date").alias("scheduled_date"),
        F.lit(None).cast("bigint").alias("partner_id"),
        _lit_long(cfg.return_picking_type_id).alias("picking_type_id"),
        _lit_long(cfg.company_id).alias("company_id"),
        F.lit("direct").alias("move_type"),
    )


def return_move_candidates(headers: DataFrame, lines: DataFrame, winners: DataFrame, variant_ids: DataFrame):
    """(good, rejects) elements of the kept return documents."""
    w = winners.select(*[F.col(k).alias(f"_w_{k}") for k in RETURN_DOC_KEYS])
    cond = [headers[k].eqNullSafe(w[f"_w_{k}"]) for k in RETURN_DOC_KEYS]
    kept = headers.join(w, cond, "left_semi")
    pairs = _return_pairs(kept, lines).filter(F.col("_l_record").isNotNull())
    vids = variant_ids.select(F.col("id").alias("_v_id")).withColumn("_has_v", F.lit(True))
    pairs = pairs.withColumn("_item", code_to_long("_l_invcode")).withColumn(
        "_jk", spread_null_key("_item", "_l_record", numeric=True))
    pairs = pairs.join(vids, pairs["_jk"] == vids["_v_id"], "left").drop("_jk")
    good, bad = split_rejects(pairs, [
        ("unknown item", F.col("_has_v").isNull()),
        ("no quantity", F.col("_l_qty").isNull()),
    ])
    return good.drop("_v_id", "_has_v"), bad.select(
        F.col("id").alias("picking_id"), "name", F.col("_l_record").alias("line_record"),
        F.col("_l_invcode").alias("invcode"), F.col("_l_qty").alias("qty"), "reason")


def return_moves(good: DataFrame, base: int | None, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Moves of the kept returns, numbered from ``base`` by picking id, then element order.

    Without a ``base`` their ids are NULL, and no row is sorted to find them.
    """
    if base is None:
        numbered = good.withColumn("_move_id", F.lit(None).cast("bigint"))
    else:
        numbered = consecutive_ids(good, ["id", "_l_record", "record"], base, out_col="_move_id")
    return numbered.select(
        F.col("_move_id").alias("id"),
        "name",
        F.col("id").alias("picking_id"),
        F.col("_item").alias("product_id"),
        F.col("_l_qty").alias("product_uom_qty"),
        F.lit(None).cast("decimal(18,2)").alias("product_qty"),
        at_midnight("date").alias("date"),
        at_midnight("date").alias("date_expected"),
        _lit_long(cfg.return_move_source_id).alias("location_id"),
        _lit_long(cfg.return_move_dest_id).alias("location_dest_id"),
        F.lit("make_to_stock").alias("procure_method"),
        _lit_long(1).alias("product_uom"),
        _lit_long(cfg.company_id).alias("company_id"),
    )
