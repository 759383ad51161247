"""Reports over pickings and moves: movements, returns, daily partners,
receipt calendar, products per vendor and table freshness.

Lookups go to tables keyed by ``id`` (locations, partners, templates,
variants), so a left join never multiplies rows.  Nested report columns are
built with a NULL-keeping ordered collect; each report also has a flat form
with one row per picking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockshift.functions.nested import sorted_collect
from stockshift.functions.text import spread_null_key

PICKING_SCHEMA = (
    "id bigint, name string, partner_id bigint, scheduled_date timestamp_ntz, date timestamp_ntz, "
    "create_date timestamp_ntz, location_id bigint, location_dest_id bigint, picking_type_id bigint, "
    "company_id bigint, move_type string, state string, priority string, is_locked boolean, "
    "owner_id bigint, sale_id bigint"
)
MOVE_SCHEMA = (
    "id bigint, name string, picking_id bigint, product_id bigint, product_qty decimal(18,2), "
    "product_uom_qty decimal(18,2), quantity_done decimal(18,2), location_id bigint, "
    "location_dest_id bigint, state string, sequence bigint, price_unit decimal(18,2), "
    "procure_method string, product_uom bigint, picking_type_id bigint, company_id bigint, "
    "date timestamp_ntz, date_expected timestamp_ntz, create_date timestamp_ntz"
)


def _names(table: DataFrame, alias: str) -> DataFrame:
    return table.select(F.col("id").alias(f"_{alias}_id"), F.col("name").alias(alias))


def _with_lookups(pickings: DataFrame, locations: DataFrame, partners: DataFrame) -> DataFrame:
    src, dst, par = _names(locations, "source"), _names(locations, "destination"), _names(partners, "partner")
    return (
        pickings.join(src, pickings["location_id"] == src["_source_id"], "left")
        .join(dst, F.col("location_dest_id") == dst["_destination_id"], "left")
        .join(par, F.col("partner_id") == par["_partner_id"], "left")
        .drop("_source_id", "_destination_id", "_partner_id")
    )


def _pairs(pickings: DataFrame, moves: DataFrame) -> DataFrame:
    m = moves.select(
        F.col("picking_id").alias("_m_picking_id"),
        F.col("product_id").alias("_m_product_id"),
        F.col("product_qty").alias("_m_qty"),
        F.lit(True).alias("_m_has"),
    )
    return pickings.join(m, pickings["id"] == m["_m_picking_id"], "left")


MOVEMENT_KEYS = ("name", "day", "source", "destination", "partner")


def movement_report(pickings: DataFrame, moves: DataFrame, locations: DataFrame, partners: DataFrame,
                    templates: DataFrame, variants: DataFrame | None = None) -> DataFrame:
    """Every picking with day, location and partner names, line count and lines.

    Lines resolve the move's product among template ids, or through the
    variant table when ``variants`` is given.
    """
    p = _with_lookups(pickings, locations, partners).withColumn("day", F.date_format("scheduled_date", "dd/MM"))
    pairs = _pairs(p, moves).withColumn("_jk", spread_null_key("_m_product_id", "id", numeric=True))
    t = templates.select(F.col("id").alias("_t_id"), F.col("name").alias("_t_name"))
    if variants is None:
        pairs = pairs.join(t, pairs["_jk"] == t["_t_id"], "left")
    else:
        v = variants.select(F.col("id").alias("_v_id"), F.col("product_tmpl_id").alias("_v_tmpl"))
        pairs = pairs.join(v, pairs["_jk"] == v["_v_id"], "left")
        pairs = pairs.join(t, pairs["_v_tmpl"] == t["_t_id"], "left").drop("_t_id").withColumnRenamed("_v_tmpl", "_t_id")
    element = F.struct(F.col("_t_name").alias("name"), F.col("_t_id").alias("id"), F.col("_m_qty").alias("qty"))
    return pairs.groupBy(*MOVEMENT_KEYS).agg(
        F.count(F.lit(1)).alias("jml"),
        sorted_collect(["_t_id", "_m_qty", "_t_name"], element).alias("lines"),
    )


def returns_report(pickings: DataFrame, moves: DataFrame, locations: DataFrame, partners: DataFrame) -> DataFrame:
    """Per return picking: date, names, header fields and the products moved."""
    ret = pickings.filter(F.col("name").startswith("RET"))
    p = _with_lookups(ret, locations, partners)
    pairs = _pairs(p, moves)
    keys = ["id", "name", "scheduled_date", "partner", "source", "destination", "location_id",
            "picking_type_id", "partner_id", "company_id"]
    g = pairs.groupBy(*keys).agg(
        sorted_collect(["_m_product_id"], F.struct(F.col("_m_product_id").alias("id"))).alias("products")
    )
    return g.select(
        F.date_format("scheduled_date", "dd/MM/yy").alias("day"),
        "partner", "source", "destination", "location_id", "id", "name", "picking_type_id",
        "partner_id", "company_id",
        F.lit(None).cast("bigint").alias("owner_id"),
        F.lit(None).cast("bigint").alias("sale_id"),
        "products",
    )


def daily_partners_flat(pickings: DataFrame, partners: DataFrame) -> DataFrame:
    """One row per picking: day ('dd/MMM') and partner name."""
    par = _names(partners, "partner")
    return pickings.join(par, pickings["partner_id"] == par["_partner_id"], "left").select(
        "id", "scheduled_date",
        F.date_format("scheduled_date", "dd/MMM").alias("day"),
        "partner_id", "partner",
    )


def daily_partners(pickings: DataFrame, partners: DataFrame) -> DataFrame:
    """Per exact scheduled time: partner names in picking id order, newest first."""
    flat = daily_partners_flat(pickings, partners)
    g = flat.groupBy("scheduled_date", "day").agg(sorted_collect(["id"], F.col("partner")).alias("names"))
    return g.orderBy(F.col("scheduled_date").desc_nulls_first()).select("scheduled_date", "day", "names")


def _incoming(pickings: DataFrame, src: int = 8, dst: int = 13) -> DataFrame:
    return pickings.filter((F.col("location_id") == src) & (F.col("location_dest_id") == dst))


def receipt_calendar_flat(pickings: DataFrame, src: int = 8, dst: int = 13) -> DataFrame:
    """One row per incoming picking with its month key and day."""
    return _incoming(pickings, src, dst).select(
        "id",
        F.date_format("scheduled_date", "yyMM").alias("yymm"),
        F.rpad(F.date_format("scheduled_date", "MMMM"), 9, " ").alias("month"),
        F.date_format("scheduled_date", "dd-MM").alias("tanggal"),
        F.col("scheduled_date").alias("tgl"),
    )


def receipt_calendar(pickings: DataFrame, src: int = 8, dst: int = 13) -> DataFrame:
    """Per month of incoming pickings, the receipt days, newest month first."""
    flat = receipt_calendar_flat(pickings, src, dst)
    g = flat.groupBy("yymm", "month").agg(
        sorted_collect(["tgl", "tanggal"], F.struct("tanggal", "tgl")).alias("days")
    )
    return g.orderBy(F.col("yymm").desc_nulls_first()).select("yymm", "month", "days")


def products_per_vendor(templates: DataFrame, partners: DataFrame, prefix_len: int = 1,
                        code_width: int | None = None) -> DataFrame:
    """Templates counted by the leading digits of their id, with the partner of that number."""
    ident = F.col("id").cast("string")
    if code_width:
        ident = F.lpad(ident, code_width, "0")
    t = templates.select(F.substring(ident, 1, prefix_len).alias("prefix"))
    g = t.groupBy("prefix").agg(F.count(F.lit(1)).alias("n"))
    par = partners.select(F.col("id").alias("_p_id"), F.col("name"))
    g = g.withColumn("_prefix_id", F.col("prefix").try_cast("bigint"))
    return g.join(par, g["_prefix_id"] == par["_p_id"], "left").select("prefix", "name", "n")


def table_freshness(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and latest ``create_date`` of each named table."""
    out = None
    for name, df in tables.items():
        latest = F.max("create_date") if "create_date" in df.columns else F.lit(None)
        row = df.agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("row_count"),
                     latest.cast("timestamp_ntz").alias("latest"))
        out = row if out is None else out.unionByName(row)
    return out


def item_sales_summary(journal_live: DataFrame, inv_live: DataFrame) -> DataFrame:
    """Per item code on the till journal: sale and return lines, receipts and date range.

    Sale lines have flag ``PLU`` and return lines ``RTN`` (exact text).  All
    counts are partial aggregates, so an item on a large share of all lines
    (the shopping bag) is summed per task before the shuffle.
    """
    lines = journal_live.filter(F.col("flag").isin("PLU", "RTN") & F.col("code").isNotNull())
    agg = lines.groupBy("code").agg(
        F.count(F.when(F.col("flag") == "PLU", True)).alias("sale_lines"),
        F.count(F.when(F.col("flag") == "RTN", True)).alias("return_lines"),
        F.countDistinct("norcp").alias("receipts"),
        F.min("ddate").alias("first_date"),
        F.max("ddate").alias("last_date"),
    )
    known = inv_live.select(F.col("code").alias("_inv_code")).filter(F.col("_inv_code").isNotNull()).distinct()
    return agg.join(known, agg["code"] == known["_inv_code"], "left").select(
        "code", "sale_lines", "return_lines", "receipts", "first_date", "last_date",
        F.col("_inv_code").isNotNull().alias("known_item"))


def supplier_receipts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per supplier code on receipt headers: receipts, lines, ordered and received totals.

    ``headers`` are live rcv1 rows and ``lines`` live rcv2 rows.  Header
    copies are collapsed to distinct (supplier, receipt number) pairs first,
    so a copied header does not count its lines twice.
    """
    h = headers.select("suplier", "ponum").filter(F.col("ponum").isNotNull()).distinct()
    per_receipt = lines.groupBy(F.col("ponum").alias("_l_ponum")).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("qty").alias("_qty"), F.sum("qrcv").alias("_qrcv"))
    j = h.join(per_receipt, h["ponum"] == per_receipt["_l_ponum"], "left")
    return j.groupBy("suplier").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.sum("_qty").cast("decimal(28,2)").alias("ordered"),
        F.sum("_qrcv").cast("decimal(28,2)").alias("received"),
    )


def returns_per_store(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per store code on return headers: distinct returns, their lines and returned quantity.

    ``headers`` are live retst1 rows and ``lines`` live retst2 rows.  Lines
    are summed per return number before the join, and header copies collapse
    to distinct (store, return number) pairs, so nothing is counted twice.
    """
    h = headers.select("store", "rtnum").filter(F.col("rtnum").isNotNull()).distinct()
    per_return = lines.groupBy(F.col("rtnum").alias("_l_rtnum")).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("qty").alias("_qty"))
    j = h.join(per_return, h["rtnum"] == per_return["_l_rtnum"], "left")
    return j.groupBy("store").agg(
        F.count(F.lit(1)).alias("returns"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.sum("_qty").cast("decimal(28,2)").alias("qty"),
    )
