"""Catalogue: barcodes rolled up into products, sizes, categories and links.

The nested product rollup is a report shape.  Everything downstream (templates,
variants, size values and link tables) is computed from *members*: the flat
item rows tagged with their rollup id.  Members come from one partial/final
aggregate (the rollup id per group) joined back on the six group keys, so no
operator has to unnest a large array or gather a group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockshift.config import DEFAULT_CONFIG, SiteConfig
from stockshift.functions.nested import sort_key, sorted_collect
from stockshift.functions.text import ascii_digits, code_to_long, spread_null_key
from stockshift.operators.merge import winner_per_key

GROUP_KEYS = ("article", "vendor", "vendor_id", "category_id", "list_price", "standard_price")


# --- suppliers and categories ------------------------------------------------

def latest_suppliers(sup_live: DataFrame) -> DataFrame:
    """One row per supplier code: the name on its last live row in file order."""
    return winner_per_key(
        sup_live.filter(F.col("code").isNotNull()).select("code", "descr", "record"),
        ["code"], ["record"], last=True, payload=["descr"],
    )


def item_vendor(items: DataFrame, sup_live: DataFrame) -> DataFrame:
    """Add prefix, vendor and vendor_id (the barcode's first three characters).

    The supplier side has one row per code, so the left join never multiplies
    item rows.
    """
    sup = latest_suppliers(sup_live).select(F.col("code").alias("_sup_code"), F.col("descr").alias("vendor"))
    with_prefix = items.withColumn("prefix", F.substring("code", 1, 3)).withColumn(
        "_jk", spread_null_key("prefix", "record"))
    return (
        with_prefix.join(sup, with_prefix["_jk"] == sup["_sup_code"], "left")
        .drop("_sup_code", "_jk")
        .withColumn("vendor_id", code_to_long(F.col("prefix")))
    )


def _class_codes_m(inv_live: DataFrame) -> DataFrame:
    codes = inv_live.select("mclscode").filter(F.col("mclscode").startswith("M")).distinct()
    return codes.withColumn("translated", F.translate("mclscode", "ABCDEFGHM", "12345678"))


def class_codes(inv_live: DataFrame) -> DataFrame:
    """Distinct class codes of live items, NULL included."""
    return inv_live.select("mclscode").distinct()


def categories(inv_live: DataFrame) -> DataFrame:
    """Categories from class codes starting with M: letters A-H become 1-8, M goes.

    Codes translating to the same id keep the smallest name (binary order).
    """
    codes = _class_codes_m(inv_live)
    good = codes.filter(ascii_digits("translated")).withColumn("id", F.col("translated").try_cast("bigint"))
    good = good.filter(F.col("id").isNotNull())
    return good.groupBy("id").agg(F.min("mclscode").alias("name"))


def category_rejects(inv_live: DataFrame) -> DataFrame:
    """Class codes starting with M whose translation is not a number."""
    codes = _class_codes_m(inv_live)
    bad = (F.col("translated") != F.lit("")) & (
        ~ascii_digits("translated") | F.col("translated").try_cast("bigint").isNull()
    )
    return codes.filter(bad).select("mclscode", "translated")


def item_category(items: DataFrame, cats: DataFrame) -> DataFrame:
    """Add category_id: the category whose name equals the class code exactly."""
    c = cats.select(F.col("name").alias("_cat_name"), F.col("id").alias("category_id"))
    keyed = items.withColumn("_jk", spread_null_key("mclscode", "record"))
    return keyed.join(c, keyed["_jk"] == c["_cat_name"], "left").drop("_cat_name", "_jk")


def size_values(staged: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct listed sizes (index above 0) as values of the size attribute."""
    return (
        staged.filter(F.col("size_index") > 0)
        .groupBy("size_index")
        .agg(F.min("size").alias("name"))
        .select(
            F.col("size_index").cast("bigint").alias("id"),
            "name",
            F.lit(cfg.size_attribute_id).cast("bigint").alias("attribute_id"),
        )
    )


def size_attribute(spark, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """The size attribute row."""
    return spark.createDataFrame(
        [(cfg.size_attribute_id, cfg.size_attribute_name, True, "radio")],
        "id bigint, name string, create_variant boolean, type string",
    )


# --- rollup ------------------------------------------------------------------

def rollup_input(staged: DataFrame, sup_live: DataFrame, cats: DataFrame) -> DataFrame:
    """Staged items with vendor, vendor_id, category_id and the six group keys."""
    rows = item_category(item_vendor(staged, sup_live), cats)
    return rows.select(
        "*",
        F.replace(F.col("article"), F.lit("'"), F.lit("")).alias("_article_key"),
    ).select(
        F.col("_article_key").alias("article"),
        "vendor", "vendor_id", "category_id",
        F.col("sellprc").alias("list_price"),
        F.col("costprc").alias("standard_price"),
        "record", "code", "desc1", "size", "size_index", "lqoh", "mclscode",
    )


def _rollup_id(min_code: Column) -> Column:
    return code_to_long(min_code)


ELEMENT_ORDER = ("code", "desc1", "lqoh", "size_index")


def product_rollup(rows: DataFrame) -> DataFrame:
    """Products: one row per group of the six keys, with its barcodes nested."""
    element = F.struct(
        F.col("code").alias("barcode"),
        F.col("size").alias("attribut"),
        F.col("desc1"),
        F.col("lqoh").alias("onhand"),
        F.col("size_index").alias("attribute"),
    )
    agg = rows.groupBy(*GROUP_KEYS).agg(
        F.min("code").alias("_min_code"),
        F.count(F.lit(1)).alias("jm"),
        F.array_sort(F.collect_list("size")).alias("sizerange"),
        F.sum("lqoh").alias("onhand"),
        F.min("mclscode").alias("mclass"),
        sorted_collect(ELEMENT_ORDER, element).alias("product"),
    )
    return agg.select(
        *GROUP_KEYS,
        _rollup_id(F.col("_min_code")).alias("id"),
        "jm", "sizerange", "onhand", "mclass",
        (~F.coalesce(F.col("onhand") < 1, F.lit(False))).alias("active"),
        (F.col("jm") > 1).alias("isvariant"),
        "product",
    )


def rollup_groups(rows: DataFrame) -> DataFrame:
    """Per group of the six keys: its rollup id (no nested arrays)."""
    return rows.groupBy(*GROUP_KEYS).agg(_rollup_id(F.min("code")).alias("rollup_id"))


def rollup_members(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each item row tagged with its group's rollup id (NULL-safe key match)."""
    g = groups.select(*[F.col(k).alias(f"_g_{k}") for k in GROUP_KEYS], "rollup_id")
    cond = [rows[k].eqNullSafe(g[f"_g_{k}"]) for k in GROUP_KEYS]
    return rows.join(g, cond, "inner").drop(*[f"_g_{k}" for k in GROUP_KEYS])


def group_summary(rows: DataFrame) -> DataFrame:
    """Per group: keys, rollup id, onhand and active (what templates need)."""
    agg = rows.groupBy(*GROUP_KEYS).agg(F.min("code").alias("_min_code"), F.sum("lqoh").alias("onhand"))
    return agg.select(
        *GROUP_KEYS,
        _rollup_id(F.col("_min_code")).alias("id"),
        "onhand",
        (~F.coalesce(F.col("onhand") < 1, F.lit(False))).alias("active"),
    )


def groups_from_members(members: DataFrame) -> DataFrame:
    """The group summary again, from members that already carry their rollup id."""
    agg = members.groupBy(*GROUP_KEYS).agg(F.max("rollup_id").alias("id"), F.sum("lqoh").alias("onhand"))
    return agg.withColumn("active", ~F.coalesce(F.col("onhand") < 1, F.lit(False)))


def rollup_rejects(groups: DataFrame) -> DataFrame:
    """Groups whose rollup id is NULL (no barcode, or a barcode that is not a number)."""
    return groups.filter(F.col("id").isNull())


def _template_winners(groups: DataFrame) -> DataFrame:
    keyed = groups.filter(F.col("id").isNotNull())
    return winner_per_key(keyed, ["id"], list(GROUP_KEYS), payload=[c for c in keyed.columns if c != "id"])


def _description(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("None"))


def product_templates(groups: DataFrame) -> DataFrame:
    """One product template per rollup id, with fixed ERP defaults."""
    w = _template_winners(groups)
    return w.select(
        "id",
        F.col("article").alias("name"),
        "list_price",
        "active",
        _description(F.col("category_id")).alias("description"),
        F.lit("product").alias("type"),
        F.lit(1).cast("bigint").alias("categ_id"),
        F.lit(1).cast("bigint").alias("uom_id"),
        F.lit(1).cast("bigint").alias("uom_po_id"),
        F.lit(1).cast("bigint").alias("responsible_id"),
        F.lit("none").alias("tracking"),
        F.lit(True).alias("sale_ok"),
        F.lit(True).alias("purchase_ok"),
        F.lit(True).alias("available_in_pos"),
        F.lit("no-message").alias("sale_line_warn"),
        F.lit("no-message").alias("purchase_line_warn"),
    )


def product_templates_enriched(groups: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Templates with real category (default 1), cost price and vendor carried over."""
    w = _template_winners(groups)
    return w.select(
        "id",
        F.col("article").alias("name"),
        "list_price",
        "standard_price",
        "active",
        F.coalesce(F.col("category_id"), F.lit(cfg.default_category_id)).cast("bigint").alias("categ_id"),
        "vendor_id",
        _description(F.col("category_id")).alias("description"),
    )


def attribute_lines(templates: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """One size attribute line per template; the line id is the template id."""
    return templates.select(
        F.col("id"),
        F.col("id").alias("product_tmpl_id"),
        F.lit(cfg.size_attribute_id).cast("bigint").alias("attribute_id"),
    )


def _keyed_members(members: DataFrame) -> DataFrame:
    return members.filter(F.col("rollup_id").isNotNull())


def variant_rejects(members: DataFrame) -> DataFrame:
    """Barcodes in products that are not numbers."""
    m = _keyed_members(members).filter(F.col("code").isNotNull())
    return m.filter(code_to_long("code").isNull()).select(
        "record", "code", "rollup_id", F.lit("barcode is not a number").alias("reason")
    )


def _numbered(members: DataFrame) -> DataFrame:
    m = _keyed_members(members).filter(F.col("code").isNotNull())
    return m.withColumn("variant_id", code_to_long("code")).filter(F.col("variant_id").isNotNull())


def product_variants(members: DataFrame) -> DataFrame:
    """One variant per barcode value; a barcode seen again moves to the later template."""
    m = _numbered(members)
    first = F.min(F.struct(F.col("rollup_id"), F.struct(*sort_key(ELEMENT_ORDER)).alias("o"), F.col("code").alias("c")))
    agg = m.groupBy("variant_id").agg(F.max("rollup_id").alias("product_tmpl_id"), first.alias("_f"))
    return agg.select(
        F.col("variant_id").alias("id"),
        "product_tmpl_id",
        F.col("_f.c").alias("default_code"),
        F.lit(True).alias("active"),
        F.lit(1).cast("bigint").alias("create_uid"),
        F.lit(1).cast("bigint").alias("write_uid"),
    )


def _sized(members: DataFrame) -> Column:
    return F.col("size_index").isNotNull() & (F.col("size_index") != 0)


def template_size_values(members: DataFrame) -> DataFrame:
    """Per sized barcode value: its size and template (smallest rollup id, then element order)."""
    m = _numbered(members).filter(_sized(members))
    first = F.min(F.struct(F.col("rollup_id"), F.struct(*sort_key(ELEMENT_ORDER)).alias("o"), F.col("size_index").alias("s")))
    agg = m.groupBy("variant_id").agg(first.alias("_f"))
    return agg.select(
        F.col("variant_id").alias("id"),
        F.col("_f.s").cast("bigint").alias("product_attribute_value_id"),
        F.col("_f.rollup_id").alias("product_tmpl_id"),
    )


def variant_size_links(members: DataFrame) -> DataFrame:
    """Distinct (variant, size value) pairs."""
    m = _numbered(members).filter(_sized(members))
    return m.select(
        F.col("variant_id").alias("product_product_id"),
        F.col("size_index").cast("bigint").alias("product_attribute_value_id"),
    ).distinct()


def line_size_links(members: DataFrame) -> DataFrame:
    """Distinct (attribute line = template id, size value) pairs."""
    m = _keyed_members(members).filter(_sized(members))
    return m.select(
        F.col("rollup_id").alias("product_template_attribute_line_id"),
        F.col("size_index").cast("bigint").alias("product_attribute_value_id"),
    ).distinct()
