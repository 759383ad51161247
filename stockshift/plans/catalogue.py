"""Catalogue jobs: item staging views, the product rollup and the nine-table load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.config import DEFAULT_CONFIG, SiteConfig
from stockshift.operators import catalogue as cat
from stockshift.operators.items import preview, split_on_pattern as _split
from stockshift.operators.items import stage_supplier_defaults
from stockshift.operators.merge import insert_ignore, upsert
from stockshift.plans.views import RunViews
from stockshift.sources.tables import TableStore

CATALOGUE_SCHEMAS = {
    "product_attribute": "id bigint, name string, create_variant boolean, type string",
    "product_attribute_value": "id bigint, name string, attribute_id bigint",
    "product_category": "id bigint, name string",
    "product_template": (
        "id bigint, name string, list_price decimal(18,2), active boolean, description string, type string, "
        "categ_id bigint, uom_id bigint, uom_po_id bigint, responsible_id bigint, tracking string, "
        "sale_ok boolean, purchase_ok boolean, available_in_pos boolean, sale_line_warn string, "
        "purchase_line_warn string, image string, image_medium string"
    ),
    "product_template_attribute_line": "id bigint, product_tmpl_id bigint, attribute_id bigint",
    "product_product": (
        "id bigint, product_tmpl_id bigint, default_code string, active boolean, create_uid bigint, write_uid bigint"
    ),
    "product_template_attribute_value": "id bigint, product_attribute_value_id bigint, product_tmpl_id bigint",
    "product_attribute_value_product_product_rel": "product_product_id bigint, product_attribute_value_id bigint",
    "product_attribute_value_product_template_attribute_line_rel": (
        "product_template_attribute_line_id bigint, product_attribute_value_id bigint"
    ),
}


def staged_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live item rows with size token, article text, size index and ``categ_id`` 0."""
    return RunViews(spark, data_dir).staged_items


def preview_staged_items(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` staged item rows by file position, for a person to check the split."""
    return preview(RunViews(spark, data_dir).staged_items, n).select(
        "record", "desc1", "size", "article", "size_index")


def split_on_pattern(spark: SparkSession, data_dir: str, pattern: str = "37|38") -> DataFrame:
    """Item descriptions split on a caller-given pattern."""
    return _split(RunViews(spark, data_dir).x.live("inv"), pattern)


def staged_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live supplier rows with the open-order value forced to zero."""
    return stage_supplier_defaults(RunViews(spark, data_dir).x.live("sup")).select("record", "code", "descr", "valdord")


def item_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    v = RunViews(spark, data_dir)
    return cat.item_vendor(v.x.live("inv"), v.x.live("sup")).select("record", "code", "prefix", "vendor", "vendor_id")


def item_category(spark: SparkSession, data_dir: str) -> DataFrame:
    v = RunViews(spark, data_dir)
    return cat.item_category(v.x.live("inv"), v.categories).select("record", "code", "mclscode", "category_id")


def class_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.class_codes(RunViews(spark, data_dir).x.live("inv"))


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return RunViews(spark, data_dir).categories


def category_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_rejects(RunViews(spark, data_dir).x.live("inv"))


def size_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.size_values(RunViews(spark, data_dir).staged_items)


def product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products: barcodes grouped by article, vendor, category and prices."""
    return RunViews(spark, data_dir).rollup


def product_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return RunViews(spark, data_dir).templates


def product_templates_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return RunViews(spark, data_dir).templates_enriched


def attribute_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.attribute_lines(RunViews(spark, data_dir).templates)


def product_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return RunViews(spark, data_dir).variants


def template_size_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.template_size_values(RunViews(spark, data_dir).members)


def variant_size_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.variant_size_links(RunViews(spark, data_dir).members)


def line_size_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.line_size_links(RunViews(spark, data_dir).members)


def _schema(ddl: str):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(ddl)


ENRICHED_TEMPLATE_SCHEMA = (
    "id bigint, name string, list_price decimal(18,2), standard_price decimal(18,2), active boolean, "
    "categ_id bigint, vendor_id bigint, description string"
)


def catalogue_tables(views: RunViews, enriched: bool = False) -> dict[str, DataFrame]:
    """The nine catalogue tables of one run, computed from checkpointed members.

    With ``enriched``, templates carry their category, cost price and vendor.
    """
    cfg = views.cfg
    views.pin_catalogue()
    members = views.members
    templates = views.templates_enriched if enriched else views.templates
    return {
        "product_attribute": cat.size_attribute(views.spark, cfg),
        "product_attribute_value": cat.size_values(views.staged_items, cfg),
        "product_category": views.categories,
        "product_template": templates,
        "product_template_attribute_line": cat.attribute_lines(templates, cfg),
        "product_product": cat.product_variants(members),
        "product_template_attribute_value": cat.template_size_values(members),
        "product_attribute_value_product_product_rel": cat.variant_size_links(members),
        "product_attribute_value_product_template_attribute_line_rel": cat.line_size_links(members),
    }


def _merge_catalogue_table(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    if name == "product_product":
        return upsert(old, new, ["id"], ["product_tmpl_id"], {"product_tmpl_id": "product_tmpl_id"})
    if name.endswith("_rel"):
        return insert_ignore(old, new, list(new.columns), list(new.columns))
    order = ["name"] if name == "product_category" else ["id"]
    return insert_ignore(old, new, ["id"], order)


def load_catalogue_into(views: RunViews, store: TableStore, enriched: bool = False) -> DataFrame:
    """Merge the nine catalogue tables into ``store``, all together; rejects go to their own tables.

    Every table keeps its key and conflict rule, so a second run (or a rerun
    after a stop half way) leaves each table as it was.
    """
    from stockshift.operators.merge import conform

    schemas = CATALOGUE_SCHEMAS | ({"product_template": ENRICHED_TEMPLATE_SCHEMA} if enriched else {})
    counts = []
    with store.all_or_nothing():
        for name, new in catalogue_tables(views, enriched).items():
            schema = _schema(schemas[name])
            merged = _merge_catalogue_table(name, conform(store.read(name, schema), schema), conform(new, schema))
            counts.append((name, store.write_counted(name, conform(merged, schema))))
        store.write("category_rejects", cat.category_rejects(views.x.live("inv")))
        store.write("rollup_rejects", cat.rollup_rejects(views.groups))
        store.write("variant_rejects", cat.variant_rejects(views.members))
    return views.spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_catalogue(spark: SparkSession, data_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build the catalogue from the extracts into a fresh store; row count per table."""
    return load_catalogue_into(RunViews(spark, data_dir, cfg), TableStore.fresh(spark, "catalogue"))
