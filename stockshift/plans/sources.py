"""Source, sink and staging jobs: extract scans, the load counter, staging,
images, saved queries and report exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.config import DEFAULT_CONFIG, SiteConfig
from stockshift.operators import catalogue as cat
from stockshift.operators.items import stage_item_defaults, stage_supplier_defaults, item_sizes
from stockshift.operators.keys import sequence_offsets, with_sequence
from stockshift.plans import reports as report_jobs
from stockshift.plans.views import RunViews
from stockshift.sinks import export
from stockshift.sources import images
from stockshift.sources.extracts import EXTRACT_SCHEMAS
from stockshift.sources.tables import TableStore

INV_COLUMNS = ("record", "code", "desc1", "mclscode", "sellprc", "costprc", "lqoh", "qoh")
SAVED_DIR = os.path.join(os.path.dirname(__file__), "saved")


def dbf_scan(spark: SparkSession, data_dir: str, table: str = "inv", columns=INV_COLUMNS) -> DataFrame:
    """An extract's live records with their file positions (Parquet or dBase folders)."""
    return RunViews(spark, data_dir).x.live(table).select(*columns)


def load_sequence(spark: SparkSession, data_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """One counter across all extract files in load order, for every live record."""
    v = RunViews(spark, data_dir, cfg)
    order = list(cfg.load_order)
    parts = [v.x.live(t).select("record") for t in order]
    offsets = sequence_offsets(parts)
    out = None
    for i, t in enumerate(order):
        s = with_sequence(parts[i], i, offsets).select(F.lit(t).alias("table_name"), "record", "nomor")
        out = s if out is None else out.unionByName(s)
    return out


def _staged(views: RunViews, name: str, df: DataFrame) -> DataFrame:
    if name == "inv":
        return stage_item_defaults(item_sizes(df, views.cfg))
    if name == "sup":
        return stage_supplier_defaults(df)
    return df


def stage_extracts_into(views: RunViews, store: TableStore, load_list=None) -> DataFrame:
    """Stage every listed extract that exists into ``store`` (``staged_<name>``).

    Rows get ``nomor`` across the listed tables in list order; a missing file
    is skipped, keeps its previous staging table and takes no numbers.
    """
    listed = list(load_list or views.cfg.load_order)
    present = [t for t in listed if views.x.exists(t)]
    parts = [views.x.live(t) for t in present]
    offsets = sequence_offsets([p.select("record") for p in parts]).checkpoint(eager=True)
    stats = []
    for i, t in enumerate(present):
        rows = _staged(views, t, with_sequence(parts[i], i, offsets)).drop("deleted")
        m = store.write_observed(f"staged_{t}", rows, {
            "row_count": F.count(F.lit(1)), "first_nomor": F.min("nomor"), "last_nomor": F.max("nomor")})
        stats.append((t, int(m["row_count"]), m["first_nomor"], m["last_nomor"]))
    return views.spark.createDataFrame(
        stats, "table_name string, row_count bigint, first_nomor bigint, last_nomor bigint")


def stage_extracts(spark: SparkSession, data_dir: str, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    return stage_extracts_into(RunViews(spark, data_dir, cfg), TableStore.fresh(spark, "staging"))


def image_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return images.image_scan(RunViews(spark, data_dir).x.table("image_files"))


def attach_product_images(spark: SparkSession, data_dir: str, category: int = DEFAULT_CONFIG.image_category_id) -> DataFrame:
    """Images of the templates in one category; the templates table gets them set."""
    v = RunViews(spark, data_dir)
    products = v.templates_enriched.filter(F.col("categ_id") == category)
    found = images.attach_product_images(products, v.x.table("image_files"))
    store = TableStore.fresh(spark, "images")
    written = store.write("product_image", found)
    store.write("product_template", images.set_template_images(v.templates_enriched, written))
    return written


def register_views(spark: SparkSession, data_dir: str, names=None) -> None:
    """Temporary views of the extract and ERP tables under their own names."""
    v = RunViews(spark, data_dir)
    for n in names or ("inv", "sup", "rcv1", "rcv2", "retst1", "retst2", "res_partner", "stock_location"):
        (v.x.scan(n).drop("record") if n in EXTRACT_SCHEMAS else v.x.table(n)).createOrReplaceTempView(n)


def saved_query(name: str) -> str:
    with open(os.path.join(SAVED_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def run_saved_query(spark: SparkSession, data_dir: str, text: str, args: dict | None = None) -> DataFrame:
    """Run SQL text with named arguments (``:name``) over the tables of a data folder."""
    register_views(spark, data_dir)
    return spark.sql(text, args=args or {})


def saved_query_run(spark: SparkSession, data_dir: str, name: str = "receipts_per_supplier",
                    args: dict | None = None) -> DataFrame:
    """Run a saved query; without ``args`` it covers all dates."""
    return run_saved_query(spark, data_dir, saved_query(name), args or {"date_from": None, "date_to": None})


def _movement_schema():
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(
        "name string, day string, source string, destination string, partner string, jml bigint, "
        "lines array<struct<name:string,id:bigint,qty:decimal(18,2)>>")


def export_movement_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement report written as JSON Lines and read back."""
    store = TableStore.fresh(spark, "export-json")
    path = f"{store.root}/movement_report.jsonl"
    export.export_json(report_jobs.movement_report(spark, data_dir), path)
    return export.read_json(spark, path, _movement_schema())


def export_movement_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement report flattened to one row per named line, written as CSV and read back."""
    from pyspark.sql.types import _parse_datatype_string

    store = TableStore.fresh(spark, "export-sheet")
    path = f"{store.root}/movement_report.csv"
    export.export_sheet(export.flatten_movement_lines(report_jobs.movement_report(spark, data_dir)), path)
    schema = _parse_datatype_string(
        "name string, day string, source string, destination string, partner string, jml bigint, "
        "product_name string, product_id bigint, qty decimal(18,2)")
    return export.read_sheet(spark, path, schema)
