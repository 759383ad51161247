"""Scans of legacy extract tables with each record's position in the file.

Every extract row carries ``record``: its 1-based position among all records
of the table in file order (files by name, rows as stored), deleted records
counted.  Parquet copies get it from ``_metadata.row_index`` plus the row
counts of the files before; dBase files get it from the record number the
reader computes from the fixed record length.  Positions are stable, so the
numbering never depends on how Spark splits the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockshift.sources import dbf as _dbf


def live(df: DataFrame) -> DataFrame:
    """Rows whose deletion mark is not set."""
    return df.filter(~F.coalesce(F.col("deleted"), F.lit(False)))


def is_live() -> Column:
    return ~F.coalesce(F.col("deleted"), F.lit(False))


# Column layout of the legacy extracts (names lower-cased, DESC as descr).
EXTRACT_SCHEMAS = {
    "sup": "code string, descr string, valdord decimal(18,2), deleted boolean",
    "store": "code string, descr string, nickname string, deleted boolean",
    "inv": "code string, desc1 string, mclscode string, sellprc decimal(18,2), costprc decimal(18,2), "
           "lqoh decimal(18,2), qoh decimal(18,2), deleted boolean",
    "rcv1": "ponum string, suplier string, podate date, deleted boolean",
    "rcv2": "ponum string, invcode string, qty decimal(18,2), qrcv decimal(18,2), deleted boolean",
    "retst1": "rtnum string, store string, rtdate date, deleted boolean",
    "retst2": "rtnum string, invcode string, qty decimal(18,2), deleted boolean",
    "till_journal": "norcp string, cuscode string, ddate date, flag string, code string, deleted boolean",
}

# Column layout of the ERP tables the loads read.
ERP_SCHEMAS = {
    "res_partner": "id bigint, name string, display_name string, supplier boolean, active boolean, "
                   "company_id bigint, write_uid bigint, create_date timestamp_ntz, write_date timestamp_ntz",
    "stock_location": "id bigint, name string, complete_name string, usage string, location_id bigint, "
                      "active boolean, create_date timestamp_ntz",
    "attachments": "id bigint, name string, url string, res_model string, create_date timestamp_ntz",
    "image_files": "path string, modification_time timestamp_ntz, length bigint, content binary",
}


def _is_single_file(spark: SparkSession, path: str) -> bool:
    from stockshift.sources.tables import _fs

    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def scan_parquet_extract(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a Parquet extract (one file or a folder of files) with ``record``."""
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(path)
    cols = [F.col(c) for c in df.columns]
    pos = df.select(
        *cols,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_name").alias("_fname"),
        F.col("_metadata.row_index").alias("_row"),
    )
    if _is_single_file(spark, path):
        return pos.withColumn("record", F.col("_row") + 1).drop("_file", "_fname", "_row")
    # Several files: offset each file by the rows of the files before it.  The
    # offset table has one row per file, so it stays small at any data size.
    counts = pos.groupBy("_fname", "_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_fname", "_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        pos.join(F.broadcast(offsets), "_file")
        .withColumn("record", F.col("_off") + F.col("_row") + 1)
        .drop("_file", "_fname", "_row", "_off")
    )


class Extracts:
    """One folder of extract tables and ERP tables.

    ``fmt`` is ``"parquet"`` (``<name>.parquet``) or ``"dbf"``
    (``<NAME>.DBF``, read with the dBase data source).  Without it, an extract that has no
    Parquet file is read from its dBase file.  Both give the same columns and types.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str | None = None, encoding: str = "iso-8859-1"):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.fmt = fmt
        self.encoding = encoding
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        from stockshift.sources.tables import path_exists

        parquet, dbf = f"{self.data_dir}/{name}.parquet", f"{self.data_dir}/{name.upper()}.DBF"
        if self.fmt:
            return dbf if self.fmt == "dbf" else parquet
        return dbf if not path_exists(self.spark, parquet) and path_exists(self.spark, dbf) else parquet

    def exists(self, name: str) -> bool:
        from stockshift.sources.tables import path_exists

        return path_exists(self.spark, self.path(name))

    def scan(self, name: str) -> DataFrame:
        """All records of an extract, deleted ones included, with ``record``."""
        if name not in self._cache:
            path = self.path(name)
            if path.endswith(".DBF"):
                df = _dbf.read_dbf(self.spark, path, encoding=self.encoding).withColumnRenamed("desc", "descr")
                kinds = dict(column.split() for column in EXTRACT_SCHEMAS.get(name, "").split(", ") if column)
                df = df.withColumns({c: F.col(c).cast(kind) for c, kind in kinds.items() if c in df.columns})
            else:
                df = scan_parquet_extract(self.spark, path, EXTRACT_SCHEMAS.get(name))
            self._cache[name] = df
        return self._cache[name]

    def replace(self, name: str, rows: DataFrame) -> None:
        """Take ``rows`` (with ``record``) for an extract instead of its file."""
        self._cache[name] = rows

    def live(self, name: str) -> DataFrame:
        """Records without the deletion mark."""
        return live(self.scan(name))

    def table(self, name: str) -> DataFrame:
        """An ERP table as stored (no positions, nothing filtered)."""
        path = f"{self.data_dir}/{name}.parquet"
        if name in ERP_SCHEMAS:
            return self.spark.read.schema(ERP_SCHEMAS[name]).parquet(path)
        return self.spark.read.parquet(path)
