"""dBase source: typed fields, deleted records, positions across files and splits."""

import datetime as dt
import decimal
import os
import tempfile

import pytest

from pyspark.sql import functions as F

from stockshift.plans import catalogue, reports, sources
from stockshift.sources.dbf import read_dbf
from stockshift.sources.extracts import Extracts
from tests.dbf_files import write_dbf
from tests.helpers import norm_rows

FIELDS = [("code", "C", 11, 0), ("desc1", "C", 20, 0), ("sellprc", "N", 18, 2), ("qoh", "N", 10, 0),
          ("ratio", "F", 12, 3), ("podate", "D", 8, 0), ("ok", "L", 1, 0)]
D = decimal.Decimal


@pytest.fixture(scope="module")
def folder():
    d = tempfile.mkdtemp(prefix="stockshift-dbf-")
    rows = [
        (False, ["00100000001", "CAFÉ 38", D("10.50"), 3, 0.5, dt.date(2021, 3, 7), True]),
        (True, ["00100000002", "GONE", D("1.00"), 1, 1.0, dt.date(2021, 3, 8), False]),
        (False, [None, None, None, None, None, None, None]),
        (False, [" 45", "  LEAD BLANKS", D("-2.25"), -4, -1.25, dt.date(2020, 1, 1), False]),
    ]
    write_dbf(os.path.join(d, "INV.DBF"), FIELDS, rows)
    part = os.path.join(d, "parts")
    os.makedirs(part)
    write_dbf(os.path.join(part, "a.dbf"), FIELDS[:2], [(False, ["1", "A"]), (True, ["2", "B"])])
    write_dbf(os.path.join(part, "b.dbf"), FIELDS[:2], [(False, ["3", "C"])] * 5)
    write_dbf(os.path.join(part, "c.dbf"), FIELDS[:2], [])
    return d


def test_types_blanks_deleted_and_positions(spark, folder):
    df = read_dbf(spark, os.path.join(folder, "INV.DBF"), records_per_partition=1)
    assert df.rdd.getNumPartitions() == 4
    rows = {r["record"]: r for r in df.collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    r1 = rows[1]
    assert (r1["code"], r1["desc1"], r1["sellprc"], r1["qoh"], r1["ratio"], r1["podate"], r1["ok"], r1["deleted"]) == (
        "00100000001", "CAFÉ 38", D("10.50"), 3, 0.5, dt.date(2021, 3, 7), True, False)
    assert rows[2]["deleted"] is True
    assert all(rows[3][c] == "" for c in ("code", "desc1"))
    assert all(rows[3][c] is None for c in ("sellprc", "qoh", "ratio", "podate", "ok"))
    assert (rows[4]["code"], rows[4]["desc1"], rows[4]["sellprc"]) == (" 45", "  LEAD BLANKS", D("-2.25"))


def test_folder_positions_follow_file_names(spark, folder):
    df = read_dbf(spark, os.path.join(folder, "parts"), records_per_partition=2)
    got = sorted((r["record"], r["code"], r["deleted"]) for r in df.collect())
    assert got == [(1, "1", False), (2, "2", True)] + [(i, "3", False) for i in range(3, 8)]


def test_extracts_reads_dbf_live_rows(spark, folder):
    x = Extracts(spark, folder, fmt="dbf")
    assert sorted(r["record"] for r in x.live("inv").collect()) == [1, 3, 4]


@pytest.fixture(scope="module")
def both_formats(spark, sf001):
    """The extracts as Parquet and as dBase files, with the text that dBase can hold."""
    folders = [tempfile.mkdtemp(prefix=f"stockshift-{kind}-") for kind in ("parquet", "dbf")]
    for name in ("res_partner", "stock_location"):
        for folder in folders:
            os.symlink(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    kinds = {"string": ("C", 254, 0), "decimal(18,2)": ("N", 19, 2), "date": ("D", 8, 0)}
    for name in ("sup", "inv", "rcv1", "rcv2", "retst1", "retst2"):
        df = spark.read.parquet(f"{sf001}/{name}.parquet").coalesce(1)
        df = df.withColumns({c: F.rtrim(F.regexp_replace(F.coalesce(c, F.lit("")), "[^\\x00-\\xFF]", "?")) for c, kind in df.dtypes if kind == "string"})
        df.write.parquet(f"{folders[0]}/{name}.parquet")
        fields = [(c, *kinds[kind]) for c, kind in df.dtypes if c != "deleted"]
        rows = [(r["deleted"], [r[f[0]] for f in fields]) for r in df.collect()]
        write_dbf(f"{folders[1]}/{name.upper()}.DBF", fields, rows)
    return folders


@pytest.mark.parametrize("job", [sources.dbf_scan, catalogue.product_rollup, reports.movement_report])
def test_jobs_read_dbase_files_as_well(spark, both_formats, job):
    plain, dbase = (job(spark, folder) for folder in both_formats)
    assert plain.dtypes == dbase.dtypes
    rows = norm_rows(plain.collect())
    assert rows and rows == norm_rows(dbase.collect())
