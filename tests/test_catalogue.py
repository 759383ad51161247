"""Product rollup, categories and derived catalogue tables on small built rows."""

import decimal

import pytest
from pyspark.sql import functions as F

from stockshift.operators import catalogue as cat
from stockshift.operators.items import staged_items

D = decimal.Decimal
INV = "record long, code string, desc1 string, mclscode string, sellprc decimal(18,2), costprc decimal(18,2), " \
      "lqoh decimal(18,2), qoh decimal(18,2), deleted boolean"
SUP = "record long, code string, descr string, valdord decimal(18,2), deleted boolean"


@pytest.fixture(scope="module")
def rollup(spark):
    inv = spark.createDataFrame([
        (1, "101000002", "BOOT 38", "MA1", D(100), D(60), D(2), D(2), False),
        (2, "101000001", "BOOT 37", "MA1", D(100), D(60), D(3), D(3), False),
        (3, "101000003", "BOOT 39", "MA1", D(120), D(60), D(0), D(0), False),
        (4, "999000001", "CAP", "MA1", D(100), D(60), None, None, False),
        (5, "101000004", "BOOT 40", "M11", D(100), D(60), D(1), D(1), True),
    ], INV)
    sup = spark.createDataFrame([(1, "101", "ACME", D(5), False)], SUP)
    live = inv.filter(~F.col("deleted"))
    cats = cat.categories(live)
    rows = cat.rollup_input(staged_items(live), sup, cats)
    return cat.product_rollup(rows), rows


def test_rollup_golden(rollup):
    r, _ = rollup
    got = {row["id"]: row for row in r.collect()}
    assert set(got) == {101000001, 101000003, 999000001}
    a = got[101000001]
    assert (a["article"], a["vendor"], a["jm"], a["sizerange"], a["onhand"], a["active"], a["isvariant"]) == (
        "BOOT ", "ACME", 2, ["37", "38"], D(5), True, True)
    assert [e["barcode"] for e in a["product"]] == ["101000001", "101000002"]
    b = got[101000003]
    assert (b["jm"], b["sizerange"], b["onhand"], b["active"], b["isvariant"]) == (1, ["39"], D(0), False, False)
    c = got[999000001]
    assert (c["article"], c["vendor"], c["vendor_id"], c["sizerange"], c["onhand"], c["active"]) == (
        "CAP", None, 999, [""], None, True)
    assert a["category_id"] == 11  # M11 is deleted, so MA1 alone holds id 11


def test_every_row_in_one_group_and_onhand_kept(rollup):
    r, rows = rollup
    assert r.agg(F.sum("jm")).first()[0] == rows.count()
    assert r.agg(F.sum("onhand")).first()[0] == rows.agg(F.sum("lqoh")).first()[0]


def test_categories_collide_and_reject(spark):
    inv = spark.createDataFrame(
        [(i, "1", "X", c, None, None, None, None, False)
         for i, c in enumerate(["MGA03", "M11", "MA1", "M", "K01", None, "MZ1", "mga03", " MGA03", ""])], INV)
    cats = {r["id"]: r["name"] for r in cat.categories(inv).collect()}
    assert cats == {7103: "MGA03", 11: "M11"}
    rej = [(r["mclscode"], r["translated"]) for r in cat.category_rejects(inv).collect()]
    assert rej == [("MZ1", "Z1")]


def test_variants_move_to_later_template(spark):
    members = spark.createDataFrame([
        (1, "00500000001", "A S", 7, D(1), 500000001),
        (2, "00500000001", "B S", 7, D(1), 500000009),
        (3, "ABC", "C", None, D(1), 500000009),
        (4, None, "D", 8, D(1), 500000009),
    ], "record long, code string, desc1 string, size_index int, lqoh decimal(18,2), rollup_id long")
    v = {r["id"]: r for r in cat.product_variants(members).collect()}
    assert set(v) == {500000001}
    assert v[500000001]["product_tmpl_id"] == 500000009
    assert v[500000001]["default_code"] == "00500000001"
    tsv = {r["id"]: r for r in cat.template_size_values(members).collect()}
    assert tsv[500000001]["product_tmpl_id"] == 500000001
    assert cat.variant_rejects(members).count() == 1
    links = {(r[0], r[1]) for r in cat.line_size_links(members).collect()}
    assert links == {(500000001, 7), (500000009, 7), (500000009, 8)}
