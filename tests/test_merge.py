"""Write modes: duplicates, NULLs and empty inputs."""

from pyspark.sql import functions as F

from stockshift.operators.merge import delete_where, insert_ignore, replace_children, split_rejects, upsert


def test_insert_ignore_existing_and_first_win(spark):
    target = spark.createDataFrame([(1, "old")], "id long, v string")
    rows = spark.createDataFrame([(1, "new", 1), (2, "b", 2), (2, "a", 1)], "id long, v string, o long")
    got = sorted(tuple(r) for r in insert_ignore(target, rows, ["id"], ["o"]).select("id", "v").collect())
    assert got == [(1, "old"), (2, "a")]


def test_insert_ignore_into_empty(spark):
    target = spark.createDataFrame([], "id long, v string")
    rows = spark.createDataFrame([], "id long, v string")
    assert insert_ignore(target, rows, ["id"], ["id"]).count() == 0


def test_upsert_sets_only_named_columns_even_to_null(spark):
    target = spark.createDataFrame([(1, "keep", "x"), (3, "other", "y")], "id long, a string, b string")
    rows = spark.createDataFrame([(1, "ins", None, 1), (2, "ins2", "b2", 1), (2, "ins3", "b3", 2)],
                                 "id long, a string, b string, o long")
    got = {r["id"]: (r["a"], r["b"]) for r in upsert(target, rows, ["id"], ["o"], {"b": "b"}).collect()}
    assert got == {1: ("keep", None), 2: ("ins2", "b3"), 3: ("other", "y")}


def test_delete_where_keeps_null_predicate(spark):
    df = spark.createDataFrame([(1, "/web/content/1"), (2, None), (3, " /web/content/3")], "id long, url string")
    got = [r["id"] for r in delete_where(df, F.col("url").startswith("/web/content/")).orderBy("id").collect()]
    assert got == [2, 3]


def test_replace_children_and_rejects(spark):
    target = spark.createDataFrame([(1, 10), (2, 10), (3, 20)], "id long, picking_id long")
    rows = spark.createDataFrame([(4, 10)], "id long, picking_id long")
    parents = spark.createDataFrame([(10,)], "id long")
    got = sorted(r["id"] for r in replace_children(target, rows, parents, "picking_id").collect())
    assert got == [3, 4]
    good, bad = split_rejects(target, [("small", F.col("id") < 2), ("odd", F.col("id") % 2 == 1)])
    assert [r["id"] for r in good.collect()] == [2]
    assert sorted((r["id"], r["reason"]) for r in bad.collect()) == [(1, "small"), (3, "odd")]
