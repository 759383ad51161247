"""Counters and id generation against brute-force numbering."""

from pyspark.sql import functions as F

from stockshift.operators.keys import consecutive_ids, next_id, sequence_offsets, with_sequence


def test_consecutive_ids_match_sorted_enumeration(spark):
    rows = [(k % 7, (k * 37) % 101, k) for k in range(500)]
    df = spark.createDataFrame(rows, "a long, b long, u long").repartition(5)
    got = {r["u"]: r["id"] for r in consecutive_ids(df, ["a", "b", "u"], 1000, partitions=4).collect()}
    expect = {u: 1000 + i for i, (_, _, u) in enumerate(sorted(rows))}
    assert got == expect


def test_consecutive_ids_with_one_hot_key(spark):
    rows = [(0 if k % 3 else k, k) for k in range(300)]
    df = spark.createDataFrame(rows, "a long, u long")
    ids = sorted(r["id"] for r in consecutive_ids(df, ["a", "u"], 1, partitions=6).collect())
    assert ids == list(range(1, 301))


def test_sequence_runs_across_tables_with_gaps(spark):
    t1 = spark.createDataFrame([(1, False), (2, True), (3, False)], "record long, deleted boolean")
    t2 = spark.createDataFrame([(1, True), (2, False)], "record long, deleted boolean")
    l1, l2 = t1.filter(~F.col("deleted")), t2.filter(~F.col("deleted"))
    offs = sequence_offsets([l1, l2], bucket=2)
    a = sorted((r["record"], r["nomor"]) for r in with_sequence(l1, 0, offs, bucket=2).collect())
    b = sorted((r["record"], r["nomor"]) for r in with_sequence(l2, 1, offs, bucket=2).collect())
    assert a == [(1, 1), (3, 2)] and b == [(2, 3)]


def test_next_id(spark):
    assert next_id(spark.createDataFrame([(5,), (42,)], "id long")).first()[0] == 52
    assert next_id(spark.createDataFrame([], "id long")).first()[0] is None
