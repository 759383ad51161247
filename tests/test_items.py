"""Size split of item descriptions: hand-worked cases."""

import pytest
from pyspark.sql import functions as F

from stockshift.operators.items import item_sizes, split_on_pattern

CASES = [
    ("BOOT 32", "32", "BOOT ", 32),
    ("JEANS 30 BLUE", "30", "JEANS  BLUE", 30),
    ("SOCKS S", "S", "OCK ", 7),
    ("B320 32", "32", "B0 ", 32),
    ("COAT M", "M", "COAT ", 8),
    ("COAT M BLUE", "", "COAT M BLUE", None),
    ("COAT XL RED", "XL", "COAT  RED", 10),
    ("COAT XXL", "XXL", "COAT ", 0),
    ("COAT 28 XL", "28", "COAT  XL", 28),
    ("CAP 01", "01", "CAP ", 1),
    ("CAP 5", "", "CAP 5", None),
    ("CAP *", "*", "CAP ", 0),
    ("KAOS\tL", "L", "KAOS\t", 9),
    ("KAOS XL", "XL", "KAOS ", 10),
    ("TOPI  ", "", "TOPI  ", 0),
    ("45 FRONT", "", "45 FRONT", None),
    (None, "", None, None),
]


@pytest.fixture(scope="module")
def split(spark):
    df = spark.createDataFrame([(i, d) for i, (d, *_rest) in enumerate(CASES)], "i int, desc1 string")
    return {r["i"]: r for r in item_sizes(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_size_split(split, i):
    desc, size, article, index = CASES[i]
    r = split[i]
    assert (r["size"], r["article"], r["size_index"]) == (size, article, index), desc


def test_split_on_pattern_is_literal_and_untrimmed(spark):
    df = spark.createDataFrame(
        [(1, "BOOT 37 37"), (2, "BOOT 38"), (3, "CAP"), (4, None)], "record long, desc1 string")
    got = {r["record"]: (r["size"], r["article"]) for r in split_on_pattern(df).collect()}
    assert got == {1: ("37", "BOOT  "), 2: ("38", "BOOT "), 3: ("", "CAP"), 4: ("", None)}


def test_token_only_keeps_other_letters(spark):
    df = spark.createDataFrame([(1, "SOCKS S"), (2, "JEANS 30 BLUE 30"), (3, "CAP")], "i int, desc1 string")
    got = {r["i"]: r["article"] for r in item_sizes(df, token_only=True).collect()}
    assert got == {1: "SOCKS ", 2: "JEANS  BLUE 30", 3: "CAP"}
