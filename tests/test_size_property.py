"""The Spark size split agrees with a plain Python version on random descriptions."""

import re

from hypothesis import given, settings, strategies as st

from stockshift.config import SIZE_PATTERN, size_list
from stockshift.operators.items import item_sizes

SIZES = size_list()
WHITE = " \t "
PY_PATTERN = re.compile(SIZE_PATTERN)


def python_split(desc):
    if desc is None:
        return "", None, None
    m = PY_PATTERN.search(desc)
    if not m:
        return "", desc, None
    size = m.group(0).strip(WHITE + "\n\r\x0b\x0c")
    article = desc if size == "" else desc.replace(size, "")
    index = SIZES.index(size) if size in SIZES else 0
    return size, article, index


words = st.sampled_from(["BOOT", "KAOS", "S", "M", "L", "XL", "XXL", "XXXL", "01", "5", "38", "12", "d", "*",
                         "JEANS", "SOCKS", "ÉTÉ", "A1", "123"])
seps = st.sampled_from([" ", "  ", "\t", " ", ""])
descs = st.lists(st.tuples(words, seps), min_size=0, max_size=6).map(lambda parts: "".join(w + s for w, s in parts))


@settings(max_examples=5, deadline=None)
@given(st.lists(descs, min_size=150, max_size=150))
def test_split_matches_python(spark, batch):
    rows = [(i, d) for i, d in enumerate(batch)] + [(len(batch), None)]
    df = spark.createDataFrame(rows, "i int, desc1 string")
    got = {r["i"]: (r["size"], r["article"], r["size_index"]) for r in item_sizes(df).collect()}
    for i, d in rows:
        assert got[i] == python_split(d), repr(d)
