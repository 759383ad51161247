"""Products bought together: right counts, in as many tasks as the lines and pairs need."""

import re
from collections import Counter
from itertools import combinations

import pytest

from stockshift.operators import sales

LINES = [(60 * k + b, f"R{b}", "PLU", code)
         for b in range(60) for k, code in enumerate(["1", "1", "01", *(str(2 + (b * s + s) % 13) for s in range(1, 7)), "99", "BAD", None])]
LINES += [(9000, None, "PLU", "2"), (9001, "R1", "RTN", "15"), (9002, "alone", "PLU", "3")]
VARIANTS = [(i, 100 + i // 2) for i in range(1, 16)]


@pytest.fixture
def frames(spark, monkeypatch):
    monkeypatch.setattr(sales, "LINES_PER_TASK", 50, raising=False)
    monkeypatch.setattr(sales, "PAIRS_PER_TASK", 100, raising=False)
    return (spark.createDataFrame(LINES, "record bigint, name string, flag string, code string"),
            spark.createDataFrame(VARIANTS, "id bigint, product_tmpl_id bigint"))


def test_tasks_grow_with_lines_and_pairs(frames):
    product = dict(VARIANTS)
    want = {}
    for _, name, flag, code in LINES:
        if name and flag == "PLU" and code and code.isdigit() and int(code) in product:
            want.setdefault(name, set()).add(product[int(code)])
    pairs = Counter(p for b in want.values() for p in combinations(sorted(b), 2))
    single = Counter(p for b in want.values() for p in b)

    baskets = sales.basket_products(*frames)
    assert baskets.rdd.getNumPartitions() > 600 // 50
    found = sales.bought_together(baskets)
    rows = found.collect()
    assert {(r.product_a, r.product_b): (r.receipts, r.receipts_a, r.receipts_b) for r in rows} == {
        (a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()}
    assert len(rows) == len(pairs)
    assert all(r.lift == pytest.approx(r.receipts * len(want) / (r.receipts_a * r.receipts_b)) for r in rows)
    tasks = re.findall(r"hashpartitioning\(product_a#\d+L, product_b#\d+L, (\d+)\)", found._jdf.queryExecution().executedPlan().toString())
    assert tasks and all(int(n) == sum(pairs.values()) // 100 + 1 for n in tasks)


def test_no_sales(frames):
    lines, variants = frames
    assert sales.bought_together(sales.basket_products(lines.limit(0), variants)).isEmpty()
