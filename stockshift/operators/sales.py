"""Till receipts as sale orders, products bought together, and stock by size and age.

Sales are facts about popular items: a shopping bag is on a tenth of all till lines.  So
lines are counted per item or per receipt before they meet another table, and lookups by
item join tables that hold each id once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockshift.functions.text import code_to_long, spread_null_key
from stockshift.operators.merge import split_rejects

QUANTITY = "decimal(28,2)"
# What one task gathers or counts in memory; a million pairs take about 200 MB.
LINES_PER_TASK = 250_000
PAIRS_PER_TASK = 1_000_000


def _known_items(lines: DataFrame, code: str, variants: DataFrame) -> DataFrame:
    """Add ``variant_id`` and the columns of ``variants`` (keyed by ``id``) to lines; NULL for unknown items.

    Tasks hold their variants and stream the lines past them, so the lines of a popular item are never sorted in memory.
    """
    v = variants.withColumnRenamed("id", "variant_id")
    keyed = lines.withColumn("_item", spread_null_key(code_to_long(code), "record", numeric=True))
    return keyed.join(v.hint("shuffle_hash"), keyed["_item"] == v["variant_id"], "left").drop("_item")


def classify_sales(lines: DataFrame, variant_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, rejects) till lines; a good one has a receipt number and a known item."""
    return split_rejects(_known_items(lines, "code", variant_ids.select("id")), [
        ("no receipt number", F.col("name").isNull()),
        ("unknown item", F.col("variant_id").isNull()),
    ])


def _first(c: str) -> Column:
    """Aggregate: the value of the first row in file order that has one."""
    return F.min(F.when(F.col(c).isNotNull(), F.struct("record", c)))[c].alias(c)


def sale_orders(lines: DataFrame) -> DataFrame:
    """One order per till receipt number: customer and date from the first line that has them."""
    return lines.filter(F.col("name").isNotNull()).groupBy("name").agg(_first("partner_id"), _first("dateorder"))


def sale_order_lines(good: DataFrame) -> DataFrame:
    """One order line per good till line; its id is the line's position in the journal."""
    return good.select(F.col("record").alias("id"), F.col("name").alias("order_name"), F.col("variant_id").alias("product_id"), "flag")


def order_totals(orders: DataFrame, lines: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per order: its sale, return, discount and rejected lines."""
    kind = lambda flag: F.count(F.when(F.col("flag") == flag, True))
    counts = lines.groupBy(F.col("order_name").alias("name")).agg(
        kind("PLU").alias("sold"), kind("RTN").alias("returned"), kind("D%1").alias("discounts"))
    bad = rejects.filter(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("rejected"))
    return orders.join(counts, "name", "left").join(bad, "name", "left").select(
        "name", "partner_id", "dateorder", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("sold", "returned", "discounts", "rejected")])


def basket_products(lines: DataFrame, variants: DataFrame) -> DataFrame:
    """Per basket (sold lines with the same receipt number): its different known ``products``, in ascending order.

    A scan may hand a task any number of lines, so they are dealt out by basket, as many
    tasks as the lines need, before anything is gathered.
    """
    sold = lines.filter((F.col("flag") == "PLU") & F.col("name").isNotNull()).select("record", "name", "code")
    tasks = sold.count() // LINES_PER_TASK + 1
    known = _known_items(sold, "code", variants.select("id", "product_tmpl_id")).filter(F.col("product_tmpl_id").isNotNull())
    dealt = known.select(F.col("name").alias("basket"), F.col("product_tmpl_id").alias("product")).repartition(tasks, "basket")
    return dealt.groupBy("basket").agg(F.sort_array(F.collect_set("product")).alias("products"))


def bought_together(baskets: DataFrame) -> DataFrame:
    """Per pair of products that share a basket: how many do, and how much more often than by chance.

    ``baskets`` is what ``basket_products`` returns, best read from a written table.  There are
    several times more pairs than lines, so their number sets the number of tasks.  Each task
    counts the pairs of its baskets before they are shuffled, so a product that is in most
    baskets burdens no single task.
    """
    total, made = baskets.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.expr("size(products) * (size(products) - 1L) div 2")), F.lit(0))).first()
    tasks = made // PAIRS_PER_TASK + 1
    dealt = baskets.select("products", F.pmod(F.xxhash64("basket"), F.lit(tasks)).cast("int").alias("task")).repartitionById(tasks, "task")
    first = dealt.select("task", "products", F.posexplode("products").alias("at", "product_a"))
    both = first.select("task", "product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
    counted = both.groupBy("task", "product_a", "product_b").agg(F.count(F.lit(1)).alias("receipts"))
    pairs = counted.repartition(tasks, "product_a", "product_b").groupBy("product_a", "product_b").agg(F.sum("receipts").alias("receipts"))
    per_product = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    for x in "ab":
        counts = per_product.select(F.col("product").alias(f"product_{x}"), F.col("n").alias(f"receipts_{x}"))
        pairs = pairs.join(counts.hint("shuffle_hash"), f"product_{x}")
    chance = F.col("receipts_a").cast("double") * F.col("receipts_b")
    return pairs.select("product_a", "product_b", "receipts", "receipts_a", "receipts_b",
                        (F.col("receipts").cast("double") * F.lit(float(total)) / chance).alias("lift"))


def opening_by_variant(opening: DataFrame) -> DataFrame:
    """Opening stock per variant id; codes that are not numbers are left out."""
    return opening.select(code_to_long("id").alias("id"), "qty").filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.sum("qty").cast(QUANTITY).alias("on_hand"))


def size_sell_through(variants: DataFrame, templates: DataFrame, staged_items: DataFrame, receipt_lines: DataFrame,
                      sales: DataFrame, opening: DataFrame) -> DataFrame:
    """Per product and size: pieces received, sold, returned and on hand, and the share of received pieces sold.

    Each table of facts is summed per variant first, so popular items shrink to one row each
    before any join.  A variant's size is that of its first item row in file order.
    """
    item = lambda code: code_to_long(code).alias("id")
    size = staged_items.select(item("code"), "record", "size").groupBy("id").agg(F.min(F.struct("record", "size"))["size"].alias("size"))
    received = receipt_lines.select(item("invcode"), "qrcv").groupBy("id").agg(F.sum("qrcv").alias("received"))
    kind = lambda flag: F.count(F.when(F.col("flag") == flag, True))
    tills = sales.select(item("code"), "flag").groupBy("id").agg(kind("PLU").alias("sold"), kind("RTN").alias("returned"))
    rows = variants.select("id", "product_tmpl_id")
    for facts in (size, received, tills, opening_by_variant(opening)):
        rows = rows.join(facts.filter(F.col("id").isNotNull()), "id", "left")
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)
    sums = rows.groupBy(F.col("product_tmpl_id").alias("product_id"), "size").agg(
        total("received", QUANTITY), total("sold", "bigint"), total("returned", "bigint"), total("on_hand", QUANTITY))
    names = templates.select(F.col("id").alias("product_id"), "name")
    share = (F.col("sold") - F.col("returned")).cast("double") / F.col("received").cast("double")
    return sums.join(names, "product_id", "left").select("product_id", "name", "size", "received", "sold", "returned", "on_hand",
                                                         F.when(F.col("received") > 0, share).alias("sell_through"))


def stock_ageing(stock: DataFrame, headers: DataFrame, lines: DataFrame, as_of: Column) -> DataFrame:
    """Stock on hand by the date on which it was received.

    The oldest goods leave first, so stock is what came last: ``stock`` (id, on_hand) is
    taken from the receipts, newest first.  What no dated receipt covers has no date.
    Receipt lines are summed per item and day before they are put in order, so an item has
    at most as many rows there as there are days.
    """
    dates = headers.filter(F.col("ponum").isNotNull() & F.col("podate").isNotNull()).groupBy("ponum").agg(F.min("podate").alias("received"))
    came = lines.filter(F.col("qrcv") > 0).select("ponum", code_to_long("invcode").alias("id"), "qrcv").filter("id is not null")
    days = came.join(dates, "ponum").groupBy("id", "received").agg(F.sum("qrcv").alias("came"))
    held = stock.filter("on_hand > 0")
    undated = held.select("id", F.lit(None).cast("date").alias("received"), F.col("on_hand").alias("came"))
    newer = Window.partitionBy("id").orderBy(F.desc_nulls_last("received")).rowsBetween(Window.unboundedPreceding, -1)
    rows = held.join(days.unionByName(undated), "id").withColumn("left", F.col("on_hand") - F.coalesce(F.sum("came").over(newer), F.lit(0)))
    return rows.filter("left > 0").select(
        F.col("id").alias("product_id"), "received", F.least("came", "left").cast(QUANTITY).alias("quantity"),
        F.datediff(as_of, "received").alias("age_days"))
