"""Item description split: size token, article text and size index.

The size token is the leftmost match of the size pattern in ``desc1`` with its
surrounding white space stripped; the article is the description with every
literal occurrence of the token removed (nothing trimmed); the index is the
token's place in the size list, 0 for an unlisted token and NULL when nothing
matched.  Java's ``(?U)`` makes ``\\s`` and ``\\d`` Unicode-aware and ``(?d)``
makes ``$`` honour only ``\\n``, as the line-based pattern expects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockshift.config import DEFAULT_CONFIG, SiteConfig
from stockshift.functions.text import first_match, literal_remove, strip_white


def java_pattern(pattern: str) -> str:
    return "(?Ud)" + pattern


def item_sizes(inv: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG, desc_col: str = "desc1",
               token_only: bool = False) -> DataFrame:
    """Add size, article and size_index to item rows.

    By default the article loses every occurrence of the size text (so size
    ``S`` also strips the S of ``SOCKS``); ``token_only`` removes just the
    matched token and keeps the white space around it.

    The regex runs once per row: the raw token is its own column, and the
    optimizer keeps it in a separate projection because the later columns
    reference it several times.
    """
    desc = F.col(desc_col)
    token = F.col("_size_token")
    sizes = F.array(*[F.lit(s) for s in cfg.sizes])
    pattern = java_pattern(cfg.size_pattern)
    if token_only:
        start = F.regexp_instr(desc, F.lit(pattern))
        removed = F.concat(
            F.substring(desc, F.lit(1), start - 1),
            F.replace(token, F.col("size"), F.lit("")),
            F.substring(desc, start + F.length(token), F.length(desc)),
        )
    else:
        removed = literal_remove(desc, F.col("size"))
    return (
        inv.withColumn("_size_token", first_match(desc, pattern))
        .withColumn("size", F.when(token == F.lit(""), F.lit("")).otherwise(strip_white(token)))
        .withColumns({
            "article": F.when((token == F.lit("")) | (F.col("size") == F.lit("")), desc).otherwise(removed),
            "size_index": F.when(token == F.lit(""), F.lit(None)).otherwise(
                F.greatest(F.array_position(sizes, F.col("size")) - 1, F.lit(0))).cast("int"),
        })
        .drop("_size_token")
    )


def stage_item_defaults(inv: DataFrame) -> DataFrame:
    """Staging default of items: ``categ_id = 0``."""
    return inv.withColumn("categ_id", F.lit(0).cast("int"))


def stage_supplier_defaults(sup: DataFrame) -> DataFrame:
    """Staging default of suppliers: ``valdord = 0``."""
    return sup.withColumn("valdord", F.lit(0).cast("decimal(18,2)"))


STAGED_ITEM_COLUMNS = (
    "record", "code", "desc1", "mclscode", "sellprc", "costprc", "lqoh", "qoh",
    "size", "article", "size_index", "categ_id",
)


def staged_items(inv_live: DataFrame, cfg: SiteConfig = DEFAULT_CONFIG) -> DataFrame:
    """Live item rows with their size split and staging defaults."""
    return stage_item_defaults(item_sizes(inv_live, cfg)).select(*STAGED_ITEM_COLUMNS)


def split_on_pattern(inv_live: DataFrame, pattern: str = "37|38") -> DataFrame:
    """Split descriptions on a caller-given unanchored Java pattern; no trimming."""
    token = first_match(F.col("desc1"), pattern)
    article = F.when(token == F.lit(""), F.col("desc1")).otherwise(literal_remove(F.col("desc1"), token))
    return inv_live.select("record", "desc1", token.alias("size"), article.alias("article"))


def preview(df: DataFrame, n: int = 100, order: str = "record") -> DataFrame:
    """The first ``n`` rows by ``order`` (a top-n, planned as TakeOrderedAndProject)."""
    return df.orderBy(F.col(order).asc_nulls_last()).limit(n)
