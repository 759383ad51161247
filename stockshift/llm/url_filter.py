"""Allow or block web addresses: host and path rules first, then a classifier.

Addresses that no rule covers are judged by logistic regression on hashed
character n-grams of host and path, trained from a small labelled URL table.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockshift.llm.tables import LOWER_FROM, LOWER_TO


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of ``url``; both empty if it is missing or has no ``://``."""
    begin = F.instr(url, "://")
    rest = F.when(begin > 0, F.substring(url, begin + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), LOWER_FROM, LOWER_TO)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that covers the address, and its verdict; both NULL if none does.

    ``rules`` maps ``host/path`` to a verdict.  A rule covers its host, all of its
    subdomains, and every path that starts with the rule's path.
    """
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, slash, folder = rule.partition("/")
        covered = ((host == site) | host.endswith("." + site)) & path.startswith(slash + folder)
        name, verdict = F.when(covered, rule).otherwise(name), F.when(covered, rules[rule]).otherwise(verdict)
    return name, verdict


def _features(host: str, path: str, buckets: int, sizes=(2, 3, 4)) -> np.ndarray:
    grams = {f"{part}{n}{text[i:i + n]}" for part, text in (("h", f"^{host}$"), ("p", f"^{path}$"))
             for n in sizes for i in range(max(1, len(text) - n + 1))}
    return np.fromiter((zlib.crc32(g.encode("utf-8", "surrogatepass")) % buckets for g in grams), np.int64, len(grams))


def fit_url_classifier(labelled: DataFrame, max_rows: int = 4000, buckets: int = 1 << 14, rounds: int = 60) -> np.ndarray:
    """Weights (bias last) that separate blocked from allowed addresses.

    ``labelled`` has host, path and blocked (boolean).  At most ``max_rows`` rows are
    used, those with the lowest hash of host and path, half of them of each kind.
    With no rows the weights are zero, and every address counts as allowed.
    """
    order = F.xxhash64("host", "path")
    rows = [r for kind in (True, False) for r in labelled.filter(F.col("blocked") == kind).select("host", "path", "blocked")
            .distinct().orderBy(order, "host", "path").limit(max_rows // 2).collect()]
    weights = np.zeros(buckets + 1)
    if not rows:
        return weights
    grams = [_features(r.host, r.path, buckets) for r in rows]
    owner, flat = np.repeat(np.arange(len(rows)), [len(g) for g in grams]), np.concatenate(grams)
    blocked = np.array([r.blocked for r in rows], float)
    share = 1 / np.sqrt(np.bincount(owner))
    squares = np.full(buckets + 1, 1e-6)
    for _ in range(rounds):
        sums = np.bincount(owner, weights[flat], len(rows)) * share + weights[-1]
        error = (1 / (1 + np.exp(-sums)) - blocked) / len(rows)
        slope = np.append(np.bincount(flat, (error * share)[owner], buckets), error.sum()) + 1e-5 * weights
        squares += slope**2
        weights -= 0.3 * slope / np.sqrt(squares)
    return weights


def block_probability(host: Column, path: Column, weights: np.ndarray) -> Column:
    @F.pandas_udf("double")
    def probability(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        found = [_features(h, p, len(weights) - 1) for h, p in zip(hosts, paths)]
        sums = np.array([weights[f].sum() / np.sqrt(len(f)) for f in found]) + weights[-1]
        return pd.Series(1 / (1 + np.exp(-sums)))

    return probability(host, path)


def judge_pages(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, block_probability.

    Without a ``labelled`` table (host, path, blocked) the addresses that a rule
    covers serve as labels, so the classifier carries the rules' decisions over to
    similar addresses.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = split.select("*", rule.alias("rule"), verdict.alias("verdict"))
    if labelled is None:
        labelled = ruled.filter("rule is not null").select("host", "path", (F.col("verdict") == "block").alias("blocked"))
    weights = fit_url_classifier(labelled)
    scored = ruled.withColumn("block_probability", block_probability(F.col("host"), F.col("path"), weights))
    return scored.withColumn("verdict", F.coalesce("verdict", F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")))
