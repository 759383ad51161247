"""The operators applied to the tables of a data folder: jobs taking (spark, data_dir)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.llm import credentials, decontaminate, lexical, neighbours, packing, repeats, sharding, simhash, token_files, toxicity, url_filter, warc
from stockshift.llm.tables import same_document
from stockshift.llm.tokens import tokenizer_path
from stockshift.sources.tables import checkpoint_root

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TOXIC_FROM = 0.7
HASH_SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _hex(value: Column) -> Column:
    return F.sha2(F.coalesce(value, F.lit("")), 256)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out from training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = toxicity.fit_from_labels(docs, _table(spark, data_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model, TOXIC_FROM).alias("t"))
    return scored.select("doc_id", "held_out", F.col("t.score").alias("score"), (F.col("t.score") >= TOXIC_FROM).cast("int").alias("predicted"),
                         F.col("t.spans").alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document loses when recurring passages of 35 words are removed."""
    left = repeats.remove_repeats(_table(spark, data_dir, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed", _hex(F.col("kept")).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in sequences of at most 4096 tokens."""
    packed = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), capacity=4096, end_id=1)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a ten-word window of a benchmark item."""
    found = decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _hex(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """What bit-packed token files hold of every document, after writing and reading them."""
    return token_files.token_file_documents(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), vocabulary=50257, end_id=2)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document by jump consistent hashing."""
    rows = sharding.assign_shards(_table(spark, data_dir, "documents"), HASH_SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and positions of the strong kinds, and all reported spans."""
    docs = _table(spark, data_dir, "documents")
    found = credentials.find_secrets(docs)
    keyed = docs.select("doc_id", credentials.text_key(F.col("text")).alias("text_key"))
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    rows = keyed.join(found, same_document(keyed, found), "left").select(keyed["doc_id"], spans.alias("spans"))
    strong = F.filter("spans", lambda s: s["strong"])
    listed = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", count("assign"), count("access"), count("hex"), _hex(listed(strong)).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block, for the address of every page."""
    return url_filter.judge_pages(_table(spark, data_dir, "pages"), URL_RULES)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """What WARC archives hold of every page, after writing and reading them."""
    path = f"{checkpoint_root(spark)}/archives/{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+):", 1).try_cast("long")
    payload = F.col("payload")
    digest = F.when(payload.isNotNull(), F.sha1(payload)).otherwise(F.regexp_replace("payload_digest", "^sha1:", ""))
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item."""
    return lexical.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=20)
