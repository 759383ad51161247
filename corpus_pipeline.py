"""Cleans a document corpus in five stages and packs it for training.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it
kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockshift.llm import credentials, decontaminate, packing, simhash, toxicity
from stockshift.llm.queries import TOXIC_FROM
from stockshift.llm.tables import is_document, saved
from stockshift.llm.tokens import tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove the documents that hold toxic words."""
    model = toxicity.fit_from_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.filter(toxicity.toxicity(F.col("text"), model, TOXIC_FROM)["score"] < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Of rows that repeat both id and text, one stays.
    """
    kept = simhash.near_duplicates(docs, shingle=3, distance=2).filter("keep").select("doc_id", "text_key").distinct()
    return docs.join(kept, is_document(docs, kept), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove the documents that hold a ten-word passage of a benchmark item.

    Items of fewer words, such as a plain "yes", remove nothing.
    """
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").filter(F.size(decontaminate.words(F.col("text"))) >= 10)
    found = decontaminate.contamination(docs, items, window=10)
    hit = found.filter("n_hit > 0").select("doc_id", "text_key")
    return docs.join(hit, is_document(docs, hit), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask; all documents stay."""
    return credentials.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of at most 4096."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), capacity=4096, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each stage's rows are written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
