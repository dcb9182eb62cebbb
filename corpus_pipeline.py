"""Prepares a text corpus for training: drops poor documents, near duplicates and benchmark
leaks, covers live secrets and packs the rest into training sequences.

Each stage takes (spark, docs, folder) and works on what the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placekiln.llm import decontamination, packing, quality, secret_scan, simhash
from placekiln.llm.jobs import tokenizer_file
from placekiln.session import staged
from placekiln.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier scores at least 0.5."""
    model = quality.train(docs, load(spark, folder, "labels"))
    return docs.where(quality.quality_score(model, docs) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    hits = decontamination.contaminated(docs, load(spark, folder, "benchmark"))
    return docs.join(hits.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def cover_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with live-looking secrets covered."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences: the tokens of each document's pieces, sequence by sequence."""
    return packing.in_sequence(packing.packed_documents(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", cover_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's result is written before the next."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
