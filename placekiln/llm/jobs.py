"""The corpus operators as jobs over a folder of tables: (spark, folder) to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekiln.llm import (
    decontamination,
    divergence,
    importance,
    language_id,
    line_dedup,
    merkle,
    packing,
    quality,
    repeats,
    secret_scan,
    simhash,
    token_files,
    url_rules,
)
from placekiln.llm.training import remainder
from placekiln.session import scratch_path
from placekiln.tables import load

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document. One document in five is held out from training."""
    docs = load(spark, folder, "documents")
    held_out = remainder(F.col("doc_id"), 5) == 0
    model = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(model, docs).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle fingerprint of each document, and how it reacts to an edit."""
    return merkle.edit_report(load(spark, folder, "documents"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page's address is allowed or blocked."""
    return url_rules.judge_urls(load(spark, folder, "pages"), URL_RULES)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    return packing.packed_documents(load(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json")).drop("ids")


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token count and checksum, read back from coded token files."""
    docs = load(spark, folder, "documents")
    stored = token_files.stored_documents(docs, tokenizer_file("word_bpe_49k.json"), scratch_path(spark, "token-files"))
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def find_contaminated(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, with the items."""
    return decontamination.contaminated(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur earlier in the corpus."""
    kept = repeats.remove_repeats(load(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in each document: counts by kind, positions, and which look like copied examples."""
    found = secret_scan.scan_secrets(load(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(F.expr(secret_scan.span_list(3)), 256).alias("base_sha256"),
        F.expr(secret_scan.span_list(len(secret_scan.KINDS))).alias("spans"),
        F.expr(secret_scan.span_list(len(secret_scan.KINDS), "s.is_example")).alias("examples"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return simhash.near_duplicates(load(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document. One document in three is held out from training."""
    docs = load(spark, folder, "documents")
    held_out = remainder(F.col("doc_id"), 3) == 1
    labels = load(spark, folder, "labels")
    model = quality.train(docs, labels.where(remainder(F.col("doc_id"), 3) != 1))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model, docs).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def remove_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that an earlier document holds."""
    marked = line_dedup.marked_lines(load(spark, folder, "documents"))
    kept = line_dedup.kept_text(F.col("text"), F.col("keep"))
    return marked.select("doc_id", "n_lines", "n_dropped", F.sha2(kept, 256).alias("kept_sha256"))


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return divergence.source_divergence(load(spark, folder, "documents"))


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents that a weighted draw towards the benchmark's words picks."""
    return importance.resample(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
