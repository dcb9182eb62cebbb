"""Resampling of a corpus towards a target: documents are drawn by how much likelier their words
are in the target texts than in the corpus.

A tokenizer's splitter finds the words and their offsets. Runs of words are hashed into buckets,
and the bucket counts of corpus and target give each bucket a gain. A document's weight is the
mean gain of its runs; noise added to it turns the highest scores into a weighted random draw.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from placekiln.session import staged

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

# What stands between words: ASCII other than letters and digits. A-Z are in lower case by then.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Longer texts are split piece by piece, which bounds memory.
PIECE_CHARS = 50_000


@lru_cache
def word_splitter() -> pre_tokenizers.Split:
    return pre_tokenizers.Split(Regex(GAP), "removed")


def split_words(text: str) -> Iterator[tuple[str, list[tuple[str, tuple[int, int]]]]]:
    """Pieces of ``text``, with A-Z in lower case, and the words and offsets in each."""
    text, at, gap = text.encode().lower().decode(), 0, re.compile(GAP)
    while at < len(text):
        end = gap.search(text, at + PIECE_CHARS)
        piece = text[at : end.end() if end else len(text)]
        yield piece, word_splitter().pre_tokenize_str(piece)
        at += len(piece)


def run_buckets(text: str | None, longest: int = 1, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each run of 1 to ``longest`` words."""
    count, found, before = 0, [], []
    for _, words in split_words(text or ""):
        count += len(words)
        if longest == 1:
            found.append([crc32(word.encode()) % buckets for word, _ in words])
            continue
        # Words that end the piece before may start runs that end in this one.
        joined = " ".join([*before, *(word for word, _ in words)])
        lengths = np.array([*map(len, before), *(end - start for _, (start, end) in words)], np.int64)
        ends = np.cumsum(lengths + 1) - 1
        starts = ends - lengths
        for size in range(1, longest + 1):
            first = max(0, len(before) - size + 1)
            windows = zip(starts[first : len(starts) - size + 1].tolist(), ends[first + size - 1 :].tolist())
            found.append([crc32(joined[start:end].encode()) % buckets for start, end in windows])
        before = joined.split(" ")[-(longest - 1) :] if joined else []
    return count, np.concatenate([np.array(f, "<u4") for f in found]) if found else np.zeros(0, "<u4")


def hashed_runs(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``texts`` with n_words and runs (the buckets as little-endian integers) in place of text."""
    kind = bucket_kind(buckets)

    @F.pandas_udf("n_words long, runs binary")
    def of(column: pd.Series) -> pd.DataFrame:
        rows = [run_buckets(text, longest, buckets) for text in column]
        return pd.DataFrame({"n_words": [n for n, _ in rows], "runs": [b.astype(kind).tobytes() for _, b in rows]})

    found = texts.withColumn("found", of(F.col("text").cast("string")))
    return found.select(*(c for c in texts.columns if c != "text"), "found.n_words", "found.runs")


def bucket_kind(buckets: int) -> str:
    """The NumPy type of a stored bucket."""
    return "<u2" if buckets <= 1 << 16 else "<u4"


def bucket_counts(runs: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all rows fall into each bucket. Tasks count for themselves first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for raw in batch["runs"]:
                total += np.bincount(np.frombuffer(raw, bucket_kind(buckets)), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(buckets, np.int64)
    for bucket, n in runs.select("runs").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded
    down. Every bucket counts one run more than it has, so none is impossible."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    pairs = zip(corpus.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in pairs], np.int64)


def weigh(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of each row of ``docs``; see ``resample``."""
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    corpus = staged(hashed_runs(docs.select("doc_id", "text"), longest, buckets), "word-runs")
    gain = gains(bucket_counts(corpus, buckets), bucket_counts(hashed_runs(target.select("text"), longest, buckets), buckets))

    @F.pandas_udf("n_features long, weight long, score long")
    def score(runs: pd.Series, draws: pd.Series) -> pd.DataFrame:
        rows = []
        for raw, draw in zip(runs, draws):
            found = np.frombuffer(raw, bucket_kind(buckets))
            weight = int(gain[found].sum()) // len(found) if len(found) else 0
            rows.append((len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / (1 << 32))))))
        return pd.DataFrame(rows, columns=["n_features", "weight", "score"])

    scored = corpus.withColumn("found", score("runs", noise.cast("long")))
    return scored.select("doc_id", "n_words", "found.n_features", "found.weight", "found.score")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """doc_id, n_features, weight, score and rank of each row of ``docs`` (doc_id, text).

    Of the texts with at least ``min_words`` words, the ``percent`` hundredths with the highest
    scores are drawn and ranked from 1; ties go to the smaller doc_id, a null one last. Others
    have no rank. ``target`` (text) shows what is wanted. Null texts have no words, weight 0 and
    no rank. Repeated rows count each; other columns are ignored.
    """
    spark = docs.sparkSession
    scored = staged(weigh(docs, target, longest, buckets, seed), "scores")
    # Scores are thousandths of a logarithm: some ten thousand values, however large the corpus.
    counts = scored.where(F.col("n_words") >= min_words).groupBy("score").count().orderBy(F.desc("score")).toPandas()
    before = counts["count"].cumsum() - counts["count"]
    drawn = int(counts["count"].sum()) * percent // 100
    levels = pd.DataFrame({"level": counts["score"], "before": before})[before < drawn].astype("int64")
    levels = F.broadcast(spark.createDataFrame(levels, "level long, before long"))

    reached = (F.col("score") == F.col("level")) & (F.col("n_words") >= min_words)
    rows = scored.join(levels, reached, "left")
    order = Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"))
    place = (F.col("before") + F.row_number().over(order)).cast("long")
    ranked = rows.where("before is not null").withColumn("rank", F.when(place <= drawn, place))
    others = rows.where("before is null").withColumn("rank", F.lit(None).cast("long"))
    return ranked.union(others).select("doc_id", "n_features", "weight", "score", "rank")
