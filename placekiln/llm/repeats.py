"""Removal of passages that occur earlier in the corpus, exact to the word.

A window of ``WINDOW`` words goes when the same words start earlier. Hashing every window of a
corpus would shuffle several times its size, so windows are compared only where they may recur:

1. A window's anchor is the smallest hash of the short runs of words in it. Neighbouring windows
   mostly share theirs, so anchors are few. Equal windows have equal anchors, so a window whose
   anchor occurs once recurs nowhere.
2. Windows with recurring anchors are hashed with 128 bits, and the earliest start of each hash
   is found. Exact copies of whole texts are set aside before.
3. Words under windows that are not the earliest are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from placekiln.llm.batches import map_documents
from placekiln.session import staged

WINDOW = 20
# Words in the runs whose hashes serve as anchors: enough that few recur by chance.
RUN = 8

_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int, factor: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, built up by doubling."""
    total, done = hashes[: max(0, len(hashes) - length + 1)] * np.uint64(0), 0
    power, size = hashes, 1
    while True:
        if length & size:
            scale = np.uint64(pow(factor, size, 1 << 64))
            total = total * scale + power[done : done + len(total)]
            done += size
        if done == length:
            mixed = total ^ (total >> np.uint64(29))
            return mixed * np.uint64(0xBF58476D1CE4E5B9) ^ (mixed >> np.uint64(32))
        power = power[:-size] * np.uint64(pow(factor, size, 1 << 64)) + power[size:]
        size *= 2


def anchors(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """The anchor of every window: the smallest hash of the runs of ``RUN`` words in it."""
    lowest, size = run_hashes(hashes, RUN, _FACTORS[0]) >> np.uint64(24), 1
    reach = window - RUN + 1
    if len(lowest) < reach:
        return np.zeros(0, np.int64)
    count = len(lowest) - reach + 1
    while 2 * size <= reach:
        lowest, size = np.minimum(lowest[:-size], lowest[size:]), 2 * size
    return np.minimum(lowest[:count], lowest[reach - size : reach - size + count]).view(np.int64)


def later_copies(values: np.ndarray) -> np.ndarray:
    """Whether each value also stands earlier in the array."""
    later = np.ones(len(values), bool)
    later[np.unique(values, return_index=True)[1]] = False
    return later


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id and the word positions (``starts``) of its windows that also start earlier.

    For a document whose whole text occurs earlier, starts is [-1]: all its windows. Documents
    without such windows have no row. See ``remove_repeats`` for what earlier means.
    """

    def survey(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                hashes = word_hashes((text or "").encode().split())
                chosen = anchors(hashes, window)
                # Anchors of windows that recur within the text are listed twice.
                again = later_copies(run_hashes(hashes, window, _FACTORS[0])) if len(chosen) else []
                found.append(np.concatenate([np.unique(chosen), np.unique(chosen[again])]) if len(chosen) else chosen)
            yield batch[["doc_id", "digest"]].assign(anchors=found)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, recurring in zip(batch["text"], batch["recurring"]):
                hashes = word_hashes((text or "").encode().split())
                at = np.flatnonzero(np.isin(anchors(hashes, window), recurring))
                first, second = (run_hashes(hashes, window, f).view(np.int64)[at] for f in _FACTORS)
                later = later_copies(first)
                rows.append((at[later], at[~later], first[~later], second[~later]))
            yield batch[["doc_id"]].assign(**dict(zip(("later", "starts", "first", "second"), zip(*rows))))

    texts = docs.withColumn("digest", F.md5(F.coalesce("text", F.lit(""))))
    surveyed = staged(map_documents(texts, survey, "doc_id long, digest string, anchors array<long>"), "anchors")
    originals = surveyed.groupBy("digest").agg(F.min("doc_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    known = surveyed.select("doc_id", "digest").join(originals, "digest").where("doc_id > original")
    copies = staged(known.select("doc_id"), "copies")

    each = surveyed.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("anchors").alias("anchor"))
    recurring = each.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    suspects = each.join(recurring, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("recurring"))
    schema = "doc_id long, later array<int>, starts array<int>, first array<long>, second array<long>"
    compared = staged(map_documents(docs.join(suspects, "doc_id"), compare, schema), "windows")

    place = F.struct("doc_id", "start")
    windows = compared.select("doc_id", F.explode(F.arrays_zip("starts", "first", "second")).alias("w"))
    windows = windows.select("doc_id", F.col("w.starts").alias("start"), "w.first", "w.second")
    earliest = windows.groupBy("first", "second").agg(F.min(place).alias("earliest"), F.count("*").alias("n"))
    elsewhere = windows.join(earliest.where("n > 1"), ["first", "second"]).where(place != F.col("earliest"))
    starts = elsewhere.select("doc_id", "start").union(compared.select("doc_id", F.explode("later")))
    starts = starts.union(copies.select("doc_id", F.lit(-1)))
    return starts.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the words that stay, joined by spaces) of each text.

    ``docs`` needs doc_id (unique where not null) and text; other columns are ignored. Documents
    without doc_id have no place in the order: they keep all words and take none from others. Earlier means a
    smaller doc_id, or an earlier start in the same document; windows are judged on the texts as
    given. Words are runs of characters other than ASCII white space. Null texts have no words,
    and texts shorter than a window keep all theirs.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch["text"], batch["starts"]):
                words = (text or "").encode().split()
                kept = words
                if starts is not None and len(words) >= window:
                    edges = np.zeros(len(words) + 1, np.int64)
                    starts = np.arange(len(words) - window + 1) if starts[0] == -1 else starts
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + window, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield batch[["doc_id"]].assign(**dict(zip(("n_words", "n_removed", "kept"), zip(*rows))))

    marked = docs.join(repeated_windows(docs, window), "doc_id", "left")
    return map_documents(marked, remove, "doc_id long, n_words long, n_removed long, kept string")
