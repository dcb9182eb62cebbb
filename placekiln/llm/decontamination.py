"""Benchmark decontamination by greedy string tiling.

Texts that share a short run of words with a benchmark item are tiled with it: the longest
common run that is still free in both is marked, again and again. Marked runs may stand in any
order, so an item whose sentences were reordered is found like a verbatim copy.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekiln.llm.batches import map_documents

# The shortest run of words that counts as shared, and the share of an item's words that must
# be covered.
TILE_WORDS = 5
COVERAGE = 0.6
# Benchmark words in one broadcast index; a larger benchmark is matched in several passes.
INDEX_WORDS = 1_000_000

HITS = "doc_id long, item_id long, coverage double, tiles int"

_WORD = re.compile(r"\w+")
_FACTOR = 0x9E3779B97F4A7C15


class BenchmarkIndex:
    """The items' words as numbers, and where each run of ``tile`` words starts."""

    def __init__(self, items: list[tuple[int, str]], tile: int = TILE_WORDS):
        self.tile, self.words, self.items = tile, {}, []
        self.starts: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item_id, text in items:
            numbers = np.array([self.words.setdefault(w, len(self.words) + 1) for w in _WORD.findall(text.lower())], np.uint64)
            for start, value in enumerate(self.rolling(numbers).tolist()):
                self.starts[value].append((len(self.items), start))
            self.items.append((item_id, numbers.tolist()))
        self.seeds = np.sort(np.fromiter(self.starts, np.uint64, len(self.starts)))

    def rolling(self, numbers: np.ndarray) -> np.ndarray:
        """The Karp-Rabin hash of each run of ``tile`` words."""
        count = max(0, len(numbers) - self.tile + 1)
        value = np.zeros(count, np.uint64)
        for i in range(self.tile):
            value = value * np.uint64(_FACTOR) + numbers[i : i + count]
        return value

    def matches(self, text: str) -> Iterator[tuple[int, float, int]]:
        """item_id, coverage and number of tiles of each item that shares a run with ``text``."""
        found = _WORD.findall(text.lower())
        numbers = np.fromiter((self.words.get(w, 0) for w in found), np.uint64, len(found))
        hashes = self.rolling(numbers)
        if not len(hashes) or not len(self.seeds):
            return
        at = np.minimum(np.searchsorted(self.seeds, hashes), len(self.seeds) - 1)
        shared = defaultdict(list)
        for place in np.flatnonzero(self.seeds[at] == hashes).tolist():
            for item, start in self.starts[int(hashes[place])]:
                shared[item].append((place, start))
        if shared:
            words = numbers.tolist()
            for item, seeds in shared.items():
                item_id, own = self.items[item]
                tiles = self.tiling(words, own, seeds)
                yield item_id, sum(tiles) / len(own), len(tiles)

    def tiling(self, text: list[int], item: list[int], seeds: list[tuple[int, int]]) -> list[int]:
        """The lengths of the tiles: longest first, none overlapping another in text or item."""
        ends: dict[int, tuple[int, int]] = {}
        runs = []
        for place, start in seeds:
            # A seed inside the run before it on its diagonal adds nothing.
            if ends.get(place - start, (0, 0))[0] >= place + self.tile:
                continue
            size = 0
            while place + size < len(text) and start + size < len(item) and text[place + size] == item[start + size]:
                size += 1
            if size >= self.tile:
                ends[place - start] = (place + size, size)
                runs.append((size, place, start))
        in_text, in_item, tiles = set(), bytearray(len(item)), []
        waiting = defaultdict(list)
        for size, place, start in runs:
            waiting[size].append((place, start))
        for size in range(max(waiting, default=0), self.tile - 1, -1):
            for place, start in sorted(waiting.pop(size, [])):
                free = [not in_item[start + i] and place + i not in in_text for i in range(size)]
                if all(free):
                    in_text.update(range(place, place + size))
                    in_item[start : start + size] = b"\x01" * size
                    tiles.append(size)
                    continue
                # The free stretches of a run that is partly taken wait for their own turn.
                first = None
                for i, is_free in enumerate([*free, False]):
                    if is_free and first is None:
                        first = i
                    elif not is_free and first is not None:
                        if i - first >= self.tile:
                            waiting[i - first].append((place + first, start + first))
                        first = None
            if all(in_item):
                break
        return tiles


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, tile: int = TILE_WORDS) -> DataFrame:
    """doc_id, item_id, coverage and tiles of each text of ``docs`` that holds at least
    ``coverage`` of the words of an item of ``benchmark`` (item_id, text).

    Case and punctuation do not count. Items of fewer than ``tile`` words must occur whole. Null
    and empty texts and items match nothing. Repeated documents give a row each. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("text is not null").distinct()
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    shards = max(1, ceil(words / INDEX_WORDS))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    hits = None
    for shard in range(shards):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).collect()
        by_tile = defaultdict(list)
        for item_id, text in part:
            by_tile[min(tile, len(_WORD.findall(text.lower())))].append((item_id, text))
        index = spark.sparkContext.broadcast([BenchmarkIndex(items, size) for size, items in by_tile.items() if size])

        def match(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [
                    (doc_id, *hit)
                    for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for part in index.value
                    for hit in part.matches(text or "")
                    if hit[1] >= coverage
                ]
                yield pd.DataFrame(found, columns=["doc_id", "item_id", "coverage", "tiles"], dtype=object)

        found = map_documents(texts, match, HITS)
        hits = found if hits is None else hits.union(found)
    return hits
