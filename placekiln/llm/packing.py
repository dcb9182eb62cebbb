"""Packing tokenized documents into training sequences of a fixed length, best two fit.

Sequences are filled by the pieces' lengths alone, within groups of many thousand pieces, which
costs a fraction of a sequence per group. The tokens join their places afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekiln.llm.batches import id_as_number, id_as_text, map_documents
from placekiln.llm.tokens import encoder
from placekiln.session import staged

# Pieces that are packed together in one task.
GROUP_PIECES = 40_000

PIECES = "doc_id long, piece int, start long, length long, ids binary"
PLACES = "row long, doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), close each document with ``end_id`` and cut those longer
    than ``capacity``; a cut document's first piece takes what does not fill whole pieces.

    Returns doc_id, piece, start (ids of the document before the piece), length and ids
    (little-endian unsigned 32-bit integers). Null texts count as empty. Other columns are
    ignored; repeated rows are packed as often as they occur.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = words.encode(text or "") + end
                size = len(ids) // 4
                cuts = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
                rows += [(doc_id, n, a, b - a, ids[4 * a : 4 * b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                if len(rows) > 5000:
                    yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                    rows = []
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return map_documents(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), cut, PIECES)


def fill_sequences(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each piece.

    A sequence takes the longest free piece that fits, again and again. Then its smallest piece
    gives way to two free pieces if together they leave a smaller gap.
    """
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    for row, length in enumerate(lengths.tolist()):
        free[length].append(row)
    left = np.array([len(rows) for rows in free])
    sizes = np.arange(capacity + 1)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def fits(room: int) -> int:
        """The length of the longest free piece of at most ``room``, or 0."""
        while room and not free[room]:
            room -= 1
        return room

    def two_fit(room: int) -> tuple[int, int]:
        """The two free lengths whose sum comes closest to ``room`` from below."""
        longest = np.maximum.accumulate(np.where(left[: room + 1] > 0, sizes[: room + 1], 0))
        first = np.flatnonzero(left[: room + 1])
        second = longest[room - first]
        alone = (second == first) & (left[first] < 2)
        second[alone] = longest[first[alone] - 1]
        first, second = first[second > 0], second[second > 0]
        if not len(first):
            return 0, 0
        best = int(np.argmax(first + second))
        return int(first[best]), int(second[best])

    number, top = 0, capacity
    while top := fits(top):
        taken, gap = [], capacity
        while length := fits(gap):
            taken.append(free[length].pop())
            left[length] -= 1
            gap -= length
        if gap and len(taken) > 1:
            smallest = int(lengths[taken[-1]])
            pair = two_fit(gap + smallest)
            if sum(pair) > smallest:
                free[smallest].append(taken.pop())
                left[smallest] += 1
                for length in pair:
                    taken.append(free[length].pop())
                    left[length] -= 1
        ends = np.cumsum(lengths[taken])
        sequence[taken], offset[taken] = number, ends - lengths[taken]
        number += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Assign each piece (row, doc_id, piece, start, length, ids_crc32) a sequence and an offset in it.

    No piece is longer than ``capacity``. Sequence numbers are unique, not dense. An empty table
    gives an empty result.
    """
    groups = max(1, ceil(pieces.count() / group_pieces))

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], kind="stable")
        sequence, offset = fill_sequences(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="group").assign(sequence_id=sequence + (key[0] << 32), offset=offset)

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    grouped = id_as_text(pieces.withColumn("group", group)).groupBy("group")
    return id_as_number(grouped.applyInPandas(place, PLACES.replace("doc_id long", "doc_id string")))


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Each piece of each document of ``docs`` with its place in the packed sequences and its tokens.

    A sequence is the ``ids`` (little-endian unsigned 32-bit integers) of its pieces by ``offset``.
    """
    pieces = token_pieces(docs, tokenizer, capacity=capacity)
    pieces = staged(pieces.select("*", F.crc32("ids").alias("ids_crc32"), F.monotonically_increasing_id().alias("row")), "token-pieces")
    places = pack(pieces.select("row", "doc_id", "piece", "start", "length", "ids_crc32"), capacity)
    return places.join(pieces.select("row", "ids"), "row").drop("row")


def in_sequence(packed: DataFrame) -> DataFrame:
    """``packed`` with the pieces of each sequence one after another, as a reader of its files needs them."""
    return packed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")
