"""Token files: documents' token ids in canonical Huffman codes, sorted by document.

The code comes from the counts of all ids and no code is longer than ``MAX_BITS`` (a little more for
very large vocabularies), so one table lookup decodes an id. Every ``BLOCK`` ids a checkpoint holds the bit at which the next block
starts; blocks decode independently, thousands side by side.

A file set is a folder: ``codes`` holds the code length of each id, ``documents`` the coded
documents in one subfolder per slice of ascending document ids. Both are Parquet, so Spark's
commit protocol keeps half-written files out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placekiln.llm.batches import map_documents
from placekiln.llm.ordering import slice_of, slice_starts
from placekiln.llm.tokens import encoder
from placekiln.session import staged

MAX_BITS = 18
BLOCK = 256
# Ids that are coded or decoded at once, which bounds a task's memory.
CHUNK_IDS = 300_000


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """The bits of each symbol in the best prefix code whose codes have at most ``limit`` bits
    (package-merge), or one more than telling all symbols apart takes, if that is more. Symbols
    with count 0 get none."""
    used = np.flatnonzero(counts)
    limit = max(limit, len(used).bit_length() + 1)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    single, packages, levels = counts[used], np.zeros(0, np.int64), []
    for _ in range(limit):
        items = np.concatenate([single, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(used))
        items = items[order]
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    chosen, depth = 2 * len(used) - 2, np.zeros(len(used), np.int64)
    for is_single in reversed(levels):
        singles = int(is_single[:chosen].sum())
        depth[:singles] += 1
        chosen = 2 * (chosen - singles)
    lengths[used] = depth
    return lengths


class HuffmanCode:
    """A canonical code: codes ascend by length, then by id, so the lengths describe it."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort((ids, bits))
        ids, bits = ids[order].astype(np.int64), bits[order].astype(np.int64)
        self.width = int(bits.max(initial=1))
        spans = 1 << (self.width - bits)
        self.bits, self.codes = np.zeros((2, int(ids.max(initial=0)) + 1), np.uint64)
        self.bits[ids], self.codes[ids] = bits, (np.cumsum(spans) - spans) >> (self.width - bits)
        self.id_at = np.repeat(ids, spans).astype(np.uint32)
        self.bits_at = np.repeat(bits, spans).astype(np.uint64)

    def encode(self, documents: list[np.ndarray]) -> tuple[list[bytes], list[bytes]]:
        """The bit string of each document and its checkpoints (little-endian 64-bit integers).
        A document starts on a whole 32-bit word."""
        sizes = np.array([len(d) for d in documents])
        ids = np.concatenate(documents)
        bits = self.bits[ids].astype(np.int64)
        before = np.concatenate([[0], np.cumsum(bits)])
        firsts = np.cumsum(sizes) - sizes
        starts = before[firsts]
        words = (before[firsts + sizes] - starts + 31) // 32
        bases = (np.cumsum(words) - words) * 32
        at = before[:-1] + np.repeat(bases - starts, sizes)
        word = at >> 5
        value = self.codes[ids] << (64 - (at & 31) - bits).astype(np.uint64)
        total = int(words.sum()) + 1
        # Codes in one word never overlap, so their sum is their union; sums stay below 2**32.
        packed = np.bincount(word, (value >> np.uint64(32)).astype(float), total)
        packed += np.bincount(word + 1, (value & np.uint64(0xFFFFFFFF)).astype(float), total + 1)[:total]
        raw = packed.astype(">u4").tobytes()
        streams = [raw[b // 8 : b // 8 + 4 * w] for b, w in zip(bases.tolist(), words.tolist())]
        offsets = at - np.repeat(bases, sizes)
        return streams, [offsets[f : f + s : BLOCK].astype("<i8").tobytes() for f, s in zip(firsts.tolist(), sizes.tolist())]

    def decode(self, streams: list[bytes], checkpoints: list[bytes], sizes: np.ndarray) -> np.ndarray:
        """The ids of all documents in a row, decoded block beside block."""
        words = np.frombuffer(b"".join(streams) + bytes(8), ">u4").astype(np.uint64)
        pairs = words[:-1] << np.uint64(32) | words[1:]
        lengths = np.array([len(s) for s in streams]) * 8
        blocks = np.array([len(c) // 8 for c in checkpoints])
        at = np.frombuffer(b"".join(checkpoints), "<i8") + np.repeat(np.cumsum(lengths) - lengths, blocks)
        within = (np.arange(len(at)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK
        to = within + np.repeat(np.cumsum(sizes) - sizes, blocks)
        count = np.minimum(BLOCK, np.repeat(sizes, blocks) - within)
        order = np.argsort(-count, kind="stable")
        at, to, count = at[order].astype(np.uint64), to[order], count[order]
        out, top = np.zeros(int(sizes.sum()), np.uint32), np.uint64(64 - self.width)
        mask = np.uint64((1 << self.width) - 1)
        for step in range(int(count.max(initial=0))):
            live = int(np.searchsorted(-count, -step, side="left"))
            here = at[:live]
            code = pairs[here >> np.uint64(5)] >> (top - (here & np.uint64(31))) & mask
            out[to[:live] + step] = self.id_at[code]
            at[:live] = here + self.bits_at[code]
        return out


def token_ids(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """doc_id, n_tokens and ids of each document of ``docs`` (doc_id, text), closed by ``end_id``.

    Ids are unsigned integers of 16 bits where the vocabulary allows, else 32. Null texts count
    as empty; other columns are ignored.
    """
    kind = id_kind(tokenizer)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(tokenizer)
        for batch in batches:
            ids = [np.append(np.frombuffer(words.encode(text or ""), "<u4"), end_id).astype(kind) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [len(x) for x in ids], "ids": [x.tobytes() for x in ids]})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_documents(rows, encode, "doc_id long, n_tokens long, ids binary")


def id_kind(tokenizer: str) -> str:
    """The NumPy type of a stored id."""
    return "<u2" if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def _chunks(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive rows with about ``CHUNK_IDS`` ids together."""
    chunk = np.cumsum(sizes) // CHUNK_IDS
    edges = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(sizes)]
    return (slice(a, b) for a, b in zip(edges, edges[1:]) if b > a)


def write_token_files(ids: DataFrame, path: str, kind: str = "<u2") -> None:
    """Write documents' ids (doc_id, n_tokens, ids) as a new file set at ``path``.

    Equal document ids keep a row each; documents without id come first. ``start`` counts the ids of all documents before.
    """
    spark = ids.sparkSession

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for rows in _chunks(batch["n_tokens"].to_numpy()):
                found = np.bincount(np.frombuffer(b"".join(batch["ids"].iloc[rows]), kind), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    counts = ids.select("n_tokens", "ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    bits = code_lengths(counts["n"].to_numpy(np.int64))
    codes = pd.DataFrame({"id": counts["id"].astype("int64"), "bits": bits})
    spark.createDataFrame(codes, "id long, bits int").coalesce(1).write.parquet(f"{path}/codes")
    shared = spark.sparkContext.broadcast((codes["id"].to_numpy(), bits))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = HuffmanCode(*shared.value)
        for batch in batches:
            for rows in _chunks(batch["n_tokens"].to_numpy()):
                part = batch.iloc[rows]
                streams, checkpoints = code.encode([np.frombuffer(raw, kind) for raw in part["ids"]])
                yield part[["doc_id", "n_tokens"]].assign(stream=streams, checkpoints=checkpoints)

    starts = slice_starts(ids, "doc_id")
    number = slice_of(F.col("doc_id"), starts)
    sums = dict(ids.groupBy(number.alias("slice")).agg(F.sum("n_tokens")).collect())
    before = np.cumsum([0] + [sums.get(i, 0) for i in range(len(starts))]).tolist()
    base = F.element_at(F.array(*map(F.lit, before)), F.col("slice") + 1)
    earlier = Window.partitionBy("slice").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    coded = map_documents(ids, encode, "doc_id long, n_tokens long, stream binary, checkpoints binary")
    placed = coded.withColumn("slice", number).withColumn("start", base + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    placed.write.partitionBy("slice").parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file set back: doc_id, start, n_tokens and ids (little-endian unsigned 32-bit)."""
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    shared = spark.sparkContext.broadcast((codes["id"].to_numpy(), codes["bits"].to_numpy()))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = HuffmanCode(*shared.value)
        for batch in batches:
            for rows in _chunks(batch["n_tokens"].to_numpy()):
                part = batch.iloc[rows]
                sizes = part["n_tokens"].to_numpy()
                ids = code.decode(list(part["stream"]), list(part["checkpoints"]), sizes).astype("<u4")
                ends = np.cumsum(sizes)
                yield part[["doc_id", "start", "n_tokens"]].assign(ids=[ids[e - n : e].tobytes() for e, n in zip(ends, sizes)])

    schema = "doc_id long, n_tokens long, stream binary, checkpoints binary, start long, slice int"
    coded = spark.read.schema(schema).parquet(f"{path}/documents")
    return map_documents(coded.drop("slice"), decode, "doc_id long, start long, n_tokens long, ids binary")


def stored_documents(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> DataFrame:
    """Tokenize ``docs``, write them to a new file set at ``path`` and read it back."""
    write_token_files(staged(token_ids(docs, tokenizer, end_id), "token-ids"), path, id_kind(tokenizer))
    return read_token_files(docs.sparkSession, path)
