"""SimHash near-duplicates, found with an inverted index over the bytes of the fingerprints.

Two 64-bit fingerprints that differ in at most ``d`` bits share at least ``8 - d`` bytes in
place. The index lists fingerprints under every choice of ``8 - 2 * d`` of four byte pairs, so
such fingerprints meet in a list; their shared bytes are counted and the bits verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from placekiln.llm.components import components
from placekiln.session import staged

SEED = 42
MAX_BITS = 2
SHINGLE_WORDS = 3
# In a longer index list, fingerprints meet through the values between them instead of in pairs.
PAIRED_LIST = 48


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text, as a signed 64-bit integer; 0 for a text without words.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. Repeated
    shingles count each time; a shorter text is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    columns = [words[i : len(words) - shingle_words + 1 + i] for i in range(shingle_words)]
    shingles = map(b" ".join, zip(*columns)) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text.cast("string"))


def close_links(prints: DataFrame, max_bits: int = MAX_BITS, paired_list: int = PAIRED_LIST) -> DataFrame:
    """Links a, b between distinct fingerprints (column ``f``) of at most ``max_bits`` (0 to 2)
    differing bits; fingerprints that differ so are linked directly or through others."""
    # Two bits touch at most two of the four byte pairs, so the other two agree.
    halves = [sum(0xFFFF << 16 * part for part in kept) for kept in combinations(range(4), 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in halves]
    index = prints.select("f", F.explode(F.array(*map(F.lit, signed))).alias("mask"))
    index = index.withColumn("bytes", F.col("f").bitwiseAND(F.col("mask")))
    lists = index.groupBy("mask", "bytes").agg(F.count("*").alias("n")).where("n > 1")
    index = staged(index.join(lists, ["mask", "bytes"]), "fingerprint-index")

    short = index.where(F.col("n") <= paired_list)
    a = short.select("mask", "bytes", F.col("f").alias("a"))
    b = short.select("mask", "bytes", F.col("f").alias("b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    byte = [F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(0xFF)) for i in range(8)]
    shared = sum((F.when(x == 0, 1).otherwise(0) for x in byte[1:]), F.when(byte[0] == 0, 1).otherwise(0))
    pairs = a.join(b, ["mask", "bytes"]).where((F.col("a") < F.col("b")) & (shared >= 8 - max_bits))
    pairs = pairs.where(F.bit_count(differing) <= max_bits).select("a", "b")

    # Fingerprints at two bits share a value at one bit from both. At most 65 values lie around
    # one, so these groups stay small however long the list is.
    flips = [1 << i if i < 63 else -(1 << 63) for i in range(64)]
    steps = F.array(F.lit(0), *map(F.lit, flips)) if max_bits > 1 else F.array(F.lit(0))
    around = index.where(F.col("n") > paired_list).select("f").distinct()
    around = around.select("f", F.explode(F.transform(steps, lambda s: F.col("f").bitwiseXOR(s))).alias("between"))
    groups = around.groupBy("between").agg(F.collect_set("f").alias("near")).where(F.size("near") > 1)
    through = groups.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b")
    if max_bits == 1:
        direct = index.where(F.col("n") > paired_list).select("f").distinct()
        flipped = direct.select(F.col("f").alias("a"), F.explode(F.array(*map(F.lit, flips))).alias("flip"))
        flipped = flipped.select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("f"))
        through = flipped.join(direct, "f").select("a", F.col("f").alias("b"))
    return pairs.union(through).distinct()


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of each row of ``docs``.

    component_id is the smallest doc_id that links of at most ``max_bits`` differing bits reach.
    Equal texts share a fingerprint and so a component. Null texts count as empty; documents
    without words have fingerprint 0, which links like any other. Other columns are ignored.
    """
    prints = docs.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint(F.col("text"), shingle_words).alias("f"))
    prints = staged(prints, "fingerprints")
    first = staged(prints.groupBy("f").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = components(close_links(first.select("f"), max_bits))
    named = first.join(groups.withColumnRenamed("id", "f"), "f", "left").withColumn("root", F.coalesce("component", "f"))
    lowest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = named.join(lowest, "root").select("f", "component_id")
    return prints.join(labels, "f").select("doc_id", F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id")
