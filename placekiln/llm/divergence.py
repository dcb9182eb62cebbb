"""How far sources differ in the words they use, language by language.

The counts of each term in each group (a source within a language) form a wide matrix that is
mostly zeros. It is cut into quadrants, each into four smaller ones, down to small leaves.
Quadrants without any count are priced by a formula; only leaves with counts are visited, for two
groups at a time.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placekiln.session import staged

# A term counts if so many documents of its language hold it.
MIN_DOCUMENTS = 3
# Terms listed per group.
TOP_TERMS = 200

# The side of a leaf in cells.
LEAF = 8
# One task compares two bands of at most so many groups over a block of at most so many terms.
BAND = 256
BLOCK = 4096

# Distinct terms that a task counts before it hands them on, which bounds its memory.
COUNTED_TERMS = 800_000

# Bytes of terms: A-Z in lower case, a-z and all that is not ASCII. Others become spaces.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def text_terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters, in lower case, and other characters
    beyond ASCII."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and documents (that hold the term) of each task's share of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = defaultdict(lambda: (Counter(), Counter()))
        size = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms, (occurrences, documents) = text_terms(text), found[lang, source]
                size -= len(occurrences)
                occurrences.update(terms)
                documents.update(set(terms))
                size += len(occurrences)
                if size >= COUNTED_TERMS:
                    yield from rows(found)
                    found.clear()
                    size = 0
        yield from rows(found)

    def rows(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in found.items():
            terms = pa.array(occurrences.keys(), pa.binary()).cast(pa.string())
            group = [pa.repeat(pa.scalar(x, pa.string()), len(terms)) for x in (lang, source)]
            numbers = [pa.array(x, pa.int64()) for x in (occurrences.values(), map(documents.__getitem__, occurrences))]
            yield pa.RecordBatch.from_arrays([*group, terms, *numbers], ["lang", "source", "term", "n", "documents"])

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, documents long")


def kept_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """lang, term, n_lang and ``counts`` (source and n where it occurs) of each term that at least
    ``min_documents`` documents of its language hold."""
    # Tasks have counted already, so one exchange by term serves both sums.
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    listed = [F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("n").alias("n_lang"), F.sum("documents").alias("held_by")]
    return counts.groupBy("lang", "term").agg(*listed).where(F.col("held_by") >= min_documents).drop("held_by")


def share(n: str, total: str, terms: str) -> Column:
    """A term's share of its group in billionths, as if each term occurred once more. Exact: where
    the product could leave a long, it is a decimal, which takes longer."""
    wide = f"(1000000000BD * ({n} + 1)) div (cast({total} as decimal(20, 0)) + {terms})"
    return F.expr(f"1 + CASE WHEN {n} < 9000000000 THEN (1000000000L * ({n} + 1)) div ({total} + {terms}) ELSE {wide} END")


def distance(p: str, q: str) -> Column:
    """The squared difference of two shares in units of the second, rounded down."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def joint_distances(shares: np.ndarray, absent: np.ndarray, filled: np.ndarray, terms: int, across: bool) -> np.ndarray:
    """The sum over all terms of the distance from each group's share to each other group's.

    ``shares`` (group by term) holds ``absent``, the group's share for count 0, wherever ``filled``
    is false. Only the first ``terms`` columns count. With ``across``, only groups of the upper
    half are compared with those of the lower one. The height (or half of it) is ``LEAF`` times a
    power of two, and the width a multiple of it.
    """
    height, width = shares.shape
    band = height // (1 + across)
    halvings = (band // LEAF).bit_length() - 1
    side = lambda level: LEAF << level
    levels = [filled.reshape(height // LEAF, LEAF, width // LEAF, LEAF).any((1, 3))]
    for _ in range(halvings):
        rows, columns = levels[-1].shape
        levels.append(levels[-1].reshape(rows // 2, 2, columns // 2, 2).any((1, 3)))

    c = np.arange(width // band)
    a, b = np.zeros_like(c), np.full_like(c, int(across))
    both_zero = np.zeros((height, height), np.int64)
    for level in range(halvings, -1, -1):
        live = levels[level][a, c] | levels[level][b, c]
        area = np.zeros((height // side(level),) * 2, np.int64)
        np.add.at(area, (a[~live], b[~live]), np.clip(terms - c[~live] * side(level), 0, side(level)))
        both_zero += np.repeat(np.repeat(area, side(level), 0), side(level), 1)
        a, b, c = a[live], b[live], c[live]
        if level:
            step = np.arange(8)
            a, b, c = ((2 * x[:, None] + (step >> bit & 1)).ravel() for x, bit in ((a, 2), (b, 1), (c, 0)))
            # Quadrants below the diagonal mirror those above it.
            a, b, c = a[a <= b], b[a <= b], c[a <= b]

    first, second = absent[:, None], absent[None, :]
    upper = np.triu(both_zero)
    total = upper * ((first - second) ** 2 // second) + (np.triu(both_zero, 1) * ((second - first) ** 2 // first)).T
    leaves = shares.astype(np.uint64).reshape(height // LEAF, LEAF, width // LEAF, LEAF).swapaxes(1, 2)
    pairs = a * len(leaves) + b
    order = np.argsort(pairs, kind="stable")
    for chosen in np.split(order, np.flatnonzero(np.diff(pairs[order])) + 1) if len(order) else []:
        i, j = int(a[chosen[0]]), int(b[chosen[0]])
        x, y = (leaves[k][c[chosen]].swapaxes(0, 1).reshape(LEAF, -1) for k in (i, j))
        for row in range(LEAF):
            squares = (x[row] - y) ** 2
            here, there = i * LEAF + row, slice(j * LEAF, (j + 1) * LEAF)
            total[here, there] += (squares // y).sum(1).astype(np.int64)
            if i != j:
                total[there, here] += (squares // x[row]).sum(1).astype(np.int64)
    return total


def compare_bands(cells: pd.DataFrame, band_groups: int = BAND) -> pd.DataFrame:
    """One task's share of all pairs: lang, a, b and value, summed over a block of terms.

    ``cells`` holds the share of each group (``member``) for the ``number`` of each term that it
    has, and for -1 its share for count 0.
    """
    lang, low, high, terms = (cells[c].iloc[0] for c in ("lang", "low", "high", "terms"))
    across = bool(low != high)
    member, p, number = (cells[c].to_numpy() for c in ("member", "p", "number"))
    zero = number < 0
    band = LEAF
    while band <= (member % band_groups).max():
        band *= 2
    row = member % band_groups + np.where(across & (member // band_groups == high), band, 0)
    height, width = band * (1 + across), -(-int(terms) // band) * band

    used, column = np.unique(number[~zero], return_inverse=True)
    held = np.zeros((len(used), height), bool)
    held[column, row[~zero]] = True
    # Terms of the same groups lie side by side, so that empty quadrants grow large.
    place = np.empty(len(used), np.int64)
    place[np.lexsort(np.packbits(held, axis=1).T)] = np.arange(len(used))
    absent = np.ones(height, np.int64)
    absent[row[zero]] = p[zero]
    shares = np.repeat(absent[:, None], width, 1)
    shares[:, terms:] = 1
    shares[row[~zero], place[column]] = p[~zero]
    filled = np.zeros(shares.shape, bool)
    filled[row[~zero], place[column]] = True
    total = joint_distances(shares, absent, filled, int(terms), across)

    ids = np.full(height, -1)
    ids[row[zero]] = member[zero]
    compared = (ids[:, None] >= 0) & (ids >= 0) & (ids[:, None] != ids)
    if across:
        compared &= (ids[:, None] // band_groups) != (ids // band_groups)
    a, b = np.nonzero(compared)
    return pd.DataFrame({"lang": lang, "a": ids[a], "b": ids[b], "value": total[a, b]})


def source_divergence(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS, band: int = BAND, block: int = BLOCK
) -> DataFrame:
    """lang, source, part, item, value and rank over ``docs`` (text, lang, source).

    Part ``pair`` ranks the other sources of a language by their distance from a source, over all
    terms that ``min_documents`` documents of the language hold. Part ``term`` lists the
    ``top_terms`` terms that a source uses more than its language does. Equal values are ranked by
    item. A task compares ``band`` groups with as many others over ``block`` terms.

    Null texts, languages and sources count as empty ones. Sources without terms are compared
    too. Each row is a document, repeated ones included; other columns are ignored.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    docs = docs.select(text("lang"), text("source"), text("text"))
    terms = kept_terms(docs, min_documents).withColumn("number", F.monotonically_increasing_id())
    terms = staged(terms, "kept-terms")
    counts = terms.select("lang", "term", "number", "n_lang", F.inline("counts"))

    langs = staged(terms.groupBy("lang").agg(F.sum("n_lang").alias("lang_total"), F.count("*").alias("kept")), "languages")
    groups = docs.select("lang", "source").distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    numbered = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = staged(groups.withColumn("member", numbered), "groups")

    cells = counts.join(groups, ["lang", "source"]).withColumns({"p": share("n", "total", "kept"), "q": share("n_lang", "lang_total", "kept")})
    more = cells.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance("p", "q").alias("value"))
    best = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    top = more.withColumn("rank", best).where(F.col("rank") <= top_terms)

    # Each block of terms also gets every group's share for count 0.
    blocks = F.expr(f"(kept + {block - 1}) div {block}")
    cells = cells.withColumn("block", F.pmod(F.xxhash64("term"), blocks))
    sizes = terms.join(langs, "lang").groupBy("lang", F.pmod(F.xxhash64("term"), blocks).alias("block")).agg(F.count("*").alias("terms"))
    held = cells.join(sizes, ["lang", "block"]).select("lang", "block", "number", "member", "p", "terms")
    zeros = groups.join(sizes, "lang").withColumns({"number": F.lit(-1).cast("long"), "p": share("0", "total", "kept")})
    bands = groups.groupBy("lang").agg(F.expr(f"cast(max(member) div {band} as int)").alias("last_band"))
    dealt = held.unionByName(zeros.select(held.columns)).join(bands, "lang")
    dealt = dealt.withColumn("band", F.expr(f"cast(member div {band} as int)")).withColumn("other", F.explode(F.expr("sequence(0, last_band)")))
    dealt = dealt.withColumns({"low": F.least("band", "other"), "high": F.greatest("band", "other")}).drop("band", "other", "last_band")
    sums = dealt.groupBy("lang", "block", "low", "high").applyInPandas(lambda cells: compare_bands(cells, band), "lang string, a int, b int, value long")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))

    one = groups.select("lang", "source", F.col("member").alias("a"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("member").alias("b"))
    pairs = one.join(other, "lang").where("a <> b").join(sums, ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))
    return top.unionByName(pairs.withColumn("rank", best))
