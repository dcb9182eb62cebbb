"""Document fingerprints as Merkle trees, in built-in column functions only.

A text is cut into sections (at blank lines), paragraphs (lines) and blocks of ``BLOCK``
characters, the leaves. A node's hash covers the hashes below it. So equal roots mean equal texts,
and an edit is found by going down from the root along the branches whose hashes differ.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placekiln.llm.ordering import slice_of, slice_starts

BLOCK = 64
# Digits of a leaf's hash in a fingerprint.
LEAF_DIGITS = 8


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _node(level: str, below: Column) -> Column:
    """The hash of a node over the hashes below it. Levels differ, so no branch passes for a leaf."""
    return F.substring(F.sha2(F.concat(F.lit(level), F.array_join(below, "")), 256), 1, 32)


def merkle_tree(text: Column) -> Column:
    """The sections of a text: hash and paragraphs, each with hash and leaves (hashes of blocks)."""

    def paragraph(line: Column) -> Column:
        blocks = F.regexp_extract_all(line, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
        leaves = F.transform(blocks, lambda b: F.substring(F.sha2(b, 256), 1, 32))
        return _once(leaves, lambda x: F.struct(_node("paragraph", x).alias("hash"), x.alias("leaves")))

    def section(part: Column) -> Column:
        paragraphs = F.transform(F.split(part, "\n"), paragraph)
        return _once(paragraphs, lambda x: F.struct(_node("section", x["hash"]).alias("hash"), x.alias("paragraphs")))

    return F.transform(F.split(text, "\n\n"), section)


def fingerprint(tree: Column) -> Column:
    """A tree as text: the hash of its root, then the first digits of each leaf's."""
    leaves = F.flatten(F.flatten(F.transform(tree, lambda s: s["paragraphs"]["leaves"])))
    digits = F.transform(leaves, lambda leaf: F.substring(leaf, 1, LEAF_DIGITS))
    return F.concat_ws(":", _node("root", tree["hash"]), F.array_join(digits, ""))


def likeness(a: Column, b: Column) -> Column:
    """The share of leaves that two fingerprints have in common, 1 for equal ones."""
    leaves = lambda print_: F.array_distinct(F.regexp_extract_all(F.substring_index(print_, ":", -1), F.lit(f".{{{LEAF_DIGITS}}}"), F.lit(0)))

    def shared(pair: Column) -> Column:
        return 2 * F.size(F.array_intersect(pair["a"], pair["b"])) / F.greatest(F.size(pair["a"]) + F.size(pair["b"]), F.lit(1))

    return F.when(a == b, 1.0).otherwise(_once(F.struct(leaves(a).alias("a"), leaves(b).alias("b")), shared))


def first_edit(a: Column, b: Column) -> Column:
    """Where two trees differ first: the numbers (from 0) of the section and of the paragraph in it.
    Null for equal trees; the paragraph is null where only one of them has the section."""

    def differing(x: Column, y: Column) -> Column:
        equal = F.zip_with(x["hash"], y["hash"], lambda p, q: F.coalesce(p == q, F.lit(False)))
        return (F.nullif(F.array_position(equal, False), F.lit(0)) - 1).cast("int")

    inside = lambda i: F.struct(i.alias("section"), differing(F.get(a, i)["paragraphs"], F.get(b, i)["paragraphs"]).alias("paragraph"))
    return _once(differing(a, b), lambda i: F.when(i.isNotNull(), inside(i)))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with a struct ``next`` that holds ``columns`` of the row with the next larger
    doc_id; the last row's next is the first.

    Rows are ordered slice by slice; each slice borrows the first row of the one after it.
    """
    starts = slice_starts(docs, "doc_id")
    number = slice_of(F.col("doc_id"), starts)
    own = docs.withColumns({"slice": number, "borrowed": F.lit(False)})
    before = F.when(number == 0, len(starts) - 1).otherwise(number - 1)
    firsts = docs.where(F.col("doc_id").isin(starts)).withColumns({"slice": before, "borrowed": F.lit(True)})
    order = Window.partitionBy("slice").orderBy("borrowed", "doc_id")
    rows = own.union(firsts).withColumn("next", F.lead(F.struct(*columns)).over(order))
    return rows.where("not borrowed").drop("slice", "borrowed")


def edit_report(docs: DataFrame) -> DataFrame:
    """How the fingerprint of each text of ``docs`` (doc_id, text) reacts to an edit.

    The edit replaces the text's second half (the shorter one) by the beginning of the next
    document's text. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next and first_edit (section and paragraph). Null texts count as empty. Rows
    with equal doc_id follow each other in any order, those without one come first; other columns
    are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    paired = with_next(texts, ["text"])
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring(F.col("next.text"), F.lit(1), half))
    trees = paired.withColumn("edited", edited).select(
        "doc_id",
        size.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        merkle_tree(F.col("text")).alias("tree"),
        merkle_tree(F.col("edited")).alias("edited_tree"),
        fingerprint(merkle_tree(F.col("next.text"))).alias("next_fingerprint"),
    )
    prints = trees.withColumns({"fingerprint": fingerprint(F.col("tree")), "edited_fingerprint": fingerprint(F.col("edited_tree"))})
    return prints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        first_edit(F.col("tree"), F.col("edited_tree")).alias("first_edit"),
    )
