"""Removal of lines that occur in an earlier document, in built-in column functions only.

Hashes of all lines are dealt out by range and sorted by document and position, so that each
line's first occurrence streams past before its copies. What comes back per document is a
compressed bitmap of the lines to keep, not its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placekiln.session import staged

# Shorter lines (in characters, without white space at the ends) always stay.
MIN_CHARS = 10

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What equal lines have in common: no ASCII white space at the ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    # Pure ASCII, where bytes and characters are as many, has a much faster way to lower case.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def common_hashes(lines: DataFrame) -> dict[int, int]:
    """Hashes that fill more than one slice of an even cut of all ``lines`` by hash, with the
    number of slices. There are at most half as many as shuffle partitions."""
    slices = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / slices for i in range(1, slices)] or [0.5]
    cuts = lines.select(F.percentile_approx("hash", shares, 20 * slices)).first()[0] or []
    return {cut: cuts.count(cut) for cut in set(cuts) if cuts.count(cut) > 1}


def later_lines(lines: DataFrame) -> DataFrame:
    """The rows of ``lines`` (hash, check, doc_id, version, line) whose hash and check also stand
    in a document with a smaller doc_id."""
    common = common_hashes(lines)
    # A common line is spread over parts, each sorted for itself.
    parts = F.create_map(*(F.lit(x).cast("long") for pair in common.items() for x in pair)) if common else None
    part = F.pmod(F.xxhash64("doc_id", "line"), F.coalesce(parts[F.col("hash")], F.lit(1))) if common else F.lit(0)
    dealt = lines.withColumn("part", part.cast("int")).repartitionByRange("hash", "part")
    order = Window.partitionBy("hash", "check", "part").orderBy("doc_id", "version", "line")
    dealt = dealt.withColumn("first", F.first(F.struct("doc_id")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    if common:
        spread = lines.where(F.col("hash").isin(list(common)))
        firsts = spread.groupBy("hash", "check").agg(F.min(F.struct("doc_id")).alias("overall"))
        dealt = dealt.join(F.broadcast(firsts), ["hash", "check"], "left").withColumn("first", F.coalesce("overall", "first"))
    return dealt.where(~F.col("first.doc_id").eqNullSafe(F.col("doc_id")))


def marked_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """doc_id, text, n_lines, n_dropped and keep of each row of ``docs`` (doc_id, text).

    ``keep`` is the compressed bitmap of the lines to keep: the line numbers (from 0) at which
    it changes, kept lines first. [] keeps all; [2, 5] drops lines 2 to 4.

    Lines end at newlines; null and empty texts are one empty line. A line of at least
    ``min_chars`` characters goes if a document with a smaller doc_id holds it; repeats within
    that document stay. Rows that share a doc_id count as one document, and so do rows without
    doc_id, which come before all others. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    docs = docs.withColumns({"version": F.xxhash64("text"), "n_lines": F.size(F.split("text", "\n")).cast("long")})

    lines = docs.select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("line", "key"))
    lines = lines.select("doc_id", "version", "line", line_key(F.col("key")).alias("key")).where(F.length("key") >= min_chars)
    # 116 bits tell lines apart. The first 52 also pass through floating-point quantiles unchanged.
    hashes = {"hash": F.shiftrightunsigned(F.xxhash64("key"), 12), "check": F.xxhash64(F.lit(1), "key")}
    lines = staged(lines.withColumns(hashes).drop("key"), "line-hashes")

    dropped = later_lines(lines).groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("line")).alias("dropped"))
    dropped = dropped.select(
        F.col("doc_id").alias("_id"),
        F.col("version").alias("_version"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.expr("filter(dropped, (line, i) -> i = 0 OR dropped[i - 1] < line - 1)").alias("starts"),
        F.expr("transform(filter(dropped, (line, i) -> i = size(dropped) - 1 OR dropped[i + 1] > line + 1), line -> line + 1)").alias("ends"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    keep = F.flatten(F.zip_with("starts", "ends", lambda start, end: F.array(start, end)))
    return docs.join(dropped, same, "left").select(
        "doc_id",
        "text",
        "n_lines",
        F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
        F.coalesce(keep, F.array().cast("array<int>")).alias("keep"),
    )


def line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """doc_id, n_lines, n_dropped and keep of each row of ``docs``; see ``marked_lines``."""
    return marked_lines(docs, min_chars).drop("text")


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that a bitmap of ``marked_lines`` keeps, joined by newlines."""
    def pick(parts: Column) -> Column:
        # Kept stretches start at 0 and where dropped ones end, and end where the next one starts.
        lines, edges = parts["lines"], parts["edges"]
        stretches = F.transform(
            F.sequence(F.lit(0), (F.size(edges) / 2 - 1).cast("int")),
            lambda i: F.slice(lines, F.get(edges, 2 * i) + 1, F.get(edges, 2 * i + 1) - F.get(edges, 2 * i)),
        )
        return F.array_join(F.flatten(stretches), "\n")

    lines = F.split(text, "\n")
    edges = F.concat(F.array(F.lit(0)), keep, F.array(F.size(lines)))
    # As the only element of an array, the lines are split once and not again for each stretch.
    bound = F.array(F.struct(lines.alias("lines"), edges.alias("edges")))
    return F.when(F.size(keep) == 0, text).otherwise(F.transform(bound, pick)[0])
