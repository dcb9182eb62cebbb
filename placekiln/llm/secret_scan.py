"""Secret scans that weigh each credential by how many owners publish it.

A value that many independent owners have in their texts was copied from documentation or a
tutorial; one that a single owner has looks live.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekiln.session import staged

# A value published by this many distinct owners counts as a widely copied example.
EXAMPLE_OWNERS = 5

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")
# Long runs that mix digits with both letter cases, as random keys do. They count as secrets
# only where their ownership looks live.
MIXED_KEY = re.compile(r"[A-Za-z0-9+/_-]{32,}")

KINDS = ("assign", "access", "hex", "mixed")
_NAMES = ("password", "passwd", "secret", "token", "api")

SPAN = "struct<start:int,kind:int,end:int,value:string>"


def find_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind (position in ``KINDS``), end and value of each candidate, by start, then kind.

    Positions count code points. Candidates of one kind do not overlap; an assignment whose
    value has under six characters is no candidate, and nothing inside it is looked at again.
    """
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX_KEY.finditer(text)]
    taken = {value for _, _, _, value in found}
    for m in MIXED_KEY.finditer(text):
        if all(re.search(c, m[0]) for c in ("[0-9]", "[a-z]", "[A-Z]")) and m[0] not in taken:
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def scan_secrets(docs: DataFrame, owner: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """doc_id and ``secrets`` of each row of ``docs``: an array of start, kind, end, owners (how many
    distinct owners publish the value) and is_example (whether they are ``example_owners`` or more,
    so that the value looks copied rather than live), ordered by start, then kind.

    Assignments, access keys and hexadecimal keys are always listed; other key-like runs only if
    fewer than ``example_owners`` owners publish them. Rows without an owner count as one owner.
    Null texts count as empty. Repeated rows are listed as often; other columns are ignored.
    """
    return weighed_secrets(docs, owner, example_owners).select("doc_id", "secrets")


def weighed_secrets(docs: DataFrame, owner: str, example_owners: int) -> DataFrame:
    """doc_id, digest (of the text) and ``secrets`` of each row of ``docs``; see ``scan_secrets``."""

    @F.pandas_udf(f"array<{SPAN}>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "kind", "end", "value"), x)) for x in find_secrets(t or "")] for t in texts], dtype=object)

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.md5(F.col("text").cast("string")).alias("digest"),
        find(F.col("text").cast("string")).alias("found"),
        # Rows are told apart by number, since they may repeat.
        F.monotonically_increasing_id().alias("row"),
    )
    scanned = staged(rows, "secret-candidates")
    # Copies within one owner collapse before the shuffle, however often a value occurs.
    each = scanned.select("row", "owner", F.explode("found").alias("s")).withColumn("value", F.sha2("s.value", 256))
    owners = each.select("value", "owner").distinct().groupBy("value").agg(F.count("*").alias("owners"))
    weighed = each.join(owners, "value").where((F.col("s.kind") < 3) | (F.col("owners") < example_owners))
    is_example = (F.col("owners") >= example_owners).alias("is_example")
    secret = F.struct("s.start", "s.kind", "s.end", F.col("owners").cast("int").alias("owners"), is_example)
    listed = weighed.groupBy("row").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,owners:int,is_example:boolean>>")
    return scanned.join(listed, "row", "left").select("doc_id", "digest", F.coalesce("secrets", none).alias("secrets"))


def span_list(kinds: int, also: str = "true") -> str:
    """SQL for the ``secrets`` of the first ``kinds`` kinds for which ``also`` holds, as
    kind:start:end, joined by commas."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    return (
        f"array_join(transform(filter(secrets, s -> s.kind < {kinds} AND {also}), "
        f"s -> concat_ws(':', element_at(array({names}), s.kind + 1), s.start, s.end)), ',')"
    )


def redact(docs: DataFrame, owner: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """``docs`` with every live-looking secret in text replaced by [secret]; all columns stay, and
    n_chars, if there, follows the text. Values that ``example_owners`` owners publish stay. Repeated
    rows stay as many as they are."""

    @F.pandas_udf("string")
    def cover(texts: pd.Series, secrets: pd.Series) -> pd.Series:
        covered = []
        for text, spans in zip(texts, secrets):
            if text is None or spans is None:
                covered.append(text)
                continue
            parts, done = [], 0
            for span in sorted(spans, key=lambda s: s["start"]):
                # Overlapping secrets are covered as one.
                if span["start"] >= done:
                    parts += text[done : span["start"]], "[secret]"
                done = max(done, span["end"])
            covered.append("".join(parts) + text[done:])
        return pd.Series(covered, dtype=object)

    live = weighed_secrets(docs, owner, example_owners).select(
        F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), F.filter("secrets", lambda s: ~s["is_example"]).alias("_secrets")
    )
    live = live.where(F.size("_secrets") > 0).dropDuplicates(["_id", "_digest"])
    same = F.col("_digest") == F.md5(docs["text"].cast("string"))
    marked = docs.join(live, same & docs["doc_id"].cast("long").eqNullSafe(F.col("_id")), "left")
    text = F.when(F.col("_digest").isNull(), docs["text"]).otherwise(cover(docs["text"], F.col("_secrets")))
    columns = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return marked.select(*(columns[c].alias(c) if c in columns else docs[c] for c in docs.columns))
