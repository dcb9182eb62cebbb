"""Reading OPL relation lines.

A line looks like ``r<id> v<version> dV c<changeset> t<time> i<uid> u<user> T<k=v,...> M<member,...>``
with members ``n|w|r<id>@<role>``. Only ``%20%`` and ``%20`` are decoded (to a space).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


KINDS = {"n": "node", "w": "way"}


def _field(line: Column, letter: str) -> Column:
    """The entries of the line's first field after the id that starts with ``letter``."""
    fields = F.split(line, " ", -1)
    rest = F.slice(fields, F.lit(2), F.size(fields))
    field = F.get(F.filter(rest, lambda f: f.startswith(letter)), F.lit(0))
    return F.split(F.coalesce(F.substring(field, F.lit(2), F.length(field)), F.lit("")), ",", -1)


def _tag(tags: Column, key: str) -> Column:
    """The value of the first ``key=`` entry, or an empty string."""
    entry = F.get(F.filter(tags, lambda e: e.startswith(f"{key}=")), F.lit(0))
    return F.coalesce(F.substring(entry, F.lit(len(key) + 2), F.length(entry)), F.lit(""))


def _member(entry: Column) -> Column:
    """A member ``<letter><id>@<role>``; a role may be missing or empty."""
    halves = F.split(entry, "@", 3)
    letter, number = F.left(halves[0], F.lit(1)), F.substring(halves[0], F.lit(2), F.length(halves[0]))
    kind = F.coalesce(*(F.when(letter == short, name) for short, name in KINDS.items()), F.lit("relation"))
    role = F.regexp_replace(F.get(halves, F.lit(1)), "%20%?", " ")
    return F.struct(F.concat(F.lit("osm:"), kind, F.lit("/"), number).alias("member_id"), F.nullif(role, F.lit("")).alias("role"))


def read_relations(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Relation id, type, site type and ordered members from OPL lines; other lines are skipped."""
    line = F.col(line_col)
    tags = _field(line, "T")
    return lines.filter(line.startswith("r")).select(
        *[c for c in lines.columns if c != line_col],
        F.concat(F.lit("osm:relation/"), F.substring(F.split(line, " ", 2)[0], F.lit(2), F.length(line))).alias("relation_id"),
        _tag(tags, "type").alias("relation_type"),
        _tag(tags, "site").alias("site_type"),
        F.transform(F.filter(_field(line, "M"), lambda m: m != ""), _member).alias("members"),
    )
