"""Column builders over the tag map.

Features carry their tags in one ``map<string,string>`` column (``tags``), parsed once at read
time. These helpers read it with SQL three-valued logic kept intact: a missing key is NULL,
and a list test against NULL is NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

TAGS = "properties"

# White space at either end of a value, including no-break and other Unicode spaces.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def tag(key: str, tags: str | Column = TAGS) -> Column:
    """Value of one tag, NULL when absent."""
    col = F.col(tags) if isinstance(tags, str) else tags
    return col.getItem(key)


def has(key: str, tags: str | Column = TAGS) -> Column:
    return tag(key, tags).isNotNull()


def absent(key: str, tags: str | Column = TAGS) -> Column:
    return tag(key, tags).isNull()


def first_tag(keys: Iterable[str], tags: str | Column = TAGS) -> Column:
    """The first present of several tags."""
    return F.coalesce(*[tag(k, tags) for k in keys])


def strip_space(c: Column) -> Column:
    """Trim white space, no-break spaces included, at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def nonblank(c: Column) -> Column:
    """True when present and not empty after trimming; never NULL."""
    return F.coalesce(strip_space(c) != F.lit(""), F.lit(False))


def isin(c: Column, values: Iterable[str]) -> Column:
    """``c IN (values)`` keeping NULL for a NULL input."""
    return c.isin(list(values))


def any_key(pred, tags: str | Column = TAGS) -> Column:
    """True when any tag key satisfies ``pred`` (a Column function of the key)."""
    col = F.col(tags) if isinstance(tags, str) else tags
    return F.coalesce(F.exists(F.map_keys(col), pred), F.lit(False))


def any_key_prefix(prefixes: Iterable[str], tags: str | Column = TAGS) -> Column:
    prefixes = list(prefixes)

    def pred(k):
        cond = None
        for p in prefixes:
            c = k.startswith(p)
            cond = c if cond is None else (cond | c)
        return cond

    return any_key(pred, tags)


def not_in_blank_or_no(c: Column) -> Column:
    """``coalesce(c, '') NOT IN ('', 'no')``: a lifecycle flag that is set."""
    return ~F.coalesce(c, F.lit("")).isin("", "no")


def is_true(c: Column) -> Column:
    """NULL read as false."""
    return F.coalesce(c, F.lit(False))
