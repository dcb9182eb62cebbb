"""SQL-text builders for the tag rules.

Large rule expressions (admission, scoring, lifecycle) are assembled as Spark SQL text and
parsed once with ``F.expr``: one call into the JVM per rule instead of one per operator.
The text is ordinary Spark SQL over the tag map column ``properties``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

PROPS = "properties"
# White space at either end of a value, including no-break and other Unicode spaces.
EDGE_SPACE = r"^[\\s\\p{Z}]+|[\\s\\p{Z}]+$"


def lit(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def t(key: str) -> str:
    """A tag value; NULL when absent."""
    return f"{PROPS}[{lit(key)}]"


def has(key: str) -> str:
    return f"({t(key)} IS NOT NULL)"


def absent(key: str) -> str:
    return f"({t(key)} IS NULL)"


def first(keys: Iterable[str]) -> str:
    return "coalesce(" + ", ".join(t(k) for k in keys) + ")"


def isin(x: str, values: Iterable[str]) -> str:
    return f"({x} IN (" + ", ".join(lit(v) for v in values) + "))"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '{EDGE_SPACE}', '')"


def nonblank(x: str) -> str:
    return f"coalesce({strip(x)} != '', false)"


def any_(*conds: str) -> str:
    return "(" + " OR ".join(conds) + ")"


def all_(*conds: str) -> str:
    return "(" + " AND ".join(conds) + ")"


def not_(c: str) -> str:
    return f"(NOT {c})"


def truth(c: str) -> str:
    """NULL read as false."""
    return f"coalesce({c}, false)"


def set_flag(x: str) -> str:
    """``coalesce(x, '') NOT IN ('', 'no')``."""
    return f"(coalesce({x}, '') NOT IN ('', 'no'))"


def key_prefix(prefixes: Iterable[str]) -> str:
    """Any tag key starting with one of the prefixes."""
    cond = " OR ".join(f"startswith(k, {lit(p)})" for p in prefixes)
    return f"coalesce(exists(map_keys({PROPS}), k -> {cond}), false)"


def col(sql: str) -> Column:
    return F.expr(sql)


def constraint_barrier(df):
    """The same rows and columns behind a generator node.

    The optimizer derives the constraints of each operator from its child's, rewriting them
    through every alias of every projection. After the admission filters (long OR chains
    over many tags) that set grows combinatorially and can exhaust the driver's memory while
    planning. A generator carries no constraints, so everything above it starts afresh; it
    costs one pass-through of each row inside the same code-generated stage. Filters above it
    stay there, so what they look at is computed once.
    """
    return df.select(F.expr("inline(array(struct(*)))"))
