"""Cutting a table into slices of ascending keys, so that work that needs a global order
runs slice by slice instead of in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slice_starts(df: DataFrame, key: str, slices: int | None = None) -> list:
    """The smallest key of each slice, ascending; at most ``slices`` of about equal row counts
    (default: the session's number of shuffle partitions). Null keys are not counted."""
    slices = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / slices for i in range(slices)]
    cuts = df.select(F.percentile_approx(key, shares, 20 * slices).alias("cuts")).first()["cuts"] or []
    if not cuts:
        return []
    rough = slice_of(F.col(key), sorted(set(cuts)))
    firsts = df.where(F.col(key).isNotNull()).groupBy(rough.alias("slice")).agg(F.min(key).alias("first"))
    return sorted(row["first"] for row in firsts.collect())


def slice_of(key: Column, starts: list, base: int = 0) -> Column:
    """The number of the slice that holds ``key``, found by halving ``starts``. Keys before the
    first start, and nulls, go to slice 0."""
    if len(starts) <= 1:
        return F.lit(base)
    middle = len(starts) // 2
    return F.when(key >= F.lit(starts[middle]), slice_of(key, starts[middle:], base + middle)).otherwise(
        slice_of(key, starts[:middle], base)
    )
