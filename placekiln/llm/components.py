"""Connected components of links between integer ids, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekiln.session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """The smallest id (``component``) reachable from each linked ``id``; ``links`` holds a, b.

    Each pass hangs every node's larger neighbours, then its smaller ones, under its smallest
    neighbour, until the links form stars. Passes grow with the logarithm of the ids, not with
    the longest chain. Each pass is a checkpoint, which any executor can read.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, known = links.checkpoint(), None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = smaller.where("a <> b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        known = state
