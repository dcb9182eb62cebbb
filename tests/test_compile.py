"""The places compile end to end on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from placekiln.plans import jobs


def test_compile_gives_one_row_per_kept_feature(spark, tiny):
    places = jobs.compile_places(spark, tiny)
    assert len(places.columns) == 39
    stats = places.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("id").alias("ids"),
        F.count_if(F.col("categories.primary").isNull()).alias("no_category"),
        F.min("confidence").alias("cmin"),
        F.max("confidence").alias("cmax"),
    ).first()
    assert stats.n > 0 and stats.n == stats.ids
    assert stats.no_category == 0
    assert 0.0 <= stats.cmin <= stats.cmax <= 1.0


def test_compile_over_odd_tables(spark, odd):
    places = jobs.compile_places(spark, odd)
    n, ids = places.agg(F.count(F.lit(1)), F.count_distinct("id")).first()
    assert n == ids
