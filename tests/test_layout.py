"""Places outputs: exact write/read and merge round trips, footers, diffs and dedup."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from placekiln.operators.layout import assign_zones, diff_outputs, hilbert_order
from placekiln.operators.query import equirectangular_m, nearest_places, query_viewport, top_categories

STAMPS = ("0.0.0-test", "2026-01-01T00:00:00Z", "2025-12-31T00:00:00Z")


def test_diff_shows_surplus_copies_both_ways(spark, odd):
    places = spark.read.parquet(f"{odd}/external_places.parquet")
    once = places.distinct()
    diff = diff_outputs(places, once)
    copies = places.count() - once.count()
    assert diff.filter("side = 'a_only'").count() == copies
    assert diff.filter("side = 'b_only'").count() == 0
    assert diff_outputs(once, once).count() == 0


def test_diff_of_rows_with_maps_is_exact(spark):
    stamp = "timestamp'2026-01-01 00:00:00.00000{}'"
    row = lambda i, tags, micro: f"SELECT {i} AS id, {tags} AS tags, {stamp.format(micro)} AS at, double('NaN') AS n"
    a = spark.sql(" UNION ALL ".join([row(1, "map('x','1','y','2')", 1), row(2, "map()", 1), row(3, "map('x','1')", 1), row(3, "map('x','1')", 1)]))
    b = spark.sql(" UNION ALL ".join([row(1, "map('y','2','x','1')", 1), row(2, "map()", 2), row(3, "map('x','1')", 1)]))
    found = sorted((r.side, r.id, r.at.microsecond, r.tags) for r in diff_outputs(a, b).collect())
    assert found == [("a_only", 2, 1, {}), ("a_only", 3, 1, {"x": "1"}), ("b_only", 2, 2, {})]


@pytest.mark.parametrize("origin", [(13.4, 52.5), (-179.0, -89.0), (0.0, 0.0)])
@pytest.mark.parametrize("k", [3, 5000])
def test_nearest_places_equal_a_full_scan(spark, odd, origin, k):
    places = spark.read.parquet(f"{odd}/external_places.parquet")
    found = nearest_places(places, origin, k).select("rank", "place_id", "distance_m").collect()
    full = places.where("lon is not null and lat is not null").withColumn("d", equirectangular_m(F.col("lon"), F.col("lat"), *origin))
    want = full.orderBy("d", "place_id").limit(k).select("place_id", "d").collect()
    assert [(r.rank, r.place_id, r.distance_m) for r in sorted(found)] == [(i + 1, r.place_id, r.d) for i, r in enumerate(want)]


def test_zones_are_half_open(spark):
    df = spark.createDataFrame([(-100.0001,), (-100.0,), (-85.0001,), (-85.0,), (None,)], "lon double")
    got = [r.zone for r in assign_zones(df).orderBy("lon").collect()]
    assert got == [None, "west", "central", "central", "east"]


def test_hilbert_order_sorts_all_rows(spark, odd):
    places = spark.read.parquet(f"{odd}/external_places.parquet")
    rows = hilbert_order(places, "place_id").collect()
    keys = [r.hilbert_key for r in rows]
    present = [k for k in keys if k is not None]
    assert len(rows) == places.count()
    assert present == sorted(present)
