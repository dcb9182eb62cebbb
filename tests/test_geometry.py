"""Geometry helpers against brute-force checks."""

from __future__ import annotations

import math
import struct
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from placekiln.functions import geometry as G
from placekiln.operators.geometry import drop_invalid_geometries, measure_footprints


def ring(*pts):
    return np.array(pts + (pts[0],), dtype=float)


def brute_inside(x, y, r):
    inside = False
    for (x1, y1), (x2, y2) in zip(r[:-1], r[1:]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


@pytest.mark.parametrize(
    "outer",
    [
        ring((0, 0), (4, 0), (4, 4), (0, 4)),
        # A U shape, whose centroid lies outside it.
        ring((0, 0), (6, 0), (6, 5), (4, 5), (4, 1), (2, 1), (2, 5), (0, 5)),
        # A thin diagonal sliver.
        ring((0, 0), (10, 9.9), (10, 10), (0, 0.1)),
    ],
)
def test_surface_point_lies_inside(outer):
    x, y = G.surface_point([[outer]])
    assert brute_inside(x, y, outer)


def test_surface_point_avoids_a_hole():
    outer = ring((0, 0), (10, 0), (10, 10), (0, 10))
    hole = ring((2, 2), (8, 2), (8, 8), (2, 8))
    x, y = G.surface_point([[outer, hole]])
    assert brute_inside(x, y, outer) and not brute_inside(x, y, hole)


def square(x, y, size):
    return ring((x, y), (x + size, y), (x + size, y + size), (x, y + size))


OUTER = square(0, 0, 10)


@pytest.mark.parametrize(
    "valid, parts",
    [
        (True, [[OUTER]]),
        (False, []),
        (False, [[]]),
        # A bow-tie, a ring without area, one that touches itself in a vertex, one with a spike.
        (False, [[ring((0, 0), (1, 1), (1, 0), (0, 1))]]),
        (False, [[np.array([(0, 0), (1, 0), (0, 0)], dtype=float)]]),
        (False, [[ring((0, 0), (2, 2), (4, 0), (4, 4), (2, 2), (0, 4))]]),
        (False, [[ring((0, 0), (4, 0), (8, 0), (4, 0), (4, 4))]]),
        # Holes: inside, touching the outer ring in a vertex, sharing a side with it, crossing it, outside.
        (True, [[OUTER, square(2, 2, 3)]]),
        (True, [[OUTER, ring((0, 5), (3, 4), (3, 6))]]),
        (True, [[OUTER, ring((0, 0), (3, 1), (1, 3))]]),
        (False, [[OUTER, square(0, 2, 3)]]),
        (False, [[OUTER, square(8, 8, 4)]]),
        (False, [[OUTER, square(20, 20, 2)]]),
        # A hole that leaves through a vertex of the outer ring without crossing a side.
        (False, [[OUTER, ring((10, 10), (12, 11), (11, 12), (10, 10), (8, 9))]]),
        (False, [[OUTER, ring((8, 8), (10, 10), (12, 11), (10, 10.5))]]),
        # Two holes: touching in a corner, sharing area, one in the other, equal.
        (True, [[OUTER, square(2, 2, 2), square(4, 4, 2)]]),
        (False, [[OUTER, square(2, 2, 3), square(4, 4, 3)]]),
        (False, [[OUTER, square(2, 2, 5), square(3, 3, 1)]]),
        (False, [[OUTER, square(2, 2, 2), square(2, 2, 2)]]),
        # Two parts: touching in a corner, sharing a side, sharing area, an island in a lake, one in the other.
        (True, [[OUTER], [square(10, 10, 2)]]),
        (False, [[OUTER], [square(10, 0, 10)]]),
        (False, [[OUTER], [square(5, 5, 10)]]),
        (True, [[OUTER, square(2, 2, 6)], [square(4, 4, 2)]]),
        (True, [[square(4, 4, 2)], [OUTER, ring((2, 5), (5, 2), (8, 5), (6, 8), (4, 8))]]),
        (False, [[OUTER], [square(4, 4, 2)]]),
    ],
)
def test_polygon_validity(valid, parts):
    assert G.polygon_valid(parts) == valid


def long_ring(vertices):
    angle = np.linspace(0, 2 * np.pi, vertices, endpoint=False)
    reach = 10 + np.sin(angle * 50)
    points = np.column_stack([reach * np.cos(angle), reach * np.sin(angle)])
    return np.vstack([points, points[:1]])


def test_long_rings_are_checked_in_bounded_memory():
    coast = long_ring(200_000)
    crossed = coast.copy()
    crossed[[50_000, 150_000]] = crossed[[150_000, 50_000]]
    tracemalloc.start()
    assert G.polygon_valid([[coast, square(-1, -1, 2)]])
    assert not G.polygon_valid([[crossed]])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 * 2**20


def test_short_rings_of_polygons_with_holes_are_judged_together(monkeypatch):
    rows = [
        [[OUTER, square(2, 2, 3)]], None, [[OUTER, square(8, 8, 4)]], [[OUTER], [square(20, 20, 2)]], [], [[]], [[OUTER]],
        [[OUTER, ring((2, 2), (3, 3), (3, 2), (2, 3))]], [[OUTER], []], [[OUTER, long_ring(500) / 5 + 5]],
    ]
    want = [bool(parts) and G.polygon_valid(parts) for parts in rows]
    one_by_one, alone = G.ring_valid, []
    monkeypatch.setattr(G, "ring_valid", lambda ring: alone.append(len(ring)) or one_by_one(ring))
    lists = [parts and [[ring.tolist() for ring in part] for part in parts] for parts in rows]
    found = G.polygon_check.func(pa.array(lists, pa.list_(pa.list_(pa.list_(pa.list_(pa.float64())))))).to_pylist()
    assert [f["valid"] for f in found] == want == [True, False, False, True, False, False, True, False, False, True]
    assert [(f["lon"], f["lat"]) for f, ok in zip(found, want) if ok] == [G.surface_point(parts) for parts, ok in zip(rows, want) if ok]
    assert alone == [501]


def test_short_rings_are_judged_together_as_one_by_one():
    rng = np.random.default_rng(8)
    for vertices in (2, 3, 4, 5, 6, 9, 14):
        rings = rng.integers(0, 7, (1500, vertices, 2)).astype(float)
        angle = np.sort(rng.random((1500, vertices)) * 2 * np.pi, axis=1)
        round_ones = np.stack([np.cos(angle), np.sin(angle)], axis=2) * rng.uniform(0.5, 1, (1500, vertices, 1))
        rings = np.concatenate([rings, round_ones])
        rings[:-50, -1] = rings[:-50, 0]
        rings[7, 0, 0] = np.nan
        rings = rings[(rings[:, 1:] != rings[:, :-1]).any(axis=2).all(axis=1)]
        valid, points = G.check_simple_rings(rings)
        assert valid.tolist() == [G.polygon_valid([[ring]]) for ring in rings]
        assert vertices < 4 or 0 < valid.sum() < len(valid)
        assert np.array_equal(points[valid], np.array([G.surface_point([[ring]]) for ring in rings[valid]]).reshape(-1, 2))


def test_near_segments_are_all_found():
    rng = np.random.default_rng(3)
    a, b = (np.repeat(rng.random((n, 2)) * 10, 2, axis=0).reshape(n, 4) + rng.random((n, 4)) for n in (150, 40))

    def meet(s, t):
        return all(min(s[k], s[k + 2]) <= max(t[k], t[k + 2]) and min(t[k], t[k + 2]) <= max(s[k], s[k + 2]) for k in (0, 1))

    between = {(i, j) for i in range(150) for j in range(40) if meet(a[i], b[j])}
    within = {(i, j) for i in range(150) for j in range(i + 1, 150) if meet(a[i], a[j])}
    listed = lambda *args: sorted(pair for i, j in G.near_segments(*args) for pair in zip(i.tolist(), j.tolist()))
    assert listed(a, b) == sorted(between)
    assert listed(a) == sorted(within)


def test_hilbert_key_is_a_walk_over_every_cell(spark):
    order = 3
    n = 1 << order
    cells = spark.range(n * n).select((F.col("id") % n).alias("x"), (F.col("id") / n).cast("long").alias("y"))
    rows = cells.select("x", "y", G.hilbert_key(F.col("x"), F.col("y"), order).alias("d")).collect()
    by_d = sorted((r.d, r.x, r.y) for r in rows)
    assert [d for d, _, _ in by_d] == list(range(n * n))
    for (_, x1, y1), (_, x2, y2) in zip(by_d, by_d[1:]):
        assert abs(x1 - x2) + abs(y1 - y2) == 1


def test_footprint_of_one_degree_cell_at_the_equator(spark):
    cell = '[[[0,0],[1,0],[1,1],[0,1],[0,0]]]'
    df = spark.createDataFrame([("Polygon", cell)], "geometry_type string, coordinates string")
    area = measure_footprints(df).first().area_m2
    # An equal-area (authalic) cell of 1 x 1 degree at the equator is about 12,309 km².
    assert area == pytest.approx(12_308_778_361, rel=2e-3)


def test_invalid_and_missing_geometries_are_dropped(spark):
    rows = [
        ("Point", "[10.0, 50.0]"),
        ("Point", "[10.0]"),
        ("Polygon", "[[[0,0],[1,1],[1,0],[0,1],[0,0]]]"),
        ("Polygon", "[[[0,0],[1,0],[1,1],[0,1],[0,0]]]"),
        ("LineString", "[[0,0],[0,0]]"),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "geometry_type string, coordinates string")
    kept = drop_invalid_geometries(df).collect()
    assert sorted(r.geometry_type for r in kept) == ["Point", "Polygon"]
    poly = next(r for r in kept if r.geometry_type == "Polygon")
    assert 0 < poly.lon < 1 and 0 < poly.lat < 1
    assert math.isfinite(poly.lon)


def test_polygons_are_checked_once(spark):
    square = "[[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]"
    rows = spark.createDataFrame([("Polygon", square), ("Polygon", "[[[0, 0], [1, 1], [0, 0]]]"), ("Point", "[3, 4]")], "geometry_type string, coordinates string")
    kept = drop_invalid_geometries(rows)
    assert sorted((r.lon, r.lat) for r in kept.collect()) == [(1, 1), (3, 4)]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("polygon_check(") == 1


def test_points_are_written_as_wkb():
    lon, lat = pa.array([1.5, None, -0.0, math.nan]), pa.array([2.5, 1.0, 3.0, 1.0])
    want = [struct.pack("<BIdd", 1, 1, 1.5, 2.5), None, struct.pack("<BIdd", 1, 1, -0.0, 3.0), None]
    assert G.point_wkb.func(lon, lat).to_pylist() == want
