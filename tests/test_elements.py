"""Element assembly on hand-made nodes, ways and relations."""

from __future__ import annotations

import time

import numpy as np
import pytest

from placekiln.operators import elements

NODES = "id long, lon double, lat double, version int, timestamp long, tags map<string,string>"
WAYS = "id long, refs array<long>, version int, timestamp long, tags map<string,string>"
RELATIONS = "id long, members array<struct<type string, ref long, role string>>, version int, timestamp long, tags map<string,string>"


def grid_node(x: int, y: int) -> int:
    return 100 * x + y


@pytest.fixture(scope="module")
def tables(spark):
    """A grid of nodes, and ways and relations over it."""
    nodes = [(grid_node(x, y), float(x), float(y), 1, 5, {"amenity": "cafe"} if x == y == 9 else {}) for x in range(12) for y in range(12)]
    nodes += [nodes[0], nodes[0]]
    n = grid_node
    ways = {
        1: [n(0, 0), n(10, 0), n(10, 10)],
        2: [n(0, 0), n(0, 10), n(10, 10)],
        # A hole that touches the outer ring at its first vertex, and one inside.
        3: [n(0, 0), n(3, 1), n(1, 3), n(0, 0)],
        4: [n(4, 4), n(8, 4), n(8, 8), n(4, 8), n(4, 4)],
        # An island in the hole, with a hole of its own.
        5: [n(5, 5), n(7, 5), n(7, 7), n(5, 7), n(5, 5)],
        6: [n(5, 5), n(6, 5), n(6, 6), n(5, 5)],
        7: [n(0, 0), 99_999, n(1, 1), n(0, 0)],
        8: [n(11, 0), n(11, 1), n(10, 1), n(11, 0)],
        9: [n(1, 0), n(2, 0)],
        10: [n(1, 1), n(2, 1), n(2, 2), n(1, 1)],
    }
    tags = {9: {"highway": "services"}, 10: {"building": "school", "name": "Nord"}, 8: {"highway": "services", "area": "no"}}
    relations = {
        20: [(1, "outer"), (3, "inner"), (4, "inner"), (2, ""), (5, "outer"), (6, "inner")],
        21: [(1, "outer"), (2, "outer"), (7, "inner")],
        22: [(1, "outer"), (3, "inner")],
        23: [(404, "outer")],
        # A stray hole belongs to no part.
        24: [(5, "outer"), (8, "inner")],
        25: [(5, "inner")],
    }
    members = lambda ways: [("way", way, role) for way, role in ways] + [("node", n(0, 0), "label")]
    return (
        spark.createDataFrame(nodes, NODES),
        spark.createDataFrame([(i, refs, 1, 5, tags.get(i, {})) for i, refs in ways.items()], WAYS),
        spark.createDataFrame([(i, members(m), 1, 5, {"type": "multipolygon"}) for i, m in relations.items()], RELATIONS),
    )


def test_multipolygons(tables):
    found = {r.osm_id: r for r in elements.assemble_multipolygons(*tables).collect()}
    assert {i: (r.n_parts, r.n_rings) for i, r in found.items()} == {20: (2, 5), 24: (1, 1)}
    by_size = sorted(found[20].parts, key=len)
    assert [len(part) for part in by_size] == [2, 3]
    assert {tuple(v) for v in by_size[0][0]} == {(5, 5), (7, 5), (7, 7), (5, 7)}
    assert {tuple(v) for v in by_size[1][0]} == {(0, 0), (10, 0), (10, 10), (0, 10)}


def test_rings_that_touch_in_a_node_stay_apart():
    square = lambda x, ids: (np.array(ids), np.array([[x, x], [x + 1, x], [x + 1, x + 1], [x, x + 1], [x, x]], float))
    (a, pa), (b, pb) = square(0, [1, 2, 3, 4, 1]), square(1, [3, 5, 6, 7, 3])
    ways = [(a[:3], pa[:3]), (b[:3], pb[:3]), (a[2:], pa[2:]), (b[2:], pb[2:])]
    rings = elements.closed_rings(ways)
    assert sorted(len(ring) for ring in rings) == [5, 5]
    assert all(np.array_equal(ring[0], ring[-1]) for ring in rings)


def test_many_ways_are_chained_quickly():
    count = 50_000
    ids = np.arange(count + 1) % count
    points = np.column_stack([np.cos(ids), np.sin(ids)])
    order = np.random.default_rng(1).permutation(count)
    ways = [(ids[i : i + 2], points[i : i + 2]) if i % 3 else (ids[i : i + 2][::-1], points[i : i + 2][::-1]) for i in order]
    started = time.perf_counter()
    rings = elements.closed_rings(ways)
    assert [len(ring) for ring in rings] == [count + 1] and time.perf_counter() - started < 10
    assert elements.closed_rings(ways[1:]) is None


def test_ways_become_lines_and_areas(tables):
    nodes, ways, _ = tables
    found = elements.assemble_ways(nodes, ways).collect()
    kinds = sorted((r.osm_type, r.osm_id, r.geometry_type, len(r.vertices)) for r in found)
    assert kinds == [("node", 909, "Point", 1), ("way", 8, "LineString", 4), ("way", 9, "LineString", 2), ("way", 10, "LineString", 4), ("way", 10, "Polygon", 4)]


def test_filter_keeps_what_kept_elements_refer_to(tables):
    found = {tuple(r) for r in elements.filter_elements(*tables).collect()}
    nodes = {909, *(grid_node(*p) for p in ((1, 0), (2, 0), (11, 0), (11, 1), (10, 1), (1, 1), (2, 1), (2, 2)))}
    assert found == {("node", i) for i in nodes} | {("way", i) for i in (8, 9, 10)}


def test_box_keeps_touching_ways_whole(tables):
    found = {tuple(r) for r in elements.extract_bbox(*tables, (10.5, -1.0, 11.5, 0.5)).collect()}
    assert {("way", 8), ("node", grid_node(10, 1)), ("relation", 24)} <= found
    assert {i for kind, i in found if kind == "way"} == {8}
