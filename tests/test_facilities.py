"""Facilities of map elements, against a search of all pairs."""

from __future__ import annotations

import json

import numpy as np
import pytest

from placekiln.functions.geometry import point_side
from placekiln.operators import facilities
from placekiln.operators.facilities import assign_facilities, shapes
from placekiln.plans import jobs

from test_derived import feature, with_ids


def square(west, south, side, *holes):
    ring = lambda x, y, s: [[x, y], [x + s, y], [x + s, y + s], [x, y + s], [x, y]]
    return json.dumps([ring(west, south, side), *(ring(*hole) for hole in holes)])


def holds(area, vertex) -> bool:
    """Inside the outline, counting all rings by the even-odd rule, or on it."""
    sides = [point_side(np.array(vertex), np.hstack([np.array(ring)[:-1], np.array(ring)[1:]])) for part in area.coords for ring in part]
    return 0 in sides or sides.count(1) % 2 == 1


def search_all_pairs(rows):
    areas = [r for r in rows if r.is_area and r.name and r.name.strip()]
    found = {}
    for row in rows:
        around = [
            (a.area_m2, a.id, a.name) for a in areas
            if a.area_m2 > row.area_m2 and a.bounds.west <= row.bounds.west and a.bounds.east >= row.bounds.east
            and a.bounds.south <= row.bounds.south and a.bounds.north >= row.bounds.north
            and all(holds(a, vertex) for part in row.coords for ring in part for vertex in ring)
        ]
        found[row.id] = min(around, default=(None, None, None))[1:]
    inside = [facility for facility, _ in found.values()]
    return {(key, *facility, inside.count(key)) for key, facility in found.items()}


def test_the_smallest_named_area_wins(spark):
    area = lambda i, name, *where: feature(osm_type="way", osm_id=i, shape="Polygon", coordinates=square(*where), name=name)
    at = lambda i, x, y: feature(osm_id=i, coordinates=f"[{x}, {y}]")
    rows = [
        area(1, "Country", -20.0, -20.0, 60.0), area(2, "Mall", 1.0, 1.0, 0.01, (1.004, 1.004, 0.002)), area(3, " ", 1.0, 1.0, 0.003),
        area(4, "Shop", 1.001, 1.001, 0.001), area(5, "Across the wall", 1.009, 1.001, 0.002), area(6, "Twin", 1.001, 1.001, 0.001),
        at(1, 1.0015, 1.0015), at(2, 1.0, 1.005), at(3, 1.005, 1.005), at(4, 50.0, 1.0), at(5, 1.004, 1.005),
        feature(osm_id=6, shape="LineString", coordinates="[[1.003, 1.001], [1.003, 1.009]]"),
        feature(osm_id=7, shape="LineString", coordinates="[[-19.0, -19.0], [39.0, 39.0]]"),
        feature(osm_id=8, shape=None, coordinates=None),
    ]
    got = {r.id[4:]: (r.facility_id and r.facility_id[4:], r.facility_name, r.n_inside) for r in assign_facilities(with_ids(spark, rows)).collect()}
    country, mall = ("way/1", "Country"), ("way/2", "Mall")
    assert got == {
        "way/1": (None, None, 4), "way/2": (*country, 6), "way/3": (*mall, 0), "way/4": (*mall, 1), "way/5": (*country, 0), "way/6": (*mall, 0),
        "node/1": ("way/4", "Shop", 0), "node/2": (*mall, 0), "node/3": (*country, 0), "node/4": (None, None, 0), "node/5": (*mall, 0),
        "node/6": (*mall, 0), "node/7": (*country, 0),
    }


@pytest.mark.parametrize("folder", ["odd", "tiny"])
def test_facilities_equal_a_search_of_all_pairs(spark, folder, request):
    folder = request.getfixturevalue(folder)
    known = shapes(jobs._with_id(jobs.snapshot_features(spark, folder))).collect()
    got = {tuple(r) for r in jobs.assign_facilities(spark, folder).collect()}
    assert got == search_all_pairs(known)


def test_larger_areas_meet_only_objects_without_a_smaller_one(spark, monkeypatch):
    tried, vertex_bands = [], facilities.vertex_bands
    monkeypatch.setattr(facilities, "STEP_AREAS", 4)
    monkeypatch.setattr(facilities, "vertex_bands", lambda features, grids: tried.append({r.id for r in features.collect()}) or vertex_bands(features, grids))
    around = lambda i: feature(osm_type="way", osm_id=i, shape="Polygon", coordinates=square(-0.001 * i, -0.001 * i, 0.002 * i), name=f"Ring {i}")
    rows = with_ids(spark, [*map(around, range(1, 17)), feature(osm_id=1, coordinates="[0.0, 0.0]"), feature(osm_id=2, coordinates="[0.0145, 0.0]")])
    got = {tuple(r) for r in assign_facilities(rows).collect()}
    assert got == search_all_pairs(shapes(rows).collect())
    assert len(tried) == 2 and tried[0] - tried[1] == {"osm:way/1", "osm:way/2", "osm:way/3", "osm:node/1"}


def test_no_features_give_no_rows(spark):
    assert assign_facilities(with_ids(spark, [])).collect() == []
