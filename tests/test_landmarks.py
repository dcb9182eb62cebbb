"""Countries of points against all pairs, and the merge of landmark nodes into areas."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from placekiln.operators import countries, landmarks
from placekiln.plans import landmark_jobs


def star(x: float, y: float, reach: float, corners: int, rng: random.Random) -> list[list[float]]:
    """A closed ring with jagged sides."""
    turns = [2 * math.pi * i / corners for i in range(corners)]
    ring = [[x + reach * rng.uniform(0.6, 1) * math.cos(a), y + reach * rng.uniform(0.6, 1) * math.sin(a)] for a in turns]
    return [*ring, ring[0]]


def square(x: float, y: float, side: float) -> list[list[float]]:
    return [[float(a), float(b)] for a, b in ((x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y))]


def invented_borders() -> dict[str, list]:
    """Made-up countries: jagged, with a hole and an island in it, side by side, very small."""
    rng = random.Random(2)
    return {
        "JA": [[star(0, 0, 2.5, 60, rng)]],
        "HO": [[square(5, 0, 4), square(6, 1, 2)], [square(6.5, 1.5, 0.5)]],
        "LE": [[square(-100, 40, 3)]],
        "RI": [[square(-97, 40, 3)]],
        "TI": [[star(3.1, -1, 0.04, 5, rng)]],
    }


def plain_country(x: float | None, y: float | None, borders: dict[str, list]) -> str | None:
    """The smallest code of all borders around a point, else of the nearest within 0.05."""
    if x is None or y is None:
        return None
    found = []
    for code, parts in borders.items():
        inside, away = False, math.inf
        for ring in (ring for part in parts for ring in part):
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                    inside = not inside
                dx, dy = x2 - x1, y2 - y1
                along = min(1, max(0, ((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy)))
                away = min(away, math.hypot(x - x1 - along * dx, y - y1 - along * dy))
        found.append((0 if inside else away, code))
    away, code = min(found)
    return code if away <= 0.05 else None


@pytest.fixture(scope="module")
def borders(spark):
    rows = []
    for code, parts in invented_borders().items():
        shape = ("Polygon", json.dumps(parts[0])) if len(parts) == 1 else ("MultiPolygon", json.dumps(parts))
        rows.append((code, shape))
    return spark.createDataFrame(rows, "country_code string, geometry struct<type string, coordinates string>")


def test_countries_equal_all_pairs(spark, borders):
    rng = random.Random(4)
    points = [(rng.uniform(-3, 10), rng.uniform(-3, 5)) for _ in range(1500)]
    points += [(rng.uniform(-100.2, -93.8), rng.uniform(39.8, 43.2)) for _ in range(500)]
    # Corners, straight borders, their continuations, the edges of the buffer, no place at all.
    points += [(x, y) for x in (-100.0, -97.0, -94.0, -98.5, -100.04, -100.06) for y in (40.0, 41.5, 43.0, 43.04, 39.9)]
    points += [(x, y) for x in (5.0, 6.0, 6.5, 7.0, 8.0, 9.0, 4.96) for y in (0.0, 1.0, 1.5, 2.0, 3.0, 4.0)]
    points += [(None, 1.0), (1.0, None), (179.9, 89.9), points[0], points[0]]
    table = spark.createDataFrame([(i % 7, *p, "ZZ") for i, p in enumerate(points)], "place_id int, lon double, lat double, country_code string")
    found = countries.assign_country(table, borders)
    assert found.columns == table.columns
    want = {p: plain_country(*p, invented_borders()) for p in points}
    rows = found.collect()
    assert len(rows) == len(points)
    assert [(r.lon, r.lat, r.country_code) for r in rows if r.country_code != want[r.lon, r.lat]] == []
    assert countries.assign_country(table, borders.limit(0)).where("country_code is not null").count() == 0


def test_inner_cells_hold_no_edges(borders):
    entries = countries.country_cells(borders).select(F.inline("countries"))
    inner = entries.where("country_code = 'LE' AND edges IS NULL")
    assert inner.count() >= 9 * 9 and inner.where("NOT inside").count() == 0


LANDMARK = "uid string, osm_type string, is_area boolean, feature_class string, wikidata string, name string, lon double, lat double, coords array<array<array<array<double>>>>, properties map<string,string>"


def landmark(uid, lon, lat, wikidata=None, label=None, kind="museum", coords=None, **tags):
    return (uid, "node" if uid[0] == "n" else "way", bool(coords), kind, wikidata, label, lon, lat, coords, tags)


def test_all_nodes_of_a_landmark_merge_into_its_area(spark):
    rows = [
        landmark("a1", 1.0, 1.0, "Q1", "Old Museum", coords=[[square(0, 0, 2)]], name="Old Museum", phone="1"),
        landmark("a2", 11.0, 1.0, None, "Zoo ", "zoo", coords=[[square(10, 0, 2)]], name="Zoo"),
        landmark("a3", 21.0, 1.0, "Q1", "Annex", coords=[[square(20, 0, 2)]]),
        landmark("n1", 50.0, 1.0, "Q1", "Sign", far="yes"),
        landmark("n2", 0.5, 0.5, None, "old museum", entrance="main", phone="2"),
        landmark("n3", 0.6, 0.5, None, "old museum"),
        landmark("n4", 10.5, 1.5, None, "ZOO", "zoo"),
        landmark("n5", 10.5, 1.5, None, "ZOO", "museum"),
        landmark("n6", 15.0, 1.5, None, "zoo", "zoo"),
        landmark("w7", 10.5, 1.5, None, "zoo", "zoo"),
        *(landmark(f"nn{i}", 30.0, 30.0, "Q1", "Copy") for i in range(200)),
    ]
    merged = {r.uid: r for r in landmarks.merge_nodes(spark.createDataFrame(rows, LANDMARK)).collect()}
    assert set(merged) == {"a1", "a2", "a3", "n5", "n6", "w7"}
    # The point and the further tags come from a node inside; the area's own tags win.
    assert (merged["a1"].lon, merged["a1"].lat) == (0.5, 0.5)
    assert merged["a1"].properties == {"name": "Old Museum", "phone": "1", "entrance": "main"}
    assert (merged["a2"].lon, merged["a3"].lon) == (10.5, 21.0)
    assert merged["a1"].coords and merged["n6"].coords is None


def test_landmark_jobs_on_odd_tables(spark, odd):
    landmarks_found = landmark_jobs.consolidate_landmarks(spark, odd)
    assert landmarks_found.count() == landmarks_found.select("id").distinct().count() > 0
    placed = landmark_jobs.assign_country(spark, odd)
    assert placed.count() == spark.read.parquet(f"{odd}/external_places.parquet").count()
    exported = landmark_jobs.export_landmarks(spark, odd)
    assert exported.columns == landmark_jobs.LANDMARK_COLUMNS and exported.where("geom is null").count() == 0
