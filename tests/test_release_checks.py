"""The checks that stop a release, and the report on places missing from it."""

from __future__ import annotations

import math
import random

import pytest

from placekiln.operators import derived
from placekiln.sources.features import sort_lines

# Made-up export lines for the test: a feature, a blank line and a truncated one.
LINES = [
    ("A", '{"type":"Feature","geometry":null,"properties":{"@type":"node","@id":1,"name":"x"}}'),
    ("A", " \u001e"),
    ("B", '{"type":"Feat'),
]


def test_lines_are_sorted_and_counted(spark, tmp_path):
    lines = spark.createDataFrame(LINES, "extract_id string, line string")
    features, malformed, counts = sort_lines(lines, str(tmp_path / "lines"))
    assert counts == {"read": 3, "skipped": 1, "quarantined": 1, "kept": 1}
    assert [(r.extract_id, r.osm_id, r.properties["name"]) for r in features.collect()] == [("A", 1, "x")]
    assert [tuple(r) for r in malformed.collect()] == [LINES[2]]
    features, malformed, counts = sort_lines(lines.limit(0), str(tmp_path / "none"))
    assert features.count() == malformed.count() == counts["read"] == 0


def metres(a, b):
    dx = math.radians(a[0] - b[0]) * math.cos(math.radians((a[1] + b[1]) / 2))
    return 6371000 * math.hypot(dx, math.radians(a[1] - b[1]))


@pytest.mark.parametrize("lat", [-0.01, 52.5, -75.0, 89.95])
def test_missing_places_against_all_pairs(spark, lat):
    rng = random.Random(5)
    width = 0.05 / math.cos(math.radians(lat))
    spot = lambda: (round(rng.uniform(-width, width), 4), min(90.0, round(lat + rng.uniform(-0.05, 0.05), 4)))
    own = [(f"osm:node/{i}", rng.choice(["cafe", "bar", None]), *spot()) for i in range(80)]
    own += [("osm:node/0copy", *own[3][1:]), ("osm:node/x", "cafe", None, None)]
    released = [(f"p{i}", "name", rng.choice(["cafe", "bar", "Bar", None]), *spot()) for i in range(80)]
    released.append(("same spot", None, *own[3][1:]))
    got = derived.missing_places(
        spark.createDataFrame(released * 2, "place_id string, name string, primary_category string, lon double, lat double"),
        spark.createDataFrame(own * 2, "id string, category string, lon double, lat double"),
        2000.0,
    ).collect()
    assert len(got) == len(released)
    found = {r.place_id: r for r in got}
    for place_id, _, category, *at in released:
        near = [(metres(o[2:], at), o[0]) for o in own if o[1] == category is not None and o[2] is not None]
        best = min((x for x in near if x[0] <= 2000), default=(None, None))
        row = found[place_id]
        assert (row.match_id, row.is_missing) == (best[1], best[1] is None)
        assert row.distance_m == (None if best[0] is None else pytest.approx(best[0]))
