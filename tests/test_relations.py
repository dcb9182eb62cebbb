"""Relation lines, their members and the index built from them, on hand-made lines."""

from __future__ import annotations
from placekiln.sources.relations import read_relations

LINES = [
    "r1 v1 dV c1 t2024-01-01T00:00:00Z i1 uann Tsite=parking,type=site Mn5@entrance,w7@perimeter,n6@,w7@perimeter",
    "r2 v1 dV c1 t2024-01-01T00:00:00Z i1 uTom Ttype=building,name=a Mw7@outline%20%part,n8@side%20door",
    "r3 v1 dV c1 t2024-01-01T00:00:00Z i1 uann T M",
    "n4 v1 dV Ttype=site Mn1@",
    "",
]


def members(spark):
    lines = spark.createDataFrame([("x", line) for line in LINES], "extract_id string, line string")
    return read_relations(lines)


def test_relation_lines(spark):
    rows = {r["relation_id"]: r for r in members(spark).collect()}
    assert {i: (r["relation_type"], r["site_type"]) for i, r in rows.items()} == {
        "osm:relation/1": ("site", "parking"), "osm:relation/2": ("building", ""), "osm:relation/3": ("", ""),
    }
    assert [tuple(m) for m in rows["osm:relation/1"]["members"]] == [
        ("osm:node/5", "entrance"), ("osm:way/7", "perimeter"), ("osm:node/6", None), ("osm:way/7", "perimeter"),
    ]
    assert [m["role"] for m in rows["osm:relation/2"]["members"]] == ["outline part", "side door"]
    assert rows["osm:relation/3"]["members"] == []
