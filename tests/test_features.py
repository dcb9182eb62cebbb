"""The feature reader and line audit on hand-made export lines, odd ones included."""

from __future__ import annotations
from placekiln.sources.features import read_features

RS = "\u001e"

# Made-up export lines for the test: a clean point, a record-separator prefix, blank and
# white-space lines, a truncated line, odd tag value types, a null geometry and a repeat.
LINES = [
    ("AA_one", '{"type":"Feature","geometry":{"type":"Point","coordinates":[10.5,52.25]},"properties":{"@type":"node","@id":1,"@version":3,"@timestamp":1700000000,"amenity":"cafe","name":"Kaffee"}}'),
    ("AA_one", RS + '{"type":"Feature","geometry":{"type":"Point","coordinates":[10.6,52.3]},"properties":{"@type":"node","@id":2,"@version":1,"@timestamp":1700000001,"shop":"bakery","level":0,"wheelchair":true,"note":null,"extra":{"a":1}}}'),
    ("AA_one", ""),
    ("AA_one", "   \t "),
    ("AA_one", '{"type":"Feature","geometry":{"type":"Point","coordinates":[10.6,'),
    ("AA_one", '{"type":"Feature","geometry":null,"properties":{"@type":"way","@id":2,"@version":null,"@timestamp":1700000002,"amenity":"bench"}}'),
    ("AA_one", '{"type":"Feature","geometry":{"type":"Point","coordinates":[10.5,52.25]},"properties":{"@type":"node","@id":1,"@version":3,"@timestamp":1700000000,"amenity":"cafe","name":"Kaffee"}}'),
    ("BB_two", RS + RS + "  "),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "extract_id string, line string")


def test_reader_keeps_features_and_sets_bad_lines_aside(spark):
    rows = read_features(lines_df(spark)).orderBy("osm_type", "osm_id", "extract_id").collect()
    assert [(r.osm_type, r.osm_id) for r in rows] == [("node", 1), ("node", 1), ("node", 2), ("way", 2)]
    bakery = rows[2]
    assert bakery.properties["level"] == "0"
    assert bakery.properties["wheelchair"] == "true"
    assert "note" not in bakery.properties
    assert bakery.properties["extra"] == '{"a":1}'
    assert bakery.version == 1 and bakery.timestamp == 1700000001
    way = rows[3]
    assert way.geometry_type is None and way.version is None
    assert all("@id" in r.properties for r in rows)
