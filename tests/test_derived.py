"""Snapshot, name index, density tiles, gap report, admission flags, search and the checked build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from placekiln.operators import derived
from placekiln.operators.categorize import ALL_PRIMARY_KEYS
from placekiln.operators.landmarks import continent
from placekiln.plans import jobs
from placekiln.sources.taxonomy import read_category_rules

FEATURE = (
    "extract_id string, osm_type string, osm_id long, version int, timestamp long, "
    "geometry_type string, coordinates string, properties map<string,string>"
)


def feature(extract="A", osm_type="node", osm_id=1, version=1, timestamp=10, shape="Point", coordinates="[1.0, 2.0]", **tags):
    return (extract, osm_type, osm_id, version, timestamp, shape, coordinates, {k.replace("__", ":"): v for k, v in tags.items()})


def with_ids(spark, rows):
    return spark.createDataFrame(rows, FEATURE).withColumn("id", F.concat(F.lit("osm:"), "osm_type", F.lit("/"), "osm_id"))


def test_snapshot_keeps_the_newest_version(spark):
    rows = [
        feature("A", version=2, timestamp=5, name="old"),
        feature("B", version=3, timestamp=1, name="new"),
        feature("B", version=None, timestamp=99, name="unversioned"),
        # The same number as a way is another element; its area wins over the closed line.
        feature("A", "way", 1, shape="LineString", name="line"),
        feature("B", "way", 1, shape="Polygon", name="area"),
        feature("B", "way", 1, shape="Polygon", name="area"),
        feature("C", "node", 2, version=None, timestamp=None, shape=None, coordinates=None),
        feature("C", None, 3),
    ]
    got = {(r.osm_type, r.osm_id): (r.extract_id, r.properties.get("name"), r.n_extracts) for r in derived.snapshot_features(with_ids(spark, rows)).collect()}
    assert got == {("node", 1): ("B", "new", 2), ("way", 1): ("B", "area", 2), ("node", 2): ("C", None, 1)}


def test_name_index_unites_spellings(spark):
    rows = [
        feature(name="Café  Nord ", name__fr="CAFÉ NORD", alt_name="Zum Anker"),
        feature("B", name="café nord"),
        feature(osm_id=2, name="   "),
        feature(osm_id=3, alt_name="Café Nord"),
    ]
    got = {tuple(r) for r in derived.name_index(with_ids(spark, rows)).collect()}
    assert got == {("café nord", "osm:node/1", True), ("zum anker", "osm:node/1", False), ("café nord", "osm:node/3", False)}


def test_density_tiles_add_up(spark):
    rows = [
        ("a", 10.0, 50.0, "cafe"), ("a", 10.0, 50.0, "cafe"), ("b", 10.0, 50.0, "bar"), ("c", 10.0, 50.0, "bar"),
        ("d", -170.0, -89.0, None), ("e", 180.0, 90.0, "pole"), ("f", None, 1.0, "nowhere"),
    ]
    places = spark.createDataFrame(rows, "place_id string, lon double, lat double, primary_category string")
    got = {(r.zoom, r.x, r.y): (r.n, r.top_category) for r in derived.density_tiles(places).collect()}
    assert got[0, 0, 0] == (5, "bar")
    assert {k: v for k, v in got.items() if k[0] == 1} == {(1, 1, 0): (4, "bar"), (1, 0, 1): (1, None)}
    assert got[11, 2047, 0] == (1, "pole") and got[11, 56, 2047] == (1, None)
    assert all(sum(n for (z, _, _), (n, _) in got.items() if z == zoom) == 5 for zoom in range(12))


def test_gaps_name_the_check_that_drops_a_feature(spark):
    rows = [
        feature(osm_id=1, amenity="cafe", name="x"),
        feature(osm_id=2, amenity="cafe", name="x", shape=None, coordinates=None),
        feature(osm_id=3, amenity="cafe", name="x", shape="Polygon", coordinates="[[[0,0],[1,1],[1,0],[0,1],[0,0]]]"),
        feature(osm_id=4, amenity="cafe", name="x", shape="LineString", coordinates="[[0,0],[1,1],[1,0],[0,0]]"),
        feature(osm_id=5, highway="path", shape="LineString", coordinates="[[0,0],[1,1]]"),
        feature(osm_id=6, barrier="gate"),
    ]
    got = {r.id[-1]: (r.geometry_gap, r.is_candidate, r.in_output) for r in derived.explain_gaps(with_ids(spark, rows)).collect()}
    assert got == {
        "1": (None, True, True), "2": ("no_geometry", True, False), "3": ("invalid_geometry", True, False),
        "4": ("closed_line", True, False), "5": ("unnamed_line", False, False), "6": (None, False, False),
    }


def test_continents(spark):
    codes = spark.createDataFrame([("SA",), ("IL",), ("GR",), ("TN",), ("ID",), ("US",), ("BR",), ("NZ",), (None,)], "c string")
    got = [r[0] for r in codes.select(continent(F.col("c"))).collect()]
    assert got == ["asia", "asia", "europe", "africa", "asia", "north_america", "south_america", "oceania", None]


def test_brands_take_the_usual_wikidata_id(spark):
    rows = [
        feature(osm_id=1, brand="Brot  Haus", brand__wikidata="Q2"),
        feature(osm_id=2, brand="BROT HAUS", brand__wikidata="Q2"),
        feature(osm_id=3, brand="Brot Haus", brand__wikidata="Q1"),
        feature(osm_id=4, brand="brot haus "),
        feature(osm_id=5, brand="brot haus", brand__wikidata=" "),
        feature(osm_id=6, brand="Café", brand__wikidata="Q9"),
        feature(osm_id=7, brand="Café", brand__wikidata="Q8"),
        feature(osm_id=8, brand="Café"),
        feature(osm_id=9, brand="Alone"),
        feature(osm_id=10, brand=" ", brand__wikidata="Q7"),
    ]
    got = {int(r.id[9:]): tuple(r)[1:] for r in derived.complete_brands(with_ids(spark, rows)).collect()}
    assert got == {
        1: ("Brot  Haus", "Q2", False), 2: ("BROT HAUS", "Q2", False), 3: ("Brot Haus", "Q1", False), 4: ("brot haus ", "Q2", True),
        5: ("brot haus", "Q2", True), 6: ("Café", "Q9", False), 7: ("Café", "Q8", False), 8: ("Café", "Q8", True), 9: ("Alone", None, False),
    }


def test_unmapped_tags_count_elements_and_places(spark):
    rules = read_category_rules(spark.createDataFrame([("cafe", "amenity=cafe"), ("kiosk", "shop=kiosk")], "category string, tag_expr string"))
    taxonomy = spark.createDataFrame([("cafe",), ("cafe",)], "category string")
    rows = [
        feature(osm_id=1, amenity="cafe", shop="tea"), feature(osm_id=2, shop="tea"), feature(osm_id=3, shop="tea", name="x"),
        feature(osm_id=4, amenity="Cafe"), feature(osm_id=5, tourism="information"), feature(osm_id=6, shop=""), feature(osm_id=7, barrier="gate"),
    ]
    features = with_ids(spark, rows)
    category = F.when(F.col("osm_id") == 1, "cafe").otherwise("tea")
    places = features.where("osm_id IN (1, 2, 4)").withColumn("main_category", category)
    got = {tuple(r) for r in derived.unmapped_tags(features, places, rules, taxonomy).collect()}
    assert got == {("shop", "tea", 3, 1), ("amenity", "Cafe", 1, 1)}


def test_unmapped_tags_of_a_folder_agree_with_the_gap_report(spark, odd):
    rows = {(r.key, r.value): r for r in jobs.report_unmapped_tags(spark, odd).collect()}
    ruled = {(r.key, r.value) for r in jobs.pick_primary_rules(spark, odd).collect()}
    known = {r.category for r in jobs.read_taxonomy(spark, odd).collect()}
    snapshot = jobs._with_id(jobs.snapshot_features(spark, odd))
    shown = {r.id for r in derived.explain_gaps(snapshot).where("in_output").collect()}
    category = {r.id: r.main_category for r in jobs._categorize(snapshot, jobs._rules(spark, odd)).select("id", "main_category").collect()}
    assert set(category) == shown
    want: dict[tuple[str, str], list[int]] = {}
    for row in snapshot.select("id", "properties").collect():
        for key in ALL_PRIMARY_KEYS:
            value = row.properties.get(key)
            if value and (key, value) not in ruled | {("tourism", "information")}:
                counts = want.setdefault((key, value), [0, 0])
                counts[0] += 1
                counts[1] += row.id in shown and category[row.id] not in known
    assert {pair: [r.n_features, r.n_undefined] for pair, r in rows.items()} == want
