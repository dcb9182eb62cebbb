"""What is read from a feature's tags, on tags made up for the test."""

from __future__ import annotations

import pytest

from placekiln.operators import attributes


def value_of(spark, column, tags, shape="Point"):
    row = spark.createDataFrame([(tags, shape)], "properties map<string,string>, geometry_type string").select(column.alias("v")).first()
    return row["v"]


@pytest.mark.parametrize(
    "column, tags, expected",
    [
        (attributes.primary_name, {"name": "Nord", "brand": "B", "operator": "O"}, "Nord"),
        (attributes.primary_name, {"brand": "B", "operator": "O"}, "B"),
        (attributes.primary_name, {"operator": "O"}, None),
        (
            attributes.localized_names,
            {"name": "N", "name:fr": " F ", "name:fr:old": "x", "name:left": "x", "name:etymology": "x", "name:de": "", "alt_name": "A", "name:alt_name": "x"},
            {"fr": " F ", "alt_name": "A"},
        ),
        (attributes.localized_names, {}, {}),
        (attributes.websites, {"website": "a;b", "contact:website": "c"}, ["a;b"]),
        (attributes.websites, {"contact:website": " "}, [" "]),
        (attributes.emails, {"phone": "1"}, []),
        (attributes.phones, {"contact:phone": "1"}, ["1"]),
        (attributes.payment_methods, {"payment:visa": "yes", "payment:cash": "only", "payment:coins": "Yes", "payment:cards:x": "yes"}, ["cash", "visa"]),
        (attributes.payment_methods, {}, []),
        (attributes.level, {"layer": "-1"}, "-1"),
        (attributes.level, {"level": "2;3", "layer": "-1"}, "2;3"),
    ],
)
def test_attributes(spark, column, tags, expected):
    assert value_of(spark, column(), tags) == expected


def test_name_rules(spark):
    tags = {"alt_name": "A", "nickname:en": "B", "official_name:de:x": "no", "int_name": "C", "int_name:fr": "no", "loc_name": "", "short_name:fr": "D"}
    rules = value_of(spark, attributes.name_rules(), tags)
    assert {(r["variant"], r["language"], r["value"]) for r in rules} == {
        ("alternate", None, "A"), ("alternate", "en", "B"), ("international", None, "C"), ("short", "fr", "D"),
    }
    assert value_of(spark, attributes.name_rules(), {"name": "N"}) is None
