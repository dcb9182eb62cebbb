"""Tables that other systems build on: one worldwide snapshot of the features, the name index of a
geocoder, the overview tiles of a map, and the reports on what is missing from the places and why."""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placekiln.functions.sql import col
from placekiln.functions.tags import nonblank, tag
from placekiln.operators import attributes as A
from placekiln.operators.admission import AREA_TYPES, first_pass_sql, poi_candidate_sql
from placekiln.operators.categorize import ALL_PRIMARY_KEYS, pick_primary_rules
from placekiln.operators.geometry import linear_keep, locate, normalize_geometry
from placekiln.operators.query import EARTH_RADIUS_M, equirectangular_m

# Single places are hidden up to this zoom of the map.
OVERVIEW_ZOOM = 11
# The latitude at which the square Web Mercator map ends.
MERCATOR_EDGE = 85.05112878


SNAPSHOT_COLUMNS = ("extract_id", "version", "timestamp", "geometry_type", "coordinates", "properties")


def snapshot_features(features: DataFrame, columns: tuple[str, ...] = SNAPSHOT_COLUMNS) -> DataFrame:
    """Each map element of overlapping extracts once, in its newest version.

    The highest version wins, then the latest edit, then an area over other shapes over none,
    then the first extract by name. ``n_extracts`` counts the extracts that hold the element.
    Features without type or id are left out. ``columns`` are those to keep, so that the rest isn't shuffled.
    """
    shape = F.when(F.col("geometry_type").isin(AREA_TYPES), 0).when(F.col("geometry_type").isNotNull(), 1).otherwise(2)
    newest_first = F.struct(
        F.col("version").isNull(), -F.col("version"), F.col("timestamp").isNull(), -F.col("timestamp"), shape, F.col("extract_id")
    )
    payload = F.struct(*columns)
    known = features.where("osm_type IS NOT NULL AND osm_id IS NOT NULL")
    best = known.groupBy("osm_type", "osm_id").agg(
        F.min_by(payload, newest_first).alias("best"), F.size(F.collect_set("extract_id")).cast("long").alias("n_extracts")
    )
    return best.select("osm_type", "osm_id", "best.*", "n_extracts")


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Names in lower case and composed form, with single spaces."""
    return names.map(lambda name: " ".join(unicodedata.normalize("NFC", name.lower()).split()), na_action="ignore")


def name_index(features: DataFrame) -> DataFrame:
    """name_key, id and is_primary: every primary, translated and alternative name of every feature
    (``id`` and tags), once, however often and in however many extracts it occurs."""
    others = F.concat(
        F.coalesce(F.map_values(A.localized_names()), F.array().cast("array<string>")),
        F.coalesce(F.transform(A.name_rules(), lambda rule: rule["value"]), F.array().cast("array<string>")),
    )
    named = F.concat(
        F.array(F.struct(A.primary_name().alias("name"), F.lit(True).alias("is_primary"))),
        F.transform(others, lambda name: F.struct(name.alias("name"), F.lit(False).alias("is_primary"))),
    )
    each = features.select("id", F.inline(named)).where("name IS NOT NULL").groupBy("name", "id").agg(F.max("is_primary").alias("is_primary"))
    keyed = each.select(name_key("name").alias("name_key"), "id", "is_primary").where("name_key <> ''")
    return keyed.groupBy("name_key", "id").agg(F.max("is_primary").alias("is_primary"))


def complete_brands(features: DataFrame) -> DataFrame:
    """id, brand, brand_wikidata and is_inferred of each branded feature (``id`` and tags, each once).

    A feature without a wikidata id of its brand gets the one that most features of the brand carry,
    at a tie the smallest. Brands are the same if their names differ only in case, spacing or the
    encoding of accents.
    """
    brand, own = tag("brand"), tag("brand:wikidata")
    branded = features.where(nonblank(brand)).select("id", brand.alias("brand"), F.when(nonblank(own), own).alias("own"))
    # The few spellings of a brand are counted before they are united.
    spelled = branded.where("own IS NOT NULL").groupBy("brand", "own").agg(F.count("*").alias("n"))
    votes = spelled.groupBy(name_key("brand").alias("key"), "own").agg(F.sum("n").alias("n")).where("key <> ''")
    usual = votes.groupBy("key").agg(F.min(F.struct((-F.col("n")).alias("order"), "own"))["own"].alias("usual"))
    found = branded.withColumn("key", name_key("brand")).join(usual, "key", "left")
    return found.select(
        "id", "brand", F.coalesce("own", "usual").alias("brand_wikidata"),
        (F.col("own").isNull() & F.col("usual").isNotNull()).alias("is_inferred"),
    )


def unmapped_tags(features: DataFrame, places: DataFrame, rules: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The tag values without a category rule: key, value, n_features and n_undefined.

    ``features`` are all map elements, ``places`` those that become places, with ``main_category``;
    both hold each element once. n_undefined counts the places whose category the taxonomy lacks.
    """
    class_tags = F.map_filter("properties", lambda k, v: k.isin(ALL_PRIMARY_KEYS) & (v != ""))
    carried = features.select(F.explode(class_tags)).groupBy("key", "value").agg(F.count("*").alias("n_features"))
    mapped = pick_primary_rules(rules).select("key", "value")
    open_tags = carried.where("NOT (key = 'tourism' AND value = 'information')").join(mapped, ["key", "value"], "left_anti")
    sorted_in = places.select("main_category", F.explode(class_tags)).groupBy("key", "value", "main_category").agg(F.count("*").alias("n"))
    undefined = sorted_in.join(taxonomy, sorted_in["main_category"] == taxonomy["category"], "left_anti")
    undefined = undefined.groupBy("key", "value").agg(F.sum("n").alias("n_undefined"))
    return open_tags.join(undefined, ["key", "value"], "left").select("key", "value", "n_features", F.coalesce("n_undefined", F.lit(0)).alias("n_undefined"))


def density_tiles(places: DataFrame, zoom: int = OVERVIEW_ZOOM) -> DataFrame:
    """Places and leading category of each Web Mercator tile, for zooms 0 to ``zoom``.

    ``places`` needs place_id, lon, lat and primary_category. Rows of one place_id count once,
    those without a point not at all. Places are counted in the smallest tiles first, so what
    is shuffled for the larger ones are counts.
    """
    once = places.where("lon IS NOT NULL AND lat IS NOT NULL").groupBy("place_id").agg(
        F.min(F.struct("lon", "lat", "primary_category")).alias("p")
    )
    tiles = 1 << zoom
    angle = F.radians(F.greatest(F.lit(-MERCATOR_EDGE), F.least(F.lit(MERCATOR_EDGE), F.col("p.lat"))))
    down = (1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2
    tile = lambda share: F.greatest(F.lit(0), F.least(F.lit(tiles - 1), F.floor(share * tiles))).cast("int")
    placed = once.select(tile((F.col("p.lon") + 180) / 360).alias("x"), tile(down).alias("y"), F.col("p.primary_category").alias("category"))
    smallest = placed.groupBy("x", "y", "category").agg(F.count("*").alias("n"))
    zooms = smallest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(zoom))))
    parent = lambda c: F.expr(f"shiftright({c}, {zoom} - zoom)").alias(c)
    counted = zooms.groupBy("zoom", parent("x"), parent("y"), "category").agg(F.sum("n").alias("n"))
    leading = F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("n")).alias("order"), "category")))
    return counted.groupBy("zoom", "x", "y").agg(F.sum("n").alias("n"), leading["category"].alias("top_category"))


def explain_gaps(features: DataFrame) -> DataFrame:
    """Whether each feature (extract_id, id, geometry and tags) reaches the places, and if not, why.

    geometry_gap names the first geometry check that drops it: no_geometry, invalid_geometry,
    closed_line (the twin of an area) or unnamed_line. is_candidate tells whether its tags are
    those of a place.
    """
    located = locate(normalize_geometry(features))
    line = F.col("coords")[0][0]
    gap = (
        F.when(F.col("geometry_type").isNull(), "no_geometry")
        .when(~F.col("geom_valid"), "invalid_geometry")
        .when((F.col("geometry_type") == "LineString") & (F.get(line, 0) == F.element_at(line, -1)), "closed_line")
        .when(~linear_keep(), "unnamed_line")
    )
    candidate = col(first_pass_sql()) & col(poi_candidate_sql("coalesce(is_area, false)"))
    judged = located.select("extract_id", "id", "geometry_type", gap.alias("geometry_gap"), F.coalesce(candidate, F.lit(False)).alias("is_candidate"))
    return judged.withColumn("in_output", F.col("geometry_gap").isNull() & F.col("is_candidate"))


def missing_places(released: DataFrame, own: DataFrame, radius: float) -> DataFrame:
    """Each place of another release with the nearest of our places of its category.

    ``released`` needs place_id, name, primary_category, lon and lat; its rows of one place_id are
    copies. ``own`` needs id, category, lon and lat. Places further than ``radius`` metres away do
    not count; at equal distance the smallest id wins. A place without a counterpart is missing.

    Places meet in grid cells as high and, at their latitude, at least as wide as the radius, so
    each looks into its own cell and the eight around it. Places at one spot are looked up once.
    """
    height = math.degrees(radius / EARTH_RADIUS_M) * (1 + 1e-9)
    row = F.floor(F.col("lat") / height)

    def column(row):
        # Between neighbouring rows, a degree of longitude is shortest at their edge nearest a pole.
        edge = F.greatest(F.abs(row - 1), F.abs(row + 2)) * height
        return F.when(edge < 89.9, F.floor(F.col("lon") * F.cos(F.radians(edge)) / height)).otherwise(0)

    spots = own.where("category IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL").groupBy("category", "lon", "lat").agg(F.min("id").alias("id"))
    spots = spots.select("category", row.alias("row"), column(row).alias("column"), F.struct("id", "lon", "lat").alias("own"))
    places = released.select("place_id", "name", "primary_category", "lon", "lat").dropDuplicates(["place_id"])
    around = F.explode(F.array(*map(F.lit, (-1, 0, 1))))
    looked = places.select(F.col("primary_category").alias("category"), "lon", "lat").distinct()
    looked = looked.select("*", around.alias("step")).withColumn("row", row + F.col("step")).select("*", around.alias("side"))
    looked = looked.withColumn("column", column(F.col("row")) + F.col("side")).drop("step", "side")
    distance = equirectangular_m(F.col("own.lon"), F.col("own.lat"), F.col("lon"), F.col("lat"))
    near = looked.join(spots, ["category", "row", "column"]).withColumn("distance_m", distance).where(F.col("distance_m") <= radius)
    nearest = near.groupBy(F.col("category").alias("primary_category"), "lon", "lat").agg(F.min(F.struct("distance_m", "own")).alias("match"))
    return places.join(nearest, ["primary_category", "lon", "lat"], "left").select(
        "place_id", "name", "primary_category", "lon", "lat", F.col("match.own.id").alias("match_id"),
        F.col("match.own.lon").alias("match_lon"), F.col("match.own.lat").alias("match_lat"),
        "match.distance_m", F.col("match").isNull().alias("is_missing"),
    )
