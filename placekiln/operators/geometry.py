"""Geometry operators: parse, validate, filter lines, measure areas and place points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekiln.functions import geometry as G
from placekiln.functions.sql import constraint_barrier
from placekiln.operators.admission import AREA_TYPES


def normalize_geometry(features: DataFrame) -> DataFrame:
    """Add ``coords`` (part, ring, vertex, [lon, lat]) and ``is_area``; NULL for a NULL geometry."""
    gt = F.col("geometry_type")
    if "coords" not in features.columns:
        features = features.withColumn("coords", G.parse_coords(gt, F.col("coordinates")))
    return features.withColumn("is_area", F.when(gt.isNotNull(), gt.isin(AREA_TYPES)))


def locate(features: DataFrame) -> DataFrame:
    """Add ``geom_valid``, ``lon`` and ``lat`` (the representative point).

    Points keep their coordinates and lines take a middle vertex, natively; polygons go
    through the Arrow-batched polygon check, which skips every other row. One pass: the
    input is not split and re-unioned (that would compute it twice), and no later filter moves
    below the check (its condition would check every polygon a second time).
    """
    gt = F.col("geometry_type")
    coords = F.col("coords")
    is_poly = F.coalesce(gt.isin(AREA_TYPES), F.lit(False))
    checked = features.withColumn("__pc", G.polygon_check(F.when(is_poly, coords)))
    line = coords[0][0]
    mid = F.get(line, ((F.size(line) - 1) / 2).cast("int"))
    is_point = gt == "Point"
    is_line = gt == "LineString"
    located = checked.select(
        "*",
        F.when(is_poly, F.coalesce(F.col("__pc.valid"), F.lit(False)))
        .when(is_point, G.point_is_valid(coords))
        .when(is_line, G.line_is_valid(coords))
        .otherwise(F.lit(False)).alias("geom_valid"),
        F.when(is_poly, F.col("__pc.lon")).when(is_point, F.get(F.get(line, 0), 0)).when(is_line, F.get(mid, 0)).alias("lon"),
        F.when(is_poly, F.col("__pc.lat")).when(is_point, F.get(F.get(line, 0), 1)).when(is_line, F.get(mid, 1)).alias("lat"),
    ).drop("__pc")
    return constraint_barrier(located)


def drop_invalid_geometries(features: DataFrame) -> DataFrame:
    """Keep features with a present, valid geometry; nothing is repaired."""
    return locate(normalize_geometry(features)).filter(F.col("geom_valid"))


LINEAR_KEEP = (
    "CASE WHEN geometry_type = 'LineString' THEN "
    "NOT coalesce(get(coords[0][0], 0) = get(coords[0][0], size(coords[0][0]) - 1), false) "
    "AND (properties['name'] IS NOT NULL OR properties['brand'] IS NOT NULL) ELSE true END"
)


def linear_keep() -> F.Column:
    """Closed lines (twins of polygons) go; open lines stay only when named or branded."""
    return F.expr(LINEAR_KEEP)


def filter_linear_features(features: DataFrame) -> DataFrame:
    return normalize_geometry(features).filter(linear_keep())


def measure_footprints(features: DataFrame) -> DataFrame:
    """Add ``area_m2`` for polygons and multipolygons (NULL otherwise)."""
    df = features if "coords" in features.columns else normalize_geometry(features)
    return df.withColumn("area_m2", F.when(F.col("is_area"), G.area_m2(F.col("coords"))))


def point_bbox(lon: F.Column, lat: F.Column) -> F.Column:
    return F.struct(lon.alias("xmin"), lon.alias("xmax"), lat.alias("ymin"), lat.alias("ymax"))


def place_points(features: DataFrame) -> DataFrame:
    """Representative point and point bbox of every feature with a valid geometry."""
    located = drop_invalid_geometries(features)
    return located.withColumn("bbox", point_bbox(F.col("lon"), F.col("lat")))
