"""Landmark dataset jobs over the feature exports and country borders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekiln.functions import geometry as G
from placekiln.operators import attributes as A
from placekiln.operators import countries as CO
from placekiln.operators import geometry as GO
from placekiln.operators import landmarks as LM
from placekiln.sources import features as SF
from placekiln.session import staged
from placekiln.tables import load

OSM_TYPE_LETTER = "CASE osm_type WHEN 'node' THEN 'N' WHEN 'way' THEN 'W' WHEN 'relation' THEN 'R' END"


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return SF.read_features(load(spark, folder, "feature_lines")).withColumn("id", A.place_id())


def classify_landmarks(spark: SparkSession, folder: str) -> DataFrame:
    return LM.classify(_features(spark, folder)).select("extract_id", "id", "osm_type", "osm_id", "geometry_type", "feature_class")


def project_landmark_tags(spark: SparkSession, folder: str) -> DataFrame:
    return _features(spark, folder).select("id", LM.project_tags().alias("tags_json"))


def _located_landmarks(spark: SparkSession, folder: str) -> DataFrame:
    classified = LM.classify(_features(spark, folder))
    located = GO.locate(GO.normalize_geometry(classified)).filter(F.col("geom_valid"))
    rows = located.select(
        F.col("id").alias("uid"), "extract_id", "id", "osm_type", "osm_id", "geometry_type",
        "feature_class", "properties", "coords", "is_area", "lon", "lat",
        F.col("properties")["wikidata"].alias("wikidata"), F.col("properties")["name"].alias("name"),
    )
    # Extracts overlap and repeat lines: an element counts once, in its newest version, as an
    # area where it was exported as one.
    version = F.coalesce(F.col("properties")["@version"].cast("long"), F.lit(-1))
    order = F.struct(-version, ~F.col("is_area"), "extract_id", "lon", "lat")
    newest = rows.groupBy("uid").agg(F.min_by(F.struct(*rows.columns[1:]), order).alias("row"))
    return staged(newest.select("uid", "row.*"), "landmarks")


def _consolidated(spark: SparkSession, folder: str) -> DataFrame:
    """Landmark rows after merging nodes into their areas (point, footprint, merged tags)."""
    return LM.merge_nodes(_located_landmarks(spark, folder))


def consolidate_landmarks(spark: SparkSession, folder: str) -> DataFrame:
    return _consolidated(spark, folder).select("extract_id", "id", "feature_class", "lon", "lat", F.col("coords").isNotNull().alias("has_footprint"))


def assign_country(spark: SparkSession, folder: str) -> DataFrame:
    """The country of each place of the third-party release, by its point alone."""
    places = load(spark, folder, "external_places").select("place_id", "lon", "lat")
    return CO.assign_country(places, load(spark, folder, "country_borders")).select("place_id", "country_code")


def _export(spark: SparkSession, folder: str) -> DataFrame:
    joined = CO.assign_country(_consolidated(spark, folder), load(spark, folder, "country_borders"))
    return joined.select(
        LM.continent(F.col("country_code")).alias("continent"),
        "country_code",
        "osm_id",
        F.expr(OSM_TYPE_LETTER).alias("osm_type"),
        "feature_class",
        G.point_wkb(F.col("lon"), F.col("lat")).alias("geom"),
        G.polygon_wkb(F.col("coords")).alias("footprint"),
        LM.project_tags().alias("tags"),
        "lon", "lat", "coords",
    )


LANDMARK_COLUMNS = ["continent", "country_code", "osm_id", "osm_type", "feature_class", "geom", "footprint", "tags"]


def export_landmarks(spark: SparkSession, folder: str) -> DataFrame:
    """The eight-column landmark dataset."""
    return _export(spark, folder).select(*LANDMARK_COLUMNS)


def release_landmarks(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the landmark dataset to ``out``, or raise ``AuditFailure`` when it breaks a release gate."""
    rows = staged(_export(spark, folder), "landmark-release")
    LM.enforce_gates(LM.quality_gates(rows))
    rows.select(*LANDMARK_COLUMNS).write.parquet(out)
    return spark.read.parquet(out)


def landmark_quality_gates(spark: SparkSession, folder: str) -> DataFrame:
    return LM.quality_gates(_export(spark, folder))
