"""Ready-to-run jobs: each takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame.

These are the entry points a scheduler or notebook calls; parameters such as boxes,
zoom levels and the scoring year have defaults for the common case and can be passed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekiln import schema as S
from placekiln.functions.sql import t
from placekiln.operators import admission as ADM
from placekiln.operators import attributes as A
from placekiln.operators import audit as AU
from placekiln.operators import categorize as C
from placekiln.operators import confidence as CONF
from placekiln.operators import derived as D
from placekiln.operators import elements as E
from placekiln.operators import facilities as FA
from placekiln.operators import geometry as GO
from placekiln.operators import layout as L
from placekiln.operators import query as Q
from placekiln.operators import relations as R
from placekiln.plans import compile as P
from placekiln.session import scratch_path, staged
from placekiln.sources import features as SF
from placekiln.sources.relations import read_relations as _read_relations
from placekiln.sources.taxonomy import read_category_rules as _read_rules
from placekiln.sources.taxonomy import read_taxonomy as _read_taxonomy
from placekiln.tables import load

log = logging.getLogger(__name__)

# Defaults for the example region and scoring year.
NORTH_GERMANY_BOX = (5.9, 51.15, 15.0, 55.0)
GERMANY_BOX = (5.9, 47.3, 15.0, 55.0)
REFERENCE_YEAR = 2026


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return SF.read_features(load(spark, folder, "feature_lines"))


def _with_id(df: DataFrame) -> DataFrame:
    return df.withColumn("id", F.concat(F.lit("osm:"), F.col("osm_type"), F.lit("/"), F.col("osm_id").cast("string")))


def _tagged(spark: SparkSession, folder: str) -> DataFrame:
    """Features with ``id`` from the exporter attributes (``osm:<@type>/<@id>``)."""
    return _features(spark, folder).withColumn("id", A.place_id())


# ---------------------------------------------------------------- sources


def read_features(spark: SparkSession, folder: str) -> DataFrame:
    """Typed features. Logs how many lines were read, skipped, quarantined and kept; malformed
    lines lie beside the features under the checkpoint folder."""
    features, _, counts = SF.sort_lines(load(spark, folder, "feature_lines"), scratch_path(spark, "sorted-lines"))
    log.info("feature lines: %s", counts)
    return features


def read_relations(spark: SparkSession, folder: str) -> DataFrame:
    return _read_relations(load(spark, folder, "relation_lines")).select("relation_id", "relation_type", "site_type", "members")


def read_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    return _read_taxonomy(load(spark, folder, "category_paths"))


def read_category_rules(spark: SparkSession, folder: str) -> DataFrame:
    return _read_rules(load(spark, folder, "category_rules"))


def read_places(spark: SparkSession, folder: str, box=NORTH_GERMANY_BOX, columns=("place_id", "name", "primary_category", "lon", "lat")) -> DataFrame:
    return Q.read_box(load(spark, folder, "external_places"), box, list(columns))


# ---------------------------------------------------------------- elements


def filter_elements(spark: SparkSession, folder: str) -> DataFrame:
    return E.filter_elements(load(spark, folder, "osm_nodes"), load(spark, folder, "osm_ways"), load(spark, folder, "osm_relations"))


def select_site_relations(spark: SparkSession, folder: str) -> DataFrame:
    return E.select_site_relations(load(spark, folder, "osm_relations"))


def assemble_ways(spark: SparkSession, folder: str) -> DataFrame:
    return E.assemble_ways(load(spark, folder, "osm_nodes"), load(spark, folder, "osm_ways"))


def assemble_multipolygons(spark: SparkSession, folder: str) -> DataFrame:
    return E.assemble_multipolygons(load(spark, folder, "osm_nodes"), load(spark, folder, "osm_ways"), load(spark, folder, "osm_relations")).select(
        "osm_id", "n_parts", "n_rings", "parts", "tags"
    )


def extract_bbox(spark: SparkSession, folder: str, box=(-85.0, 15.0, -65.0, 72.0)) -> DataFrame:
    return E.extract_bbox(load(spark, folder, "osm_nodes"), load(spark, folder, "osm_ways"), load(spark, folder, "osm_relations"), box)


# ---------------------------------------------------------------- flags and filters


def flag_micro_infrastructure(spark: SparkSession, folder: str) -> DataFrame:
    return _tagged(spark, folder).select(
        "id",
        ADM.micro_infrastructure().alias("is_micro_infrastructure"),
        ADM.info_micro_infrastructure().alias("is_info_micro_infrastructure"),
        ADM.micro_man_made().alias("is_micro_man_made"),
    )


def flag_utility_infrastructure(spark: SparkSession, folder: str) -> DataFrame:
    return _tagged(spark, folder).select("id", ADM.utility_infrastructure().alias("is_utility_infrastructure"))


AREA = "coalesce(geometry_type IN ('Polygon', 'MultiPolygon'), false)"


def flag_closed_landmarks(spark: SparkSession, folder: str) -> DataFrame:
    df = _tagged(spark, folder)
    return df.select("id", ADM.temporary_closed_landmark(AREA).alias("is_temporary_closed_landmark"), A.lifecycle_state().alias("lifecycle_state"))


def flag_search_areas(spark: SparkSession, folder: str) -> DataFrame:
    df = _tagged(spark, folder)
    return df.select("id", ADM.search_relevant_area(AREA).alias("is_search_relevant_area"))


def flag_functional_buildings(spark: SparkSession, folder: str) -> DataFrame:
    df = _tagged(spark, folder)
    return df.select("id", ADM.named_functional_building(AREA).alias("is_named_functional_building"))


def flag_corroborated(spark: SparkSession, folder: str) -> DataFrame:
    return _tagged(spark, folder).select("id", ADM.corroborated().alias("has_poi_corroboration"))


def select_poi_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Features admitted by both passes (as a point first, then with their real shape)."""
    df = _tagged(spark, folder)
    first = ADM.first_pass(df)
    second = ADM.second_pass(GO.normalize_geometry(first))
    return second.select("extract_id", "id", "geometry_type", "is_area")


def drop_invalid_geometries(spark: SparkSession, folder: str) -> DataFrame:
    return GO.drop_invalid_geometries(_tagged(spark, folder)).select("extract_id", "id", "geometry_type")


def filter_linear_features(spark: SparkSession, folder: str) -> DataFrame:
    return GO.filter_linear_features(_tagged(spark, folder)).select("extract_id", "id", "geometry_type")


def filter_region(spark: SparkSession, folder: str, lo: float = -100.0, hi: float = -85.0) -> DataFrame:
    places = load(spark, folder, "external_places")
    return places.filter((F.col("lon") >= lo) & (F.col("lon") < hi))


# ---------------------------------------------------------------- projections


def derive_identity(spark: SparkSession, folder: str) -> DataFrame:
    df = _tagged(spark, folder)
    return df.select("id", A.version_or_one().alias("version"), A.update_time().alias("update_time"), A.sources("id").alias("sources"))


def derive_primary_name(spark: SparkSession, folder: str) -> DataFrame:
    return _tagged(spark, folder).select("id", A.primary_name().alias("name"))


def derive_localized_names(spark: SparkSession, folder: str) -> DataFrame:
    return _with_id(_features(spark, folder)).select("id", A.localized_names().alias("names_common"))


def derive_name_rules(spark: SparkSession, folder: str) -> DataFrame:
    return _with_id(_features(spark, folder)).select("id", A.name_rules().alias("name_rules"))


def derive_brand(spark: SparkSession, folder: str) -> DataFrame:
    return _tagged(spark, folder).select("id", A.brand().alias("brand"))


def derive_addresses(spark: SparkSession, folder: str) -> DataFrame:
    ext = load(spark, folder, "extracts").select("extract_id", "country_code")
    df = _with_id(_features(spark, folder)).join(ext, "extract_id", "left")
    return df.select("id", A.addresses("country_code").alias("addresses"))


def derive_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return _with_id(_features(spark, folder)).select(
        "id", A.websites().alias("websites"), A.emails().alias("emails"), A.phones().alias("phones")
    )


def derive_socials(spark: SparkSession, folder: str) -> DataFrame:
    return _with_id(_features(spark, folder)).select("id", A.socials().alias("socials"))


def derive_payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    return _with_id(_features(spark, folder)).select("id", A.payment_methods().alias("payment_methods"))


def derive_operational(spark: SparkSession, folder: str) -> DataFrame:
    keys = ["ref", "opening_hours", "cuisine", "wheelchair", "ele", "operator", "delivery", "takeaway"]
    return _with_id(_features(spark, folder)).select("id", A.level().alias("level"), *[F.expr(t(k)).alias(k) for k in keys])


def derive_raw_tags(spark: SparkSession, folder: str) -> DataFrame:
    return _with_id(_features(spark, folder)).select("id", A.raw_tags().alias("tags"))


def derive_effective_tags(spark: SparkSession, folder: str) -> DataFrame:
    df = _with_id(_features(spark, folder))
    return df.select(
        "id",
        *[A.effective(k).alias(k) for k in ["amenity", "tourism", "leisure", "aeroway", "railway"]],
        A.effective_office(ADM.corroborated_sql()).alias("office"),
    )


def derive_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    df = _with_id(_features(spark, folder))
    closed = ADM.temporary_closed_landmark_sql(AREA)
    return df.select(
        "id", A.lifecycle_state().alias("lifecycle_state"),
        F.expr(A.operating_status_sql(closed)).alias("operating_status"),
        F.expr(A.navigation_relevant_sql(closed)).alias("navigation_relevant"),
    )


def score_confidence(spark: SparkSession, folder: str, ref_year: int = REFERENCE_YEAR) -> DataFrame:
    df = _with_id(_features(spark, folder))
    return df.select("id", CONF.score(AREA, str(int(ref_year))).alias("confidence"))


# ---------------------------------------------------------------- categories


def _rules(spark: SparkSession, folder: str) -> DataFrame:
    return _read_rules(load(spark, folder, "category_rules"))


def pick_primary_rules(spark: SparkSession, folder: str) -> DataFrame:
    return C.pick_primary_rules(_rules(spark, folder))


def build_subtag_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return C.build_subtag_lookups(_rules(spark, folder))


def _categorized(spark: SparkSession, folder: str) -> DataFrame:
    return _categorize(_tagged(spark, folder), _rules(spark, folder))


def _categorize(features: DataFrame, rules: DataFrame) -> DataFrame:
    """The features that become places, with their categories."""
    located = P.admit(features)
    base = located.withColumn("is_corroborated", ADM.corroborated())
    base = base.select("*", *C.effective_columns("is_corroborated"))
    return C.categorize(base, C.build_lookup(rules))


def assign_category(spark: SparkSession, folder: str) -> DataFrame:
    return _categorized(spark, folder).select("extract_id", "id", F.col("main_category").alias("category"))


def assign_alternates(spark: SparkSession, folder: str) -> DataFrame:
    return _categorized(spark, folder).select(
        "extract_id", "id", F.col("main_category").alias("category"), F.col("alternate_categories").alias("alternates")
    )


def attach_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    cats = _rules(spark, folder).select("category").distinct()
    return C.attach_hierarchy(cats, _read_taxonomy(load(spark, folder, "category_paths")))


# ---------------------------------------------------------------- relations


def _members(spark: SparkSession, folder: str) -> DataFrame:
    return R.explode_members(_read_relations(load(spark, folder, "relation_lines")))


def explode_members(spark: SparkSession, folder: str) -> DataFrame:
    return _members(spark, folder).select("extract_id", "relation_id", "relation_type", "site_type", "member_id", "member_role")


def elect_parents(spark: SparkSession, folder: str) -> DataFrame:
    return R.elect_parents(_members(spark, folder))


def build_membership_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index, written as a table under the checkpoint folder and read back."""
    path = scratch_path(spark, "membership-index")
    R.build_membership_index(_members(spark, folder)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def attach_membership(spark: SparkSession, folder: str) -> DataFrame:
    feats = _with_id(_features(spark, folder)).select("extract_id", "id")
    index = R.build_membership_index(_members(spark, folder))
    return R.attach_membership(feats, index).select(
        "extract_id", "id", "relation_id", "member_role", "parent_osm_id", "parent_feature_kind"
    )


def derive_access_type(spark: SparkSession, folder: str) -> DataFrame:
    feats = _with_id(_features(spark, folder))
    index = R.build_membership_index(_members(spark, folder))
    joined = R.attach_membership(feats, index)
    return joined.select(
        "extract_id", "id",
        A.access_type(t("amenity"), t("entrance"), t("railway"), "member_role", "parent_feature_kind").alias("access_type"),
    )


# ---------------------------------------------------------------- geometry


def normalize_geometry(spark: SparkSession, folder: str) -> DataFrame:
    return GO.normalize_geometry(_with_id(_features(spark, folder))).select("id", "geometry_type", "coords", "is_area")


def measure_footprints(spark: SparkSession, folder: str) -> DataFrame:
    return GO.measure_footprints(_with_id(_features(spark, folder))).select("id", "area_m2")


def place_points(spark: SparkSession, folder: str) -> DataFrame:
    return GO.place_points(_with_id(_features(spark, folder))).select("id", "lon", "lat", "bbox")


# ---------------------------------------------------------------- compile

# The tables a places compile reads, in the order ``compile_places`` takes them.
COMPILE_INPUTS = ("feature_lines", "relation_lines", "category_rules", "category_paths", "extracts")


def _load_all(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [load(spark, folder, n) for n in names]


def compile_places(spark: SparkSession, folder: str, ref_year: int | None = None) -> DataFrame:
    """The flagship: the 39-column places table from the raw exports."""
    return P.places_columns(P.compile_places(spark, *_load_all(spark, folder, *COMPILE_INPUTS), ref_year))


def _compiled(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Compiled places with only the named columns (besides id and point), or with all if none is named."""
    return P.compile_places(spark, *_load_all(spark, folder, *COMPILE_INPUTS), columns=columns or tuple(S.PLACE_COLUMNS))


def convert_elements(spark: SparkSession, folder: str, ref_year: int = REFERENCE_YEAR) -> DataFrame:
    """Places straight from the node, way and relation tables (prefilter, assembly, compile)."""
    nodes, ways, rels, rule_rows, paths = _load_all(
        spark, folder, "osm_nodes", "osm_ways", "osm_relations", "category_rules", "category_paths"
    )
    feats = E.element_features(nodes, ways, rels)
    members = E.element_relation_members(E.select_site_relations(rels))
    rules = _read_rules(rule_rows)
    extracts = spark.createDataFrame([("elements", None, None)], "extract_id string, country_code string, data_timestamp timestamp")
    dims = P.Dimensions(
        lookup=C.build_lookup(rules),
        taxonomy=_read_taxonomy(paths),
        extracts=F.broadcast(extracts),
        index=R.build_membership_index(members),
    )
    return P.places_columns(P.finalize_places(P.stage_places(feats, dims, ref_year)))


def deduplicate_places(spark: SparkSession, folder: str) -> DataFrame:
    places = _compiled(spark, folder, "names", "categories", "confidence", "version").select(
        "id", F.col("names.primary").alias("name"), F.col("categories.primary").alias("category"),
        "lon", "lat", "confidence", "version",
    )
    return L.deduplicate_places(places)


def audit_places(spark: SparkSession, folder: str) -> DataFrame:
    return AU.audit_places(_compiled(spark, folder))


def compare_coverage(spark: SparkSession, folder: str) -> DataFrame:
    a = _compiled(spark, folder, "categories").select(F.col("categories.primary").alias("category"))
    b = load(spark, folder, "external_places").select(F.col("primary_category").alias("category"))
    return AU.compare_coverage(a, b)


# ---------------------------------------------------------------- layout and reports


def _ext(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "external_places")


def dataset_extent(spark: SparkSession, folder: str) -> DataFrame:
    return L.dataset_extent(_ext(spark, folder))


def hilbert_order(spark: SparkSession, folder: str) -> DataFrame:
    return L.hilbert_order(_ext(spark, folder).select("place_id", "lon", "lat"), "place_id")


def assign_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Zones of every place; the zoned copy is also written, one folder per zone."""
    zoned = L.assign_zones(_ext(spark, folder))
    L.write_zoned(zoned, scratch_path(spark, "zones"))
    return zoned.select("place_id", "lon", "zone")


def fingerprint_places(spark: SparkSession, folder: str) -> DataFrame:
    return AU.fingerprint(_ext(spark, folder), "place_id", F.col("primary_category"), F.col("lon"), F.col("lat"))


def find_orphan_categories(spark: SparkSession, folder: str) -> DataFrame:
    return AU.find_orphan_categories(load(spark, folder, "category_rules"), load(spark, folder, "category_paths"))


def lint_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    return AU.lint_taxonomy(load(spark, folder, "category_rules"), load(spark, folder, "category_paths"))


def preflight_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    return AU.preflight_taxonomy(load(spark, folder, "category_rules"), load(spark, folder, "category_paths"))


def snapshot_features(spark: SparkSession, folder: str) -> DataFrame:
    return D.snapshot_features(_features(spark, folder))


def assign_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest named area around each map element."""
    features = _features(spark, folder).withColumn("properties", F.map_filter("properties", lambda key, _: key == "name"))
    return FA.assign_facilities(_with_id(D.snapshot_features(features, ("geometry_type", "coordinates", "properties"))))


def complete_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Branded map elements with the wikidata id of their brand, taken from others where they lack it."""
    return D.complete_brands(_with_id(D.snapshot_features(_features(spark, folder), ("properties",))))


def report_unmapped_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tag values that no category rule covers, with the map elements and places affected."""
    features, rules = staged(snapshot_features(spark, folder), "snapshot"), _rules(spark, folder)
    return D.unmapped_tags(features, _categorize(features, rules), rules, read_taxonomy(spark, folder))


def build_name_index(spark: SparkSession, folder: str) -> DataFrame:
    return D.name_index(_with_id(_features(spark, folder)))


def find_missing_places(spark: SparkSession, folder: str, radius: float = 2000.0) -> DataFrame:
    """Each place of the third-party release with its nearest compiled place of the same category."""
    own = _compiled(spark, folder, "categories").select("id", F.col("categories.primary").alias("category"), "lon", "lat")
    return D.missing_places(load(spark, folder, "external_places"), own, radius)


def build_density_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return D.density_tiles(load(spark, folder, "external_places"))


def explain_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return D.explain_gaps(_with_id(_features(spark, folder)))


def audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    return AU.audit_counts(load(spark, folder, "feature_lines"))


def column_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return AU.column_coverage(_ext(spark, folder))


def confidence_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return AU.confidence_distribution(_ext(spark, folder))


def category_counts(spark: SparkSession, folder: str, box=GERMANY_BOX, country: str = "DE") -> DataFrame:
    return AU.category_counts(_ext(spark, folder), box, country)


def source_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return AU.source_breakdown(_ext(spark, folder))


def query_viewport(spark: SparkSession, folder: str, box=NORTH_GERMANY_BOX, zoom: int = 14) -> DataFrame:
    return Q.query_viewport(_ext(spark, folder), box, zoom)


def search_places(spark: SparkSession, folder: str, name: str | None = "haus", category: str | None = None, tier: str | None = "high") -> DataFrame:
    return Q.search_places(_ext(spark, folder), name=name, category=category, tier=tier)


def top_categories(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    return Q.top_categories(_ext(spark, folder), k)


def nearest_places(spark: SparkSession, folder: str, origin=(13.4, 52.5), k: int = 10, category: str | None = "cafe") -> DataFrame:
    return Q.nearest_places(_ext(spark, folder), origin, k, category=category).select("rank", "place_id", "name", "lon", "lat", "distance_m")


