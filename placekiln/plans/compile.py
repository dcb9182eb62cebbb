"""The places compile: export lines in, the 39-column places table out.

Plan shape (one scan stage, then one shuffle):

1. Parse each line once; keep features that pass admission as a point (or are named
   functional buildings) and have a geometry.
2. Parse coordinates; admit again knowing whether the shape is an area; drop closed line
   twins and unnamed lines; check polygons and place a point on their surface.
3. Project attributes, score, categorise through broadcast lookups, attach the extract's
   country and the relation membership index.
4. Collapse repeats of a feature (repeated lines, overlapping extracts, older versions):
   one row per place id, the newest version winning.

Steps 1-3 are per row ("staging"); their output does not depend on how the input is split,
so chunked, streamed and whole builds agree after step 4.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placekiln import schema as S
from placekiln.operators import admission as ADM
from placekiln.operators import attributes as A
from placekiln.operators import categorize as C
from placekiln.operators import confidence as CONF
from placekiln.operators import geometry as GO
from placekiln.operators import relations as R
from placekiln.functions import geometry as G
from placekiln.functions.sql import t
from placekiln.sources.features import read_features
from placekiln.sources.relations import read_relations
from placekiln.sources.taxonomy import read_category_rules, read_taxonomy
from placekiln.session import scratch_path

STAGE_EXTRA = ["extract_id", "lon", "lat", "_version_rank", "_epoch_rank", "_geom_rank"]


@dataclass
class Dimensions:
    """Small inputs joined into every compile: lookups, taxonomy, extracts, membership index."""

    lookup: DataFrame
    taxonomy: DataFrame
    extracts: DataFrame
    index: DataFrame


def membership_index(relation_lines: DataFrame) -> DataFrame:
    members = R.explode_members(read_relations(relation_lines))
    return R.build_membership_index(members)


def prepare_dimensions(
    spark: SparkSession,
    rules: DataFrame,
    paths: DataFrame,
    extracts: DataFrame,
    relation_lines: DataFrame,
    write_index: bool = True,
) -> Dimensions:
    """Read the rule and taxonomy tables, and build (and write) the membership index."""
    parsed_rules = read_category_rules(rules)
    lookup = C.build_lookup(parsed_rules)
    taxonomy = read_taxonomy(paths)
    index = membership_index(relation_lines)
    if write_index:
        path = scratch_path(spark, "membership-index")
        index.write.mode("errorifexists").parquet(path)
        index = spark.read.parquet(path)
    ext = extracts.select("extract_id", "country_code", "data_timestamp")
    return Dimensions(lookup=lookup, taxonomy=taxonomy, extracts=ext, index=index)


def admit(features: DataFrame) -> DataFrame:
    """Both admission passes, geometry parsing, line filtering and point placement."""
    first = ADM.first_pass(features)
    shaped = GO.normalize_geometry(first)
    second = ADM.second_pass(shaped).filter(GO.linear_keep())
    return GO.locate(second).filter(F.col("geom_valid"))


def stage_places(features: DataFrame, dims: Dimensions, ref_year: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-row part of the compile: admitted features to place rows (plus ranking columns and the
    columns of ``features`` that ``keep`` names)."""
    located = admit(features)
    with_extract = located.join(dims.extracts, "extract_id", "left")
    year = str(int(ref_year)) if ref_year is not None else "year(data_timestamp)"
    area = "coalesce(is_area, false)"
    base = with_extract.select(
        "*",
        A.place_id().alias("id"),
        ADM.corroborated().alias("is_corroborated"),
        ADM.temporary_closed_landmark(area).alias("is_temp_closed"),
    )
    base = base.select("*", *C.effective_columns("is_corroborated"))
    cat = C.categorize(base, dims.lookup)
    cat = C.attach_hierarchy(cat, dims.taxonomy, "main_category")
    cat = R.attach_membership(cat, dims.index, "id")
    exprs = {
        "id": "id",
        "categories": "named_struct('primary', main_category, 'alternate', alternate_categories)",
        "confidence": CONF.score_sql(area, year),
        "websites": A.as_list_sql(A.WEBSITE),
        "emails": A.as_list_sql(A.EMAIL),
        "socials": A.SOCIALS,
        "phones": A.as_list_sql(A.PHONE),
        "brand": A.BRAND,
        "addresses": A.addresses_sql("country_code"),
        "names": f"named_struct('primary', {A.PRIMARY_NAME}, 'common', {A.LOCALIZED_NAMES}, 'rules', {A.NAME_RULES})",
        "sources": A.sources_sql("id", A.UPDATE_TIME),
        "operating_status": A.operating_status_sql("is_temp_closed"),
        "basic_category": "main_category",
        "taxonomy": "named_struct('primary', main_category, 'hierarchy', hierarchy, 'alternates', alternate_categories)",
        "version": f"coalesce({A.OSM_VERSION}, 1)",
        "bbox": "named_struct('xmin', lon, 'xmax', lon, 'ymin', lat, 'ymax', lat)",
        "filename": "'places.parquet'",
        "theme": "'places'",
        "type": "'place'",
        **{k: t(k) for k in ["ref", "opening_hours", "cuisine", "wheelchair"]},
        "payment_methods": A.PAYMENT_METHODS,
        "level": A.LEVEL,
        **{k: t(k) for k in ["ele", "operator", "delivery", "takeaway"]},
        "lifecycle_state": A.LIFECYCLE_STATE,
        "navigation_relevant": A.navigation_relevant_sql("is_temp_closed"),
        "tags": A.RAW_TAGS,
        "parent_osm_id": "parent_osm_id",
        "parent_feature_kind": "parent_feature_kind",
        "relation_id": "relation_id",
        "member_role": "member_role",
        "access_type": A.access_type_sql("e_amenity", t("entrance"), "e_railway", "member_role", "parent_feature_kind"),
        "extract_id": "extract_id",
        "lon": "lon",
        "lat": "lat",
        "_version_rank": f"coalesce({A.OSM_VERSION}, -1)",
        "_epoch_rank": f"coalesce({A.OSM_EPOCH}, -4611686018427387904)",
        "_geom_rank": "CASE WHEN is_area THEN 2 WHEN geometry_type = 'LineString' THEN 1 ELSE 0 END",
    }
    cols: list[Column] = []
    for name in S.PLACE_COLUMNS + STAGE_EXTRA:
        if name == "geometry":
            cols.append(G.point_wkb(F.col("lon"), F.col("lat")).alias("geometry"))
        elif name == "area_m2":
            cols.append(F.when(F.expr(area), G.area_m2(F.col("coords"))).alias("area_m2"))
        else:
            cols.append(F.expr(exprs[name]).alias(name))
    return cat.select(*cols, *keep)


def newest_first() -> Column:
    """The order of a place's staged rows: the newest version, then newest edit, then areas over
    lines over points, then the smallest extract id and point."""
    return F.struct(-F.col("_version_rank"), -F.col("_epoch_rank"), -F.col("_geom_rank"), "extract_id", "lon", "lat")


def combine_chunks(stage: DataFrame, chunk: str) -> DataFrame:
    """Staged rows after each chunk (a column of ``stage``) kept one row per place id of its own."""
    rows = F.struct(*(c for c in stage.columns if c != chunk))
    return stage.groupBy(chunk, "id").agg(F.min_by(rows, newest_first()).alias("row")).select("row.*")


def finalize_places(stage: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per place id (within ``keys``), the first by ``newest_first``, with the place columns
    that ``stage`` holds."""
    columns = [c for c in S.PLACE_COLUMNS if c in stage.columns]
    payload = F.struct(*[F.col(c) for c in columns + ["extract_id", "lon", "lat"]])
    best = stage.groupBy(*keys, "id").agg(F.min_by(payload, newest_first()).alias("p"))
    return best.select(*[F.col(f"p.{c}").alias(c) for c in columns], *[F.col(f"p.{c}").alias(c) for c in ["extract_id", "lon", "lat"] if c not in keys], *keys)


def places_columns(df: DataFrame) -> DataFrame:
    """Just the 39 output columns, in order."""
    return df.select(*S.PLACE_COLUMNS)


def compile_places(
    spark: SparkSession,
    lines: DataFrame,
    relation_lines: DataFrame,
    rules: DataFrame,
    paths: DataFrame,
    extracts: DataFrame,
    ref_year: int | None = None,
    per_extract: bool = False,
    columns: tuple[str, ...] = tuple(S.PLACE_COLUMNS),
) -> DataFrame:
    """Compile export lines into places (39 columns plus ``extract_id``, ``lon``, ``lat``).

    ``ref_year`` is the scoring year; by default the year of each extract's data timestamp.
    With ``per_extract`` a feature exported by two extracts stays once in each. ``columns`` names
    the place columns that the caller uses; the others are neither derived nor written.
    """
    dims = prepare_dimensions(spark, rules, paths, extracts, relation_lines)
    # The per-feature rows are written once under the checkpoint folder: the one-row-per-id
    # pass then plans and runs over a plain table scan, and a lost executor costs only its
    # own tasks instead of recomputing the parse, geometry and categorisation.
    rows = stage_places(read_features(lines), dims, ref_year)
    rows = rows.select(*(c for c in S.PLACE_COLUMNS if c in ("id", *columns)), *STAGE_EXTRA)
    stage = materialize_stage(spark, rows, "places-stage")
    return finalize_places(stage, ("extract_id",) if per_extract else ())


def materialize_stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table under the checkpoint folder and read it back."""
    from placekiln.sources.places_io import materialize

    return materialize(spark, df, name)


def finalize_places_again(places: DataFrame) -> DataFrame:
    """One row per id over compiled places from several outputs: the highest version, then
    the latest edit, then the smallest extract id."""
    cols = places.columns
    order = F.struct(
        (-F.col("version")).alias("v"),
        (-F.coalesce(F.unix_timestamp(F.col("sources")[0]["update_time"], "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(0))).alias("t"),
        F.col("extract_id").alias("e"),
    )
    best = places.groupBy("id").agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("p"))
    return best.select(*[F.col(f"p.{c}").alias(c) for c in cols])
