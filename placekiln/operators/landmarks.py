"""High-priority landmarks: an eight-column dataset of prominent, active, named places.

Classes (airport, station, hospital, university, museum, zoo, aquarium, theme park, stadium,
castle, monument, mall, theatre) each have inclusion and exclusion rules; inactive,
unnamed and sub-unit features are dropped. All nodes that stand for the same landmark as an area
(same wikidata, or same name and class with the node inside) are merged into its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekiln.functions import vocab as V
from placekiln.functions.sql import col, has, isin, lit, t
from placekiln.operators.audit import enforce_no_rows
from placekiln.session import staged

# Values that mark a sub-unit (a shop in an airport, a platform of a station, ...).
SUBUNIT_VALUES = [
    "bar", "cafe", "restaurant", "fast_food", "shop", "lounge", "gate", "terminal", "parking",
    "parking_space", "training", "academy", "office", "ticket", "security", "platform",
    "stop_position", "check-in", "baggage_claim",
]
SUBUNIT_KEYS = ["amenity", "aeroway", "railway", "public_transport"]
# Key prefixes of inactive or not yet built features.
INACTIVE_PREFIXES = ["disused:", "abandoned:", "demolished:", "construction:", "proposed:", "planned:"]

CLASS_RULES = [
    ("airport", f"{t('aeroway')} = 'aerodrome' AND ({has('iata')} OR {has('icao')}) "
                f"AND coalesce({t('aerodrome:type')} NOT IN ('glider', 'ultralight'), true)"),
    ("station", f"{t('railway')} = 'station' AND coalesce({t('station')} NOT IN ('subway', 'light_rail'), true) "
                f"AND coalesce({t('service')} NOT IN ('yard', 'siding', 'spur', 'crossover'), true) "
                f"AND coalesce({t('usage')} != 'freight', true)"),
    ("hospital", f"{t('amenity')} = 'hospital' AND {t('hospital:unit')} IS NULL "
                 f"AND coalesce({t('building')} NOT IN ('chapel', 'garage', 'parking'), true)"),
    ("university", f"{t('amenity')} = 'university' AND coalesce({t('building')} NOT IN ('dormitory', 'residential'), true)"),
    ("museum", f"{t('tourism')} = 'museum'"),
    ("zoo", f"{t('tourism')} = 'zoo'"),
    ("aquarium", f"{t('tourism')} = 'aquarium'"),
    ("theme_park", f"{t('tourism')} = 'theme_park'"),
    ("stadium", f"{t('leisure')} = 'stadium'"),
    ("castle", f"{t('historic')} = 'castle' AND coalesce({t('ruins')} != 'yes', true)"),
    ("monument", f"{t('historic')} = 'monument' AND coalesce({t('name')} != '', false)"),
    ("mall", f"{t('shop')} = 'mall'"),
    ("theatre", f"{t('amenity')} = 'theatre'"),
]

FEATURE_CLASS = "CASE " + " ".join(f"WHEN {rule} THEN {lit(name)}" for name, rule in CLASS_RULES) + " END"

INACTIVE = (
    "(" + " OR ".join(has(k) for k in ["disused", "abandoned", "demolished", "razed", "removed", "end_date"])
    + f" OR {t('operational_status')} IN ('closed', 'out_of_service')"
    + " OR coalesce(exists(map_keys(properties), k -> " + " OR ".join(f"startswith(k, {lit(p)})" for p in INACTIVE_PREFIXES) + "), false))"
)

NAMED = (
    "coalesce(exists(map_entries(properties), e -> e.value != '' AND (e.key IN ('name', 'official_name', 'short_name', 'int_name', 'brand') "
    "OR startswith(e.key, 'name:'))), false)"
)

SUBUNIT = (
    "(" + " OR ".join(isin(t(k), SUBUNIT_VALUES) for k in SUBUNIT_KEYS) + ")"
)


def classify(features: DataFrame) -> DataFrame:
    """Add ``feature_class``; keep classified, active, named features that are no sub-unit."""
    classified = features.withColumn("feature_class", col(FEATURE_CLASS))
    keep = (
        "feature_class IS NOT NULL AND NOT coalesce(" + INACTIVE + ", false) AND " + NAMED
        + " AND NOT (coalesce(" + SUBUNIT + ", false) OR (feature_class != 'mall' AND properties['shop'] IS NOT NULL))"
    )
    return classified.filter(col(keep))


TAGS_JSON = (
    "to_json(map_filter(properties, (k, v) -> startswith(k, 'name:') OR k IN ("
    + ", ".join(lit(k) for k in V.LANDMARK_TAG_WHITELIST) + ")))"
)


def project_tags() -> Column:
    """Whitelisted tags as a JSON object ('{}' when none)."""
    return col(TAGS_JSON)


def point_in_coords_sql(px: str, py: str, coords: str) -> str:
    """Even-odd containment of a point in polygon parts (holes excluded), as SQL text."""
    crossings = (
        "size(filter(sequence(0, size(r) - 2), i -> ((r[i][1] > {py}) != (r[i + 1][1] > {py})) AND "
        "({px} < (r[i + 1][0] - r[i][0]) * ({py} - r[i][1]) / (r[i + 1][1] - r[i][1]) + r[i][0])))"
    ).format(px=px, py=py)
    inside = f"(size(r) >= 4 AND {crossings} % 2 = 1)"
    return (
        f"coalesce(exists({coords}, part -> size(part) > 0 AND exists(array(part[0]), r -> {inside}) "
        f"AND NOT exists(slice(part, 2, greatest(size(part) - 1, 0)), r -> {inside})), false)"
    )


def on_edge_sql(px: str, py: str, coords: str) -> str:
    """Whether a point lies on a ring of polygon parts, as SQL text."""
    turn = f"(r[i][0] - r[i - 1][0]) * ({py} - r[i - 1][1]) = (r[i][1] - r[i - 1][1]) * ({px} - r[i - 1][0])"
    within = " AND ".join(f"{p} BETWEEN least(r[i - 1][{n}], r[i][{n}]) AND greatest(r[i - 1][{n}], r[i][{n}])" for n, p in enumerate((px, py)))
    return f"coalesce(exists(flatten({coords}), r -> size(r) > 1 AND exists(sequence(1, greatest(size(r) - 1, 1)), i -> {turn} AND {within})), false)"


def match_nodes(nodes: DataFrame, areas: DataFrame, cell: float = 0.1, parts: int = 16) -> DataFrame:
    """n_uid, a_uid and rank: the area that each node stands for the same landmark as.

    A node goes with the area of its wikidata id (rank 0; the smallest uid where several areas
    share it), else with the smallest one of its normalised name and class that it lies in (rank
    1). Nodes of one wikidata id are dealt over ``parts``, so a common id does not fill one task.
    ``areas`` needs xmin, xmax, ymin and ymax beside what ``nodes`` has.
    """
    name = F.lower(F.trim("name")).alias("name")
    nodes = nodes.select(F.col("uid").alias("n_uid"), "wikidata", name, "feature_class", "lon", "lat")
    one_area = areas.where("wikidata is not null").groupBy("wikidata").agg(F.min("uid").alias("a_uid"))
    one_area = one_area.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = nodes.withColumn("part", F.pmod(F.xxhash64("n_uid"), F.lit(parts)).cast("int"))
    by_id = dealt.join(one_area, ["wikidata", "part"]).select("n_uid", "a_uid", F.lit(0).alias("rank"))

    # Areas are listed in each cell that their box covers, so nodes meet only areas close by.
    cells = lambda low, high: F.explode(F.sequence(F.floor(F.col(low) / cell), F.floor(F.col(high) / cell)))
    around = areas.select(F.col("uid").alias("a_uid"), name, "feature_class", "coords", "ymin", "ymax", cells("xmin", "xmax").alias("cx"))
    around = around.withColumn("cy", cells("ymin", "ymax"))
    placed = nodes.withColumns({"cx": F.floor(F.col("lon") / cell), "cy": F.floor(F.col("lat") / cell)})
    by_name = placed.join(around, ["name", "feature_class", "cx", "cy"]).where(F.expr(point_in_coords_sql("lon", "lat", "coords")))
    matches = by_id.union(by_name.select("n_uid", "a_uid", F.lit(1)))
    best = matches.groupBy("n_uid").agg(F.min(F.struct("rank", "a_uid")).alias("best"))
    return best.select("n_uid", "best.a_uid", "best.rank")


def merge_nodes(rows: DataFrame) -> DataFrame:
    """Landmark ``rows`` with each area's nodes merged into it; other nodes and all lines stay.

    An area keeps its footprint and its tags, and takes over the point and the further tags of one
    node: one inside it if there is any, then one of its wikidata id, then the smallest uid. A
    point outside the footprint is not taken over. ``coords`` is null for all but areas.
    """
    corners = F.flatten(F.flatten("coords"))
    reach = {f"{axis}{side}": pick(F.transform(corners, lambda v: F.get(v, i))) for i, axis in enumerate("xy") for side, pick in (("min", F.array_min), ("max", F.array_max))}
    areas, nodes = rows.where("is_area"), rows.where("osm_type = 'node' AND NOT is_area")
    matches = staged(match_nodes(nodes, areas.withColumns(reach)), "landmark-matches")

    node = nodes.select(F.col("uid").alias("n_uid"), F.col("properties").alias("n_tags"), F.col("lon").alias("n_lon"), F.col("lat").alias("n_lat"))
    shapes = areas.select(F.col("uid").alias("a_uid"), "coords")
    met = matches.join(node, "n_uid").join(shapes, "a_uid")
    met = met.withColumn("outside", ~F.expr(point_in_coords_sql("n_lon", "n_lat", "coords")))
    chosen = met.groupBy("a_uid").agg(F.min_by(F.struct("n_tags", "n_lon", "n_lat", "outside"), F.struct("outside", "rank", "n_uid")).alias("n"))

    merged = areas.join(chosen, F.col("uid") == F.col("a_uid"), "left")
    tags = F.when(F.col("n").isNull(), F.col("properties")).otherwise(F.map_zip_with("n.n_tags", "properties", lambda k, own, area: F.coalesce(area, own)))
    taken = ~F.coalesce("n.outside", F.lit(True))
    place = {"properties": tags, "lon": F.when(taken, F.col("n.n_lon")).otherwise(F.col("lon")), "lat": F.when(taken, F.col("n.n_lat")).otherwise(F.col("lat"))}
    merged = merged.select(*(place[c].alias(c) if c in place else c for c in rows.columns))
    others = rows.where("NOT is_area").join(matches.select(F.col("n_uid").alias("uid")), "uid", "left_anti")
    return merged.union(others.select(rows.columns).withColumn("coords", F.lit(None).cast(rows.schema["coords"].dataType)))


def continent(country_code: Column) -> Column:
    """The continent of a country, in lower case; null for an unknown country."""
    known = [F.when(country_code.isin(codes.split()), F.lit(name)) for name, codes in V.CONTINENTS.items()]
    return F.coalesce(*known, F.when(country_code.isNotNull(), F.lit("asia")))


def quality_gates(rows: DataFrame) -> DataFrame:
    """Release gates over landmark rows (``lon``, ``lat``, ``coords`` footprint, ``tags`` JSON)."""
    tags = F.from_json(F.col("tags"), "map<string,string>")
    inside = F.expr(point_in_coords_sql("lon", "lat", "coords")) | F.expr(on_edge_sql("lon", "lat", "coords"))
    return rows.agg(
        F.count_if(F.col("lon").isNull() | F.col("lat").isNull() | F.isnan("lon") | F.isnan("lat")).alias("bad_coordinates"),
        F.count_if(F.col("coords").isNotNull() & ~inside).alias("off_footprint"),
        F.count_if(tags["name"].isNull() & tags["official_name"].isNull() & tags["brand"].isNull()).alias("no_name"),
        F.count_if(
            F.coalesce((tags["disused"] == "yes") | (tags["abandoned"] == "yes") | (tags["operational_status"] == "closed"), F.lit(False))
        ).alias("inactive"),
        F.count_if(tags.isNull()).alias("bad_json"),
    )


def enforce_gates(gates: DataFrame) -> None:
    """Raise ``AuditFailure`` when any count of ``quality_gates`` is above zero."""
    enforce_no_rows(gates.where(F.greatest(*gates.columns, F.lit(0)) > 0), "landmark gates")
