"""Element tables to features: prefilter, way and multipolygon assembly, bounding-box cuts.

Nodes, ways and relations are three DataFrames; references between them are joins. Way
geometry is a join of exploded refs with nodes followed by an ordered regroup per way;
multipolygon rings are stitched per relation in an Arrow-batched grouped UDF, since ring
chaining is a sequential walk.
"""

from __future__ import annotations

import sys
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placekiln.functions import vocab as V
from placekiln.functions.geometry import planar_ring_area, point_side, ring_side

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def distinct_nodes(nodes: DataFrame) -> DataFrame:
    """One row per node id (repeated rows are copies); combined map-side before the shuffle."""
    cols = [c for c in nodes.columns if c != "id"]
    return nodes.groupBy("id").agg(*[F.first(c).alias(c) for c in cols])


def selector_match(tags: Column) -> Column:
    """Tags that match any point-of-interest selector of the prefilter."""
    cond = F.lit(False)
    for k in V.PREFILTER_ANY_VALUE_KEYS:
        cond = cond | tags.getItem(k).isNotNull()
    for k, values in V.PREFILTER_VALUES.items():
        cond = cond | tags.getItem(k).isin(values)
    return F.coalesce(cond, F.lit(False))


def select_site_relations(relations: DataFrame) -> DataFrame:
    """Site and parking relations, members not followed."""
    return relations.filter(F.col("tags").getItem("type").isin("site", "parking"))


# The relations ``select_site_relations`` keeps, in DuckDB SQL over ``osm_relations``.
SITE_RELATIONS_SQL = """
SELECT * FROM osm_relations WHERE tags['type'] IN ('site', 'parking')
"""


def _typed(df: DataFrame, kind: str, col: str = "id") -> DataFrame:
    return df.select(F.lit(kind).alias("element_type"), F.col(col).alias("id"))


def filter_elements(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """Distinct (element_type, id) of matching elements plus what they reference."""
    node_ids = nodes.select("id").distinct()
    way_ids = ways.select("id")
    rel_ids = relations.select("id")
    m_nodes = nodes.filter(selector_match(F.col("tags"))).select("id")
    m_ways = ways.filter(selector_match(F.col("tags"))).select("id")
    m_rels = relations.filter(
        selector_match(F.col("tags")) | F.col("tags").getItem("type").isin(V.PREFILTER_RELATION_TYPES)
    )
    members = m_rels.select(F.explode("members").alias("m")).select("m.type", "m.ref")
    member_nodes = members.filter(F.col("type") == "node").select(F.col("ref").alias("id")).join(node_ids, "id", "left_semi")
    member_ways = members.filter(F.col("type") == "way").select(F.col("ref").alias("id")).join(way_ids, "id", "left_semi")
    member_rels = members.filter(F.col("type") == "relation").select(F.col("ref").alias("id")).join(rel_ids, "id", "left_semi")
    kept_ways = m_ways.unionByName(member_ways)
    way_nodes = (
        ways.join(kept_ways, "id", "left_semi")
        .select(F.explode("refs").alias("id"))
        .join(node_ids, "id", "left_semi")
    )
    out = (
        _typed(m_nodes.unionByName(member_nodes).unionByName(way_nodes), "node")
        .unionByName(_typed(kept_ways, "way"))
        .unionByName(_typed(m_rels.select("id").unionByName(member_rels), "relation"))
    )
    return out.distinct()


def way_vertices(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per way: ``node_ids`` and ``vertices`` ([lon, lat]) in ref order, only for ways whose
    refs all exist. A way's refs are few (bounded by the editor), so the regroup is small."""
    exploded = ways.select(F.col("id").alias("way_id"), F.posexplode("refs").alias("pos", "node_id"), F.size("refs").alias("n_refs"))
    pts = distinct_nodes(nodes).select(F.col("id").alias("node_id"), "lon", "lat")
    joined = exploded.join(pts, "node_id", "left")
    grouped = joined.groupBy("way_id").agg(
        F.first("n_refs").alias("n_refs"),
        F.count("lon").alias("n_found"),
        F.array_sort(F.collect_list(F.struct("pos", "node_id", "lon", "lat"))).alias("pts"),
    )
    return grouped.filter(F.col("n_found") == F.col("n_refs")).select(
        "way_id",
        F.transform("pts", lambda p: p["node_id"]).alias("node_ids"),
        F.transform("pts", lambda p: F.array(p["lon"], p["lat"])).alias("vertices"),
    )


def assemble_ways(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Points from tagged nodes; lines (and polygons for closed, area!=no ways) from tagged ways."""
    tagged_nodes = distinct_nodes(nodes).filter(F.size(F.coalesce(F.col("tags"), F.create_map())) > 0)
    points = tagged_nodes.select(
        F.lit("node").alias("osm_type"), F.col("id").alias("osm_id"), F.lit("Point").alias("geometry_type"),
        F.array(F.array("lon", "lat")).alias("vertices"), "version", "timestamp", "tags",
    )
    tagged_ways = ways.filter((F.size("tags") > 0) & (F.size("refs") >= 2))
    verts = way_vertices(tagged_ways, nodes)
    w = tagged_ways.join(verts, tagged_ways["id"] == verts["way_id"], "inner")
    closed = (F.get(F.col("refs"), 0) == F.get(F.col("refs"), F.size("refs") - 1)) & (F.size("refs") >= 4)
    area_ok = F.coalesce(F.col("tags").getItem("area") != "no", F.lit(True))
    kinds = F.when(closed & area_ok, F.array(F.lit("LineString"), F.lit("Polygon"))).otherwise(F.array(F.lit("LineString")))
    lines = w.select(
        F.lit("way").alias("osm_type"), F.col("id").alias("osm_id"), F.explode(kinds).alias("geometry_type"),
        "vertices", "version", "timestamp", "tags",
    )
    return points.unionByName(lines)


# ------------------------------------------------------------------ multipolygons

_RING_SCHEMA = "osm_id long, n_parts int, n_rings int, parts array<array<array<array<double>>>>"


def closed_rings(ways: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray] | None:
    """The rings of vertices that ``ways`` (node ids and vertices) form where they share end
    nodes, in either direction; None if some way is left over.

    A walk that comes back to a node cuts off the loop since then as a ring of its own, so rings
    that touch in a node stay apart. Each way is looked up by its end nodes and used once.
    """
    at_node = defaultdict(list)
    for number, (ids, _) in enumerate(ways):
        at_node[ids[0]].append(number)
        at_node[ids[-1]].append(number)
    used, rings = [False] * len(ways), []
    for first in range(len(ways)):
        if used[first]:
            continue
        # The nodes of the walk, and the vertices that lead from each one to the next.
        here = ways[first][0][0]
        nodes, steps = [here], []
        seen = {here: 0}
        while nodes:
            waiting = at_node[here]
            while waiting and used[waiting[-1]]:
                waiting.pop()
            if not waiting:
                if len(nodes) > 1:
                    return None
                break
            number = waiting.pop()
            used[number] = True
            ids, points = ways[number]
            forward = ids[0] == here
            here = ids[-1] if forward else ids[0]
            steps.append(points if forward else points[::-1])
            if here in seen:
                loop = steps[seen[here] :]
                ring = np.concatenate([loop[0], *(step[1:] for step in loop[1:])])
                if len(ring) < 4:
                    return None
                rings.append(ring)
                for node in nodes[seen[here] + 1 :]:
                    del seen[node]
                del nodes[seen[here] + 1 :], steps[seen[here] :]
            else:
                seen[here] = len(nodes)
                nodes.append(here)
    return rings


def _lies_in(ring: np.ndarray, other: np.ndarray) -> bool:
    """Whether a ring lies in another one. They may touch, also along a stretch."""
    side = ring_side(ring, other)
    if side:
        return side > 0
    segments = np.hstack([other[:-1], other[1:]])
    sides = {point_side(point, segments) for point in (ring[1:] + ring[:-1]) / 2}
    return sides == {0, 1} or sides == {1}


def nested_parts(outers: list[np.ndarray], inners: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Each outer ring with the inner rings inside it. A hole of an island in a lake lies in two
    outer rings and goes to the smaller one; inner rings outside all outer ones go to none."""
    outers = sorted(outers, key=lambda ring: abs(planar_ring_area(ring)))
    parts = [[ring] for ring in outers]
    boxes = np.array([[*ring.min(axis=0), *-ring.max(axis=0)] for ring in outers])
    for ring in inners:
        around = (boxes <= [*ring.min(axis=0), *-ring.max(axis=0)]).all(axis=1)
        holder = next((i for i in np.flatnonzero(around).tolist() if _lies_in(ring, outers[i])), None)
        if holder is not None:
            parts[holder].append(ring)
    return parts


def _stitch(members: pd.DataFrame) -> pd.DataFrame:
    """One relation's member ways as parts of rings; no row where a way is missing or left over."""
    none = pd.DataFrame(columns=["osm_id", "n_parts", "n_rings", "parts"])
    if members["missing"].any():
        return none
    members = members.sort_values("pos")
    ways = [(ids, np.stack(vertices)) for ids, vertices in zip(members["node_ids"], members["vertices"])]
    inner = (members["role"] == "inner").tolist()
    outers = closed_rings([way for way, hole in zip(ways, inner) if not hole])
    inners = closed_rings([way for way, hole in zip(ways, inner) if hole])
    if not outers or inners is None:
        return none
    parts = nested_parts(outers, inners)
    rings = [[ring.tolist() for ring in part] for part in parts]
    return pd.DataFrame(
        {"osm_id": [members["relation_id"].iloc[0]], "n_parts": [len(parts)], "n_rings": [sum(map(len, parts))], "parts": [rings]}
    )


def assemble_multipolygons(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """One area per multipolygon relation whose member ways close into rings."""
    mp = relations.filter(F.col("tags").getItem("type") == "multipolygon")
    members = mp.select(F.col("id").alias("relation_id"), F.posexplode("members").alias("pos", "m")).filter(
        F.col("m.type") == "way"
    ).select("relation_id", "pos", F.col("m.ref").alias("way_id"), F.col("m.role").alias("role"))
    needed = ways.join(members.select(F.col("way_id").alias("id")).distinct(), "id", "left_semi")
    verts = way_vertices(needed, nodes)
    joined = members.join(verts, "way_id", "left").withColumn("missing", F.col("vertices").isNull())
    stitched = joined.groupBy("relation_id").applyInPandas(_stitch, _RING_SCHEMA)
    return stitched.join(mp.select(F.col("id").alias("osm_id"), "tags"), "osm_id", "inner")


def extract_bbox(nodes: DataFrame, ways: DataFrame, relations: DataFrame, box: tuple[float, float, float, float]) -> DataFrame:
    """Nodes in the box, ways touching them (complete), and relations with a kept member."""
    min_lon, min_lat, max_lon, max_lat = box
    node_ids = nodes.select("id").distinct()
    inside = nodes.filter(F.col("lon").between(min_lon, max_lon) & F.col("lat").between(min_lat, max_lat)).select("id").distinct()
    way_refs = ways.select(F.col("id").alias("way_id"), F.explode("refs").alias("id"))
    kept_ways = way_refs.join(inside, "id", "left_semi").select(F.col("way_id").alias("id")).distinct()
    completing = way_refs.join(kept_ways.withColumnRenamed("id", "way_id"), "way_id", "left_semi").select("id").join(node_ids, "id", "left_semi")
    kept_nodes = inside.unionByName(completing).distinct()
    members = relations.select(F.col("id").alias("rel_id"), F.explode("members").alias("m")).select("rel_id", "m.type", F.col("m.ref").alias("id"))
    rel_by_node = members.filter(F.col("type") == "node").join(kept_nodes, "id", "left_semi")
    rel_by_way = members.filter(F.col("type") == "way").join(kept_ways, "id", "left_semi")
    kept_rels = rel_by_node.unionByName(rel_by_way).select(F.col("rel_id").alias("id")).distinct()
    return _typed(kept_nodes, "node").unionByName(_typed(kept_ways, "way")).unionByName(_typed(kept_rels, "relation"))


def element_features(nodes: DataFrame, ways: DataFrame, relations: DataFrame, extract_id: str = "elements", prefilter: bool = True) -> DataFrame:
    """Features (as the export reader yields them, with ``coords`` already built) from the
    element tables: tagged nodes, ways and multipolygons, after the optional tag prefilter."""
    if prefilter:
        keep = filter_elements(nodes, ways, relations)
        nodes = nodes.join(keep.filter(F.col("element_type") == "node").select("id"), "id", "left_semi")
        ways = ways.join(keep.filter(F.col("element_type") == "way").select("id"), "id", "left_semi")
    simple = assemble_ways(nodes, ways)
    simple = simple.select(
        "osm_type", "osm_id", "geometry_type",
        F.when(F.col("geometry_type") == "Polygon", F.array(F.array("vertices")))
        .when(F.col("geometry_type") == "Point", F.array(F.array("vertices")))
        .otherwise(F.array(F.array("vertices"))).alias("coords"),
        "version", "timestamp", "tags",
    )
    multi = assemble_multipolygons(nodes, ways, relations).join(
        relations.select(F.col("id").alias("osm_id"), "version", "timestamp"), "osm_id"
    ).select(
        F.lit("relation").alias("osm_type"), "osm_id", F.lit("MultiPolygon").alias("geometry_type"),
        F.col("parts").alias("coords"), "version", "timestamp", "tags",
    )
    feats = simple.unionByName(multi)
    attrs = F.create_map(
        F.lit("@type"), F.col("osm_type"),
        F.lit("@id"), F.col("osm_id").cast("string"),
        F.lit("@version"), F.col("version").cast("string"),
        F.lit("@timestamp"), F.col("timestamp").cast("string"),
    )
    props = F.map_concat(F.map_filter(attrs, lambda k, v: v.isNotNull()), F.coalesce(F.col("tags"), F.create_map().cast("map<string,string>")))
    return feats.select(
        F.lit(extract_id).alias("extract_id"), "osm_type", "osm_id", "version", "timestamp", "geometry_type",
        F.lit(None).cast("string").alias("coordinates"), "coords", props.alias("properties"),
    )


def element_relation_members(relations: DataFrame, extract_id: str = "elements") -> DataFrame:
    """Membership rows (as the OPL reader yields them) from a relations table."""
    rel = relations.select(
        F.lit(extract_id).alias("extract_id"),
        F.concat(F.lit("osm:relation/"), F.col("id").cast("string")).alias("relation_id"),
        F.coalesce(F.col("tags").getItem("type"), F.lit("")).alias("relation_type"),
        F.coalesce(F.col("tags").getItem("site"), F.lit("")).alias("site_type"),
        F.posexplode("members").alias("member_pos", "m"),
    )
    return rel.select(
        "extract_id", "relation_id", "relation_type", "site_type", "member_pos",
        F.concat(F.lit("osm:"), F.col("m.type"), F.lit("/"), F.col("m.ref").cast("string")).alias("member_id"),
        F.nullif(F.col("m.role"), F.lit("")).alias("member_role"),
    )


