"""Map-viewer queries over places tables: viewport, search, top categories, nearest places.

Box filters are plain comparisons on the point columns, so they reach the Parquet scan as
pushed filters and row groups outside the box are skipped (the files are Hilbert-ordered).
Limits always follow a total order, so the same input gives the same rows.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

TIERS = {"top": 0.85, "high": 0.70, "standard": 0.55, "basic": 0.40}


def in_box(box: tuple[float, float, float, float], lon: str = "lon", lat: str = "lat") -> Column:
    min_lon, min_lat, max_lon, max_lat = box
    return (
        F.col(lon).isNotNull() & F.col(lat).isNotNull()
        & (F.col(lon) >= min_lon) & (F.col(lon) <= max_lon)
        & (F.col(lat) >= min_lat) & (F.col(lat) <= max_lat)
    )


def read_box(places: DataFrame, box: tuple[float, float, float, float], columns: list[str] | None = None) -> DataFrame:
    """Rows inside the box (bounds included), only the requested columns."""
    df = places.filter(in_box(box))
    return df.select(*columns) if columns else df


def query_viewport(places: DataFrame, box: tuple[float, float, float, float], zoom: int, id_col: str = "place_id") -> DataFrame:
    """Nothing below zoom 12; up to 500 in-box rows at zoom 12-15; up to 10,000 from 16.

    The sample is the rows with the smallest hash of their id (then the id itself), a
    stable pseudo-random choice that a top-k over a sort expression computes per partition.
    """
    if zoom < 12:
        return places.limit(0)
    cap = 500 if zoom <= 15 else 10_000
    inside = places.filter(in_box(box))
    return inside.orderBy(F.xxhash64(F.col(id_col)), F.col(id_col), F.col("lon"), F.col("lat")).limit(cap)


def tier_filter(conf: Column, tier: str) -> Column:
    if tier == "low":
        return conf < 0.40
    return conf >= TIERS[tier]


def search_places(
    places: DataFrame,
    name: str | None = None,
    category: str | None = None,
    tier: str | None = None,
    name_col: str = "name",
    category_col: str = "primary_category",
    conf_col: str = "confidence",
) -> DataFrame:
    """Rows passing every given filter: name contains the text (case-insensitive), exact
    category, minimum confidence tier."""
    cond = F.lit(True)
    if name is not None:
        cond = cond & F.contains(F.lower(F.col(name_col)), F.lit(name.lower()))
    if category is not None:
        cond = cond & (F.col(category_col) == category)
    if tier is not None:
        cond = cond & tier_filter(F.col(conf_col), tier)
    return places.filter(F.coalesce(cond, F.lit(False)))


# Operational filters of the map, with the columns of compiled places of which one must be filled.
OPERATIONAL = {
    "hours": ["opening_hours"],
    "wheelchair": ["wheelchair"],
    "cuisine": ["cuisine"],
    "brand": ["brand.wikidata", "brand.names.primary"],
    "contact": ["websites", "emails", "phones"],
}


def top_categories(places: DataFrame, k: int = 50, category_col: str = "primary_category") -> DataFrame:
    """The k most frequent categories, ties by name; counting combines map-side."""
    counts = places.filter(F.col(category_col).isNotNull()).groupBy(category_col).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col(category_col).asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col(category_col).asc())
    # The window runs over at most k rows (after the limit).
    return top.select(F.row_number().over(w).cast("int").alias("rank"), category_col, "n")


EARTH_RADIUS_M = 6371000.0
# Half way around the earth.
HALF_WORLD_M = math.pi * EARTH_RADIUS_M


def equirectangular_m(lon: Column, lat: Column, lon0: float | Column, lat0: float | Column) -> Column:
    """Metres between two points, on a map that is true to scale half way between them."""
    dx = F.radians(lon - F.lit(lon0)) * F.cos(F.radians((lat + F.lit(lat0)) / 2))
    dy = F.radians(lat - F.lit(lat0))
    return F.lit(EARTH_RADIUS_M) * F.sqrt(dx * dx + dy * dy)


def box_around(origin: tuple[float, float], reach: float) -> tuple[float, float, float, float]:
    """A box that holds every point within ``reach`` metres of ``origin``."""
    lon, lat = origin
    up = math.degrees(reach / EARTH_RADIUS_M) * (1 + 1e-9)
    # Meridians lie closest where the point half way to the origin is farthest from the equator.
    narrowest = math.cos(math.radians(min(90.0, abs(lat) + up / 2)))
    across = up / narrowest if narrowest > 1e-9 else 720.0
    return lon - across, lat - up, lon + across, lat + up


def nearest_places(
    places: DataFrame,
    origin: tuple[float, float],
    k: int = 10,
    id_col: str = "place_id",
    reach: float = 2000.0,
    **filters,
) -> DataFrame:
    """The k closest rows passing the filters, by equirectangular distance, ties by id.

    The search starts within ``reach`` metres and widens sixfold until it holds k rows or all of
    the world. Places outputs are stored along a Hilbert curve, so each step reads only the row
    groups around its box.
    """
    lon, lat = F.col("lon"), F.col("lat")
    found = search_places(places, **filters).where(lon.isNotNull() & lat.isNotNull())
    found = found.withColumn("distance_m", equirectangular_m(lon, lat, *origin))
    while reach < HALF_WORLD_M:
        near = found.where(in_box(box_around(origin, reach)) & (F.col("distance_m") <= reach))
        if near.limit(k).count() >= k:
            found = near
            break
        reach *= 6
    top = found.orderBy("distance_m", id_col).limit(k)
    w = Window.orderBy("distance_m", id_col)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def as_map_rows(places: DataFrame) -> DataFrame:
    """Compiled places with the flat columns that the map queries use: place_id, name,
    primary_category, lon and lat beside their own. Filters on these still reach the files."""
    return places.withColumns({
        "place_id": F.col("id"),
        "name": F.col("names.primary"),
        "primary_category": F.col("categories.primary"),
        "lon": F.col("bbox.xmin"),
        "lat": F.col("bbox.ymin"),
        "country": F.get("addresses", 0)["country"],
    })
