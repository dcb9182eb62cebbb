"""The facility of each mapped object: the smallest named area that holds it, as a mall holds its shops.

Areas and objects meet in grid cells. An area goes to the finest grid with cells at least as large as
itself, so it touches at most two columns of cells. There its outline is cut into bands, and each vertex
of an object is compared only with the edges of its own band. So a long country border costs its objects
no more than a short stretch of it.

Small areas are tried first, and larger ones only for the objects that still have none. So where a map
grows denser, an object meets few of the many areas around it.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placekiln.functions.tags import nonblank, tag
from placekiln.operators.geometry import drop_invalid_geometries, measure_footprints
from placekiln.session import staged

# Ship this module's code with its UDF, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The grids: the side of their cells in degrees (the last one holds the whole world), and the bands
# of a cell. Small areas have few edges, so they are not cut.
GRIDS = [(0.0015 * 4**level, 1 if level < 3 else 32) for level in range(10)]

# The areas of the first step, about; each further step tries STEP_GROWTH times as many.
STEP_AREAS = 10_000
STEP_GROWTH = 4


def shapes(features: DataFrame) -> DataFrame:
    """id, name, area_m2 (0 for points and lines), coords and bounds of each feature with a sound geometry."""
    measured = measure_footprints(drop_invalid_geometries(features))
    points = F.flatten(F.flatten("coords"))
    x, y = F.transform(points, lambda v: F.get(v, 0)), F.transform(points, lambda v: F.get(v, 1))
    bounds = F.struct(F.array_min(x).alias("west"), F.array_min(y).alias("south"), F.array_max(x).alias("east"), F.array_max(y).alias("north"))
    return measured.select("id", tag("name").alias("name"), "is_area", F.coalesce("area_m2", F.lit(0)).alias("area_m2"), "coords", bounds.alias("bounds"))


def _cell(value: Column, side: Column) -> Column:
    return F.floor(value / side)


def _grids(grids: list[tuple[float, int]]) -> Column:
    return F.array(*(F.struct(F.lit(side).alias("side"), F.lit(side / bands).alias("band")) for side, bands in grids))


def _extent() -> Column:
    return F.greatest(F.col("bounds.east") - F.col("bounds.west"), F.col("bounds.north") - F.col("bounds.south"))


def _own_grid() -> Column:
    """The grid of an area."""
    extent = _extent()
    return F.get(F.filter(_grids(GRIDS), lambda grid: grid["side"] >= extent), 0)


def size_steps(areas: DataFrame) -> list[tuple[int, int, list[tuple[float, int]]]]:
    """The steps from small to large areas: each takes those above one ``area_m2`` up to another,
    which lie in the given grids."""
    shares = [STEP_GROWTH**-power for power in range(12, -1, -1)]
    n, cuts = areas.agg(F.count("*"), F.percentile_approx("area_m2", shares, 100_000)).first()
    cuts = sorted({cut for cut, share in zip(cuts or [], shares) if share == 1 or share * n >= STEP_AREAS})
    step = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("area_m2")))
    used = {tuple(row) for row in areas.select(step, _own_grid()["side"]).distinct().collect()} if cuts else set()
    return [(low, high, [grid for grid in GRIDS if (i, grid[0]) in used]) for i, (low, high) in enumerate(zip([-1, *cuts], cuts))]


def outline_bands(areas: DataFrame) -> DataFrame:
    """The outline of each area in bands: grid, column, row and the edges (x1, y1, x2, y2) that reach the row."""
    ends = F.transform(
        F.flatten("coords"),
        lambda ring: F.transform(F.sequence(F.lit(1), F.size(ring) - 1), lambda i: F.concat(F.get(ring, i - 1), F.get(ring, i))),
    )
    cut = areas.select("id", "name", "area_m2", "bounds", F.flatten(ends).alias("edges"), _own_grid().alias("grid"))
    side, band = F.col("grid.side"), F.col("grid.band")
    cut = cut.withColumn("row", F.explode(F.sequence(_cell(F.col("bounds.south"), band), _cell(F.col("bounds.north"), band))))
    low, high = (lambda e: F.least(F.get(e, 1), F.get(e, 3))), (lambda e: F.greatest(F.get(e, 1), F.get(e, 3)))
    near = F.filter("edges", lambda e: (_cell(low(e), band) <= F.col("row")) & (_cell(high(e), band) >= F.col("row")))
    columns = F.sequence(_cell(F.col("bounds.west"), side), _cell(F.col("bounds.east"), side))
    return cut.withColumn("edges", near).select(
        side.alias("side"), F.explode(columns).alias("column"), "row", F.struct("area_m2", "id", "name").alias("facility"),
        F.col("bounds").alias("around"), "edges",
    )


def vertex_bands(features: DataFrame, grids: list[tuple[float, int]]) -> DataFrame:
    """The vertices of each feature by band, in each of ``grids`` whose cells could hold an area around it."""
    extent = _extent()
    vertices = F.array_distinct(F.flatten(F.flatten("coords")))
    spread = features.select("id", "area_m2", "bounds", vertices.alias("vertices"), F.explode(F.filter(_grids(grids), lambda grid: grid["side"] >= extent)).alias("grid"))
    band = F.col("grid.band")
    rows = F.array_distinct(F.transform("vertices", lambda v: _cell(F.get(v, 1), band)))
    spread = spread.select("*", F.size("vertices").alias("n_vertices"), F.explode(rows).alias("row"))
    return spread.select(
        "id", "area_m2", "bounds", "n_vertices", F.col("grid.side").alias("side"), _cell(F.col("bounds.west"), F.col("grid.side")).alias("column"),
        "row", F.filter("vertices", lambda v: _cell(F.get(v, 1), band) == F.col("row")).alias("vertices"),
    )


def all_held(points: np.ndarray, edges: np.ndarray) -> bool:
    """Whether each point lies inside the outline or on it. ``edges`` are those at the points' heights."""
    x, y = points[:, :1], points[:, 1:]
    x1, y1, x2, y2 = edges.T
    turn = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    beside = (np.minimum(x1, x2) <= x) & (x <= np.maximum(x1, x2)) & (np.minimum(y1, y2) <= y) & (y <= np.maximum(y1, y2))
    on = ((turn == 0) & beside).any(axis=1)
    # An edge that passes the point's height lies east of it if the point is on its left going up.
    crossed = ((y1 > y) != (y2 > y)) & ((turn > 0) == (y2 > y1))
    return bool((on | (crossed.sum(axis=1) % 2 == 1)).all())


@F.arrow_udf(T.BooleanType())
def held(vertices: pa.Array, edges: pa.Array) -> pa.Array:
    """``all_held`` of each row (Arrow batches), some vertices at a time."""

    def rows(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
        return column.offsets.to_numpy(), column.values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)

    (ends, points), (stops, lines) = rows(vertices, 2), rows(edges, 4)
    found = []
    for i in range(len(vertices)):
        own, outline = points[ends[i] : ends[i + 1]], lines[stops[i] : stops[i + 1]]
        step = max(1, (1 << 18) // max(1, len(outline)))
        found.append(all(all_held(own[at : at + step], outline) for at in range(0, len(own), step)))
    return pa.array(found, pa.bool_())


def smallest_around(features: DataFrame, areas: DataFrame, grids: list[tuple[float, int]]) -> DataFrame:
    """id and facility (area_m2, id, name) of each feature that one of ``areas`` holds. ``grids`` are those of the areas."""
    inside = [F.col(f"around.{low}") <= F.col(f"bounds.{low}") for low in ("west", "south")]
    inside += [F.col(f"around.{high}") >= F.col(f"bounds.{high}") for high in ("east", "north")]
    met = vertex_bands(features, grids).join(outline_bands(areas), ["side", "column", "row"]).where(F.col("facility.area_m2") > F.col("area_m2"))
    for condition in inside:
        met = met.where(condition)
    met = met.where(held("vertices", "edges")).select("id", "facility", "n_vertices", F.size("vertices").alias("n"))
    # An object may reach over several bands: all its vertices must have been found inside.
    holding = met.groupBy("id", "facility", "n_vertices").agg(F.sum("n").alias("n")).where("n = n_vertices")
    return holding.groupBy("id").agg(F.min("facility").alias("facility"))


def assign_facilities(features: DataFrame) -> DataFrame:
    """id, facility_id, facility_name and n_inside of each feature with a sound geometry.

    ``features`` holds each id once. The facility is the smallest named area that is larger than the
    feature and holds all its vertices, edges included; at equal size the smallest id wins. n_inside
    counts the features whose facility this one is.
    """
    known = staged(shapes(features), "shapes")
    areas = known.where(F.col("is_area") & nonblank(F.col("name")))
    smallest = known.sparkSession.createDataFrame([], "id string, facility struct<area_m2: bigint, id: string, name: string>")
    for step, (low, high, grids) in enumerate(size_steps(areas)):
        # Whatever an earlier step found is smaller than all areas of this one.
        waiting = known.join(smallest, "id", "left_anti") if step else known
        found = smallest_around(waiting, areas.where(F.col("area_m2").between(low + 1, high)), grids)
        smallest = smallest.unionByName(staged(found, "facilities"))
    counts = smallest.groupBy(F.col("facility.id").alias("id")).agg(F.count("*").alias("n_inside"))
    return known.select("id").join(smallest, "id", "left").join(counts, "id", "left").select(
        "id", F.col("facility.id").alias("facility_id"), F.col("facility.name").alias("facility_name"), F.coalesce("n_inside", F.lit(0)).alias("n_inside")
    )
