"""The country of each point, from border outlines that are cut into grid cells once.

Most cells lie wholly inside a country and name it; points there meet no border. Cells that a
border passes, or comes near, keep the edges around them. So a point costs one lookup, and the
geometry it is compared with does not grow with the length of the borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekiln.functions.geometry import COORDS
from placekiln.session import staged

# Side of a cell in degrees.
CELL = 0.25
# Grid lines avoid round coordinates, where straight borders and their corners lie.
SHIFT = 0.0123456789
# How far off its coast a country reaches, in degrees.
BUFFER = 0.05


def _line(number: Column, cell: float) -> Column:
    """The coordinate of a grid line."""
    return F.lit(SHIFT) + number * cell


def _cell(value: Column, cell: float) -> Column:
    """The number of the grid cell that holds a coordinate."""
    return F.floor((value - SHIFT) / cell)


def _at(value: Column, a1: Column, b1: Column, a2: Column, b2: Column) -> Column:
    """b where the edge from (a1, b1) to (a2, b2) reaches ``value`` on the other axis."""
    return b1 + (value - a1) * (b2 - b1) / F.when(a1 != a2, a2 - a1)


def border_edges(borders: DataFrame) -> DataFrame:
    """country_code and the ends (x1, y1, x2, y2) of each edge of the outlines."""
    text, kind = F.col("geometry.coordinates"), F.col("geometry.type")
    polygon = F.array(F.from_json(text, COORDS.elementType))
    parts = F.when(kind == "Polygon", polygon).otherwise(F.from_json(text, COORDS))
    rings = borders.select("country_code", F.explode(F.flatten(parts)).alias("ring")).where(F.size("ring") > 1)
    ends = F.transform(F.sequence(F.lit(1), F.size("ring") - 1), lambda i: F.concat(F.get("ring", i - 1), F.get("ring", i)))
    edges = rings.select("country_code", F.explode(ends).alias("e"))
    return edges.select("country_code", *(F.get("e", i).alias(name) for i, name in enumerate(("x1", "y1", "x2", "y2"))))


def country_cells(borders: DataFrame, buffer: float = BUFFER, cell: float = CELL) -> DataFrame:
    """cx, cy and ``countries`` of each cell that a country fills, crosses or comes near.

    An entry holds the country_code, whether the cell's south-western corner lies inside, and the
    edges within ``buffer`` of the cell; it has none where the country fills the cell.
    """
    edges = border_edges(borders)
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))

    # The columns that an edge comes near, and in each one the rows beside its stretch there.
    near = edges.withColumn("cx", F.explode(F.sequence(_cell(F.least(x1, x2) - buffer, cell), _cell(F.greatest(x1, x2) + buffer, cell))))
    west = F.greatest(F.least(x1, x2), _line(F.col("cx"), cell) - buffer)
    east = F.least(F.greatest(x1, x2), _line(F.col("cx") + 1, cell) + buffer)
    ends = [F.coalesce(_at(x, x1, y1, x2, y2), y) for x, y in ((west, y1), (east, y2))]
    rows = F.sequence(_cell(F.least(*ends) - buffer, cell), _cell(F.greatest(*ends) + buffer, cell))
    near = near.withColumn("cy", F.explode(rows)).groupBy("country_code", "cx", "cy")
    near = near.agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))

    # Where the southern line of each row enters and leaves the country.
    south = _line(F.col("cy"), cell)
    crossed = edges.withColumn("cy", F.explode(F.sequence(_cell(F.least(y1, y2), cell), _cell(F.greatest(y1, y2), cell))))
    crossed = crossed.where((y1 > south) != (y2 > south)).groupBy("country_code", "cy")
    crossed = crossed.agg(F.sort_array(F.collect_list(_at(south, y1, x1, y2, x2))).alias("xs"))
    spans = F.transform(
        F.sequence(F.lit(0), (F.size("xs") / 2 - 1).cast("int")),
        lambda i: F.struct((_cell(F.get("xs", 2 * i), cell) + 1).alias("first"), _cell(F.get("xs", 2 * i + 1), cell).alias("last")),
    )
    filled = crossed.select("country_code", "cy", F.explode(spans).alias("span")).where("span.first <= span.last")
    filled = filled.select("country_code", F.explode(F.sequence("span.first", "span.last")).alias("cx"), "cy", F.lit(True).alias("inside"))

    both = near.join(filled, ["country_code", "cx", "cy"], "full")
    entry = F.struct("country_code", F.coalesce("inside", F.lit(False)).alias("inside"), "edges")
    return both.groupBy("cx", "cy").agg(F.collect_list(entry).alias("countries"))


def _country(x: Column, y: Column, corner_x: Column, corner_y: Column, buffer: float) -> Column:
    """The country of a point, from the ``countries`` of its cell."""

    def inside(country: Column) -> Column:
        # From the corner up to the point's latitude, then across to the point: each edge on the
        # way is a change of sides.
        def passed(e: Column) -> Column:
            up = _at(corner_x, e["x1"], e["y1"], e["x2"], e["y2"])
            across = _at(y, e["y1"], e["x1"], e["y2"], e["x2"])
            rises = ((e["x1"] > corner_x) != (e["x2"] > corner_x)) & (up > corner_y) & (up <= y)
            runs = ((e["y1"] > y) != (e["y2"] > y)) & (across > corner_x) & (across <= x)
            return F.coalesce(rises, F.lit(False)).cast("int") + F.coalesce(runs, F.lit(False)).cast("int")

        changes = F.aggregate(country["edges"], F.lit(0), lambda n, e: n + passed(e))
        return (country["inside"].cast("int") + F.coalesce(changes, F.lit(0))) % 2 == 1

    def distance(e: Column) -> Column:
        dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
        length = dx * dx + dy * dy
        along = F.when(length > 0, ((x - e["x1"]) * dx + (y - e["y1"]) * dy) / length).otherwise(0.0)
        along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
        return F.hypot(x - e["x1"] - along * dx, y - e["y1"] - along * dy)

    def rank(country: Column) -> Column:
        away = F.when(inside(country), 0.0).otherwise(F.array_min(F.transform(country["edges"], distance)))
        return F.struct(away.alias("away"), country["country_code"].alias("code"))

    return F.array_min(F.filter(F.transform("countries", rank), lambda c: c["away"] <= buffer))["code"]


def assign_country(points: DataFrame, borders: DataFrame, buffer: float = BUFFER, cell: float = CELL) -> DataFrame:
    """Each row of ``points`` (lon, lat and any other columns) with its ``country_code``.

    That is the smallest code among the ``borders`` (country_code, geometry) that hold the point,
    edges included; else the nearest one within ``buffer`` degrees, ties by code; else null, as
    for points without coordinates. Repeated rows stay as many as they are.
    """
    cells = staged(country_cells(borders, buffer, cell), "country-cells")
    x, y = F.col("lon").cast("double"), F.col("lat").cast("double")
    placed = points.drop("country_code").withColumns({"_cx": _cell(x, cell), "_cy": _cell(y, cell)})
    found = placed.join(cells, (F.col("_cx") == F.col("cx")) & (F.col("_cy") == F.col("cy")), "left")
    code = _country(x, y, _line(F.col("cx"), cell), _line(F.col("cy"), cell), buffer)
    return found.select(*(F.col(c) for c in points.columns if c != "country_code"), code.alias("country_code"))
