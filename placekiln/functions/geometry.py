"""Geometry on coordinate arrays.

Geometries travel as ``coords``: ``array<array<array<array<double>>>>`` (part, ring, vertex,
``[lon, lat]``). Points are one part with one ring of one vertex; lines one part with one
ring. Parsing, closure tests, equal-area footprints and Hilbert keys are native Spark
expressions. Ring validity (self-crossings, holes, overlapping parts) and the point on the
surface of a polygon need a search over segments, which runs in an Arrow-batched UDF with
NumPy: all short rings of a batch in one pass; long rings, and how the rings of a polygon lie to each
other, one polygon at a time and in memory proportional to its vertices.
"""

from __future__ import annotations

import math
import struct
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Ship this module's code with its UDFs, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COORDS = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))
_VERTEX = T.ArrayType(T.DoubleType())
_LINE = T.ArrayType(_VERTEX)
_POLY = T.ArrayType(_LINE)

# WGS84 ellipsoid.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563


def parse_coords(geometry_type: Column, coordinates: Column) -> Column:
    """GeoJSON coordinates text to ``coords`` for Point, LineString, Polygon and MultiPolygon."""
    return (
        F.when(geometry_type == "Point", F.array(F.array(F.array(F.from_json(coordinates, _VERTEX)))))
        .when(geometry_type == "LineString", F.array(F.array(F.from_json(coordinates, _LINE))))
        .when(geometry_type == "Polygon", F.array(F.from_json(coordinates, _POLY)))
        .when(geometry_type == "MultiPolygon", F.from_json(coordinates, COORDS))
    )


def _q(lat_rad: Column) -> Column:
    e2 = WGS84_F * (2 - WGS84_F)
    e = math.sqrt(e2)
    s = F.sin(lat_rad)
    return (1 - e2) * (s / (1 - e2 * s * s) - F.log((1 - e * s) / (1 + e * s)) / (2 * e))


def _project(v: Column) -> Column:
    return F.struct(
        (F.lit(WGS84_A) * F.radians(F.get(v, 0))).alias("x"),
        (F.lit(WGS84_A) * _q(F.radians(F.get(v, 1))) / 2).alias("y"),
    )


def _ring_area(pr: Column) -> Column:
    n = F.size(pr)
    x0, y0 = F.get(pr, 0)["x"], F.get(pr, 0)["y"]

    def step(acc, i):
        a, b = F.get(pr, i), F.get(pr, (i + 1) % n)
        return acc + (a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0)

    twice = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), step)
    return F.when(n < 3, F.lit(0.0)).otherwise(F.abs(twice) / 2)


def area_m2(coords: Column) -> Column:
    """Footprint in square metres on the cylindrical equal-area projection of the WGS84 ellipsoid.

    x = a*lon, y = a*q(lat)/2 (radians). Each ring's absolute shoelace area is taken as closed;
    holes are subtracted from their part's outer ring; the sum is rounded to an integer.
    """
    projected = F.transform(coords, lambda part: F.transform(part, lambda ring: F.transform(ring, _project)))
    part_areas = F.transform(projected, lambda part: F.transform(part, _ring_area))

    def add_part(acc, pa):
        holes = F.aggregate(F.slice(pa, 2, F.greatest(F.size(pa) - 1, F.lit(0))), F.lit(0.0), lambda s, v: s + v)
        return acc + F.when(F.size(pa) == 0, F.lit(0.0)).otherwise(F.get(pa, 0) - holes)

    return F.round(F.aggregate(part_areas, F.lit(0.0), add_part)).cast("long")


def ring_is_closed(ring: Column) -> Column:
    return F.get(ring, 0) == F.get(ring, F.size(ring) - 1)


def _finite(v: Column) -> Column:
    x, y = F.get(v, 0), F.get(v, 1)
    return (F.size(v) == 2) & x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y) & (F.abs(x) != float("inf")) & (F.abs(y) != float("inf"))


def point_is_valid(coords: Column) -> Column:
    return F.coalesce(_finite(coords[0][0][0]), F.lit(False))


def line_is_valid(coords: Column) -> Column:
    ring = coords[0][0]
    all_finite = F.forall(ring, _finite)
    return F.coalesce(all_finite & (F.size(F.array_distinct(ring)) >= 2), F.lit(False))


def hilbert_key(ix: Column, iy: Column, order: int = 16) -> Column:
    """Index of cell (ix, iy) on the 2^order by 2^order Hilbert curve (classic xy2d).

    The per-level loop is one ``aggregate`` over the levels, so the expression stays linear
    in ``order``.
    """
    n = 1 << order
    levels = F.array(*[F.lit(1 << k).cast("long") for k in range(order - 1, -1, -1)])
    init = F.struct(ix.cast("long").alias("x"), iy.cast("long").alias("y"), F.lit(0).cast("long").alias("d"))

    def step(st, s):
        x, y, d = st["x"], st["y"], st["d"]
        rx = (x.bitwiseAND(s) > 0).cast("long")
        ry = (y.bitwiseAND(s) > 0).cast("long")
        flip = (ry == 0) & (rx == 1)
        fx = F.when(flip, F.lit(n - 1) - x).otherwise(x)
        fy = F.when(flip, F.lit(n - 1) - y).otherwise(y)
        return F.struct(
            F.when(ry == 0, fy).otherwise(fx).alias("x"),
            F.when(ry == 0, fx).otherwise(fy).alias("y"),
            (d + s * s * (rx * 3).bitwiseXOR(ry)).alias("d"),
        )

    return F.when(ix.isNotNull() & iy.isNotNull(), F.aggregate(levels, init, step)["d"])


def grid_cell(v: Column, lo: Column, hi: Column, cells: int = 65536) -> Column:
    """floor(cells * (v - lo) / (hi - lo)) capped at cells - 1; 0 for a zero-width extent."""
    width = hi - lo
    cell = F.least(F.floor(F.lit(float(cells)) * (v - lo) / width), F.lit(cells - 1))
    return F.when(v.isNull(), F.lit(None)).when(width == 0, F.lit(0)).otherwise(cell).cast("long")


# ------------------------------------------------------------------ polygon checks (NumPy)

# Boxes that are compared each with each before the search descends into smaller ones.
TOP_BOXES = 32
# Pairs of boxes that are looked at together, which bounds the memory of a check.
PAIR_BLOCK = 1 << 16
# Rings of at most so many vertices are checked together.
SHORT_RING = 64


def _segments(ring: np.ndarray) -> np.ndarray:
    return np.hstack([ring[:-1], ring[1:]])


def _box_levels(segments: np.ndarray) -> list[np.ndarray]:
    """The boxes of single segments, of two in a row, of four and so on, as low x, low y, -high x, -high y."""
    low, high = np.minimum(segments[:, :2], segments[:, 2:]), np.maximum(segments[:, :2], segments[:, 2:])
    levels = [np.hstack([low, -high])]
    while len(levels[-1]) > TOP_BOXES:
        levels.append(np.minimum.reduceat(levels[-1], np.arange(0, len(levels[-1]), 2), axis=0))
    return levels


def near_segments(a: np.ndarray, b: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the segments of ``a`` and ``b`` whose boxes meet, a block at a time.

    Without ``b``, the pairs within ``a``, each once. Neighbours in a ring lie close together, so
    boxes around longer and longer runs of segments rule most pairs out early.
    """
    levels_a = _box_levels(a)
    levels_b = levels_a if b is None else _box_levels(b)
    tops = np.indices((len(levels_a[-1]), len(levels_b[-1]))).reshape(2, -1)
    waiting = [(len(levels_a) - 1, len(levels_b) - 1, *tops)]
    while waiting:
        level_a, level_b, i, j = waiting.pop()
        x, y = levels_a[level_a][i], levels_b[level_b][j]
        meet = (x[:, :2] <= -y[:, 2:]).all(axis=1) & (y[:, :2] <= -x[:, 2:]).all(axis=1)
        if b is None:
            meet &= i <= j if level_a else i < j
        i, j = i[meet], j[meet]
        if level_a == level_b == 0:
            yield i, j
            continue
        split_a, split_b = level_a >= level_b, level_b >= level_a
        if split_a:
            i, j, level_a = np.concatenate([2 * i, 2 * i + 1]), np.tile(j, 2), level_a - 1
        if split_b:
            i, j, level_b = np.tile(i, 2), np.concatenate([2 * j, 2 * j + 1]), level_b - 1
        there = (i < len(levels_a[level_a])) & (j < len(levels_b[level_b]))
        i, j = i[there], j[there]
        waiting += [(level_a, level_b, i[at : at + PAIR_BLOCK], j[at : at + PAIR_BLOCK]) for at in range(0, len(i), PAIR_BLOCK)]


def _turn(segment: np.ndarray, point: np.ndarray) -> np.ndarray:
    """1 where a point lies left of its segment, -1 right of it, 0 in line with it."""
    (ax, ay, bx, by), (px, py) = segment.T, point.T
    return np.sign((bx - ax) * (py - ay) - (by - ay) * (px - ax))


def _within(segment: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Whether a point lies in the box of its segment."""
    a, b = segment[:, :2], segment[:, 2:]
    return ((np.minimum(a, b) <= point) & (point <= np.maximum(a, b))).all(axis=1)


def _meetings(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """How each segment of ``a`` meets the one of ``b`` beside it: whether they cross or share a
    stretch, and whether b's start, b's end, a's start, a's end lies on the other."""
    ends = [(a, b[:, :2]), (a, b[:, 2:]), (b, a[:, :2]), (b, a[:, 2:])]
    turns = [_turn(*pair) for pair in ends]
    cross = (turns[0] * turns[1] < 0) & (turns[2] * turns[3] < 0)
    low = np.maximum(np.minimum(a[:, :2], a[:, 2:]), np.minimum(b[:, :2], b[:, 2:]))
    high = np.minimum(np.maximum(a[:, :2], a[:, 2:]), np.maximum(b[:, :2], b[:, 2:]))
    shared = (turns[0] == 0) & (turns[1] == 0) & (low <= high).all(axis=1) & (low < high).any(axis=1)
    return cross | shared, [(turn == 0) & _within(*pair) for turn, pair in zip(turns, ends)]


def planar_ring_area(ring: np.ndarray) -> float:
    """The area of a closed ring in square units, negative for a clockwise one."""
    x = ring[:, 0] - ring[0, 0]
    y = ring[:, 1] - ring[0, 1]
    return 0.5 * float(np.dot(x, np.roll(y, -1)) - np.dot(np.roll(x, -1), y))


def point_side(point: np.ndarray, segments: np.ndarray) -> int:
    """1 inside a ring, 0 on it, -1 outside (even-odd rule)."""
    points = np.broadcast_to(point, (len(segments), 2))
    if ((_turn(segments, points) == 0) & _within(segments, points)).any():
        return 0
    x1, y1, x2, y2 = segments[(segments[:, 1] > point[1]) != (segments[:, 3] > point[1])].T
    crossings = np.count_nonzero(point[0] < x1 + (point[1] - y1) * (x2 - x1) / (y2 - y1))
    return 1 if crossings % 2 else -1


def _clean_ring(ring: np.ndarray) -> np.ndarray:
    keep = np.ones(len(ring), dtype=bool)
    keep[1:] = np.any(ring[1:] != ring[:-1], axis=1)
    return ring[keep]


def ring_valid(ring: np.ndarray) -> bool:
    """Closed, at least four vertices, an area, and no contact with itself."""
    if len(ring) < 4 or not np.isfinite(ring).all() or not np.array_equal(ring[0], ring[-1]):
        return False
    ring = _clean_ring(ring)
    if len(ring) < 4 or planar_ring_area(ring) == 0.0:
        return False
    segments = _segments(ring)
    for i, j in near_segments(segments):
        bad, touches = _meetings(segments[i], segments[j])
        follows = (j == i + 1) | ((i == 0) & (j == len(segments) - 1))
        if (bad | (np.any(touches, axis=0) & ~follows)).any():
            return False
    return True


def ring_side(ring: np.ndarray, other: np.ndarray) -> int:
    """1 for a ring inside another, -1 outside, 0 where they cross or share a stretch.

    They may touch in single points. Between two such points a ring stays on one side, so one
    point of each stretch beside a contact decides.
    """
    own, others = _segments(ring), _segments(other)
    cuts: dict[int, list[np.ndarray]] = {}
    for i, j in near_segments(own, others):
        bad, touches = _meetings(own[i], others[j])
        if bad.any():
            return 0
        for at in np.flatnonzero(np.any(touches, axis=0)).tolist():
            found = cuts.setdefault(int(i[at]), [own[i[at], :2], own[i[at], 2:]])
            found += [others[j[at], 2 * end : 2 * end + 2] for end in (0, 1) if touches[end][at]]
    tried = [] if cuts else [ring[0]]
    for points in cuts.values():
        ordered = np.unique(points, axis=0)  # by x, then y: their order along the segment
        tried += list((ordered[1:] + ordered[:-1]) / 2)
    sides = {point_side(point, others) for point in tried} - {0}
    return sides.pop() if len(sides) == 1 else 0


def _near_rings(rings: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """The pairs of rings whose boxes meet."""
    if len(rings) > 1:
        for i, j in near_segments(np.array([np.concatenate([r.min(axis=0), r.max(axis=0)]) for r in rings])):
            yield from zip(i.tolist(), j.tolist())


def _apart(a: list[np.ndarray], b: list[np.ndarray]) -> bool:
    """Whether two parts share no area: side by side, or one in a hole of the other."""
    if ring_side(a[0], b[0]) == ring_side(b[0], a[0]) == -1:
        return True
    return any(ring_side(a[0], hole) == 1 for hole in b[1:]) or any(ring_side(b[0], hole) == 1 for hole in a[1:])


def polygon_valid(parts: list[list[np.ndarray]]) -> bool:
    """Validity of a polygon or multipolygon, without repair: sound rings, holes inside their outer
    ring, and no area shared by two holes or two parts. Rings may touch in single points."""
    return bool(parts) and all(parts) and all(ring_valid(ring) for part in parts for ring in part) and rings_agree(parts)


def rings_agree(parts: list[list[np.ndarray]]) -> bool:
    """Whether sound rings make a valid polygon or multipolygon together."""
    parts = [[_clean_ring(ring) for ring in part] for part in parts]
    for outer, *holes in parts:
        if any(ring_side(hole, outer) != 1 for hole in holes):
            return False
        if not all(_apart([holes[i]], [holes[j]]) for i, j in _near_rings(holes)):
            return False
    return all(_apart(parts[i], parts[j]) for i, j in _near_rings([part[0] for part in parts]))


def surface_point(parts: list[list[np.ndarray]]) -> tuple[float, float]:
    """A point inside the largest part: the middle of the widest interior span on a
    horizontal line near mid-height that passes through no vertex."""
    best = None
    for rings in parts:
        if not rings or len(rings[0]) == 0:
            continue
        a = abs(planar_ring_area(rings[0])) if len(rings[0]) >= 3 else 0.0
        if best is None or a > best[0]:
            best = (a, rings)
    if best is None:
        return (float("nan"), float("nan"))
    rings = best[1]
    outer = rings[0]
    ys = np.unique(np.concatenate([r[:, 1] for r in rings]))
    ymid = (outer[:, 1].min() + outer[:, 1].max()) / 2.0
    if len(ys) >= 2:
        k = np.searchsorted(ys, ymid)
        if k <= 0:
            k = 1
        if k >= len(ys):
            k = len(ys) - 1
        lo, hi = ys[k - 1], ys[k]
        if ymid == lo or ymid == hi or not (lo < ymid < hi):
            ymid = (lo + hi) / 2.0
    xs = []
    for r in rings:
        x1, y1, x2, y2 = r[:-1, 0], r[:-1, 1], r[1:, 0], r[1:, 1]
        cond = (y1 > ymid) != (y2 > ymid)
        with np.errstate(divide="ignore", invalid="ignore"):
            xi = x1[cond] + (ymid - y1[cond]) * (x2[cond] - x1[cond]) / (y2[cond] - y1[cond])
        xs.append(xi)
    xs = np.sort(np.concatenate(xs)) if xs else np.array([])
    if len(xs) >= 2:
        widths = xs[1::2][: len(xs) // 2] - xs[0::2][: len(xs) // 2]
        i = int(np.argmax(widths))
        if widths[i] > 0:
            return (float((xs[2 * i] + xs[2 * i + 1]) / 2.0), float(ymid))
    v = outer[0]
    return (float(v[0]), float(v[1]))


POLYGON_RESULT = T.StructType(
    [T.StructField("valid", T.BooleanType()), T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
)


def check_simple_rings(rings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Validity of many short rings, and a point on the surface of each as a polygon of its own.

    ``rings`` (ring, vertex, axis) holds rings of equal length without repeated neighbours.
    The answers are those of ``ring_valid`` and ``surface_point``, for all rings at once.
    """
    count, vertices, _ = rings.shape
    points = np.full((count, 2), np.nan)
    closed = (rings[:, 0] == rings[:, -1]).all(axis=1) & np.isfinite(rings).all(axis=(1, 2))
    if vertices < 4:
        return np.zeros(count, bool), points
    x, y = np.moveaxis(np.where(closed[:, None, None], rings, 0.0), 2, 0)
    own = x - x[:, :1], y - y[:, :1]
    area = (own[0] * np.roll(own[1], -1, axis=1) - np.roll(own[0], -1, axis=1) * own[1]).sum(axis=1)

    segments = np.concatenate([rings[:, :-1], rings[:, 1:]], axis=2)
    i, j = np.triu_indices(vertices - 1, 1)
    with np.errstate(invalid="ignore"):
        bad, touches = _meetings(segments[:, i].reshape(-1, 4), segments[:, j].reshape(-1, 4))
    follows = (j == i + 1) | ((i == 0) & (j == vertices - 2))
    met = (bad | np.any(touches, axis=0) & ~np.tile(follows, count)).reshape(count, -1).any(axis=1)
    valid = closed & (area != 0) & ~met

    # The widest span inside the ring, on a level line between two neighbouring vertex heights.
    level = (y.min(axis=1) + y.max(axis=1)) / 2
    below = np.where(y < level[:, None], y, -np.inf).max(axis=1)
    above = np.where(y >= level[:, None], y, np.inf).min(axis=1)
    with np.errstate(invalid="ignore", divide="ignore"):
        level = np.where(level == above, (below + above) / 2, level)[:, None]
        crossed = (y[:, :-1] > level) != (y[:, 1:] > level)
        at = x[:, :-1] + (level - y[:, :-1]) * (x[:, 1:] - x[:, :-1]) / (y[:, 1:] - y[:, :-1])
        at = np.sort(np.where(crossed, at, np.inf), axis=1)[:, : (vertices - 1) // 2 * 2].reshape(count, -1, 2)
        widths = np.nan_to_num(at[:, :, 1] - at[:, :, 0], nan=-1.0)
    widest = at[np.arange(count), widths.argmax(axis=1)]
    points[valid] = np.column_stack([widest.sum(axis=1) / 2, level[:, 0]])[valid]
    return valid, points


class CoordinateBatch:
    """The coordinates of an Arrow batch: offsets of parts, rings and vertices into one array."""

    def __init__(self, coords: pa.Array):
        if isinstance(coords, pa.ChunkedArray):
            coords = coords.combine_chunks()
        self.there = coords.is_valid().to_numpy(zero_copy_only=False)
        self.parts, rings = coords.offsets.to_numpy(), coords.values
        self.rings, vertices = rings.offsets.to_numpy(), rings.values
        self.vertices, numbers = vertices.offsets.to_numpy(), vertices.values
        ends, flat = numbers.offsets.to_numpy(), numbers.values.to_numpy(zero_copy_only=False).astype(float, copy=False)
        # A vertex that is not two numbers makes its ring invalid.
        self.xy = np.full((len(ends) - 1, 2), np.nan)
        pairs = np.flatnonzero(np.diff(ends) == 2)
        self.xy[pairs] = flat[ends[pairs, None] + [0, 1]]

    def row(self, i: int) -> list[list[np.ndarray]] | None:
        """The parts of a row, each a list of rings; None for a null."""
        if not self.there[i]:
            return None
        parts = range(self.parts[i], self.parts[i + 1])
        return [[self.xy[self.vertices[r] : self.vertices[r + 1]] for r in range(self.rings[p], self.rings[p + 1])] for p in parts]

    def short_rings(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rings of at most ``longest`` vertices without repeated neighbours, with their positions
        among all rings: blocks of equal length and of about ``PAIR_BLOCK`` pairs of segments."""
        lengths = np.diff(self.vertices)
        for length in np.unique(lengths[(lengths > 0) & (lengths <= longest)]).tolist():
            found = np.flatnonzero(lengths == length)
            rings = self.xy[self.vertices[found, None] + np.arange(length)]
            plain = (rings[:, 1:] != rings[:, :-1]).any(axis=2).all(axis=1)
            found, rings, step = found[plain], rings[plain], max(1, 2 * PAIR_BLOCK // length**2)
            yield from ((found[at : at + step], rings[at : at + step]) for at in range(0, len(found), step))


@F.arrow_udf(POLYGON_RESULT)
def polygon_check(coords: pa.Array) -> pa.Array:
    """Validity and a point on the surface for each polygon or multipolygon (Arrow batches)."""
    batch = CoordinateBatch(coords)
    count = len(batch.vertices) - 1
    checked, sound, inside = np.zeros(count, bool), np.zeros(count, bool), np.full((count, 2), np.nan)
    for at, rings in batch.short_rings(SHORT_RING):
        checked[at] = True
        sound[at], inside[at] = check_simple_rings(rings)

    valid, points = np.zeros(len(coords), bool), np.full((len(coords), 2), np.nan)
    starts, ends = batch.rings[batch.parts[:-1]], batch.rings[batch.parts[1:]]
    alone = np.flatnonzero(batch.there & (ends - starts == 1) & (np.diff(batch.parts) == 1))
    alone = alone[checked[starts[alone]]]
    valid[alone], points[alone] = sound[starts[alone]], inside[starts[alone]]
    waiting = batch.there.copy()
    waiting[alone] = False
    for i in np.flatnonzero(waiting).tolist():
        first, last = starts[i], ends[i]
        if (checked[first:last] & ~sound[first:last]).any():
            continue
        parts = batch.row(i)
        rest = [ring for ring, done in zip((ring for part in parts for ring in part), checked[first:last]) if not done]
        if parts and all(parts) and all(map(ring_valid, rest)) and rings_agree(parts):
            valid[i], points[i] = True, surface_point(parts)
    lon, lat = (pa.array(axis, pa.float64(), mask=~valid) for axis in points.T)
    return pa.StructArray.from_arrays([pa.array(valid), lon, lat], names=["valid", "lon", "lat"])


_POINT_WKB = np.dtype([("order", "u1"), ("kind", "<u4"), ("x", "<f8"), ("y", "<f8")])


@F.arrow_udf(T.BinaryType())
def point_wkb(lon: pa.Array, lat: pa.Array) -> pa.Array:
    """Little-endian WKB of 2D points; null where a coordinate is missing or not a number."""
    points = np.ones(len(lon), _POINT_WKB)
    points["x"], points["y"] = (axis.to_numpy(zero_copy_only=False) for axis in (lon, lat))
    there = ~(np.isnan(points["x"]) | np.isnan(points["y"]))
    written = pa.Array.from_buffers(pa.binary(_POINT_WKB.itemsize), len(points), [None, pa.py_buffer(points.tobytes())])
    return pc.if_else(pa.array(there), written.cast(pa.binary()), pa.scalar(None, pa.binary()))


@F.arrow_udf(T.BinaryType())
def polygon_wkb(coords: pa.Array) -> pa.Array:
    """Little-endian WKB of polygons (one part) or multipolygons (several parts)."""

    def polygon(rings: list[np.ndarray]) -> bytes:
        points = (struct.pack("<I", len(ring)) + ring.astype("<f8").tobytes() for ring in rings)
        return struct.pack("<BII", 1, 3, len(rings)) + b"".join(points)

    written = []
    batch = CoordinateBatch(coords)
    for parts in map(batch.row, range(len(coords))):
        if not parts:
            written.append(None)
        elif len(parts) == 1:
            written.append(polygon(parts[0]))
        else:
            written.append(struct.pack("<BII", 1, 6, len(parts)) + b"".join(map(polygon, parts)))
    return pa.array(written, pa.binary())
