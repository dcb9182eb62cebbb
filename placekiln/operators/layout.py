"""Spatial layout and set operations on places tables: extent, Hilbert order, zones,
deduplication and diffs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placekiln.functions import geometry as G
from placekiln.functions.tags import strip_space

ZONE_CUTS = (-100.0, -85.0)
ZONE_NAMES = ("west", "central", "east")


def dataset_extent(places: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """One row: smallest and largest lon and lat over rows with both coordinates."""
    both = F.col(lon).isNotNull() & F.col(lat).isNotNull()
    return places.agg(
        F.min(F.when(both, F.col(lon))).alias("xmin"),
        F.max(F.when(both, F.col(lon))).alias("xmax"),
        F.min(F.when(both, F.col(lat))).alias("ymin"),
        F.max(F.when(both, F.col(lat))).alias("ymax"),
    )


def with_hilbert_key(places: DataFrame, lon: str = "lon", lat: str = "lat", extent: DataFrame | None = None) -> DataFrame:
    """Add ``hilbert_key`` of the point on a 65536 x 65536 grid over the dataset extent.

    The extent enters as scalar subqueries, so it is computed once and folded into the plan
    as constants; no cross join and no global window.
    """
    ext = extent if extent is not None else dataset_extent(places, lon, lat)
    xmin, xmax = ext.select("xmin").scalar(), ext.select("xmax").scalar()
    ymin, ymax = ext.select("ymin").scalar(), ext.select("ymax").scalar()
    both = F.col(lon).isNotNull() & F.col(lat).isNotNull()
    cells = places.withColumn("__ix", G.grid_cell(F.col(lon), xmin, xmax)).withColumn("__iy", G.grid_cell(F.col(lat), ymin, ymax))
    # The curve walk is a higher-order function, which may not contain the extent's scalar
    # subqueries: pass the cells through a generator so they arrive as plain columns.
    cells = cells.select(F.expr("inline(array(struct(*)))"))
    keyed = cells.withColumn("hilbert_key", F.when(both, G.hilbert_key(F.col("__ix"), F.col("__iy"))))
    return keyed.drop("__ix", "__iy")


def hilbert_order(places: DataFrame, tie: str, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Rows in ascending (hilbert_key, tie) order, NULL keys last (a range-partitioned sort)."""
    keyed = with_hilbert_key(places, lon, lat)
    return keyed.orderBy(F.col("hilbert_key").asc_nulls_last(), F.col(tie).asc_nulls_last())


def zone(lon: Column, cuts: tuple[float, float] = ZONE_CUTS, names: tuple[str, str, str] = ZONE_NAMES) -> Column:
    """Half-open longitude zone; a point on a cut belongs to the zone east of it."""
    return (
        F.when(lon.isNull(), F.lit(None).cast("string"))
        .when(lon < cuts[0], F.lit(names[0]))
        .when(lon < cuts[1], F.lit(names[1]))
        .otherwise(F.lit(names[2]))
    )


def assign_zones(places: DataFrame, lon: str = "lon") -> DataFrame:
    return places.withColumn("zone", zone(F.col(lon)))


def write_zoned(places: DataFrame, path: str) -> None:
    """Write one folder per zone (``zone=<name>``), so each zone is read and rewritten alone."""
    places.write.mode("errorifexists").partitionBy("zone").parquet(path)


def deduplicate_places(places: DataFrame) -> DataFrame:
    """Collapse places mapped twice: same lower-trimmed name, category and point to 3 decimals.

    Unnamed or uncategorised places group by id alone. The survivor is a relation over a way
    over a node, then the higher confidence, the higher version, the smaller id. A grouped
    ``min_by`` (map-side combined) picks it, so a crowded key never loads one task.
    """
    name, cat = F.col("name"), F.col("category")
    keyed = name.isNotNull() & (name != "") & cat.isNotNull()
    group = [
        F.when(keyed, F.lower(strip_space(name))).alias("__gn"),
        F.when(keyed, cat).alias("__gc"),
        F.when(keyed, F.round(F.col("lon"), 3)).alias("__gx"),
        F.when(keyed, F.round(F.col("lat"), 3)).alias("__gy"),
        F.when(~keyed, F.col("id")).alias("__gi"),
    ]
    idc = F.col("id")
    type_rank = F.when(idc.startswith("osm:relation/"), 0).when(idc.startswith("osm:way/"), 1).otherwise(2)
    order = F.struct(
        type_rank.alias("t"),
        (-F.coalesce(F.col("confidence"), F.lit(float("-inf")))).alias("c"),
        (-F.coalesce(F.col("version"), F.lit(1))).alias("v"),
        idc.alias("i"),
    )
    cols = places.columns
    return (
        places.groupBy(*group)
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("__p"))
        .select(*[F.col(f"__p.{c}").alias(c) for c in cols])
    )


def _comparable(c: Column, dt: T.DataType) -> Column:
    """A form of ``c`` that set operations can compare: maps become key-sorted entry arrays."""
    if isinstance(dt, T.MapType):
        return F.array_sort(F.map_entries(c))
    if isinstance(dt, T.StructType):
        return F.struct(*[_comparable(c[f.name], f.dataType).alias(f.name) for f in dt.fields])
    if isinstance(dt, T.ArrayType) and _has_map(dt.elementType):
        return F.transform(c, lambda e: _comparable(e, dt.elementType))
    return c


def _has_map(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType):
        return True
    if isinstance(dt, T.StructType):
        return any(_has_map(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _has_map(dt.elementType)
    return False


def _digests(rows: DataFrame, columns: list[str], ranges: int) -> DataFrame:
    """``rows`` with ``key``, a form of their ``columns`` that can be compared, and ``range``, to
    which equal rows go."""
    key = F.struct(*(_comparable(F.col(f"`{c}`"), rows.schema[c].dataType).alias(c) for c in columns))
    keyed = rows.select(F.struct(*(f"`{c}`" for c in columns)).alias("row"), key.alias("key")).withColumn("digest", F.xxhash64("key"))
    return keyed.withColumn("range", F.pmod("digest", F.lit(ranges)))


def diff_outputs(a: DataFrame, b: DataFrame, ranges: int = 4096) -> DataFrame:
    """The surplus copies of each row in ``a`` or ``b`` (``side`` a_only or b_only).

    Both sides are first summed up in ``ranges`` digests. Only rows of ranges whose digests differ
    are compared, so proving two equal outputs equal moves none of their rows.
    """
    columns = a.columns
    sides = [_digests(rows, columns, ranges) for rows in (a, b)]
    # Sums of two hashes of each row: equal rows add up alike in any order.
    total = [F.count("*"), *(F.sum(h.cast("decimal(20, 0)")) for h in (F.col("digest"), F.xxhash64(F.lit(1), "key")))]
    sums = [rows.groupBy("range").agg(F.struct(*total).alias(name)) for rows, name in zip(sides, "ab")]
    differing = sums[0].join(sums[1], "range", "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("range")
    # There are at most ``ranges`` of them.
    suspects = [rows.join(F.broadcast(differing), "range", "left_semi") for rows in sides]
    signed = suspects[0].withColumn("n", F.lit(1)).union(suspects[1].withColumn("n", F.lit(-1)))
    surplus = signed.groupBy("key").agg(F.sum("n").alias("n"), F.first("row").alias("row")).where("n <> 0")
    copies = surplus.select(F.when(F.col("n") > 0, "a_only").otherwise("b_only").alias("side"), "row", F.explode(F.sequence(F.lit(1), F.abs("n"))))
    return copies.select("side", "row.*")
