"""Reading newline-delimited GeoJSON feature exports.

Each export line holds one ``Feature`` whose ``properties`` carry the OSM tags plus the
exporter's ``@type``, ``@id``, ``@version`` and ``@timestamp`` attributes. Lines are read
with a declared schema (never inferred), parsed exactly once, and classified as blank,
malformed or feature. Tag values that are JSON numbers, booleans or objects become their
JSON text; JSON nulls are dropped from the map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SEPARATOR = "\u001e"

GEOJSON_LINE_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "geometry",
            T.StructType(
                [T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]
            ),
        ),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("_corrupt", T.StringType()),
    ]
)

FEATURE_COLUMNS = [
    "extract_id", "osm_type", "osm_id", "version", "timestamp", "geometry_type", "coordinates",
    "properties",
]


def clean_line(line: Column) -> Column:
    """Drop every record separator and trim white space at both ends."""
    return F.btrim(F.replace(line, F.lit(RECORD_SEPARATOR), F.lit("")), F.lit(" \t\n\x0b\f\r"))


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse each line once and tag it ``blank``, ``malformed`` or ``feature``.

    Returns the input columns plus ``status``, ``text`` (the cleaned line) and the parsed
    feature columns (NULL unless ``status = 'feature'``).
    """
    text = clean_line(F.col(line_col))
    parsed = F.from_json(
        text, GEOJSON_LINE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    )
    # inline(array(...)) is a generator: the parse cannot be copied into later filters.
    staged = lines.select(
        "*", F.inline(F.array(F.struct(text.alias("text"), parsed.alias("j"))))
    )
    is_blank = F.col("text") == ""
    is_feature = F.col("j._corrupt").isNull() & (F.col("j.type") == "Feature")
    props = F.map_filter(F.col("j.properties"), lambda k, v: v.isNotNull())
    feature = F.col("status") == "feature"
    return (
        staged.withColumn(
            "status",
            F.when(is_blank, "blank").when(is_feature, "feature").otherwise("malformed"),
        )
        .withColumn("properties", F.when(feature, props))
        .withColumn("osm_type", F.col("properties").getItem("@type"))
        .withColumn("osm_id", F.col("properties").getItem("@id").try_cast("bigint"))
        .withColumn("version", F.col("properties").getItem("@version").try_cast("int"))
        .withColumn("timestamp", F.col("properties").getItem("@timestamp").try_cast("bigint"))
        .withColumn("geometry_type", F.when(feature, F.col("j.geometry.type")))
        .withColumn("coordinates", F.when(feature, F.col("j.geometry.coordinates")))
        .drop("j")
    )


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a small input over all cores when it arrives in fewer splits than cores.

    Large inputs already come in many splits and are left alone (no extra shuffle)."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_features(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed features from a table of export lines (``extract_id``, ``line``), with the columns
    of ``lines`` that ``keep`` names."""
    return classify_lines(spread(lines)).filter(F.col("status") == "feature").select(*FEATURE_COLUMNS, *keep)


def sort_lines(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Parse every line once and write features and malformed lines to a new table at ``path``.

    Returns the features, the malformed lines (``extract_id`` and their ``text``) and how many
    lines were read, skipped (blank), quarantined (malformed) and kept.
    """
    counts = Observation()
    status = F.col("status")
    sorted_lines = classify_lines(spread(lines)).observe(
        counts,
        F.count("*").alias("read"),
        F.count_if(status == "blank").alias("skipped"),
        F.count_if(status == "malformed").alias("quarantined"),
        F.count_if(status == "feature").alias("kept"),
    )
    text = F.when(status == "malformed", F.col("line")).alias("text")
    rows = sorted_lines.filter(status != "blank").select(*FEATURE_COLUMNS, text, "status")
    rows.write.partitionBy("status").parquet(path)
    written = lines.sparkSession.read.schema(rows.schema).parquet(path)
    features = written.filter(status == "feature").select(*FEATURE_COLUMNS)
    return features, written.filter(status == "malformed").select("extract_id", "text"), counts.get


def read_feature_files(spark: SparkSession, path: str, extract_id: str | Column | None = None) -> DataFrame:
    """Export lines from text files (one GeoJSON feature per line, optionally compressed).

    ``extract_id`` names the extract; by default it is the file name without its extensions.
    """
    raw = spark.read.text(path).withColumnRenamed("value", "line")
    if extract_id is None:
        eid = F.regexp_extract(F.col("_metadata.file_name"), r"^([^.]+)", 1)
    elif isinstance(extract_id, str):
        eid = F.lit(extract_id)
    else:
        eid = extract_id
    return raw.select(eid.alias("extract_id"), "line")
