"""The incremental compile, stopped and taken up again."""

from __future__ import annotations

from pyspark.sql import functions as F

from placekiln.plans import jobs
from placekiln.plans.compile import prepare_dimensions
from placekiln.streaming.incremental import compile_incremental, stage_stream
from placekiln.tables import load


def test_a_resumed_compile_equals_a_whole_one(spark, tiny, tmp_path):
    tables = [load(spark, tiny, name) for name in ("relation_lines", "category_rules", "category_paths", "extracts")]
    lines = load(spark, tiny, "feature_lines").select("extract_id", "line").withColumn("part", F.abs(F.hash("line")) % 2)
    source, state = str(tmp_path / "source"), {"stage_dir": str(tmp_path / "stage"), "checkpoint": str(tmp_path / "checkpoint")}
    found = []
    for part in (0, 1, None):
        # The last run meets no new file.
        if part is not None:
            lines.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(source)
        found.append(compile_incremental(spark, source, *tables, **state, ref_year=2026).select("id", "version", "confidence", "categories.primary"))
        found[-1] = sorted(map(tuple, found[-1].collect()))
    whole = jobs.compile_places(spark, tiny, 2026).select("id", "version", "confidence", "categories.primary")
    assert len(found[0]) < len(found[1]) and found[1] == found[2] == sorted(map(tuple, whole.collect()))


def test_a_batch_of_one_file_is_compiled_in_several_tasks(spark, tiny, tmp_path):
    source, stage = str(tmp_path / "source"), str(tmp_path / "stage")
    tables = [load(spark, tiny, name) for name in ("category_rules", "category_paths", "extracts", "relation_lines")]
    load(spark, tiny, "feature_lines").select("extract_id", "line").coalesce(1).write.parquet(source)
    dims = prepare_dimensions(spark, *tables)
    # The file counts as many splits, as a large one does, but its rows lie in a single row group.
    splits = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in splits}
    try:
        for name, value in splits.items():
            spark.conf.set(name, value)
        stage_stream(spark, source, dims, stage, str(tmp_path / "checkpoint"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    written = spark.read.parquet(stage).groupBy(F.input_file_name()).count().collect()
    assert len(written) >= spark.sparkContext.defaultParallelism
    assert max(row["count"] for row in written) < sum(row["count"] for row in written) / 2
