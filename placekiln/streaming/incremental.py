"""Incremental compile: feature export files read as a stream, staged batch by batch.

Each micro-batch of new files is parsed and staged (the per-row part of the compile) and
appended to a Parquet stage table; the stream's checkpoint records which files are done,
so a stopped or crashed run resumes where it left off and no file is staged twice. The
final places are the stage collapsed to one row per id (as in the batch compile), so the
result does not depend on how the input was split into files or batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekiln.plans import compile as P
from placekiln.sources.features import read_features

LINE_FILE_SCHEMA = "extract_id string, line string"

# Parts of a batch for each core, so that one with many large areas does not hold up the rest.
TASKS_PER_CORE = 2


def stage_stream(
    spark: SparkSession,
    source_dir: str,
    dims: P.Dimensions,
    stage_dir: str,
    checkpoint: str,
    ref_year: int | None = None,
    files_per_batch: int = 1,
    source_format: str = "parquet",
) -> None:
    """Stage every file under ``source_dir`` not yet staged, then stop (``availableNow``).

    ``source_format`` ``parquet`` reads (extract_id, line) files; ``text`` reads raw lines,
    the extract being the file name without extensions.
    """
    if source_format == "text":
        raw = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(source_dir)
        lines = raw.select(
            F.regexp_extract(F.col("_metadata.file_name"), r"^([^.]+)", 1).alias("extract_id"),
            F.col("value").alias("line"),
        )
    else:
        lines = spark.readStream.schema(LINE_FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch id, overwritten on replay: a batch re-run after a failure
        # replaces its own output instead of appending a second copy.
        # A few large files count as many splits, but only those that hold a row group have rows: deal
        # the lines over all cores, or the batch runs in as many tasks as it has files.
        dealt = batch.repartition(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
        staged = P.stage_places(read_features(dealt), dims, ref_year)
        staged.write.mode("overwrite").parquet(f"{stage_dir}/batch_id={batch_id}")

    query = (
        lines.writeStream.foreachBatch(stage_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def finalize_stage(spark: SparkSession, stage_dir: str) -> DataFrame:
    """The places of everything staged so far: one row per id."""
    return P.finalize_places(spark.read.parquet(stage_dir).drop("batch_id"))


def compile_incremental(
    spark: SparkSession,
    source_dir: str,
    relation_lines: DataFrame,
    rules: DataFrame,
    paths: DataFrame,
    extracts: DataFrame,
    stage_dir: str,
    checkpoint: str,
    ref_year: int | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Stage new files of ``source_dir`` and return the places of the whole stage."""
    dims = P.prepare_dimensions(spark, rules, paths, extracts, relation_lines)
    stage_stream(spark, source_dir, dims, stage_dir, checkpoint, ref_year, files_per_batch)
    return finalize_stage(spark, stage_dir)
