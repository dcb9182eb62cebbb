"""Session helpers: a configured local session for tests and scripts, and the shared checkpoint folder."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession


# Rows per Arrow batch sent to the polygon checks. Area features can carry thousands of
# vertices each, so batches are kept short to bound the memory one task holds.
ARROW_BATCH_ROWS = 1000

# Spark's setting to delete a query's shuffle files when the query ends, not when the driver next
# collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The JVM only interprets methods of over 8,000 bytes. Steps with many derived columns make longer
# ones; under this limit Spark splits them into methods that the JVM compiles.
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
STAGING = {SHUFFLE_CLEANUP: "true", METHOD_LIMIT: "8000"}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "placekiln",
    driver_memory: str = "8g",
) -> SparkSession:
    """Return a session with UTC time, AQE and Arrow on, short Arrow batches, and the web UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_BATCH_ROWS))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A purely local session that names none gets a temporary folder. On a cluster that would
    be a folder of one machine, which the others cannot read, so there the setting is required.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            folder = tempfile.mkdtemp(prefix="placekiln-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir().rstrip("/")


def shared_uri(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI, resolved as Spark resolves it: a path without a scheme lies on the
    cluster's default file system, not on the disk of whichever machine opens it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(target).toString()
    return re.sub("^file:/(?!/)", "file:///", uri)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the checkpoint folder for an intermediate table of this run.

    The table lives as long as the Python process, since results read from it are lazy; it is
    removed when the process ends.
    """
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    atexit.register(_remove, spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), path)
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back: later steps start from files that
    outlive any executor. The shuffle files behind the table are deleted once it is written."""
    path, conf = scratch_path(df.sparkSession, name), df.sparkSession.conf
    before = {name: conf.get(name) for name in STAGING}
    try:
        for name, value in STAGING.items():
            conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            conf.set(name, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove(jvm, conf, path: str) -> None:
    """Delete a scratch table of this run; a JVM that has already ended leaves it behind."""
    try:
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(conf).delete(target, True)
    except (Py4JError, OSError):
        pass
