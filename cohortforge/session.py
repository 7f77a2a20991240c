"""Spark session setup, shared storage for executors, and concurrent job submission."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Whole-stage codegen on full registry rows produces methods that the JVM JIT-compiles late or never, which is up to
# ten times slower. Wide operators fall back to regular codegen; narrow ones still use whole-stage codegen.
WIDE_ROW_SETTINGS = {
    "spark.sql.codegen.maxFields": "24",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# These settings do not affect results, and no job leaves them set on a caller-provided session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Split skewed join partitions even if an aggregation follows the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **WIDE_ROW_SETTINGS,
    # A job generates more classes than fit in Spark's default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_spark_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("cohortforge").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def wide_row_codegen(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit codegen so that methods for full registry rows are small enough to JIT-compile."""
    return unless_set(spark, WIDE_ROW_SETTINGS)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a one-machine session may do without the setting. It gets a temporary folder, which goes when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="cohortforge-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        shared_dir = temp_dir.name
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location. Supports any URI scheme Spark can write to."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


@contextmanager
def scratch_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Write ``frame`` to a temporary directory in shared storage, yield the stored copy, and delete it on exit."""
    spark = frame.sparkSession
    scratch_dir = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    frame.write.parquet(scratch_dir)
    try:
        yield spark.read.schema(frame.schema).parquet(scratch_dir)
    finally:
        fs, path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(path, True)


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage so that it is computed once and survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def run_concurrently(
    spark: SparkSession, *tasks: Callable[[], Any], at_once: int = 16
) -> list[Any]:
    """Run independent Spark jobs concurrently so that one job's stragglers do not leave the cluster idle."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
