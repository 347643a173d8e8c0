"""Spark session configuration, and shared storage paths for job output and intermediate tables."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tablefeed").config(
        map={**SPARK_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` against the cluster's default file system, so Spark and Arrow resolve it the same way."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors and survives executor loss."""
    return get_shared_path(spark, f"{label}-{uuid.uuid4().hex}")


def get_shared_path(spark: SparkSession, name: str) -> str:
    """Return the path of the folder ``name``, shared by all jobs and executors.

    The folder is under ``spark.checkpoint.dir``, which may be unset only in local mode.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file:{_local_root().name}"
    return qualify(spark, f"{root}/{name}")


@functools.cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tablefeed-", ignore_cleanup_errors=True)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use when the input is too small to infer parallelism from."""
    parallelism = spark.sparkContext.defaultParallelism
    return (
        parallelism
        if is_local(spark)
        else max(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply ``settings``, skipping any that the user has already set."""
    defaults = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    return forced_settings(spark, defaults)


@contextmanager
def forced_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` and restore the previous values on exit. A stream keeps the settings it started with."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
