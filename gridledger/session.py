"""Spark session configuration and concurrent execution of independent Spark actions."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Avoid whole-stage codegen for wide rows. The fused method is too large for the JVM to
# JIT-compile, which makes a scan of the history's sixty columns several times slower.
WIDE_ROW_SETTINGS = {
    "spark.sql.codegen.maxFields": "40",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Tuning for sessions created by this library.
SESSION_SETTINGS = {
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **WIDE_ROW_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Additional tuning for local mode. Without Hadoop's native library, Spark's default checkpoint
# file manager spawns a process for every file rename.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def is_local(master: str) -> bool:
    """Return whether the master URL specifies single-process local mode."""
    return master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. If omitted, ``master`` comes from ``spark-submit``."""
    builder = SparkSession.builder.appName("gridledger")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if is_local(spark.sparkContext.master):
        set_default_configs(spark, LOCAL_SETTINGS)
    return spark


def set_default_configs(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply ``settings`` to the session without overriding explicitly set values."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def tuned_for_wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``WIDE_ROW_SETTINGS`` that are not already set on the session.

    The original configuration is restored on exit.
    """
    unset_keys = [key for key in WIDE_ROW_SETTINGS if spark.conf.get(key, None) is None]
    set_default_configs(spark, WIDE_ROW_SETTINGS)
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to use idle cores, and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
