"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of an iterative job, and gives
the optimizer accurate size statistics. Each application uses its own directory, deleted on exit.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
import weakref
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridledger.session import is_local
from gridledger.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_lock = threading.Lock()
_run_folders: dict[tuple[str, str], Folder] = {}
_staged: weakref.WeakKeyDictionary[DataFrame, tuple[Folder, str]] = (
    weakref.WeakKeyDictionary()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not is_local(sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridledger-"))
    return sc.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> Folder:
    with _lock:
        root = get_checkpoint_dir(spark)
        run_key = (spark.sparkContext.applicationId, root)
        if run_key not in _run_folders:
            _run_folders[run_key] = Folder(
                spark, Folder(spark, root).make_temporary("gridledger")
            )
        return _run_folders[run_key]


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return _get_run_folder(spark).child(f"{prefix}-{uuid.uuid4().hex}")


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly materialize ``rows`` to Parquet so they can be reused without recomputation.

    Later filters on the ``partition_by`` columns benefit from partition pruning.
    """
    if rows in _staged and not partition_by:
        return rows
    spark = rows.sparkSession
    folder = _get_run_folder(spark)
    name = folder.claim("stage")
    rows.write.partitionBy(*partition_by).parquet(folder.child(name))
    staged_df = spark.read.schema(rows.schema).parquet(folder.child(name))
    _staged[staged_df] = (folder, name)
    return staged_df


def release_staged_tables(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames the caller staged. They must not be read again."""
    for staged_df in staged_dfs:
        folder, name = _staged.pop(staged_df)
        folder.remove_if_own(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a block, such as one that writes to multiple sinks.

    This is cheaper than staging but retains the lineage, which is used to recompute lost partitions.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
