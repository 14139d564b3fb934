"""Deduplicate a table and sort it for storage in a single shuffle.

Sorting after deduplication shuffles every wide row twice. Range partitioning first lets rows be
deduplicated within their partition. That would send a skewed key to one task, so only rows with
skewed keys are shuffled twice. Larger tables get more partitions rather than larger ones. The
results are written as sorted files with non-overlapping key ranges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.operators.latest import current_versions, latest_by_key
from gridledger.operators.skew import find_skewed_groups, get_shuffle_partitions

# Session config: approximate number of rows of a large table that each task sorts.
RANGE_SETTING = "spark.gridledger.rowsPerRange"
DEFAULT_RANGE_ROWS = 250_000

# An idempotent function that reduces the rows of each key.
_Reducer = Callable[[DataFrame], DataFrame]


def _range_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range partition by ``keys``, using the session's partition count or more if needed."""
    rows_per_partition = int(
        df.sparkSession.conf.get(RANGE_SETTING, str(DEFAULT_RANGE_ROWS))
    )
    num_partitions = math.ceil(df.count() / rows_per_partition)
    if num_partitions > get_shuffle_partitions(df):
        return df.repartitionByRange(num_partitions, *keys)
    # Omit the partition count so that AQE can coalesce small partitions.
    return df.repartitionByRange(*keys)


def _reduce_skewed_keys(
    df: DataFrame, keys: Sequence[str], reducer: _Reducer
) -> DataFrame:
    """Apply ``reducer`` to rows with skewed keys and pass the rest through without a shuffle."""
    if skew := find_skewed_groups(df, keys):
        return df.where(~skew.has_row).union(reducer(df.where(skew.has_row)))
    return df


def _reduce_and_sort(
    df: DataFrame, keys: Sequence[str], reducer: _Reducer
) -> DataFrame:
    partitioned_df = _range_partition(_reduce_skewed_keys(df, keys, reducer), keys)
    return reducer(partitioned_df).sortWithinPartitions(*keys)


def sorted_current_versions(
    history: DataFrame, keys: Sequence[str], stamp: str
) -> DataFrame:
    """Return ``current_versions`` sorted by key."""
    return _reduce_and_sort(
        history, keys, partial(current_versions, keys=keys, stamp=stamp)
    )


def sorted_current_with_parents(
    history: DataFrame, keys: Sequence[str], stamp: str, parents: DataFrame
) -> DataFrame:
    """Return ``sorted_current_versions`` with the matching ``parents`` row as a ``parent`` struct.

    Parents are matched on the leading key; ``parent`` is null if there is no match. They share the
    history's shuffle, so the wide rows are not reshuffled for a join, however many parents there
    are. Only rows with a skewed leading key are joined to their parent first, so that they can be
    spread across partitions.
    """
    parent_key = keys[0]
    parent_struct = F.struct(*parents.drop(keys[0]).columns).alias("parent")
    parents = parents.where(F.col(parent_key).isNotNull()).select(
        parent_key, parent_struct
    )
    df, partition_cols = history, [parent_key]
    if skew := find_skewed_groups(history, [parent_key]):
        reducer = partial(current_versions, keys=keys, stamp=stamp)
        skewed_df = (
            _reduce_skewed_keys(history.where(skew.has_row), keys, reducer)
            .join(parents.where(skew.has_row), parent_key, "left")
            .withColumn("_key", F.struct(*keys))
        )
        df = history.where(~skew.has_row).unionByName(
            skewed_df, allowMissingColumns=True
        )
        partition_cols = [parent_key, "_key"]
    df = df.unionByName(
        parents.withColumn("_is_parent", F.lit(True)), allowMissingColumns=True
    )
    # This window uses the same ordering as the latest-version selection, so they share one sort.
    version_cols = [stamp, *history.drop(stamp, *keys).columns]
    window = Window.partitionBy(*partition_cols).orderBy(
        *keys[1:], *map(F.desc, version_cols)
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    joined_df = (
        _range_partition(df, partition_cols)
        .withColumn("parent", F.first("parent", ignorenulls=True).over(full_window))
        .where("_is_parent IS NULL")
    )
    sort_cols = [*partition_cols, *keys[1:]]
    latest_df = latest_by_key(joined_df, sort_cols, version_cols).sortWithinPartitions(
        *sort_cols
    )
    return latest_df.drop("_is_parent", "_key")


def sorted_distinct(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows sorted by key.

    Keys are never split across files, so one task writes all distinct rows of a skewed key. That
    key's duplicates are first removed in parallel across all tasks.
    """
    return _reduce_and_sort(df, keys, lambda input_df: input_df.distinct())
