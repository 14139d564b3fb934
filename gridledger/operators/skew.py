"""Data skew detection for groups that are too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.names import listed

# Session config for the maximum number of rows from one group that a single task may process.
GROUP_LIMIT_SETTING = "spark.gridledger.maxRowsPerGroup"
DEFAULT_GROUP_LIMIT = 100_000

# Maximum number of skewed groups tracked individually. Above this, all groups count as skewed.
MAX_CROWDED_GROUPS = 5_000


@dataclass(frozen=True)
class SkewedGroups:
    """A predicate matching rows in skewed groups, and the number of tasks to spread them over."""

    has_row: Column
    tasks: int


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> SkewedGroups | None:
    """Return the skewed groups, if any, using an exact count that reads only the ``keys`` columns.

    False positives are possible but false negatives are not, so callers should use the result only
    to choose between strategies that all give exact results.
    """
    max_rows = int(
        df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT))
    )
    key_hash = f"xxhash64({listed(keys)})"
    skewed = df.groupBy(F.expr(key_hash)).count().where(f"count > {max_rows}")
    group_sizes = dict(
        skewed.orderBy(F.desc("count")).limit(MAX_CROWDED_GROUPS + 1).collect()
    )
    if not group_sizes:
        return None
    if len(group_sizes) > MAX_CROWDED_GROUPS:
        return SkewedGroups(has_row=F.lit(True), tasks=get_shuffle_partitions(df))
    return SkewedGroups(
        has_row=F.expr(f"{key_hash} IN ({', '.join(map(str, group_sizes))})"),
        tasks=min(
            math.ceil(sum(group_sizes.values()) / max_rows), get_shuffle_partitions(df)
        ),
    )
