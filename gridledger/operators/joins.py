"""Equi-joins structured so that adaptive query execution (AQE) can split skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.names import quoted


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``.

    Also use this to join an aggregate back to its source rows. AQE splits a skewed key only if
    both sides come directly from a shuffle. A plain join would reuse the aggregate's partitioning
    and leave the skewed key in one task; the null-safe join shuffles both sides.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    on_sql = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(on_sql), how).drop(
        *aliases.values()
    )


def max_per_group(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the maximum ``value_col`` per group, under the same column name."""
    return df.groupBy(*keys).agg(F.max(value_col).alias(value_col))


def join_group_max(
    df: DataFrame, max_df: DataFrame, join_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each row once per group maximum that it matches on ``join_keys`` and ``value_col``.

    If ``join_keys`` has fewer columns than ``max_df`` was grouped by, a row can match the maximum
    of another group, or of several groups.
    """
    return df.join(max_df.select(*join_keys, value_col), [*join_keys, value_col])


def with_prior_period(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    column_map: Mapping[str, str],
    offset: int = 1,
    fill: Any = None,
) -> DataFrame:
    """Add columns from rows with the same ``keys`` whose ``period_col`` is ``offset`` lower.

    ``column_map`` maps each new column to its source column. Null keys never match, and each
    match produces a row. Unmatched rows get ``fill``; nulls from matched rows are preserved.
    """
    prior_df = df.selectExpr(
        *map(quoted, keys),
        f"try_add({quoted(period_col)}, {offset}) AS {quoted(period_col)}",
        *(f"{quoted(source)} AS {quoted(name)}" for name, source in column_map.items()),
        "true AS _matched",
    )
    prior_cols = [
        F.nvl2("_matched", quoted(name), F.lit(fill)).alias(name) for name in column_map
    ]
    return df.join(prior_df, [*keys, period_col], "left").select(
        *df.columns, *prior_cols
    )


def join_valid_at(
    df: DataFrame, periods_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Left join each row to its key's period where ``valid_from <= time_col < valid_to``.

    A null ``valid_to`` is open-ended. Each row is compared with every period of its key, so this
    suits a slowly changing dimension. If both sides grow, see
    ``gridledger.operators.sequences.as_of_join``.
    """
    condition = F.expr(
        f"{quoted(key)} = _period_key AND {quoted(time_col)} >= valid_from"
        f" AND (valid_to IS NULL OR {quoted(time_col)} < valid_to)"
    )
    joined_df = df.join(
        periods_df.withColumnRenamed(key, "_period_key"), condition, "left"
    )
    return joined_df.drop("_period_key", "valid_from", "valid_to")
