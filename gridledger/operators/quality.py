"""Data quality checks that return counts for ``quality_report`` instead of raising."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_rows(df: DataFrame, failure_conditions: Mapping[str, Column]) -> DataFrame:
    """Count the rows that match each named failure condition, in a single scan."""
    results = [
        F.struct(
            F.lit(test_name).alias("test_name"),
            F.count("*").alias("checked"),
            F.count_if(condition).alias("failures"),
        )
        for test_name, condition in failure_conditions.items()
    ]
    return df.agg(F.array(*results).alias("outcomes")).select(F.inline("outcomes"))


def check_unique(df: DataFrame, keys: Sequence[str], test_name: str) -> DataFrame:
    """Count the distinct keys that occur in more than one row."""
    return check_rows(df.groupBy(*keys).count(), {test_name: F.col("count") > 1})


def count_keys_by_side(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count the rows in each named table per value of ``key``, including null.

    One aggregation replaces pairwise joins, and hot keys are pre-aggregated before the shuffle.
    """
    tagged = [
        df.select(key, F.lit(i).alias("_side")) for i, df in enumerate(tables.values())
    ]
    counts = [
        F.expr(f"count_if(_side = {i})").alias(name) for i, name in enumerate(tables)
    ]
    return reduce(DataFrame.union, tagged).groupBy(key).agg(*counts)


def check_referential_integrity(
    children: Mapping[str, DataFrame], parent: DataFrame, key: str
) -> DataFrame:
    """Count each child table's rows whose ``key`` is null or is missing from ``parent``."""
    is_orphan = f"{key} IS NOT NULL AND _parent = 0"
    results = [
        f"""struct(
            '{name}' AS child_table,
            '{key}' AS child_column,
            coalesce(sum({name}), 0) AS child_rows,
            coalesce(sum({name}) FILTER (WHERE {key} IS NULL), 0) AS null_rows,
            coalesce(sum({name}) FILTER (WHERE {is_orphan}), 0) AS orphan_rows,
            count_if({is_orphan} AND {name} > 0) AS orphan_keys)""" for name in children
    ]
    key_counts = count_keys_by_side({**children, "_parent": parent}, key)
    totals = key_counts.agg(F.array(*map(F.expr, results)).alias("outcomes"))
    return totals.select(F.inline("outcomes"))


def quality_report(*checks: DataFrame) -> DataFrame:
    """Union the results of several checks and add a ``passed`` flag."""
    return reduce(DataFrame.union, checks).withColumn("passed", F.expr("failures = 0"))
