"""Tests for row-level diffs, latest-version selection and sorted layouts."""

import random
from itertools import pairwise

import pytest

from gridledger.operators import delta, latest, skew
from gridledger.operators.latest import current_versions, pivot_max
from gridledger.operators.layout import (
    sorted_current_versions,
    sorted_current_with_parents,
    sorted_distinct,
)
from tests.support import SMALL_RANGE_SETTINGS, settings, collect_sorted_tuples

TAGGED_SCHEMA = "name string, tags array<string>, loaded int"
VERSIONS_SCHEMA = "key int, name string, points int, loaded int"


def partitions(df):
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return [
            [tuple(row) for row in partition]
            for partition in df.rdd.glom().collect()
            if partition
        ]


def test_unseen_rows_compares_exactly_and_keeps_earliest_load_time(spark):
    existing_df = spark.createDataFrame(
        [("a", ["x", "y"], 1), (None, None, 1)], TAGGED_SCHEMA
    )
    staged_rows = [
        ("a", ["x", "y"], 5),
        (None, None, 5),
        ("a", ["y", "x"], 6),
        ("a", ["y", "x"], 5),
        ("a ", ["x", "y"], 7),
        (None, [], 8),
    ]
    unseen_df = delta.unseen_rows(
        spark.createDataFrame(staged_rows, TAGGED_SCHEMA), existing_df, "loaded"
    )
    assert collect_sorted_tuples(unseen_df) == [
        (None, [], 8),
        ("a", ["y", "x"], 5),
        ("a ", ["x", "y"], 7),
    ]


def test_surplus_rows_preserves_duplicate_counts_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(delta, "COPIES_PER_TASK", 3)
    existing_df = spark.createDataFrame(
        [("a", None, 1)] * 2 + [("b", None, 1)] * 2, TAGGED_SCHEMA
    )
    staged_df = spark.createDataFrame(
        [("a", None, 2)] * 9 + [("b", None, 2), (None, [], 2)], TAGGED_SCHEMA
    )
    surplus_df = delta.surplus_rows(staged_df, existing_df, "loaded")
    assert collect_sorted_tuples(surplus_df) == [(None, [], 2), *[("a", None, 2)] * 7]


@pytest.mark.parametrize("columns", [None, ["points"]])
def test_current_versions_breaks_ties_by_greatest_full_row(spark, columns):
    rows = [
        (1, "z", 9, 1),
        (1, "b", 1, 2),
        (1, "a", 5, 2),
        (1, None, 7, 2),
        (None, "a", 3, 1),
    ]
    current_df = current_versions(
        spark.createDataFrame(rows, VERSIONS_SCHEMA), ["key"], "loaded", columns
    )
    assert collect_sorted_tuples(current_df, "key", "points") == [(None, 3), (1, 1)]


def test_pivot_max_uses_default_only_for_missing_values(spark):
    rows = [
        (1, "a", -1, 0),
        (1, "c", 9, 0),
        (2, "b", None, 0),
        (2, "a", 3, 0),
        (2, "a", 4, 0),
    ]
    pivot_columns = {"a": "in_a", "b": "in_b"}
    pivoted_df = pivot_max(
        spark.createDataFrame(rows, VERSIONS_SCHEMA),
        ["key"],
        "name",
        "points",
        pivot_columns,
        50,
    )
    assert collect_sorted_tuples(pivoted_df) == [(1, -1, 50), (2, 4, 50)]


def test_sorted_current_versions_are_in_key_order(either_spark):
    rows = [(n * 7 % 20, "a", n, n) for n in range(40)] + [
        (5, "hot", n, 99) for n in range(30)
    ]
    history_df = either_spark.createDataFrame(rows, VERSIONS_SCHEMA)
    actual = sum(partitions(sorted_current_versions(history_df, ["key"], "loaded")), [])
    assert actual == collect_sorted_tuples(
        current_versions(history_df, ["key"], "loaded")
    )


def test_sorted_distinct_keeps_each_key_in_one_partition_under_skew(crowded_spark):
    rows = [(n % 40, "a", 0, 0) for n in range(80)] + [
        (5, "hot", n % 60, 0) for n in range(90)
    ]
    output_partitions = partitions(
        sorted_distinct(crowded_spark.createDataFrame(rows, VERSIONS_SCHEMA), ["key"])
    )
    actual = sum(output_partitions, [])
    assert sorted(actual) == sorted(set(rows))
    assert [row[0] for row in actual] == sorted(row[0] for row in actual)
    assert len(output_partitions) > 1
    assert all(left[-1][0] < right[0][0] for left, right in pairwise(output_partitions))


def make_tied_versions(spark):
    rng = random.Random(3)
    values = [None, 1, 2]
    rows = [
        (rng.choice([None, *range(60)]), *rng.choices(values, k=4)) for _ in range(300)
    ]
    return spark.createDataFrame(rows, "key int, a int, b int, c int, loaded int")


@pytest.mark.parametrize("columns", [["c"], ["c", "b"]])
def test_column_pruning_before_shuffle_preserves_tie_breaking(
    spark, monkeypatch, columns
):
    monkeypatch.setattr(latest, "MAX_IDLE_COLUMNS", 0)
    history_df = make_tied_versions(spark)
    expected_df = current_versions(history_df, ["key"], "loaded").select(
        "key", *columns
    )
    assert collect_sorted_tuples(
        current_versions(history_df, ["key"], "loaded", columns)
    ) == collect_sorted_tuples(expected_df)


def test_current_versions_joined_to_parents_are_in_key_order(either_spark):
    history_df = make_tied_versions(either_spark)
    keys = ["key", "a"]
    parent_rows = [
        (key, f"no. {key}" if key else None) for key in (None, *range(0, 90, 2))
    ]
    parents_df = either_spark.createDataFrame(parent_rows, "key int, name string")
    result_df = sorted_current_with_parents(history_df, keys, "loaded", parents_df)
    actual = sum(partitions(result_df.select(*history_df.columns, "parent.name")), [])
    assert actual == collect_sorted_tuples(
        current_versions(history_df, keys, "loaded").join(parents_df, "key", "left")
    )


def make_skewed_versions(spark):
    """Build small groups, one parent with many child keys, and one key with many versions and duplicates."""
    rows = [(n // 3 or None, n % 2, n, n % 3) for n in range(900)]
    rows += [(7, n or None, n, 0) for n in range(600)]
    rows += [(8, 0, n % 2, n % 3) for n in range(600)]
    return spark.createDataFrame(rows, "key int, a int, b int, loaded int")


def assert_in_small_ranges(result_df, expected_df):
    output_partitions = partitions(result_df)
    assert max(map(len, output_partitions)) <= 100
    assert sum(output_partitions, []) == collect_sorted_tuples(expected_df)


def test_sorted_current_versions_bounds_range_partition_size(crowded_spark):
    history_df = make_skewed_versions(crowded_spark)
    keys = ["key", "a"]
    with settings(crowded_spark, SMALL_RANGE_SETTINGS):
        result_df = sorted_current_versions(history_df, keys, "loaded")
    assert_in_small_ranges(result_df, current_versions(history_df, keys, "loaded"))


def test_sorted_distinct_bounds_range_partition_size(either_spark):
    df = make_skewed_versions(either_spark)
    with settings(either_spark, SMALL_RANGE_SETTINGS):
        result_df = sorted_distinct(df, df.columns)
    assert_in_small_ranges(result_df, df.distinct())


@pytest.mark.parametrize("most", [1, 10])
def test_skewed_group_joins_to_parent_in_every_range_partition(
    crowded_spark, monkeypatch, most
):
    monkeypatch.setattr(skew, "MAX_CROWDED_GROUPS", most)
    history_df = make_skewed_versions(crowded_spark)
    keys = ["key", "a"]
    parent_rows = [(key, f"no. {key}") for key in (None, *range(1, 400, 2))]
    parents_df = crowded_spark.createDataFrame(parent_rows, "key int, name string")
    with settings(crowded_spark, SMALL_RANGE_SETTINGS):
        result_df = sorted_current_with_parents(history_df, keys, "loaded", parents_df)
    assert result_df.columns == [*history_df.columns, "parent"]
    expected_df = current_versions(history_df, keys, "loaded").join(
        parents_df, "key", "left"
    )
    assert_in_small_ranges(
        result_df.select(*history_df.columns, "parent.name"), expected_df
    )
