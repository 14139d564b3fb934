"""Tests for null-safe, group-maximum, prior-period and point-in-time joins."""

from gridledger.operators import joins
from tests.support import (
    NO_AUTO_BROADCAST_SETTINGS,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)


def test_join_to_aggregate_splits_skewed_partition(spark):
    small_partition_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_AUTO_BROADCAST_SETTINGS | small_partition_settings):
        df = spark.range(0, 50_000, 1, 8).selectExpr(
            "if(id % 9 = 0, id, 0) AS key", "id"
        )
        joined_df = joins.join_null_safe(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 50_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_join_group_max_matches_every_maximum_with_same_join_key(spark):
    rows = [(1, "oval", 5), (1, "road", 5), (1, "dirt", 5), (1, "dirt", 7)]
    rows = spark.createDataFrame(rows, "driver int, category string, moment int")
    group_max_df = joins.max_per_group(rows, ["driver", "category"], "moment")
    partial_key_df = joins.join_group_max(rows, group_max_df, ["driver"], "moment")
    full_key_df = joins.join_group_max(
        rows, group_max_df, ["driver", "category"], "moment"
    )
    assert partial_key_df.count() == 3 * 2 + 1
    assert collect_sorted_tuples(full_key_df, "category", "moment") == [
        ("dirt", 7),
        ("oval", 5),
        ("road", 5),
    ]


def test_prior_period_returns_row_per_match_and_never_matches_null_keys(spark):
    rows = [
        (1, 2023, 10),
        (1, 2023, 11),
        (1, 2024, 12),
        (None, 2023, 13),
        (None, 2024, 14),
    ]
    rows = spark.createDataFrame(rows, "driver int, year int, rating int")
    result_df = joins.with_prior_period(rows, ["driver"], "year", {"before": "rating"})
    assert collect_sorted_tuples(
        result_df.where("year = 2024"), "rating", "before"
    ) == [
        (12, 10),
        (12, 11),
        (14, None),
    ]


def test_validity_interval_includes_start_and_excludes_end(spark):
    periods = [(1, 10, 20, "old"), (1, 20, None, "new")]
    periods = spark.createDataFrame(
        periods, "id int, valid_from int, valid_to int, spec string"
    )
    df = spark.createDataFrame(
        [(1, 9), (1, 10), (1, 20), (None, 20)], "id int, moment int"
    )
    assert collect_sorted_tuples(joins.join_valid_at(df, periods, "id", "moment")) == [
        (None, 20, None),
        (1, 9, None),
        (1, 10, "old"),
        (1, 20, "new"),
    ]


def test_fill_applies_only_when_prior_period_is_missing(spark):
    df = spark.createDataFrame(
        [(1, 2023, None), (1, 2024, 9)], "id int, year int, rating int"
    )
    result_df = joins.with_prior_period(
        df, ["id"], "year", {"before": "rating"}, fill=0
    )
    assert collect_sorted_tuples(result_df, "year", "before") == [
        (2023, 0),
        (2024, None),
    ]
