"""Tests for nested columns, hourly periods and data quality checks."""

import pytest
from pyspark.sql import functions as F

from gridledger.operators import nested, periods, quality
from tests.support import at, records, collect_sorted_tuples


@pytest.fixture
def parents(spark):
    rows = [(1, [(7, "b"), None, (3, "c"), (7, "a")]), (2, []), (3, None)]
    return spark.createDataFrame(
        rows, "id int, items array<struct<week:int,name:string>>"
    )


def test_unnest_keeps_null_elements_and_drops_empty_arrays(parents):
    assert collect_sorted_tuples(nested.unnest(parents, "items", "place")) == [
        (1, 0, 7, "b"),
        (1, 1, None, None),
        (1, 2, 3, "c"),
        (1, 3, 7, "a"),
    ]


def test_unnest_keep_empty_retains_rows_with_empty_or_null_arrays(parents):
    no_items_df = nested.unnest(parents, "items", "place", keep_empty=True).where(
        "place IS NULL"
    )
    assert collect_sorted_tuples(no_items_df, "id") == [(2,), (3,)]


def test_deduplicate_array_keeps_first_element_per_key(parents):
    deduplicated_df = nested.unnest(
        nested.deduplicate_array_by_key(parents, "items", "week"), "items"
    )
    assert collect_sorted_tuples(deduplicated_df) == [(1, 3, "c"), (1, 7, "b")]


def test_nest_columns_places_struct_at_position_of_first_field(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS b, 3 AS c, 4 AS d")
    (nested_row,) = records(nested.nest_columns(df, {"pair": ["b", "d"]}))
    assert list(nested_row.items()) == [("a", 1), ("pair", {"b": 2, "d": 4}), ("c", 3)]


def test_hour_periods_align_to_start_and_drop_trailing_partial_hour(spark):
    periods_df = periods.hour_periods(
        spark, at("2024-01-01 00:15"), at("2024-01-01 03:00")
    )
    assert collect_sorted_tuples(periods_df, "run_order", "period", "period_end") == [
        (1, "2024-01-01_01-15-00", at("2024-01-01 02:15")),
        (2, "2024-01-01_00-15-00", at("2024-01-01 01:15")),
    ]


@pytest.mark.parametrize("end", ["2024-01-01 00:00", "2024-01-01 00:59", "2023-12-31"])
def test_empty_short_or_reversed_range_has_no_periods(spark, end):
    assert periods.hour_periods(spark, at("2024-01-01"), at(end)).isEmpty()


def test_quality_checks_report_failures_and_pass_on_empty_input(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (2,)], "id int")
    report_df = quality.quality_report(
        quality.check_rows(df, {"filled": F.col("id").isNull()}),
        quality.check_unique(df, ["id"], "unique"),
        quality.check_unique(df.where("id > 5"), ["id"], "vacuous"),
    )
    assert collect_sorted_tuples(report_df) == [
        ("filled", 4, 1, False),
        ("unique", 3, 1, False),
        ("vacuous", 0, 0, True),
    ]
