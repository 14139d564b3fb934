"""Test catalog change detection against a pure-Python diff of consecutive fetches."""

import math
from collections import defaultdict
from itertools import pairwise

import pyarrow.parquet as pq

from gridledger.plans.analytics.equipment import catalog_changes
from gridledger.plans.ingest.catalogs import CARS, TRACKS
from gridledger.sources.inputs import input_location
from tests.support import at, make_input_df, collect_sorted_tuples


def nested_sort_key(value):
    """Return a sort key that orders nulls first and NaN last at every nesting level."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return 1, [nested_sort_key(item) for item in value]
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def find_changed_columns(catalog, fetches):
    columns = catalog.schema.names
    snapshots = defaultdict(lambda: defaultdict(list))
    for row in fetches:
        if row[catalog.entity] is not None:
            snapshots[row[catalog.entity]][row["fetched_at"]].append(
                [nested_sort_key(row[c]) for c in columns]
            )
    return [
        (catalog.name, entity_id, curr_time, column)
        for entity_id, by_time in snapshots.items()
        for prev_time, curr_time in pairwise(sorted(by_time))
        for column, old, new in zip(
            columns, max(by_time[prev_time]), max(by_time[curr_time]), strict=True
        )
        if old != new
    ]


def test_detects_all_changed_columns(either_spark, rough_dir):
    expected = []
    for catalog, table_name in [(CARS, "car_fetches"), (TRACKS, "track_fetches")]:
        fetches = pq.read_table(input_location(rough_dir, table_name)).to_pylist()
        expected += find_changed_columns(catalog, fetches)
    actual_df = catalog_changes(either_spark, rough_dir).drop("old_value", "new_value")
    assert collect_sorted_tuples(actual_df) == sorted(expected) != []


def test_detects_reverted_values_and_formats_values_as_strings(spark):
    snapshots = [
        {"price": 9.5, "categories": ["oval"]},
        {"categories": []},
        {"price": 9.5},
    ]
    cars = [
        snapshot | {"car_id": 1, "cache_age": day, "fetched_at": at(f"2024-01-0{day}")}
        for day, snapshot in enumerate(snapshots, 1)
    ]
    inputs = {
        "car_fetches": make_input_df(spark, "car_fetches", cars),
        "track_fetches": make_input_df(spark, "track_fetches", []),
    }
    assert collect_sorted_tuples(
        catalog_changes(spark, inputs), "column_name", "old_value", "new_value"
    ) == [
        ("categories", '["oval"]', "[]"),
        ("categories", "[]", None),
        ("price", None, "9.500000"),
        ("price", "9.500000", None),
    ]
