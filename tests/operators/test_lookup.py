"""Tests for filtering a large table by the keys of a small one."""

import pytest

from gridledger.operators import lookup
from tests.support import (
    NO_AUTO_BROADCAST_SETTINGS,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
)


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "id bigint")


@pytest.mark.parametrize(
    "wanted", [[2, 9, 9], [None, 2], [None], [], [-(2**63), 0, 2**63 - 1]]
)
@pytest.mark.parametrize("buckets", [2, lookup.MAX_BUCKETS])
def test_key_filter_keeps_only_matching_keys(spark, monkeypatch, wanted, buckets):
    monkeypatch.setattr(lookup, "MAX_BUCKETS", buckets)
    source_keys = [None, -(2**63), 0, 2, 2, 5, 9, 2**63 - 2, 2**63 - 1]
    filtered_df = lookup.KeyFilter(ids(spark, wanted), ["id"]).apply(
        ids(spark, source_keys)
    )
    assert collect_sorted_tuples(filtered_df) == [
        (key,) for key in source_keys if key in wanted
    ]


def test_covering_ranges_split_at_largest_gaps():
    ranges = [(90, 95), (1, 1), (3, 4), (50, 50), (97, 99)]
    assert lookup.covering_ranges(ranges, 1) == [(1, 99)]
    assert lookup.covering_ranges(ranges, 3) == [(1, 4), (50, 50), (90, 99)]
    assert lookup.covering_ranges(ranges, 9) == sorted(ranges)


@pytest.mark.parametrize(("keys", "is_broadcast"), [(3, True), (4, False)])
def test_broadcasts_keys_only_within_threshold(spark, monkeypatch, keys, is_broadcast):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_VALUES", 3)
    with settings(spark, NO_AUTO_BROADCAST_SETTINGS):
        filtered_df = lookup.KeyFilter(spark.range(keys), ["id"]).apply(spark.range(10))
        assert ("Broadcast" in get_physical_plan(filtered_df)) == is_broadcast
        assert filtered_df.count() == keys


def test_rejects_variable_width_key_types(spark):
    with pytest.raises(TypeError, match="integers or timestamps"):
        lookup.KeyFilter(spark.sql("SELECT 'a' AS name"), ["name"])
