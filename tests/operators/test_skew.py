"""Tests that skew detection flags every group above the size threshold."""

import pytest

from gridledger.operators import skew
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize(("most", "marked"), [(3, {0, 1, 2}), (2, {0, 1, 2, 3})])
def test_flags_all_skewed_groups_regardless_of_group_count_limit(
    crowded_spark, monkeypatch, most, marked
):
    monkeypatch.setattr(skew, "MAX_CROWDED_GROUPS", most)
    df = crowded_spark.range(15).selectExpr("id div 4 AS key")
    skewed_df = df.where(skew.find_skewed_groups(df, ["key"]).has_row)
    assert {key for (key,) in collect_sorted_tuples(skewed_df)} == marked
