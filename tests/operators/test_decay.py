"""Tests for exponentially decayed sums against their defining recurrence."""

import random
from itertools import accumulate

import pytest

from gridledger.operators import decay
from gridledger.operators.decay import with_decayed_sum
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("retention", [0.1, 0.95, 0.9995, 1 - 1e-12])
def test_decayed_sum_matches_recurrence_across_segments(spark, monkeypatch, retention):
    monkeypatch.setattr(decay, "LONGEST_STRETCH", 750)
    rng = random.Random(1)
    rows, expected = [], []
    for key, num_steps in [(None, 1), (1, 3000), (2, 16), (3, 17)]:
        values = [rng.uniform(-50, 50) for _ in range(num_steps)]
        rows += [(key, step, num_steps, value) for step, value in enumerate(values, 1)]
        expected += accumulate(values, lambda acc, value: retention * acc + value)
    numbered_df = spark.createDataFrame(
        rows, "key int, step bigint, steps bigint, value double"
    )
    sums = collect_sorted_tuples(
        with_decayed_sum(numbered_df, ["key"], "value", retention, "faded")
    )
    assert [row[-1] for row in sums] == pytest.approx(expected, abs=1e-9)


def test_rejects_retention_of_one(spark):
    with pytest.raises(ValueError, match="retention"):
        with_decayed_sum(spark.range(1), ["id"], "id", 1.0, "faded")
