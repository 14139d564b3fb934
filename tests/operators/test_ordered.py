"""Tests for ordered window operations against plain Python, on data skewed by one hot key."""

import random
from datetime import timedelta
from itertools import groupby

from pyspark.sql import functions as F

from gridledger.operators import ordered
from gridledger.operators.ranking import leaderboard, top_per_group
from gridledger.operators.sequences import as_of_join, sessionize_spans, collapse_runs
from tests.support import at, records, settings, sort_rows, collect_sorted_tuples

SERIES_SCHEMA = "key int, step int, value int"


def generate_series(seed):
    """Return ordered values for each key. The null key is the hot key and has a long run of nulls."""
    rng = random.Random(seed)
    lengths = {None: 50, 1: 9, 2: 2, 3: 1}
    series = {
        key: rng.choices([None, -2, 1, 1, 5], k=length)
        for key, length in lengths.items()
    }
    series[None][10:25] = [None] * 15
    return series


def make_series_df(spark, series):
    rows = [
        (key, step, value)
        for key, values in series.items()
        for step, value in enumerate(values)
    ]
    return spark.createDataFrame(
        random.Random(0).sample(rows, len(rows)), SERIES_SCHEMA
    )


def test_window_operations_match_python_reference(either_spark):
    series = generate_series(1)
    result = ordered.group_and_order(
        make_series_df(either_spark, series), ["key"], ["step"]
    ).add(
        number=ordered.row_number(),
        so_far=ordered.running_sum("value"),
        highest=ordered.running_max("value"),
        lowest=ordered.running_min("value"),
        known=ordered.forward_fill("value"),
        total=ordered.group_total("step"),
        before=ordered.previous("value"),
        after=ordered.lead_value("value"),
        recent=ordered.trailing_values("step", 7),
    )
    rows = records(result.rows())
    assert len(rows) == sum(map(len, series.values()))
    for row in rows:
        values, step = series[row["key"]], row["step"]
        non_null_values = [value for value in values[: step + 1] if value is not None]
        assert row == row | {
            "number": step + 1,
            "so_far": sum(non_null_values) if non_null_values else None,
            "highest": max(non_null_values, default=None),
            "lowest": min(non_null_values, default=None),
            "known": non_null_values[-1] if non_null_values else None,
            "total": sum(range(len(values))),
            "before": [None, *values][step],
            "after": [*values, None][step + 1],
            "recent": list(range(step + 1))[-7:],
        }


def test_skewed_group_is_split_into_small_blocks(crowded_spark):
    groups = ordered.group_and_order(
        make_series_df(crowded_spark, generate_series(1)), ["key"], ["step"]
    )
    assert {key for (key,) in collect_sorted_tuples(groups.ordinary, "key")} == {2, 3}
    assert (
        max(row["count"] for row in records(groups.crowded.groupBy("_block").count()))
        <= 4
    )


def test_leaderboard_ties_share_rank_but_not_row_number(either_spark):
    series = generate_series(2)
    expected = []
    for key, values in series.items():
        scores = [-99 if value is None else value for value in values]
        ranked_steps = sorted(
            range(len(scores)), key=lambda step, scores=scores: -scores[step]
        )
        for row_num, step in enumerate(ranked_steps, 1):
            rank = 1 + sum(score > scores[step] for score in scores)
            expected.append((key, step, row_num, rank, len(scores)))
    leaderboard_df = leaderboard(
        make_series_df(either_spark, series), ["key"], "value", "step"
    )
    assert collect_sorted_tuples(
        leaderboard_df, "key", "step", "row_num", "rank", "field_size"
    ) == sort_rows(expected)


def test_top_per_group_is_independent_of_window_group_limit_threshold(spark):
    df = make_series_df(spark, {1: [5, 9, 7], 2: [3]})
    for threshold in ("1", "1000"):
        with settings(
            spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
        ):
            top_df = top_per_group(df, ["key"], [F.desc("value")], 2)
            assert collect_sorted_tuples(top_df, "key", "place", "value") == [
                (1, 1, 9),
                (1, 2, 7),
                (2, 1, 3),
            ]


def test_collapse_runs_merges_only_consecutive_equal_values(either_spark):
    series = generate_series(3)
    expected = []
    for key, values in series.items():
        start = 0
        for run_number, (value, run) in enumerate(groupby(values), 1):
            end = start + len(list(run))
            valid_to = end if end < len(values) else None
            expected.append((key, run_number, value, end - start, start, valid_to))
            start = end
    runs_df = collapse_runs(
        make_series_df(either_spark, series), ["key"], ["step"], ["value"]
    )
    assert collect_sorted_tuples(runs_df) == sort_rows(expected)


def test_gap_equal_to_limit_continues_session(either_spark):
    times = ["00:00", "02:00", "04:00:00.000001", "05:00", "06:00", "09:00"]
    timestamps = [at(f"2024-01-01 {time}") for time in times]
    spans_df = either_spark.createDataFrame(
        [(timestamp,) for timestamp in timestamps], "start timestamp"
    )
    sessions_df = sessionize_spans(
        spans_df, [], "start", "start", timedelta(hours=2), "chain"
    )
    assert [
        session_start for _, session_start in collect_sorted_tuples(sessions_df)
    ] == [timestamps[n] for n in (0, 0, 2, 2, 2, 5)]


def test_as_of_join_matches_backward_or_forward_and_keeps_all_left_rows(either_spark):
    right = [(1, 10, 1), (1, 10, 2), (1, 20, 3), (1, None, 4), (None, 10, 5)]
    right = either_spark.createDataFrame(right, SERIES_SCHEMA)
    left_rows = [
        (None, 10),
        (1, None),
        (1, 9),
        (1, 10),
        (1, 15),
        (1, 15),
        (1, 21),
        (2, 10),
    ]
    left = either_spark.createDataFrame(left_rows, "key int, step int")

    def get_matched_values(forward):
        return [
            value
            for *_, value in collect_sorted_tuples(
                as_of_join(left, right, ["key"], "step", forward)
            )
        ]

    assert get_matched_values(forward=False) == [None, None, None, 2, 2, 2, 3, None]
    assert get_matched_values(forward=True) == [None, None, 1, 1, 3, 3, None, None]
