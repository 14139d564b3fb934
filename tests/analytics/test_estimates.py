"""Test sketch-based approximate counts and quantiles against exact results."""

import random
from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from gridledger.plans.analytics import estimates, estimates_sql
from tests.support import (
    at,
    append_input_file,
    make_header_row,
    make_race_row,
    records,
    run_sql,
)


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    """Write inputs with more drivers and laps than the sketches can store exactly."""
    input_dir = tmp_path_factory.mktemp("large")
    rng = random.Random(1)
    season = {
        "license_category": "Oval",
        "season_year": 2024,
        "season_quarter": 1,
        "track_id": 1,
    }
    start_times = [at("2024-01-01") + timedelta(days=10 * n) for n in range(6)]
    headers = [
        make_header_row(n, start_times[n], license_category_id=n % 3, **season)
        for n in range(6)
    ]
    history = [
        make_race_row(
            n % 6, rng.randrange(90_000), newi_rating=int(rng.lognormvariate(9, 1))
        )
        for n in range(150_000)
    ]
    laps = [
        {"group_id": 1, "lap_number": n, "lap_time": int(rng.lognormvariate(13, 1))}
        for n in range(60_000)
    ]
    append_input_file(input_dir, "session_headers", headers)
    append_input_file(input_dir, "result_history", history)
    append_input_file(
        input_dir, "lap_charts", [{"chart_id": 1, "subsession_id": 1, "laps": laps}]
    )
    return str(input_dir)


@pytest.fixture(params=["rough_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_with_exact_rows(approx_df, exact_table, *keys):
    """Return (approximate, exact) row pairs matched on the key columns."""
    approx_rows = records(approx_df)
    exact_rows = exact_table.to_pylist()
    exact_by_key = {tuple(row[key] for key in keys): row for row in exact_rows}
    assert approx_rows
    assert len(approx_rows) == len(exact_rows)
    return [
        (row, exact_by_key.pop(tuple(row[key] for key in keys))) for row in approx_rows
    ]


def assert_ranks_are_close(row, sorted_values, quantiles):
    for column, quantile in quantiles.items():
        min_rank = bisect_left(sorted_values, row[column]) + 1
        max_rank = bisect_right(sorted_values, row[column])
        tolerance = len(sorted_values) / estimates.QUANTILE_ACCURACY + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_active_driver_counts_are_within_three_percent(spark, data_dir):
    approx_df = estimates.approx_active_drivers(spark, data_dir)
    exact_table = run_sql(data_dir, estimates_sql.EXACT_ACTIVE_DRIVERS)
    for row, exact_row in pair_with_exact_rows(
        approx_df, exact_table, "month_start", "license_category_id"
    ):
        assert row["drivers"] == pytest.approx(exact_row["drivers"], rel=0.03)


def test_overlap_error_is_within_three_percent_of_union_size(spark, data_dir):
    approx_df = estimates.approx_category_overlap(spark, data_dir)
    exact_table = run_sql(data_dir, estimates_sql.EXACT_CATEGORY_OVERLAP)
    for row, exact_row in pair_with_exact_rows(
        approx_df, exact_table, "category_a", "category_b"
    ):
        assert row == pytest.approx(exact_row, abs=0.03 * exact_row["either_drivers"])
        assert 0 <= row["shared_drivers"] <= row["either_drivers"]


def test_rating_cutoffs_are_observed_values_within_rank_tolerance(spark, data_dir):
    approx_df = estimates.approx_rating_cutoffs(spark, data_dir)
    exact_table = run_sql(data_dir, estimates_sql.SORTED_SEASON_RATINGS)
    for row, exact_row in pair_with_exact_rows(
        approx_df, exact_table, "license_category", "season_year", "season_quarter"
    ):
        assert row["drivers"] == len(exact_row["sorted"])
        quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
        assert_ranks_are_close(row, exact_row["sorted"], quantiles)


def test_lap_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    approx_df = estimates.approx_lap_time_quantiles(spark, data_dir)
    exact_table = run_sql(data_dir, estimates_sql.SORTED_LAP_TIMES)
    for row, exact_row in pair_with_exact_rows(approx_df, exact_table, "track_id"):
        assert (row["laps"], row["best_lap"]) == (
            len(exact_row["sorted"]),
            exact_row["sorted"][0],
        )
        assert_ranks_are_close(
            row, exact_row["sorted"], {"p05": 0.05, "p50": 0.5, "p95": 0.95}
        )
