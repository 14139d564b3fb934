"""Test refetching hourly periods, resuming a backfill and loading fetched documents."""

import json

import pytest

from gridledger.plans.ingest import documents, fetching
from gridledger.sources.incremental import KeyedTable
from gridledger.streaming.results import run_hourly_cycle
from tests.support import (
    at,
    make_input_df,
    make_header_row,
    make_result_document,
    separate_run,
    stopping_at,
    collect_sorted_tuples,
)

# Each session lasts 30 minutes, so session 2 ends exactly on an hour boundary.
SESSION_START_TIMES = {
    1: "2024-12-01 00:00",
    2: "2024-12-01 00:30",
    3: "2024-12-01 02:10",
}


def make_service_inputs(spark, sessions=SESSION_START_TIMES, points=10):
    result_docs = [
        make_result_document(n, {"cust_id": 7, "champ_points": points})
        for n in (1, 2, 4)
    ]
    result_file = {
        "file_id": 1,
        "path": "results/a.json",
        "body": json.dumps(result_docs),
    }
    rows_by_table = {
        "session_headers": [
            make_header_row(n, at(SESSION_START_TIMES[n])) for n in sessions
        ]
        * 2,
        "result_files": [result_file],
        "lap_charts": [
            {"chart_id": 1, "subsession_id": 3, "laps": [{"lap_number": 1}] * 2}
        ],
        "event_logs": [{"subsession_id": 2, "simsession_number": 0, "event_seq": 1}]
        * 2,
    }
    return {
        name: make_input_df(spark, name, rows) for name, rows in rows_by_table.items()
    }


def read_landed_sessions(warehouse, landing_name, record_type):
    return collect_sorted_tuples(
        fetching.PeriodLanding(warehouse, landing_name).read([record_type])[
            record_type
        ],
        "subsession_id",
    )


def test_refetching_an_hour_replaces_only_its_records(spark, warehouse):
    assert collect_sorted_tuples(
        fetching.fetch_sessions(warehouse, *make_service_inputs(spark).values())
    ) == [
        ("2024-12-01_00-00-00", 1, 1, 0, 0),
        ("2024-12-01_01-00-00", 1, 1, 0, 1),
        ("2024-12-01_02-00-00", 1, 0, 2, 0),
    ]
    time_range = "2024-12-01 00:45:00+00:00", "2024-12-01 01:01:00+00:00"
    fetching.fetch_sessions(
        warehouse, *make_service_inputs(spark, sessions=[1]).values(), *time_range
    )
    assert read_landed_sessions(warehouse, fetching.FETCHES, "sessions") == [(1,), (3,)]
    assert read_landed_sessions(warehouse, fetching.FETCHES, "laps") == [(3,), (3,)]


def test_backfill_commits_latest_hours_first_and_resumes_after_interruption(
    spark, warehouse
):
    def run_backfill():
        headers_df, files_df, *_ = make_service_inputs(spark).values()
        time_range = "2024-12-01 02:00:00+02:00", "2024-12-01 04:59:00+00:00"
        return fetching.backfill(
            warehouse, headers_df, files_df, *time_range, periods_per_commit=2
        )

    def get_completed_periods():
        periods_df = fetching.PeriodLanding(
            warehouse, fetching.BACKFILL
        ).finished_periods()
        return collect_sorted_tuples(periods_df, "period", "fetch_id")

    with stopping_at(KeyedTable, "upsert", 2):
        run_backfill()
    completed_periods = get_completed_periods()
    assert [period for period, _ in completed_periods] == [
        "2024-12-01_02-00-00",
        "2024-12-01_03-00-00",
    ]
    report_rows = collect_sorted_tuples(
        run_backfill(), "run_order", "sessions", "results"
    )
    assert report_rows == [(1, 0, 0), (2, 1, 0), (3, 1, 1), (4, 1, 1)]
    assert get_completed_periods()[2:] == completed_periods


def test_backfill_requires_utc_offsets_and_allows_empty_range(spark, warehouse):
    headers_df, files_df, *_ = make_service_inputs(spark).values()
    with pytest.raises(ValueError, match="offset"):
        fetching.backfill(warehouse, headers_df, files_df, "2024-12-01", "2024-12-02")
    reversed_range = at("2024-12-02"), at("2024-12-01")
    assert fetching.backfill(warehouse, headers_df, files_df, *reversed_range).isEmpty()


def test_hourly_cycle_loads_service_results_into_serving_table(spark, warehouse):
    appended_df = run_hourly_cycle(
        warehouse, make_service_inputs(spark), at("2024-12-01 01:05")
    )
    assert collect_sorted_tuples(appended_df, "subsession_id", "champ_points") == [
        (1, 10)
    ]

    run_hourly_cycle(
        warehouse, make_service_inputs(spark, points=8), at("2024-12-01 02:05"), hours=2
    )
    serving_df = warehouse.table("serve_results").read()
    assert collect_sorted_tuples(serving_df, "subsession_id", "champ_points") == [
        (1, 8),
        (2, 8),
    ]
    assert warehouse.result_history().read().count() == 3


def fetch(spark, warehouse, points):
    fetching.fetch_sessions(
        warehouse, *make_service_inputs(spark, [1], points).values()
    )


def load(warehouse):
    appended_df = fetching.load_fetched_documents(
        warehouse, fetching.FETCHES, at("2025-01-01")
    )
    return collect_sorted_tuples(appended_df, "champ_points")


def test_only_latest_fetch_per_hour_is_retained_and_loaded(spark, warehouse):
    fetch(spark, warehouse, 100)
    fetch(spark, warehouse, 40)
    assert (load(warehouse), load(warehouse)) == ([(40,)], [])
    assert (
        spark.read.json(
            f"{warehouse.landing_folder(fetching.FETCHES)}/*/results"
        ).count()
        == 1
    )


def test_uncommitted_and_superseded_fetches_from_prior_runs_are_listed_but_not_loaded(
    spark, warehouse
):
    with separate_run(), stopping_at(KeyedTable, "upsert"):
        fetch(spark, warehouse, 100)
    assert load(warehouse) == []
    for points in (90, 40):
        with separate_run():
            fetch(spark, warehouse, points)
    assert load(warehouse) == [(40,)]
    assert (
        len(fetching.PeriodLanding(warehouse, fetching.FETCHES).unused_locations()) == 2
    )


def test_incremental_fetch_parses_only_new_files_and_files_for_requested_hour(
    spark, warehouse, monkeypatch
):
    def fetch_hour(hour, sessions):
        files = [
            {
                "file_id": n,
                "path": f"results/{n}.json",
                "body": json.dumps([make_result_document(subsession_id)]),
            }
            for n, subsession_id in enumerate(sessions)
        ]
        inputs = make_service_inputs(spark) | {
            "result_files": make_input_df(spark, "result_files", files)
        }
        time_range = at(f"2024-12-01 0{hour}:00"), at(f"2024-12-01 0{hour}:59")
        return collect_sorted_tuples(
            fetching.fetch_sessions(warehouse, *inputs.values(), *time_range), "results"
        )

    def parse_files_spy(files_df, document, parse_files=documents.parse_files):
        parsed_file_ids.update(
            file_id for (file_id,) in collect_sorted_tuples(files_df, "file_id")
        )
        return parse_files(files_df, document)

    assert fetch_hour(0, [1, 2, 2, 3]) == [(1,)]
    parsed_file_ids = set()
    monkeypatch.setattr(documents, "parse_files", parse_files_spy)
    assert fetch_hour(1, [1, 2, 2, 3, 9]) == [(1,)]
    assert parsed_file_ids == {2, 4}
