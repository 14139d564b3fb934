"""Test daily catalog versioning, recovery from interrupted runs and loading from files."""

import json

import pytest
from pyspark.sql import functions as F

from gridledger.plans.ingest import catalogs, catalogs_sql
from gridledger.plans.ingest.seasons import land_season_sets
from gridledger.schemas.seasons import SCHEDULE_KEY
from gridledger.sources.incremental import HistoryTable
from gridledger.sources.inputs import read_inputs
from tests.support import (
    assert_same_rows,
    at,
    make_input_df,
    run_sql,
    stopping_at,
    collect_sorted_tuples,
)


def test_interrupted_and_partial_day_runs_match_single_run(spark, warehouse, rough_dir):
    fetch_dfs = read_inputs(
        spark, rough_dir, "car_fetches", "track_fetches", "season_docs"
    )
    is_before_cutoff = F.col("fetched_at") < F.lit(at("2024-07-01 02:00"))
    catalogs.update_catalogs(
        warehouse, *(df.where(is_before_cutoff) for df in fetch_dfs)
    )
    with stopping_at(HistoryTable, "extend", 4):
        catalogs.update_catalogs(warehouse, *fetch_dfs)
    report_df = catalogs.update_catalogs(warehouse, *fetch_dfs)
    assert_same_rows(report_df, run_sql(rough_dir, catalogs_sql.REFRESH_CATALOGS))
    cars_df = catalogs.CARS.history(warehouse).read()
    assert_same_rows(cars_df, run_sql(rough_dir, catalogs_sql.VERSION_CARS))


@pytest.mark.parametrize("kind", ["sample", "rough"])
def test_schedule_versions_have_one_key_per_season_and_week(
    spark, data_root, rough_dir, kind
):
    data_dir = rough_dir if kind == "rough" else str(data_root / "sf0.01")
    versions_df = catalogs.version_schedules(spark, data_dir)
    expected = run_sql(data_dir, catalogs_sql.SCHEDULE_VERSIONS_WITHOUT_KEY)
    assert_same_rows(versions_df.drop(SCHEDULE_KEY), expected)

    key_mappings = set(
        collect_sorted_tuples(versions_df, SCHEDULE_KEY, "season_id", "race_week_num")
    )
    keys = {row[0] for row in key_mappings}
    season_weeks = {row[1:] for row in key_mappings}
    assert None not in keys
    assert len(keys) == len(season_weeks) == len(key_mappings)


def test_files_that_differ_only_in_an_unstable_key_add_no_version(warehouse, tmp_path):
    for day, unstable_key in [("2024-01-01", 111), ("2024-01-02", 222)]:
        schedule = {
            "season_id": 1,
            "race_week_num": 1,
            "start_date": "tbd",
            SCHEDULE_KEY: unstable_key,
        }
        (tmp_path / "1-schedules.json").write_text(json.dumps([schedule], indent=2))
        history_df = catalogs.SCHEDULES.load_files(
            warehouse, f"{tmp_path}/*-schedules.json", at(day)
        )
    stored_rows = collect_sorted_tuples(
        history_df, SCHEDULE_KEY, "start_date", "loaddate"
    )
    assert stored_rows == [(65_537, None, at("2024-01-01"))]


def test_season_datasets_share_schedule_key_and_invalid_documents_are_quarantined(
    spark, warehouse
):
    weather = {
        "skies": 1,
        "weather_summary": {},
        "forecast_options": {},
        "weather_url": "a",
    }
    schedule = {"season_id": 1, "race_week_num": 1, "weather": weather}
    # The last two bodies are synthetic invalid documents.
    bodies = [
        json.dumps({"season_id": 1, "schedules": [schedule]}),
        '{"season_id": 2',
        "{}",
    ]
    docs = [
        {"doc_id": n, "fetched_at": at("2024-01-01"), "body": b}
        for n, b in enumerate(bodies)
    ]
    forecasts_df = make_input_df(
        spark, "weather_forecasts", [{"weather_url": "a", "entries": [{}]}]
    )

    datasets = land_season_sets(
        warehouse, make_input_df(spark, "season_docs", docs), forecasts_df
    )
    assert collect_sorted_tuples(datasets.pop("seasons"), "season_id") == [(1,)]
    assert [collect_sorted_tuples(df, SCHEDULE_KEY) for df in datasets.values()] == [
        [(65_537,)]
    ] * 5
    assert collect_sorted_tuples(
        warehouse.quarantine_by("season_docs", ["doc_id"]).read(), "reason", "body"
    ) == [
        ("no season_id", bodies[2]),
        ("unreadable document", bodies[1]),
    ]


def test_runs_with_late_arriving_fetches_match_single_run(spark, warehouse, rough_dir):
    fetch_dfs = read_inputs(
        spark, rough_dir, "car_fetches", "track_fetches", "season_docs"
    )
    catalogs.update_catalogs(
        warehouse, *(df.where("hash(*) % 3 = 0") for df in fetch_dfs)
    )
    report_df = catalogs.update_catalogs(warehouse, *fetch_dfs)
    assert_same_rows(report_df, run_sql(rough_dir, catalogs_sql.REFRESH_CATALOGS))
    cars_table = catalogs.CARS.history(warehouse)
    assert_same_rows(cars_table.read(), run_sql(rough_dir, catalogs_sql.VERSION_CARS))

    folders_before_rerun = cars_table.live().folders
    assert collect_sorted_tuples(
        catalogs.update_catalogs(warehouse, *fetch_dfs)
    ) == collect_sorted_tuples(report_df)
    assert cars_table.live().folders == folders_before_rerun


def test_late_arriving_fetch_reprocesses_its_day_and_backdates_load_date(
    spark, warehouse
):
    def run_update(*car_fetches):
        cars_df = make_input_df(
            spark,
            "car_fetches",
            [{"car_id": n, "fetched_at": at(t)} for n, t in car_fetches],
        )
        empty_dfs = make_input_df(spark, "track_fetches", []), make_input_df(
            spark, "season_docs", []
        )
        report_df = catalogs.update_catalogs(warehouse, cars_df, *empty_dfs)
        return [row[2:] for row in collect_sorted_tuples(report_df)]

    on_time_fetches = [
        (1, "2024-01-01 01:00"),
        (1, "2024-01-02 01:00"),
        (3, "2024-01-02 01:00"),
    ]
    assert run_update(*on_time_fetches) == [(1, 1, 1), (2, 1, 2)]
    assert run_update(
        *on_time_fetches, (2, "2024-01-01 23:00"), (3, "2024-01-01 23:00")
    ) == [(3, 3, 3), (2, 0, 3)]
    stored_rows = collect_sorted_tuples(
        catalogs.CARS.history(warehouse).read(), "car_id", "loaddate"
    )
    assert stored_rows[1:] == [(2, at("2024-01-01 23:00")), (3, at("2024-01-01 23:00"))]
