"""Tests for landing seasons as named files and loading them by suffix, using synthetic documents."""

import json
from pathlib import Path

import pytest

from gridledger.plans.ingest import season_files
from gridledger.plans.ingest.seasons import forecast_entries
from gridledger.schemas.seasons import SCHEDULE_KEY
from gridledger.sources import named_files
from gridledger.sources.named_files import FileSet, write_named_files
from gridledger.sources.tables import Table
from tests.support import (
    at,
    make_input_df,
    get_physical_plan,
    stopping_at,
    collect_sorted_tuples,
)

WEEK = {"season_id": 7, "race_week_num": 2, "track": {"track_id": 3, "kerbs": ["low"]}}
WEATHER = {
    "skies": 1,
    "fog": None,
    "weather_summary": {"gusts": 9},
    "weather_url": "forecast/a",
}
SEASON = {
    "season_id": 7,
    "sponsor": {"name": "Zoë"},
    "schedules": [WEEK | {"weather": WEATHER}],
}
KEY = {SCHEDULE_KEY: 7 * 2**16 + 2}


def land(warehouse, *fetches):
    docs = [
        {
            "doc_id": day,
            "fetched_at": at(f"2024-01-{day:02}"),
            "body": json.dumps(season),
        }
        for day, season in fetches
    ]
    forecast = {"weather_url": "forecast/a", "entries": [{"time_offset": 5}, None]}
    input_specs = ("season_docs", docs), ("weather_forecasts", [forecast])
    return season_files.land_and_stage(
        warehouse, *(make_input_df(warehouse.spark, *spec) for spec in input_specs)
    )


def read_landed_json(warehouse):
    landing_dir = Path(season_files.get_season_file_set(warehouse).folder())
    return {file.name: json.loads(file.read_bytes()) for file in landing_dir.iterdir()}


def test_season_splits_into_six_files_preserving_fields_and_adding_only_schedule_key(
    warehouse,
):
    report_df = land(warehouse, (1, SEASON), (2, {"season_id": "7"}), (3, [SEASON]))
    assert read_landed_json(warehouse) == {
        "7-series_season.json": [{"season_id": 7, "sponsor": {"name": "Zoë"}}],
        "7-schedules.json": [WEEK | KEY],
        "7-weather.json": [{"skies": 1, "fog": None} | KEY],
        "7-weather_summary.json": [{"gusts": 9} | KEY],
        "7-weather_forecast_options.json": [],
        "7-weather_forecast_overtime.json": [{"time_offset": 5} | KEY, KEY],
    }
    assert collect_sorted_tuples(
        report_df, "suffix", "records", "fields", "staged_rows"
    ) == [
        ("schedules", 1, f"{SCHEDULE_KEY},race_week_num,season_id,track", 1),
        ("series_season", 1, "season_id,sponsor", 1),
        ("weather", 1, f"{SCHEDULE_KEY},skies", 0),
        ("weather_forecast_options", 0, "", 0),
        ("weather_forecast_overtime", 2, f"{SCHEDULE_KEY},time_offset", 0),
        ("weather_summary", 1, f"gusts,{SCHEDULE_KEY}", 0),
    ]
    quarantined_df = warehouse.stored_tables()["quarantined_season_docs"].read()
    assert collect_sorted_tuples(quarantined_df, "doc_id", "reason") == [
        (2, "no season_id"),
        (3, "unreadable document"),
    ]


def test_only_newer_fetch_replaces_season_and_failed_swap_preserves_old_files(
    warehouse,
):
    land(warehouse, (1, SEASON), (5, {"season_id": -8, "drops": 1}))
    files_before = read_landed_json(warehouse)
    late_fetches = (2, {"season_id": 7, "drops": 4}), (4, {"season_id": -8, "drops": 2})
    with stopping_at(FileSet, "swap"):
        land(warehouse, *late_fetches)
    assert read_landed_json(warehouse) == files_before

    land(warehouse, *late_fetches)
    assert read_landed_json(warehouse)["7-weather.json"] == []
    seasons_df = warehouse.table("staged_seasons").read()
    assert collect_sorted_tuples(seasons_df, "season_id", "drops") == [(-8, 1), (7, 4)]
    assert warehouse.table("staged_schedules").read().isEmpty()


def test_staging_matches_exact_suffix_and_fails_on_malformed_file(warehouse, tmp_path):
    source_dir = tmp_path / "files"
    source_dir.mkdir()
    (source_dir / "1-schedules.json").write_text(
        '{"race_week_num": 1,\n"start_date": "tbd"}'
    )
    (source_dir / "2-schedules.json").write_text(
        '[{"race_week_num": "n/a"}, {"race_week_num": 2}]'
    )
    (source_dir / "2-old_schedules.json").write_text('[{"race_week_num": 9}]')
    staged_df = season_files.stage_by_suffix(
        warehouse, source_dir, "schedules", "weeks"
    )
    assert collect_sorted_tuples(staged_df, "race_week_num", "start_date") == [
        (None, None),
        (1, None),
        (2, None),
    ]

    (source_dir / "3-schedules.json").write_text('[{"race_week_num": 3}')
    with pytest.raises(Exception, match="3-schedules.json is malformed"):
        season_files.stage_by_suffix(warehouse, source_dir, "schedules", "weeks")
    assert warehouse.table("weeks").read().count() == 3


def test_write_named_files_orders_records_and_rejects_path_traversal(spark, tmp_path):
    output_dir = tmp_path / "a 100% new folder"
    records_df = spark.range(30_000).selectExpr("-id AS place", "string(id) AS record")
    write_named_files(records_df.selectExpr("*", "'n.json' AS file_name"), output_dir)
    assert json.loads((output_dir / "n.json").read_text()) == list(
        reversed(range(30_000))
    )
    with pytest.raises(Exception, match="not a plain file name"):
        write_named_files(
            records_df.selectExpr("*", "'../n.json' AS file_name"), output_dir
        )
    assert [file.name for file in tmp_path.rglob("*.json")] == ["n.json"]


def test_files_are_listed_and_read_on_executors_without_file_scan_in_plan(
    spark, tmp_path, monkeypatch
):
    (source_dir := tmp_path / "100% of the seasons").mkdir()
    for season_id in range(40):
        (source_dir / f"{season_id}-weather.json").write_text(
            json.dumps([{"skies": 1}] * season_id)
        )
    for name in ("_1-weather.json", ".1-weather.json", "1-weather_summary.json"):
        (source_dir / name).write_text("[{}]")
    (source_dir / "98-weather.json").touch()
    (source_dir / "99-weather.json").mkdir()
    assert season_files.describe_files(spark, source_dir, "weather").inputFiles() == []

    monkeypatch.setattr(named_files, "NAMES_PER_BATCH", 3)
    monkeypatch.setattr(named_files, "BYTES_PER_BATCH", 300)
    files_df = season_files.describe_files(spark, source_dir, "weather")
    assert collect_sorted_tuples(files_df, "season_id", "records") == [
        (n, n) for n in range(40)
    ]
    globbed_df = season_files.describe_files(spark, source_dir / "3?-*", "weather")
    assert collect_sorted_tuples(globbed_df, "season_id", "records") == [
        (n, n) for n in range(30, 40)
    ]


def test_forecasts_are_never_broadcast(spark):
    schema = "week int, weather struct<weather_url: string>"
    weeks_df = spark.createDataFrame([(1, ("forecast/a",))], schema)
    forecast = {"weather_url": "forecast/a", "entries": [{"time_offset": 5}]}
    entries_df = forecast_entries(
        weeks_df, make_input_df(spark, "weather_forecasts", [forecast]), ["week"]
    )
    assert "Broadcast" not in get_physical_plan(entries_df)
    assert collect_sorted_tuples(entries_df, "week", "time_offset") == [(1, 5)]


def test_season_documents_are_not_read_from_cached_partitions(warehouse, monkeypatch):
    original_build, plans = Table.build, []

    def build_spy(table, df, *args, **kwargs):
        if "body" in df.columns:
            plans.append(get_physical_plan(df))
        return original_build(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "build", build_spy)
    land(warehouse, (1, SEASON))
    assert plans and not any("InMemoryTableScan" in plan for plan in plans)
