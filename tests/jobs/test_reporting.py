"""Tests for reporting table storage layout, failure recovery, merges and compaction."""

import json
from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridledger.plans.analytics import ratings, ratings_sql
from gridledger.plans.ingest.details import publish_events, publish_laps
from gridledger.plans.ingest.loading import (
    TRIAL_RUN_TIME,
    stage_results,
    create_scratch_warehouse,
)
from gridledger.plans.warehouse import audits, reporting, reporting_sql, versions
from gridledger.schemas.results import RESULT_KEY
from gridledger.sources.incremental import HistoryTable
from gridledger.sources.inputs import input_location, read_input, read_inputs
from gridledger.sources.tables import Table
from gridledger.sources.warehouse import Warehouse
from tests.support import (
    SMALL_RANGE_SETTINGS,
    assert_same_rows,
    at,
    append_input_file,
    make_input_df,
    make_header_row,
    get_physical_plan,
    make_race_row,
    make_result_document,
    run_sql,
    settings,
    stopping_at,
    collect_sorted_tuples,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def assert_files_are_sorted_and_disjoint(df, keys):
    def read_sort_keys(file_uri):
        rows = pq.read_table(urlparse(file_uri).path, columns=keys).to_pylist()
        return [[(value is not None, value) for value in row.values()] for row in rows]

    keys_per_file = sorted(filter(None, map(read_sort_keys, df.inputFiles())))
    assert len(keys_per_file) > 1
    assert all(file_keys == sorted(file_keys) for file_keys in keys_per_file)
    assert all(left[-1] < right[0] for left, right in pairwise(keys_per_file))


def test_snapshot_and_serving_table_are_sorted_by_key(either_spark, rough_dir):
    warehouse = create_scratch_warehouse(either_spark, rough_dir)
    history_df, headers_df = read_inputs(
        either_spark, rough_dir, "result_history", "session_headers"
    )
    with settings(either_spark, NO_COALESCE_SETTINGS):
        current_df = reporting.get_current_results_with_sessions(history_df, headers_df)
        snapshot_df = reporting.publish_snapshot(warehouse, current_df)
        serving_df = reporting.publish_serving_table(warehouse, current_df)
    assert_files_are_sorted_and_disjoint(snapshot_df, list(RESULT_KEY))
    assert_files_are_sorted_and_disjoint(serving_df, list(RESULT_KEY))


def test_refresh_interrupted_between_tables_completes_on_retry(spark, rough_dir):
    warehouse = create_scratch_warehouse(spark, rough_dir)
    landing_path = input_location(rough_dir, "result_files")
    headers_df = read_input(spark, rough_dir, "session_headers")
    with stopping_at(Table, "swap", 2):
        reporting.refresh_results(warehouse, landing_path, headers_df, TRIAL_RUN_TIME)
    totals_df = reporting.refresh_results(
        warehouse, landing_path, headers_df, TRIAL_RUN_TIME
    )
    assert_same_rows(
        totals_df, run_sql(rough_dir, reporting_sql.REFRESH_REPORTING_TABLES)
    )


def test_reports_read_serving_table_instead_of_history(spark, warehouse, rough_dir):
    source_dfs = read_inputs(spark, rough_dir, "result_history", "session_headers")
    reporting.publish_serving_table(
        warehouse, reporting.get_current_results_with_sessions(*source_dfs)
    )
    histogram_df = ratings.rating_histogram(spark, warehouse.inputs(rough_dir))
    assert all("serve_results" in file_uri for file_uri in histogram_df.inputFiles())
    assert_same_rows(histogram_df, run_sql(rough_dir, ratings_sql.RATING_HISTOGRAM))


def test_season_ending_in_practice_session_has_no_closing_rating(spark):
    season_fields = {"license_category": "Oval", "season_quarter": 1}
    header_rows = [
        make_header_row(1, at("2023-01-01"), season_year=2023, **season_fields),
        make_header_row(2, at("2024-01-01"), season_year=2024, **season_fields),
        make_header_row(3, at("2024-01-02"), season_year=2024, **season_fields),
    ]
    history_rows = [
        make_race_row(1, 7, newi_rating=1349),
        make_race_row(2, 7, newi_rating=1400),
        make_race_row(2, 8, newi_rating=2000),
        make_race_row(3, 8, newi_rating=2000, simsession_type=3),
    ]
    inputs = {
        "result_history": make_input_df(spark, "result_history", history_rows),
        "session_headers": make_input_df(spark, "session_headers", header_rows),
    }
    assert collect_sorted_tuples(reporting.rating_distribution(spark, inputs)) == [
        (7, "Oval", 2023, 1, 1349, 1300, 2, 1, None, None, None),
        (7, "Oval", 2024, 1, 1400, 1400, 2, 1, 1349, 1300, 1),
    ]


def test_data_quality_checks_are_skipped_after_failed_build(
    spark, warehouse, rough_dir, monkeypatch
):
    monkeypatch.setattr(
        reporting, "check_drivers", lambda *_: pytest.fail("tests were run")
    )
    source_dfs = read_inputs(spark, rough_dir, "result_history", "session_headers")
    with stopping_at(Table, "build"):
        reporting.rebuild_and_check_drivers(warehouse, *source_dfs)


def test_current_table_rewrites_only_sessions_with_new_history_rows(spark, warehouse):
    def append_history(*rows):
        warehouse.result_history().extend(make_input_df(spark, "result_history", rows))

    def refresh_points():
        return collect_sorted_tuples(
            versions.update_current_table(warehouse).read(), "champ_points"
        )

    assert refresh_points() == []
    append_history(
        make_race_row(1, 7, champ_points=10), make_race_row(2, 7, champ_points=20)
    )
    table = versions.update_current_table(warehouse)
    previous_version = table.live()
    append_history(make_race_row(2, 7, champ_points=19, loaddate=at("2024-02-01")))
    append_history(make_race_row(3, 7, champ_points=30))
    assert refresh_points() == refresh_points() == [(10,), (19,), (30,)]
    assert collect_sorted_tuples(
        table.added_since(previous_version), "subsession_id"
    ) == [(2,), (3,)]

    append_history(make_race_row(4, 7, champ_points=40))
    versions.compact_results(warehouse)
    assert refresh_points() == [(10,), (19,), (30,), (40,)]


def test_merge_is_idempotent(spark, rough_dir):
    target_table = versions.update_current_table(
        create_scratch_warehouse(spark, rough_dir), "merged"
    )
    staged_df = stage_results(
        read_input(spark, rough_dir, "result_batches"), F.col("batch_at")
    )
    first_df, second_df = (
        versions.merge_results(target_table, staged_df) for _ in range(2)
    )
    assert set(collect_sorted_tuples(first_df, "action")) == {
        ("insert",),
        ("update",),
        ("keep",),
    }
    assert_same_rows(second_df, first_df.withColumn("action", F.lit("keep")))


def test_compaction_sorts_history_and_is_idempotent(spark, rough_dir):
    warehouse = create_scratch_warehouse(spark, rough_dir)
    with settings(spark, NO_COALESCE_SETTINGS):
        first_df, second_df = (versions.compact_results(warehouse) for _ in range(2))
    compacted_df = warehouse.result_history().read()
    assert_files_are_sorted_and_disjoint(compacted_df, ["subsession_id", "cust_id"])
    assert not first_df.where("rows_after < rows_before").isEmpty()
    assert_same_rows(second_df, first_df.withColumn("rows_before", F.col("rows_after")))


def test_snapshot_violations_are_quarantined_with_invalid_column_names(
    spark, warehouse
):
    overflow_row = make_race_row(1, 7, car_id=2**31, license_change_oval=256)
    audits.snapshot_violations(
        warehouse, make_input_df(spark, "result_history", [overflow_row])
    )
    quarantined_df = warehouse.quarantine("snapshot_violations").read()
    assert collect_sorted_tuples(quarantined_df, "car_id", "misfit_columns") == [
        (2**31, ["car_id", "license_change_oval"])
    ]


def test_null_key_laps_are_quarantined_and_reloaded_events_are_not_duplicated(
    spark, warehouse
):
    laps = [{"group_id": 7, "lap_number": 1}, {"group_id": 7}, None]
    charts_df = make_input_df(
        spark, "lap_charts", [{"chart_id": 1, "subsession_id": 1, "laps": laps}]
    )
    assert publish_laps(warehouse, charts_df).count() == 1
    assert collect_sorted_tuples(
        warehouse.quarantine("keyless_laps").read(), "entry_index"
    ) == [(1,), (2,)]

    logs_df = make_input_df(
        spark, "event_logs", [{"subsession_id": 1, "event_seq": n} for n in (2, 5)]
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            publish_events(warehouse, logs_df), "missing_before"
        ) == [(1,), (2,)]


def test_repeated_refreshes_publish_sorted_tables_without_orphan_files(
    spark, rough_dir
):
    root = create_scratch_warehouse(spark, rough_dir).root
    headers_df = read_input(spark, rough_dir, "session_headers")
    for _ in range(3):
        warehouse = Warehouse(spark, root)
        with settings(spark, NO_COALESCE_SETTINGS):
            reporting.publish_reporting_tables(warehouse, headers_df)
    for table_name in ("results_snapshot", "serve_results"):
        assert_files_are_sorted_and_disjoint(
            warehouse.table(table_name).read(), list(RESULT_KEY)
        )
    assert not any(
        table.unused_locations() for table in warehouse.stored_tables().values()
    )
    warehouse.table("results_snapshot").roll_back()
    assert not warehouse.table("results_snapshot").read().isEmpty()


def test_refresh_appends_to_history_without_rescanning_file_bodies(
    spark, warehouse, tmp_path, monkeypatch
):
    original_extend, plans = HistoryTable.extend, []

    def extend_spy(history_table, staged_df):
        plans.append(get_physical_plan(staged_df))
        return original_extend(history_table, staged_df)

    monkeypatch.setattr(HistoryTable, "extend", extend_spy)
    body = json.dumps([make_result_document(1, {"cust_id": 7, "newi_rating": 1400})])
    file_row = {
        "file_id": 1,
        "path": "results/a.json",
        "landed_at": at("2024-12-01"),
        "body": body,
    }
    append_input_file(tmp_path, "result_files", [file_row])
    headers_df = make_input_df(
        spark, "session_headers", [make_header_row(1, at("2024-01-01"))]
    )
    landing_path = input_location(tmp_path, "result_files")
    totals_df = reporting.refresh_results(
        warehouse, landing_path, headers_df, TRIAL_RUN_TIME
    )
    assert ("serve_results", 1, 1, 1400) in collect_sorted_tuples(totals_df)
    assert len(plans) == 1 and "body#" not in plans[0]


@pytest.mark.parametrize("entrants", [2, 600])
def test_publish_parallelism_scales_with_history_size(
    crowded_spark, tmp_path, entrants
):
    warehouse = Warehouse(crowded_spark, tmp_path)
    history_rows = [make_race_row(n // entrants, n + 1) for n in range(1200)]
    header_rows = [
        make_header_row(n, at("2024-01-01")) for n in range(1200 // entrants)
    ]
    history_df = make_input_df(crowded_spark, "result_history", history_rows)
    headers_df = make_input_df(crowded_spark, "session_headers", header_rows)
    with settings(crowded_spark, SMALL_RANGE_SETTINGS):
        reporting.publish_reporting_tables(warehouse, headers_df, history_df)
    for table_name in ("results_snapshot", "serve_results"):
        published_df = warehouse.table(table_name).read()
        row_counts = [
            pq.read_metadata(urlparse(file_uri).path).num_rows
            for file_uri in published_df.inputFiles()
        ]
        assert max(row_counts) <= 100
        assert collect_sorted_tuples(
            published_df, *RESULT_KEY
        ) == collect_sorted_tuples(history_df, *RESULT_KEY)
        assert_files_are_sorted_and_disjoint(published_df, list(RESULT_KEY))
