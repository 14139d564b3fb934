"""Tests that streaming tables match batch results despite out-of-order data and failures."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridledger.jobs import Jobs
from gridledger.plans.ingest.loading import create_scratch_warehouse
from gridledger.plans.views import nest_result_columns
from gridledger.sources.feeds import stream_input
from gridledger.sources.incremental import KeyedTable
from gridledger.sources.inputs import input_location, read_input
from gridledger.sources.tables import Table
from gridledger.streaming import activity, activity_sql, results, results_sql
from tests.support import (
    assert_same_rows,
    at,
    append_input_file,
    make_header_row,
    make_race_row,
    make_result_document,
    run_sql,
    stopping_at,
    collect_sorted_tuples,
)

# Each case is (streaming job, streaming inputs, static inputs, reference SQL).
LIVE_TABLES = [
    (
        activity.follow_hourly_activity,
        ["session_headers"],
        [],
        activity_sql.STREAM_HOURLY_ACTIVITY,
    ),
    (
        activity.follow_ratings,
        ["result_history"],
        ["session_headers"],
        activity_sql.STREAM_LIVE_RATINGS,
    ),
    (
        activity.follow_deliveries,
        ["session_headers", "result_batches"],
        [],
        activity_sql.STREAM_MATCH_RESULTS_TO_SESSIONS,
    ),
    (
        activity.follow_sittings,
        ["result_history"],
        ["session_headers"],
        activity_sql.STREAM_DRIVER_SITTINGS,
    ),
]


def read_input_rows(data_dir, name):
    return pq.read_table(input_location(data_dir, name)).to_pylist()


@pytest.mark.parametrize("case", LIVE_TABLES, ids=lambda case: case[0].__name__)
def test_streaming_table_handles_out_of_order_rows(
    spark, warehouse, rough_dir, tmp_path, case
):
    job, streaming_inputs, static_inputs, reference_sql = case

    def append_split(split_index):
        for name in streaming_inputs:
            rows = read_input_rows(rough_dir, name)
            append_input_file(
                tmp_path, name, random.Random(1).sample(rows, len(rows))[split_index::2]
            )

    def run_stream():
        streams = [stream_input(spark, tmp_path, name) for name in streaming_inputs]
        return job(
            warehouse,
            *streams,
            *(read_input(spark, rough_dir, name) for name in static_inputs),
        )

    append_split(0)
    run_stream()
    append_split(1)
    for write_number in (1, 2):
        with stopping_at(Table, "build", write_number):
            run_stream()
    assert_same_rows(run_stream(), run_sql(rough_dir, reference_sql))
    assert not list(Path(warehouse.root).glob("progress/*/state"))


def test_current_table_matches_history_after_failure_and_redelivery(
    spark, rough_dir, tmp_path
):
    warehouse = create_scratch_warehouse(spark, rough_dir)
    rows = sorted(
        read_input_rows(rough_dir, "result_batches"), key=lambda row: row["batch_at"]
    )

    def run_stream():
        return results.follow_batches(
            warehouse, stream_input(spark, tmp_path, "result_batches")
        )

    append_input_file(tmp_path, "result_batches", rows[:100])
    run_stream()
    append_input_file(tmp_path, "result_batches", rows[100:300])
    with stopping_at(KeyedTable, "upsert"):
        run_stream()
    append_input_file(tmp_path, "result_batches", rows[250:])
    expected = run_sql(rough_dir, results_sql.STREAM_SNAPSHOT_REFRESH)
    assert_same_rows(nest_result_columns(run_stream()), expected)


def test_streaming_tables_reflect_warehouse_loads_and_late_arriving_headers(
    warehouse, tmp_path
):
    jobs = Jobs(warehouse, str(tmp_path))
    (landing_dir := tmp_path / "landing").mkdir()

    def append_header(session_id):
        append_input_file(
            tmp_path,
            "session_headers",
            [make_header_row(session_id, at(f"2024-01-0{session_id}"))],
        )

    def ingest(session_id, rating):
        document = make_result_document(
            session_id, {"cust_id": 7, "newi_rating": rating}
        )
        (landing_dir / f"{session_id}.json").write_text(json.dumps([document]))
        jobs.ingest(str(landing_dir))

    def refresh_metrics():
        jobs.follow_activity()
        tables = warehouse.stored_tables()
        (rating_row,) = collect_sorted_tuples(
            tables["live_ratings"].read(), "rating", "races"
        )
        return *rating_row, tables["sittings"].read().count()

    append_input_file(tmp_path, "result_batches", [])
    append_input_file(
        tmp_path, "result_history", [make_race_row(1, 7, newi_rating=1400)]
    )
    jobs.adopt_history(input_location(tmp_path, "result_history"))
    append_header(1)
    append_header(2)
    assert refresh_metrics() == (1400, 1, 1)
    ingest(2, 1500)
    ingest(3, 1600)
    assert refresh_metrics() == (1500, 2, 2)
    append_header(3)
    assert refresh_metrics() == (1600, 3, 3)
    ingest(3, 1590)
    jobs.compact()
    assert refresh_metrics() == (1590, 3, 3)


def test_current_table_updates_limit_codegen_method_size(
    untuned_warehouse, method_limits, tmp_path
):
    spark = untuned_warehouse.spark
    original_conf = spark.conf.getAll
    results.update_current_table(untuned_warehouse)
    append_input_file(
        tmp_path, "result_batches", [make_race_row(1, 7, batch_at=at("2024-11-01"))]
    )
    batch_stream = stream_input(spark, tmp_path, "result_batches")
    current_df = results.follow_batches(untuned_warehouse, batch_stream)
    assert collect_sorted_tuples(current_df, "subsession_id", "cust_id") == [(1, 7)]
    assert method_limits == {8000}
    assert spark.conf.getAll == original_conf
