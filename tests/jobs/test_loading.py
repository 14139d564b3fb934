"""Tests for file and batch ingestion, including failure recovery. Malformed files are synthetic."""

import json
import os

import pytest
from pyspark.sql import functions as F

from gridledger.plans.ingest import loading
from gridledger.plans.ingest.documents import flat_results, split_documents, triage
from gridledger.sources.feeds import (
    read_landed_files,
    stream_input,
    stream_landed_files,
)
from gridledger.sources.tables import Table
from tests.support import (
    at,
    append_input_file,
    make_race_row,
    make_result_document,
    stopping_at,
    collect_sorted_tuples,
)

RUN_TIME = at("2025-01-06")
VALID_RESULT_JSON = json.dumps(
    [make_result_document(1, {"cust_id": 7}, {"team_id": -3}), {"note": "keyless"}]
)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "held").mkdir(parents=True)
    ignored_json = json.dumps([make_result_document(99, {"cust_id": 9})])
    files = {
        "good.json": VALID_RESULT_JSON,
        "cut.json": VALID_RESULT_JSON[:-9],
        "unfinished.json.tmp": ignored_json,
        "held/back.json": ignored_json,
    }
    for name, text in files.items():
        (landing_dir / name).write_text(text)
    return landing_dir


def assert_landing_was_loaded_once(warehouse):
    history_df = warehouse.result_history().read()
    assert collect_sorted_tuples(
        history_df, "subsession_id", "cust_id", "loaddate"
    ) == [
        (1, 0, RUN_TIME),
        (1, 7, RUN_TIME),
    ]
    assert collect_sorted_tuples(
        warehouse.quarantine("result_files").read(), "path", "reason", "text"
    ) == [
        ("results/cut.json", "unreadable file", VALID_RESULT_JSON[:-9]),
        ("results/good.json", "no subsession_id", '{"note":"keyless"}'),
    ]
    archived_df = warehouse.archive("result_files").read()
    assert collect_sorted_tuples(archived_df, "path", "body") == [
        ("results/good.json", VALID_RESULT_JSON)
    ]


def test_ingest_is_idempotent_and_leaves_source_files_in_place(warehouse, landing):
    files_before = sorted(landing.rglob("*"))
    assert loading.ingest_files(warehouse, landing, RUN_TIME).count() == 2
    assert loading.ingest_files(warehouse, landing, RUN_TIME).count() == 0
    assert_landing_was_loaded_once(warehouse)
    assert sorted(landing.rglob("*")) == files_before


@pytest.mark.parametrize("write", [1, 2, 3], ids=["quarantine", "history", "archive"])
def test_retry_after_any_failed_write_loads_exactly_once(warehouse, landing, write):
    with stopping_at(Table, "build", write):
        loading.ingest_files(warehouse, landing, RUN_TIME)
    assert not warehouse.archive("result_files").exists()
    loading.ingest_files(warehouse, landing, RUN_TIME)
    assert_landing_was_loaded_once(warehouse)


def test_streams_sharing_an_archive_are_not_treated_as_replays(
    spark, warehouse, landing
):
    for job, source_dir in [("main", landing), ("held", landing / "held")]:
        loading.load_file_stream(
            warehouse, stream_landed_files(spark, source_dir), F.now(), job
        )
    archived_paths = collect_sorted_tuples(
        warehouse.archive("result_files").read(), "path"
    )
    assert archived_paths == [("results/back.json",), ("results/good.json",)]


def test_file_arriving_mid_run_is_deferred_to_next_run(warehouse, landing, monkeypatch):
    original_load_files = loading.load_files

    def load_with_late_arrival(*args):
        (landing / "late.json").write_text(
            json.dumps([make_result_document(2, {"cust_id": 8})])
        )
        original_load_files(*args)

    with monkeypatch.context() as patch:
        patch.setattr(loading, "load_files", load_with_late_arrival)
        loading.ingest_files(warehouse, landing, RUN_TIME)
    assert_landing_was_loaded_once(warehouse)
    assert collect_sorted_tuples(
        loading.ingest_files(warehouse, landing, RUN_TIME), "cust_id"
    ) == [(8,)]


def test_loaddate_is_earliest_landing_time_regardless_of_file_age(
    spark, warehouse, tmp_path
):
    landing_times = {"b.json": at("2020-01-01"), "a.json": at("2024-01-01")}
    for name, landed_at in landing_times.items():
        (tmp_path / name).write_text(
            json.dumps([make_result_document(1, {"cust_id": 7})], indent=2)
        )
        os.utime(tmp_path / name, (landed_at.timestamp(),) * 2)
    file_stream = stream_landed_files(spark, tmp_path, files_per_batch=1)
    appended_df = loading.load_file_stream(warehouse, file_stream, F.col("landed_at"))
    assert collect_sorted_tuples(appended_df, "loaddate") == [(at("2020-01-01"),)]


def test_empty_landing_directory_returns_no_rows(warehouse, tmp_path):
    (tmp_path / "landing").mkdir()
    assert loading.ingest_files(warehouse, tmp_path / "landing", RUN_TIME).isEmpty()
    assert split_documents(warehouse, tmp_path / "landing").isEmpty()


def test_interrupted_batch_load_recovers_on_retry(spark, warehouse, tmp_path):
    def load():
        return loading.load_batches(
            warehouse, stream_input(spark, tmp_path, "result_batches")
        )

    rows = [make_race_row(1, None), make_race_row(1, 7), make_race_row(None, 8)]
    append_input_file(
        tmp_path, "result_batches", [row | {"batch_at": RUN_TIME} for row in rows]
    )
    with stopping_at(Table, "build", 2):
        load()
    assert collect_sorted_tuples(load(), "cust_id") == [(0,), (7,)]
    assert load().isEmpty()
    assert collect_sorted_tuples(
        warehouse.quarantine("keyless_results").read(), "cust_id"
    ) == [(8,)]


def test_split_preserves_all_fields_and_recovers_from_failure_between_writes(
    warehouse, tmp_path
):
    document = make_result_document(1, {"cust_id": "n/a", "livery": [1]}) | {
        "weather": {"wet": True}
    }
    (tmp_path / "one.json").write_text(json.dumps([document]))
    with stopping_at(Table, "build", 2):
        split_documents(warehouse, tmp_path)
    assert collect_sorted_tuples(
        split_documents(warehouse, tmp_path), "subsession_id", "simsessions"
    ) == [(1, 1)]

    def read_landed_records(name):
        files = (tmp_path / "warehouse" / "landing" / name).glob("rows-*/*.json")
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    (nested_record,), (header_record,) = read_landed_records(
        "nested_results"
    ), read_landed_records("result_headers")
    assert nested_record["session_results"] == document.pop("session_results")
    assert header_record["header"] == document


def test_triage_quarantines_only_malformed_files(spark, warehouse, landing):
    status_df = triage(read_landed_files(spark, landing), warehouse)
    assert collect_sorted_tuples(
        status_df, "file_name", "status", "documents", "keyless_documents"
    ) == [
        ("back.json", "skipped", None, None),
        ("cut.json", "malformed", None, None),
        ("good.json", "ok", 2, 1),
        ("unfinished.json.tmp", "skipped", None, None),
    ]
    quarantined_df = warehouse.quarantine("malformed_files").read()
    assert collect_sorted_tuples(quarantined_df, "path", "body") == [
        ("results/cut.json", VALID_RESULT_JSON[:-9])
    ]


def test_overwritten_file_is_reingested_once(warehouse, landing):
    loading.ingest_files(warehouse, landing, RUN_TIME)
    (landing / "good.json").write_text(
        VALID_RESULT_JSON.replace('"cust_id": 7', '"cust_id": 8')
    )
    (landing / "cut.json").write_text(
        json.dumps([make_result_document(2, {"cust_id": 9})])
    )
    appended_df = loading.ingest_files(warehouse, landing, RUN_TIME)
    assert collect_sorted_tuples(appended_df, "subsession_id", "cust_id") == [
        (1, 8),
        (2, 9),
    ]
    assert loading.ingest_files(warehouse, landing, RUN_TIME).isEmpty()
    assert warehouse.archive("result_files").read().count() == 3


def test_triage_split_and_flatten_parse_files_consistently(spark, warehouse, tmp_path):
    entry = '"session_results":[{"results":[{"display_name":1.50}]}]'
    bodies = {
        "fraction.json": f'[{{"subsession_id":5.0,"license_category":1e3,{entry}}}]',
        "breakout.json": f'[{{"subsession_id":1,{entry}}}]],"x":[1',
    }
    (landing_dir := tmp_path / "landing").mkdir()
    for name, body in bodies.items():
        (landing_dir / name).write_text(body)
    files_df = read_landed_files(spark, landing_dir)
    statuses = collect_sorted_tuples(
        triage(files_df, warehouse), "file_name", "status", "keyless_documents"
    )
    assert statuses == [
        ("breakout.json", "malformed", None),
        ("fraction.json", "ok", 1),
    ]
    assert collect_sorted_tuples(
        flat_results(files_df), "subsession_id", "display_name"
    ) == [(None, "1.50")]
    headers_df = split_documents(warehouse, landing_dir)
    assert collect_sorted_tuples(headers_df, "subsession_id", "license_category") == [
        (None, "1e3")
    ]


def test_each_file_arrival_gets_one_receipt_and_duplicate_rows_count_once(
    warehouse, landing
):
    def load(day):
        receipts_df = loading.ingest_with_receipts(
            warehouse, landing, at(f"2025-01-{day:02}")
        )
        return collect_sorted_tuples(
            receipts_df, "path", "status", "staged_rows", "appended_rows"
        )

    assert load(1) == [
        ("results/cut.json", "malformed", 0, 0),
        ("results/good.json", "ok", 2, 2),
    ]
    amended_json = json.dumps(
        [make_result_document(1, {"cust_id": 7}, {"cust_id": 8}, {"cust_id": 8})]
    )
    for name in ("cut.json", "good.json"):
        (landing / name).write_text(amended_json)
    assert sorted(receipt[1:] for receipt in load(2)) == [("ok", 3, 0), ("ok", 3, 1)]
    assert load(3) == []
    assert collect_sorted_tuples(warehouse.result_history().read(), "cust_id") == [
        (0,),
        (7,),
        (8,),
    ]


def test_batch_replayed_after_failure_does_not_duplicate_receipts(warehouse, landing):
    with stopping_at(Table, "note"):
        loading.ingest_with_receipts(warehouse, landing, RUN_TIME)
    receipts_df = loading.ingest_with_receipts(warehouse, landing, RUN_TIME)
    assert collect_sorted_tuples(receipts_df, "status", "appended_rows") == [
        ("malformed", 0),
        ("ok", 2),
    ]
    assert_landing_was_loaded_once(warehouse)


def test_ingest_does_not_cache_parsed_text_and_cleans_up_staging_files(
    spark, warehouse, landing, monkeypatch
):
    original_append_once = Table.append_once
    cached_rdd_ids = set()
    staging_files = set()

    def append_once_spy(table, df, delivery):
        original_append_once(table, df, delivery)
        cached_rdd_ids.update(spark._jsc.getPersistentRDDs())
        staging_files.update(df.inputFiles())

    initial_rdd_ids = set(spark._jsc.getPersistentRDDs())
    monkeypatch.setattr(Table, "append_once", append_once_spy)
    loading.ingest_files(warehouse, landing, RUN_TIME)
    assert_landing_was_loaded_once(warehouse)
    assert cached_rdd_ids <= initial_rdd_ids
    assert staging_files and not any(
        os.path.exists(uri.removeprefix("file:")) for uri in staging_files
    )


def test_only_result_entries_produce_rows_and_all_readable_files_are_archived(
    warehouse, tmp_path
):
    empty_documents = [
        {"subsession_id": 1},
        {"subsession_id": 2, "session_results": [None, {}]},
    ]
    bodies = [
        [],
        [*empty_documents, make_result_document(3)],
        [make_result_document(4, None)],
    ]
    file_metadata = {"file_id": 1, "path": "results/a.json", "landed_at": RUN_TIME}
    append_input_file(
        tmp_path,
        "result_files",
        [file_metadata | {"body": json.dumps(body)} for body in bodies],
    )
    appended_df = loading.ingest_files(
        warehouse, tmp_path / "result_files.parquet", RUN_TIME
    )
    assert collect_sorted_tuples(appended_df, "subsession_id", "cust_id") == [(4, 0)]
    archived_bodies = collect_sorted_tuples(
        warehouse.archive("result_files").read(), "body"
    )
    assert archived_bodies == sorted((json.dumps(body),) for body in bodies)
