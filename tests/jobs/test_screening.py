"""Tests for pre-load input checks, using small datasets with hand-computed expected results."""

import json

from pyspark.sql import functions as F

from gridledger.plans.ingest import screening
from gridledger.plans.ingest.loading import load_result_batches
from tests.support import (
    at,
    make_input_df,
    make_header_row,
    make_race_row,
    collect_sorted_tuples,
)

FIRST, SECOND = at("2024-11-01"), at("2024-11-02")


def test_batch_rows_are_classified_as_null_key_duplicate_new_or_amended(spark):
    batch_rows = [
        make_race_row(None, 7, batch_at=FIRST),
        make_race_row(1, 7, batch_at=FIRST),
        make_race_row(1, 7, batch_at=FIRST, incidents=4),
        *[make_race_row(2, None, batch_at=FIRST, display_name=team) for team in "aab"],
        make_race_row(1, 7, batch_at=SECOND, incidents=4),
        make_race_row(2, None, batch_at=SECOND, display_name="c"),
    ]
    impact_df = screening.compute_batch_impact(
        make_input_df(spark, "result_history", [make_race_row(1, 7)]),
        make_input_df(spark, "result_batches", batch_rows),
    )
    assert collect_sorted_tuples(impact_df) == [
        (FIRST, 6, 1, 2, 2, 1),
        (SECOND, 2, 0, 1, 0, 1),
    ]


def test_preview_matches_appended_row_counts(spark, rough_dir):
    added_count = F.expr("new_rows + amended_rows")
    preview_df = screening.preview_result_batches(spark, rough_dir).where(
        added_count > 0
    )
    appended_counts_df = (
        load_result_batches(spark, rough_dir).groupBy("loaddate").count()
    )
    assert collect_sorted_tuples(
        preview_df, "batch_at", added_count
    ) == collect_sorted_tuples(appended_counts_df)


def test_only_last_document_per_session_is_compared_with_header(spark):
    timestamps = {
        "start_time": "2024-11-01T00:00:00Z",
        "end_time": "2024-11-01T00:30:00.000Z",
    }
    base_fields = {"event_type": 5, "license_category_id": 1} | timestamps
    documents = [
        base_fields | {"subsession_id": 1, "event_type": 2},
        base_fields | {"subsession_id": 1},
        base_fields
        | {"subsession_id": 2, "event_type": None, "track": {"track_id": 9}},
        base_fields | {"subsession_id": 3},
        base_fields,
    ]
    file_row = {"file_id": 1, "path": "results/a.json", "body": json.dumps(documents)}
    headers_df = make_input_df(
        spark, "session_headers", [make_header_row(n, FIRST) for n in (1, 1, 2, 4)]
    )
    comparison_df = screening.find_header_mismatches(
        make_input_df(spark, "result_files", [file_row]), headers_df
    )
    assert collect_sorted_tuples(
        comparison_df, "subsession_id", "listed", "differing_columns", "start_time"
    ) == [
        (1, True, "", FIRST),
        (2, True, "event_type,track_id", FIRST),
        (3, False, None, FIRST),
    ]


def test_season_profile_reports_schema_drift_by_nesting_level(spark):
    # The last body is a synthetic example of truncated JSON.
    bodies = [
        (FIRST, '{"drops": 4, "schedules": [{}]}'),
        (SECOND, '{"drops": "four", "schedules": [{"heats": 2}, {"heats": null}]}'),
        (SECOND, '{"drops": 4, "sched'),
    ]
    docs_df = make_input_df(
        spark,
        "season_docs",
        [{"fetched_at": day, "body": body} for day, body in bodies],
    )
    profile_df = screening.profile_season_fields(docs_df).where(
        "field_name IN ('drops', 'heats')"
    )
    assert collect_sorted_tuples(profile_df) == [
        ("season", "drops", True, 2, 0, 0, "number,string", FIRST),
        ("week", "heats", False, 1, 1, 1, "number", SECOND),
    ]
