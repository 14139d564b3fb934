"""Load results from flat batches or raw files into the append-only history table.

Loads are idempotent: only rows not already in the history are appended, so redelivering data or
rerunning a failed load is safe. Landed files are never moved or deleted: a checkpoint tracks the
processed files, and each is copied to the archive once its rows are committed.
A standalone file that is landed again under the same name is treated as a new file.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridledger.functions.clock import as_instant
from gridledger.operators.conform import conform_to_schema
from gridledger.operators.lookup import KeyFilter
from gridledger.operators.quality import count_keys_by_side
from gridledger.plans.ingest.documents import (
    build_document_schema,
    explode_entries,
    flatten_files_and_entries,
    is_scanned,
    get_latest_documents,
    parse_files,
    read_documents,
)
from gridledger.plans.views import deduplicate_headers, nest_result_columns
from gridledger.schemas.results import (
    DOCUMENT_ENTRY,
    LANDED_FILE,
    RESULT_HISTORY,
    TEAM_CUST_ID,
)
from gridledger.schemas.types import BIGINT, STRING, TIMESTAMP, record, drop_fields
from gridledger.session import run_concurrently
from gridledger.sources.feeds import Feed, stream_input, stream_landed_files
from gridledger.sources.incremental import LookupTable
from gridledger.sources.inputs import input_location, read_input, read_inputs
from gridledger.sources.scratch import cached, release_staged_tables, stage
from gridledger.sources.tables import MicroBatch
from gridledger.sources.warehouse import Warehouse
from gridledger.streaming.runner import drain

# Default load timestamp for trial runs, fixed so that results are reproducible.
TRIAL_RUN_TIME = "2025-01-06 00:00:00+00:00"

# Job name for the checkpoint that tracks a warehouse's landing folder.
_LANDING_JOB = "load_files"

_JUDGED_FILE = record(drop_fields(LANDED_FILE, "body"), status=STRING)
_RECEIPT = record(
    _JUDGED_FILE, staged_rows=BIGINT, appended_rows=BIGINT, loaddate=TIMESTAMP
)


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the history in ``data_dir``, which is not modified."""
    warehouse = Warehouse(spark)
    warehouse.result_history().start_from(input_location(data_dir, "result_history"))
    return warehouse


def stage_results(
    df: DataFrame, loaddate: Column, schema: StructType = RESULT_HISTORY
) -> DataFrame:
    """Conform flat rows to ``schema``, dropping null session IDs and filling in team IDs."""
    valid_df = df.where("subsession_id IS NOT NULL").withColumns(
        {"cust_id": F.coalesce("cust_id", F.lit(TEAM_CUST_ID)), "loaddate": loaddate}
    )
    return conform_to_schema(valid_df, schema)


def load_batch(warehouse: Warehouse, batch: DataFrame, delivery: MicroBatch) -> None:
    """Quarantine rows with no session ID and append new rows with ``batch_at`` as the load date."""
    null_key_df = batch.where("subsession_id IS NULL")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.quarantine("keyless_results").append_once(
            null_key_df, delivery
        ),
        lambda: warehouse.result_history().extend(
            stage_results(batch, F.col("batch_at"))
        ),
    )


def load_batches(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Load all pending flat batches from a stream and return the appended rows."""
    history = warehouse.result_history()
    snapshot = history.live()
    drain(batches, warehouse.progress("load_batches"), partial(load_batch, warehouse))
    return history.added_since(snapshot)


def _get_rejected_records(classified_files: DataFrame) -> DataFrame:
    """The text of the unreadable files and of the documents that name no session."""
    source_cols = ("file_id", "path", "landed_at")
    malformed_df = classified_files.where("status = 'malformed'").selectExpr(
        *source_cols,
        "int(NULL) AS doc_index",
        "'unreadable file' AS reason",
        "body AS text",
    )
    null_key_df = (
        classified_files.where("exists(session_ids, id -> id IS NULL)")
        .withColumn("text", F.from_json("body", "array<string>"))
        .selectExpr(
            *source_cols,
            "posexplode(arrays_zip(session_ids, text)) AS (doc_index, both_forms)",
        )
        .where("both_forms.session_ids IS NULL")
        .selectExpr(
            *source_cols, "doc_index", "'no subsession_id' AS reason", "both_forms.text"
        )
    )
    return malformed_df.union(null_key_df)


def receipts(warehouse: Warehouse) -> LookupTable:
    """Return the per-file audit table written by loads that have receipts enabled."""
    return warehouse.index("receipts", _RECEIPT, "loaddate")


def _append_with_receipts(
    warehouse: Warehouse,
    classified_files: DataFrame,
    entries: DataFrame,
    loaddate: Column,
    delivery: MicroBatch,
) -> None:
    history = warehouse.result_history()
    receipt_table = receipts(warehouse)
    staged = stage_results(entries, loaddate, record(RESULT_HISTORY, file_id=BIGINT))
    with cached(history.lacking(staged, "file_id")) as new_rows:
        rows_to_append = new_rows.drop("file_id").withColumn("loaddate", loaddate)
        history.append_any(rows_to_append.sortWithinPartitions(history.entity))
        counts = count_keys_by_side(
            {"staged_rows": staged, "appended_rows": new_rows}, "file_id"
        )
        file_receipts = (
            classified_files.select(_JUDGED_FILE.names)
            .join(counts, "file_id", "left")
            .fillna(0)
        )
        if not receipt_table.has_taken(delivery):
            receipt_table.add(file_receipts.withColumn("loaddate", loaddate), delivery)


def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    loaddate: Column,
    delivery: MicroBatch,
    with_receipts: bool = False,
) -> None:
    """Parse landed files once, quarantine bad records, load the rest, then archive loaded files.

    Parsed files are about 30 times their stored size, so they are staged rather than cached. Each
    step then reads only the columns it needs, in splits of bounded size.

    When ``with_receipts`` is set, ``loaddate`` must be the same timestamp for all rows.
    """
    parsed = parse_files(
        files.where(is_scanned()), build_document_schema(DOCUMENT_ENTRY)
    )
    flattened = stage(flatten_files_and_entries(parsed))
    classified_files = flattened.where("status IS NOT NULL")
    entries = flattened.where("entry_index IS NOT NULL")

    def append_results() -> None:
        if with_receipts:
            _append_with_receipts(
                warehouse, classified_files, entries, loaddate, delivery
            )
        else:
            warehouse.result_history().extend(stage_results(entries, loaddate))

    try:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.quarantine("result_files").append_once(
                _get_rejected_records(classified_files), delivery
            ),
            append_results,
        )
        loaded_files = classified_files.where("status <> 'malformed'").select(
            LANDED_FILE.names
        )
        warehouse.archive("result_files").append_once(loaded_files, delivery)
    finally:
        release_staged_tables(flattened)


def load_file_stream(
    warehouse: Warehouse, files: Feed, loaddate: Column, job_name: str = _LANDING_JOB
) -> DataFrame:
    """Load all pending landed files from a stream and return the appended rows.

    Each stream needs a unique ``job_name``, which identifies its checkpoint.
    """
    history = warehouse.result_history()
    snapshot = history.live()
    drain(
        files,
        warehouse.progress(job_name),
        lambda batch, delivery: load_files(warehouse, batch, loaddate, delivery),
    )
    return history.added_since(snapshot)


def ingest_files(
    warehouse: Warehouse, landing_dir: str, run_time: str | datetime
) -> DataFrame:
    """Load a landing folder's pending files into the history with ``run_time`` as the load date."""
    files = stream_landed_files(warehouse.spark, landing_dir)
    return load_file_stream(warehouse, files, F.lit(as_instant(run_time)))


def ingest_with_receipts(
    warehouse: Warehouse, landing_dir: str, run_time: str | datetime
) -> DataFrame:
    """Load files like ``ingest_files`` and return a receipt per file processed at ``run_time``.

    A receipt records the file's status, its flattened row count including duplicates, and its count
    of distinct appended rows. A new row found in several files of a batch is attributed to one.
    """
    loaddate = F.lit(as_instant(run_time))
    drain(
        stream_landed_files(warehouse.spark, landing_dir),
        warehouse.progress(_LANDING_JOB),
        lambda batch, delivery: load_files(
            warehouse, batch, loaddate, delivery, with_receipts=True
        ),
    )
    return receipts(warehouse).read().where(F.col("loaddate") == loaddate)


def load_missing_sessions(
    warehouse: Warehouse, headers: DataFrame, files: DataFrame, run_time: str | datetime
) -> DataFrame:
    """Load the latest document of each session in ``headers`` but not in history; report counts."""
    history = warehouse.result_history()
    loaded_ids = history.read().select("subsession_id").distinct()
    sessions = deduplicate_headers(headers, "end_time")
    missing = stage(sessions.join(loaded_ids, "subsession_id", "left_anti"))

    documents = read_documents(files, build_document_schema(DOCUMENT_ENTRY))
    latest_docs = get_latest_documents(
        KeyFilter(missing, ["subsession_id"]).apply(documents)
    )
    appended = history.extend(
        stage(stage_results(explode_entries(latest_docs), F.lit(as_instant(run_time))))
    )
    counts = appended.groupBy("subsession_id").count()
    return missing.join(counts, "subsession_id", "left").selectExpr(
        *missing.columns,
        "coalesce(count, 0) AS appended_rows",
        "count IS NOT NULL AS repaired",
    )


def load_result_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending batches and return the appended rows, each with its earliest delivery time.

    Team rows get the placeholder ``cust_id`` 0, and rows with no session ID are quarantined.
    """
    batches = stream_input(spark, data_dir, "result_batches")
    return nest_result_columns(
        load_batches(create_scratch_warehouse(spark, data_dir), batches)
    )


def ingest_result_files(
    spark: SparkSession, data_dir: str, run_time: str = TRIAL_RUN_TIME
) -> DataFrame:
    """Load pending result files and return the rows appended to the history.

    All rows use ``run_time`` as their load date, so file order does not matter.
    """
    landing_dir = input_location(data_dir, "result_files")
    return nest_result_columns(
        ingest_files(create_scratch_warehouse(spark, data_dir), landing_dir, run_time)
    )


def append_delta_keep_duplicates(
    spark: SparkSession, data_dir: str, run_time: str = TRIAL_RUN_TIME
) -> DataFrame:
    """Load pending batches with ``EXCEPT ALL`` semantics and return the appended rows.

    A row staged five times and already stored twice is appended three times, dated ``run_time``.
    """
    batches = read_input(spark, data_dir, "result_batches")
    staged = stage_results(batches, F.lit(as_instant(run_time)))
    history = create_scratch_warehouse(spark, data_dir).result_history()
    return nest_result_columns(history.extend(staged, keep_copies=True))


def repair_missing_sessions(
    spark: SparkSession, data_dir: str, run_time: str = TRIAL_RUN_TIME
) -> DataFrame:
    """Load sessions that have a header but no results, and return the appended row count for each.

    Unlike a backfill of the same hours, this skips sessions that are already loaded.
    """
    headers, files = read_inputs(spark, data_dir, "session_headers", "result_files")
    return load_missing_sessions(
        create_scratch_warehouse(spark, data_dir), headers, files, run_time
    )
