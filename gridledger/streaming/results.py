"""Incrementally update the result history and its downstream tables as results arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.clock import HOUR, as_instant, floor_to_hour
from gridledger.plans.ingest.fetching import (
    FETCHES,
    SERVICE_INPUTS,
    fetch_sessions,
    load_fetched_documents,
)
from gridledger.plans.ingest.loading import (
    load_batch,
    load_file_stream,
    create_scratch_warehouse,
)
from gridledger.plans.views import nest_result_columns
from gridledger.plans.warehouse.reporting import publish_reporting_tables
from gridledger.plans.warehouse.versions import update_current_table
from gridledger.sources.feeds import Feed
from gridledger.sources.inputs import Inputs, read_input, read_inputs
from gridledger.sources.tables import MicroBatch
from gridledger.sources.warehouse import Warehouse
from gridledger.streaming.replay import replay_feeds
from gridledger.streaming.runner import drain


def run_hourly_cycle(
    warehouse: Warehouse, service_inputs: Inputs, now: str | datetime, hours: int = 1
) -> DataFrame:
    """Fetch and load the last complete ``hours``, republish reports and return the appended rows.

    A lookback of more than one hour picks up late listings and amendments without duplicating rows.
    """
    end = floor_to_hour(as_instant(now))
    headers, *details = read_inputs(warehouse.spark, service_inputs, *SERVICE_INPUTS)
    fetch_sessions(warehouse, headers, *details, end - hours * HOUR, end)
    appended = load_fetched_documents(warehouse, FETCHES, now)
    publish_reporting_tables(warehouse, headers)
    return appended


def load_hourly(
    warehouse: Warehouse, files: Feed, headers: DataFrame | None
) -> DataFrame:
    """Load pending files with their landing time as the load date and return the appended rows.

    If session ``headers`` are provided, the four reporting tables are republished afterwards.
    """
    appended = load_file_stream(warehouse, files, F.col("landed_at"))
    if headers is not None:
        publish_reporting_tables(warehouse, headers)
    return appended


def follow_batches(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Append a stream of flat batches to the history and keep the current table in sync.

    The current table is updated from the history rather than the batches, so the next run recovers
    from a failure between the two writes.
    """

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        load_batch(warehouse, batch_df, micro_batch)
        update_current_table(warehouse)

    drain(batches, warehouse.progress("follow_batches"), process_batch)
    return update_current_table(warehouse).read()


def hourly_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the result files in landing order and return the rows appended to the history.

    Each row's load date is the time it first landed. The reporting tables are republished.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    start_version = warehouse.result_history().live()
    for (files,) in replay_feeds(
        (read_input(spark, data_dir, "result_files"), "landed_at")
    ):
        load_hourly(warehouse, files, headers=None)
    publish_reporting_tables(warehouse, read_input(spark, data_dir, "session_headers"))
    return nest_result_columns(warehouse.result_history().added_since(start_version))


def stream_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the pending batches in arrival order and return the current results.

    The output matches a full rebuild from the updated history, regardless of batch boundaries.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    for (batches,) in replay_feeds(
        (read_input(spark, data_dir, "result_batches"), "batch_at")
    ):
        current = follow_batches(warehouse, batches)
    return nest_result_columns(current)
