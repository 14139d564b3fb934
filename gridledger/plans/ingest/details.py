"""Ingest race details: lap charts and event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators.latest import first_by_key, latest_by_key
from gridledger.operators.nested import unnest
from gridledger.operators.ordered import group_and_order, previous
from gridledger.schemas.sessions import LAP, LOG_EVENT
from gridledger.session import run_concurrently
from gridledger.sources.inputs import Inputs, read_input
from gridledger.sources.warehouse import Warehouse

LAP_KEY = ("subsession_id", "group_id", "lap_number")
_HAS_LAP_KEY = "group_id IS NOT NULL AND lap_number IS NOT NULL"


def explode_latest_charts(charts: DataFrame) -> DataFrame:
    """Explode each session's latest chart into one row per entry, with its session id and index.

    A later chart fully replaces earlier ones. Rows stay partitioned by session, so per-race and
    per-car operations need no further shuffle and never span more than one chart.
    """
    latest_charts = latest_by_key(charts, ["subsession_id"], ["fetched_at", "chart_id"])
    return unnest(latest_charts, "laps", "entry_index")


def deduplicate_laps(charts: DataFrame) -> DataFrame:
    """Deduplicate laps by session, car and lap number, keeping the first entry in the chart."""
    laps = first_by_key(
        explode_latest_charts(charts).where(_HAS_LAP_KEY), LAP_KEY, ["entry_index"]
    )
    return laps.select(
        *LAP_KEY, *(name for name in LAP.names if name not in LAP_KEY), "fetched_at"
    )


def publish_laps(warehouse: Warehouse, charts: DataFrame) -> DataFrame:
    """Publish the lap table and quarantine entries with a null ``group_id`` or ``lap_number``."""
    # Keep laps only for the few charts with null keys, to reduce the quarantine's shuffle size.
    has_null_key = F.exists(
        "laps", lambda lap: lap.group_id.isNull() | lap.lap_number.isNull()
    )
    pruned_charts = charts.withColumn("laps", F.when(has_null_key, F.col("laps")))
    invalid_laps = explode_latest_charts(pruned_charts).where(f"NOT ({_HAS_LAP_KEY})")
    laps, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("laps").publish(deduplicate_laps(charts)),
        lambda: warehouse.quarantine("keyless_laps").publish(invalid_laps),
    )
    return laps


def with_log_gaps(events: DataFrame) -> DataFrame:
    """Deduplicate events and add ``missing_before``, the size of the sequence gap before each."""
    return (
        group_and_order(
            events.distinct(), ["subsession_id", "simsession_number"], ["event_seq"]
        )
        .add(_seq_before=previous("event_seq"))
        .rows()
        .withColumn(
            "missing_before", F.expr("event_seq - coalesce(_seq_before, 0) - 1")
        )
        .drop("_seq_before")
    )


def publish_events(warehouse: Warehouse, logs: DataFrame) -> DataFrame:
    """Land event logs as JSON, and publish the event table from the landed records."""
    landed = warehouse.landing("event_logs", LOG_EVENT).publish(logs)
    return warehouse.table("events").publish(with_log_gaps(landed))


def load_lap_charts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the fetched lap charts into a flat lap table.

    One row per session, car and lap, from the session's latest chart even if it has fewer laps.
    """
    return publish_laps(Warehouse(spark), read_input(spark, inputs, "lap_charts"))


def load_event_logs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the event logs, removing duplicates and flagging sequence gaps.

    ``missing_before`` counts the sequence numbers that the log skips just before an event.
    """
    return publish_events(Warehouse(spark), read_input(spark, inputs, "event_logs"))
