"""Data quality audits for missing, late, conflicting, orphaned and out-of-range data."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.clock import (
    HOUR,
    SECOND,
    hour_start,
    add_duration,
    utc_month,
    whole_units_between,
)
from gridledger.functions.racing import is_main_race, is_driver, is_published_late
from gridledger.operators.conform import find_schema_violations
from gridledger.operators.joins import join_null_safe
from gridledger.operators.lookup import KeyFilter
from gridledger.operators.ordered import group_total, group_and_order, running_sum
from gridledger.operators.quality import check_referential_integrity
from gridledger.operators.sequences import sessionize_spans
from gridledger.plans.views import current_results, deduplicate_headers
from gridledger.schemas.results import RESULT_KEY, RESULT_SNAPSHOT, VERSION_KEY
from gridledger.schemas.types import drop_fields
from gridledger.sources.inputs import (
    Inputs,
    read_input,
    read_inputs,
    ensure_min_partitions,
)
from gridledger.sources.scratch import stage
from gridledger.sources.warehouse import Warehouse

# Each entry is (key column, parent input, child inputs that reference it).
FOREIGN_KEYS = (
    (
        "subsession_id",
        "session_headers",
        ("result_history", "result_batches", "lap_charts", "event_logs"),
    ),
    ("car_id", "car_fetches", ("result_history", "result_batches")),
    ("track_id", "track_fetches", ("session_headers",)),
)


def compute_detail_coverage(
    headers: DataFrame, history: DataFrame, charts: DataFrame, logs: DataFrame
) -> DataFrame:
    """Count the results, charts, laps and log events for each session in ``headers``."""
    latest_lap_count = (
        "max_by(coalesce(array_size(laps), 0), struct(fetched_at, chart_id))"
    )
    detail_counts = [
        history.groupBy("subsession_id").agg(F.count("*").alias("result_rows")),
        charts.groupBy("subsession_id").agg(
            F.count("*").alias("charts"),
            F.expr(f"bigint({latest_lap_count}) AS lap_entries"),
        ),
        logs.groupBy("subsession_id").agg(
            F.count_distinct("simsession_number", "event_seq").alias("log_events")
        ),
    ]
    sessions = headers.select("subsession_id", "event_type").dropDuplicates(
        ["subsession_id"]
    )
    for counts in detail_counts:
        sessions = sessions.join(counts, "subsession_id", "left").fillna(
            0, counts.columns[1:]
        )
    return sessions.withColumn(
        "complete", F.least("result_rows", "lap_entries", "log_events") > 0
    )


def snapshot_violations(warehouse: Warehouse, history: DataFrame) -> DataFrame:
    """Count history values per column that are null or out of range for the snapshot schema.

    Invalid rows are quarantined with the names of the columns that failed validation.
    """
    value_schema = drop_fields(RESULT_SNAPSHOT, *RESULT_KEY)
    violations = find_schema_violations(ensure_min_partitions(history), value_schema)
    quarantined = warehouse.quarantine("snapshot_violations").publish(violations)
    metric_dfs = [
        history.agg(F.count("*").alias("checked")).withColumn(
            "column_name", F.explode(F.lit(value_schema.names))
        ),
        quarantined.selectExpr("explode(null_columns) AS column_name", "1 AS `nulls`"),
        quarantined.selectExpr(
            "explode(misfit_columns) AS column_name", "1 AS out_of_range"
        ),
    ]
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), metric_dfs
    )
    return combined.groupBy("column_name").agg(
        F.sum("checked").alias("checked"),
        F.count("nulls").alias("nulls"),
        F.count("out_of_range").alias("out_of_range"),
    )


def find_load_conflicts(history: DataFrame) -> DataFrame:
    """Count the copies and distinct variants of results duplicated within one load date.

    Duplicates are detected from the key and load date alone, so only duplicated rows are shuffled
    with all their columns.
    """
    duplicate_keys = stage(history.groupBy(*VERSION_KEY).count().where("count > 1"))
    duplicate_counts = (
        KeyFilter(duplicate_keys, VERSION_KEY)
        .apply(history)
        .groupBy(history.columns)
        .count()
        .groupBy(*VERSION_KEY)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("variants"))
    )
    last_loads = history.groupBy(*RESULT_KEY).agg(F.max("loaddate").alias("last_load"))
    return (
        join_null_safe(duplicate_counts, last_loads, RESULT_KEY)
        .withColumn("affects_snapshot", F.expr("variants > 1 AND loaddate = last_load"))
        .drop("last_load")
    )


def find_invalid_finishing_orders(history: DataFrame) -> DataFrame:
    """Find races whose current finishing order has skipped or duplicate positions.

    A skipped position means an entrant was never loaded; a duplicate means an amendment was only
    partially loaded. Team races are excluded because their entrants share one id.
    """
    results = current_results(history.where(is_main_race()), ["finish_position"])
    races = (
        results.withColumn(
            "place", F.expr("if(finish_position >= 0, finish_position, NULL)")
        )
        .groupBy("subsession_id")
        .agg(
            F.bool_and(is_driver()).alias("is_solo"),
            F.count("place").alias("classified"),
            F.expr("max(place) - count(DISTINCT place) + 1 AS skipped_positions"),
            F.expr("count(place) - count(DISTINCT place) AS shared_positions"),
        )
    )
    invalid_races = races.where(
        "is_solo AND (skipped_positions > 0 OR shared_positions > 0)"
    )
    return invalid_races.drop("is_solo")


def _with_first_load(
    headers: DataFrame, history: DataFrame, *columns: str
) -> DataFrame:
    first_loads = history.groupBy("subsession_id").agg(
        F.min("loaddate").alias("first_load")
    )
    return deduplicate_headers(headers, *columns).join(
        first_loads, "subsession_id", "left"
    )


def find_missing_hours(headers: DataFrame, history: DataFrame) -> DataFrame:
    """Find contiguous ranges of hours that each have a session with a header but no results."""
    hours = (
        _with_first_load(headers, history, "end_time")
        .groupBy(hour_start("end_time").alias("hour"))
        .agg(
            F.count("*").alias("listed"),
            F.expr("count_if(first_load IS NULL) AS missing"),
        )
        .where("missing > 0")
        .withColumn("hour_end", add_duration("hour", HOUR))
    )
    gaps = sessionize_spans(hours, [], "hour", "hour_end", timedelta(0), "gap_start")
    return gaps.groupBy("gap_start").agg(
        F.max("hour_end").alias("gap_end"),
        F.count("*").alias("hours"),
        F.sum("missing").alias("missing_sessions"),
        F.sum("listed").alias("listed_sessions"),
    )


def compute_monthly_latency(headers: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the exact monthly p50, p95 and maximum latency from session end to first load."""
    delays = (
        _with_first_load(headers, history, "end_time", "published_at")
        .groupBy(
            utc_month("end_time").alias("end_month"),
            whole_units_between("end_time", "first_load", SECOND).alias("delay"),
        )
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(is_published_late()).alias("published_late"),
            F.count("first_load").alias("loaded"),
        )
    )

    def percentile(percent: int) -> Column:
        rank_condition = f"100 * loaded_so_far >= {percent} * loaded_in_month"
        return F.expr(
            f"min(delay) FILTER (WHERE {rank_condition}) AS p{percent}_seconds"
        )

    counts = [
        F.sum(name).alias(name) for name in ("sessions", "published_late", "loaded")
    ]
    return (
        group_and_order(delays, ["end_month"], ["delay"])
        .add(loaded_so_far=running_sum("loaded"), loaded_in_month=group_total("loaded"))
        .rows()
        .groupBy("end_month")
        .agg(
            *counts, percentile(50), percentile(95), F.max("delay").alias("max_seconds")
        )
    )


def session_detail_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report which detail records were loaded for each session with a header.

    A session is ``complete`` when it has results, laps in its latest chart and logged events.
    """
    sources = ("session_headers", "result_history", "lap_charts", "event_logs")
    return compute_detail_coverage(*read_inputs(spark, inputs, *sources))


def conform_violations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the values in each history column that are null or out of range for the snapshot.

    The snapshot silently replaces these values with blanks, so this audit reports them.
    """
    return snapshot_violations(
        Warehouse(spark), read_input(spark, inputs, "result_history")
    )


def load_conflicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report results with exact or conflicting duplicates within a single load.

    A conflict ``affects_snapshot`` if no later load supersedes it, so a tiebreaker picks the row.
    """
    return find_load_conflicts(read_input(spark, inputs, "result_history"))


def incomplete_classifications(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report races to refetch because their finishing order has gaps or duplicates.

    Returns one row per affected race, with counts of skipped and duplicate positions.
    """
    return find_invalid_finishing_orders(read_input(spark, inputs, "result_history"))


def backfill_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the ranges of hours that need a backfill.

    Each hour in a range has a session with a header but no results; any other hour ends the range.
    """
    return find_missing_hours(
        *read_inputs(spark, inputs, "session_headers", "result_history")
    )


def load_latency(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report result load latency and the number of sessions the hourly fetch missed.

    Returns one row per UTC month of session end time. Percentiles are exact, in whole seconds.
    """
    return compute_monthly_latency(
        *read_inputs(spark, inputs, "session_headers", "result_history")
    )


def referential_integrity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count null and orphaned session, car and track ids in the inputs.

    Returns one row per referencing column in ``FOREIGN_KEYS``.
    """
    reports = [
        check_referential_integrity(
            {child: read_input(spark, inputs, child) for child in children},
            read_input(spark, inputs, parent),
            key,
        )
        for key, parent, children in FOREIGN_KEYS
    ]
    return reduce(DataFrame.union, reports)
