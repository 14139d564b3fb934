"""Result history versioning: time travel, change detection, merges and table maintenance."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.clock import as_instant, utc_month
from gridledger.functions.names import listed
from gridledger.functions.racing import is_driver
from gridledger.operators.changes import column_changes
from gridledger.operators.joins import join_null_safe
from gridledger.operators.latest import current_versions
from gridledger.operators.layout import sorted_distinct
from gridledger.operators.lookup import KeyFilter
from gridledger.operators.ordered import lead_value, group_and_order, row_number
from gridledger.plans.ingest.loading import stage_results, create_scratch_warehouse
from gridledger.plans.views import (
    MID_2024,
    current_results,
    nest_result_columns,
    get_sorted_current_results,
)
from gridledger.schemas.results import RESULT_KEY, RESULT_VALUES, VERSION_KEY
from gridledger.session import tuned_for_wide_rows
from gridledger.sources.incremental import KeyedTable
from gridledger.sources.inputs import Inputs, read_input, read_inputs
from gridledger.sources.scratch import stage
from gridledger.sources.warehouse import Warehouse

TRACKED_COLUMNS = (
    "display_name",
    "finish_position",
    "incidents",
    "champ_points",
    "newi_rating",
)

_VALUES_STRUCT = f"struct({listed(RESULT_VALUES)})"


def get_results_as_of(history: DataFrame, as_of: str | datetime) -> DataFrame:
    """Return each result's version at ``as_of``, flagged ``superseded`` if a later one exists."""
    # Pack the key into one struct so the join reuses the shuffle from version selection.
    keyed_df = history.withColumn("_key", F.struct(*RESULT_KEY))
    is_within_cutoff = F.col("loaddate") <= F.lit(as_instant(as_of))
    superseded_keys = (
        keyed_df.where(~is_within_cutoff)
        .select("_key")
        .distinct()
        .withColumn("superseded", F.lit(True))
    )
    as_of_df = current_versions(keyed_df.where(is_within_cutoff), ["_key"], "loaddate")
    return (
        as_of_df.join(superseded_keys, "_key", "left")
        .drop("_key")
        .fillna(False, ["superseded"])
    )


def build_version_intervals(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table in which each version of a result is valid until its next load."""
    versions = current_versions(history, VERSION_KEY, "loaddate", TRACKED_COLUMNS)
    return (
        group_and_order(versions, RESULT_KEY, ["loaddate"])
        .add(version=row_number(), valid_to=lead_value("loaddate"))
        .rows()
        .selectExpr(
            *RESULT_KEY,
            "version",
            "loaddate AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
            *TRACKED_COLUMNS,
        )
    )


def find_amendments(history: DataFrame) -> DataFrame:
    """Return one row per column that changed between consecutive versions of a driver's result."""
    results = history.where(is_driver())
    # Few results are ever amended, so find them first using only the key and load date.
    reload_flags = results.groupBy(*RESULT_KEY).agg(
        F.expr("min(loaddate) < max(loaddate) AS reloaded")
    )
    reloaded_df = KeyFilter(stage(reload_flags.where("reloaded")), RESULT_KEY).apply(
        results
    )
    versions = current_versions(reloaded_df, VERSION_KEY, "loaddate")
    return column_changes(versions, RESULT_KEY, "loaddate")


def find_ignored_reverts(history: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Find results whose latest staged row matches an older version but not the current one.

    An append-only load skips such a row as a duplicate, which leaves the snapshot stale.
    """
    staged_df = staged_df.where(is_driver())
    incoming_df = current_results(staged_df).selectExpr(
        *RESULT_KEY, "loaddate AS batch_at", f"{_VALUES_STRUCT} AS delivered"
    )
    existing_df = KeyFilter(staged_df, ["subsession_id"]).apply(history)
    versions = existing_df.selectExpr(*VERSION_KEY, f"{_VALUES_STRUCT} AS held")
    return (
        join_null_safe(versions, incoming_df, RESULT_KEY)
        .withColumn("is_equal", F.expr("held <=> delivered"))
        .groupBy(*RESULT_KEY, "batch_at")
        .agg(
            F.expr("max(loaddate) FILTER (WHERE is_equal) AS reverted_to"),
            F.max(F.struct("loaddate", "held", "is_equal")).alias("newest"),
        )
        .where("reverted_to IS NOT NULL AND NOT newest.is_equal")
        .selectExpr(
            *RESULT_KEY,
            "batch_at",
            "reverted_to",
            "newest.loaddate AS current_loaddate",
        )
    )


def update_current_table(
    warehouse: Warehouse, name: str = "current_results"
) -> KeyedTable:
    """Incrementally refresh the keyed table of current results from the warehouse's history.

    Only sessions with rows appended since the last refresh, by any job, are read and written.
    The table is fully rebuilt on first use and after the history is compacted.
    """
    history = warehouse.result_history()
    table = warehouse.keyed_table(name, RESULT_KEY)
    last_append = history.last_append()
    last_processed = table.live().delivered.get(last_append.stream)
    with tuned_for_wide_rows(warehouse.spark):
        if last_processed is None:
            table.swap(
                table.build(
                    get_sorted_current_results(history.read()), delivery=last_append
                )
            )
        elif last_processed < last_append.number:
            session_filter = KeyFilter(
                history.appended_after(last_processed), ["subsession_id"]
            )
            table.upsert(
                current_results(session_filter.apply(history.read())), last_append
            )
    return table


def merge_results(target: KeyedTable, staged_df: DataFrame) -> DataFrame:
    """Upsert staged results, keeping the latest load even if it reverts to an older version.

    Only inserted and updated rows are written. Returns the merged table with each row's
    ``action``: insert, update or keep.
    """
    existing_df = target.read(KeyFilter(staged_df, ["subsession_id"])).selectExpr(
        *RESULT_KEY, f"{_VALUES_STRUCT} AS held", "loaddate AS held_since"
    )
    action_expr = f"""CASE
        WHEN held_since IS NULL THEN 'insert'
        WHEN loaddate >= held_since AND NOT {_VALUES_STRUCT} <=> held THEN 'update' END"""
    changes = stage(
        join_null_safe(current_results(staged_df), existing_df, RESULT_KEY, "left")
        .withColumn("action", F.expr(action_expr))
        .where("action IS NOT NULL")
        .drop("held", "held_since")
    )
    target.upsert(changes.drop("action"))
    actions = changes.select(*RESULT_KEY, "action")
    return join_null_safe(target.read(), actions, RESULT_KEY, "left").fillna(
        "keep", ["action"]
    )


def compact_results(warehouse: Warehouse) -> DataFrame:
    """Rewrite the history sorted and without exact duplicates; return row counts per load month.

    Loads look up the history by session id, so sorting lets them skip most of the data.
    """
    history = warehouse.result_history()
    original_df = history.read()
    compacted_df = history.rewrite(
        lambda df: sorted_distinct(df, ["subsession_id", "cust_id"])
    )
    load_month = utc_month("loaddate").alias("load_month")
    compacted_stats = compacted_df.groupBy(load_month).agg(
        F.count("*").alias("rows_after"),
        F.count_distinct("subsession_id").alias("sessions"),
        F.min("subsession_id").alias("min_subsession_id"),
        F.max("subsession_id").alias("max_subsession_id"),
    )
    return (
        original_df.groupBy(load_month)
        .agg(F.count("*").alias("rows_before"))
        .join(compacted_stats, "load_month")
    )


def simulate_rollback(
    warehouse: Warehouse, history: DataFrame, cutoff: str | datetime
) -> DataFrame:
    """Record what readers see at four stages to verify that the storage supports safe publishing.

    The stages are: publish the result keys loaded before ``cutoff``; publish all keys; build a
    third version without publishing it; roll back.
    """
    table = warehouse.table("result_keys")
    stage_stats: list[DataFrame] = []

    def get_latest_load_per_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*RESULT_KEY).agg(F.max("loaddate").alias("loaddate"))

    def record_stage_stats() -> None:
        stage_stats.append(
            table.read().agg(
                F.lit(len(stage_stats) + 1).cast("bigint").alias("stage"),
                F.count("*").alias("row_count"),
                F.count_distinct("subsession_id").alias("sessions"),
                F.max("loaddate").alias("latest_loaddate"),
            )
        )

    is_before_cutoff = F.col("loaddate") < F.lit(as_instant(cutoff))
    table.publish(
        get_latest_load_per_key(history.where(is_before_cutoff)), keep_previous=True
    )
    record_stage_stats()
    table.publish(get_latest_load_per_key(history), keep_previous=True)
    record_stage_stats()
    table.build(get_latest_load_per_key(history.where(~is_before_cutoff)))
    record_stage_stats()
    table.roll_back()
    record_stage_stats()
    return reduce(DataFrame.union, stage_stats)


def snapshot_as_of(
    spark: SparkSession, inputs: Inputs, as_of: str = MID_2024
) -> DataFrame:
    """Return a point-in-time snapshot of the results.

    ``as_of`` is inclusive. Results that were reloaded later are flagged ``superseded``.
    """
    return nest_result_columns(
        get_results_as_of(read_input(spark, inputs, "result_history"), as_of)
    )


def result_version_intervals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the validity interval of each version of each result.

    Intervals are contiguous: ``valid_to`` is exclusive, and null for the current version.
    """
    return build_version_intervals(read_input(spark, inputs, "result_history"))


def result_amendments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the changes between consecutive versions of each driver's results.

    One row per changed column, with the old and new values as strings. Teams are excluded.
    """
    return find_amendments(read_input(spark, inputs, "result_history"))


def lost_reverts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the results that pending batches revert to an older version.

    That version is already in the history, so the load skips it and leaves the snapshot stale.
    """
    history, batches = read_inputs(spark, inputs, "result_history", "result_batches")
    return find_ignored_reverts(history, stage_results(batches, F.col("batch_at")))


def upsert_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending batches into the current results and return the merged table.

    One row per result key, with its ``action``. Rows older than the stored row are ignored.
    """
    staged_df = stage_results(
        read_input(spark, data_dir, "result_batches"), F.col("batch_at")
    )
    target = update_current_table(
        create_scratch_warehouse(spark, data_dir), "merged_results"
    )
    return nest_result_columns(merge_results(target, staged_df))


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history and return before and after row counts per load month.

    Only duplicates that match on every column, including the load date, are removed.
    """
    return compact_results(create_scratch_warehouse(spark, data_dir))


def publish_with_rollback(
    spark: SparkSession, inputs: Inputs, cutoff: str = MID_2024
) -> DataFrame:
    """Return live table statistics after two publishes, an unpublished build and a rollback.

    One row per stage. Stage 3 must match stage 2, and stage 4 must match stage 1.
    """
    history = read_input(spark, inputs, "result_history")
    return simulate_rollback(Warehouse(spark), history, cutoff)
