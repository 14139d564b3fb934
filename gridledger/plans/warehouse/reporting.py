"""Build the reporting tables: snapshot, serving table, driver dimension and rating distribution."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.racing import is_main_race, is_driver, is_rated, rating_band
from gridledger.operators.conform import conform_to_schema, fill_nulls_with_defaults
from gridledger.operators.joins import join_group_max, max_per_group, with_prior_period
from gridledger.operators.latest import latest_by_key, pivot_max
from gridledger.operators.layout import sorted_current_with_parents
from gridledger.operators.nested import nest_columns
from gridledger.operators.quality import (
    check_rows,
    check_unique,
    count_keys_by_side,
    quality_report,
)
from gridledger.operators.ranking import stage_and_count, with_row_numbers
from gridledger.plans.ingest.loading import (
    TRIAL_RUN_TIME,
    ingest_files,
    create_scratch_warehouse,
)
from gridledger.plans.views import (
    current_results,
    deduplicate_headers,
    nest_result_columns,
    get_sorted_current_results,
    with_headers,
)
from gridledger.schemas.results import (
    DRIVER_ATTRIBUTES,
    RATING_COLUMNS,
    RESULT_KEY,
    RESULT_SNAPSHOT,
    STARTING_RATING,
)
from gridledger.schemas.sessions import CATEGORY_SEASON_COLUMNS
from gridledger.session import run_concurrently, tuned_for_wide_rows
from gridledger.sources.inputs import Inputs, input_location, read_input, read_inputs
from gridledger.sources.scratch import cached
from gridledger.sources.warehouse import Warehouse

REPORTING_TABLES = (
    "results_snapshot",
    "serve_results",
    "dim_drivers",
    "rating_distribution",
)

# Session header columns in the serving table; reports nest two groups of them as structs.
SERVED_GROUPS = {
    "category": ("license_category_id", "license_category"),
    "season": (
        "series_id",
        "season_id",
        "season_year",
        "season_quarter",
        "race_week_num",
    ),
}
SERVED_HEADER = (
    "start_time",
    "end_time",
    *SERVED_GROUPS["category"],
    *SERVED_GROUPS["season"],
    "track_id",
)


def build_snapshot(current_df: DataFrame) -> DataFrame:
    """Cast to the snapshot schema, truncate timestamps to seconds and fill non-key nulls."""
    truncated_cols = {
        name: F.date_trunc("second", name) for name in ("best_qual_lap_at", "loaddate")
    }
    return fill_nulls_with_defaults(
        conform_to_schema(current_df.withColumns(truncated_cols), RESULT_SNAPSHOT),
        keep=RESULT_KEY,
    )


def build_driver_dimension(
    history: DataFrame, headers: DataFrame, current_df: DataFrame | None = None
) -> DataFrame:
    """Join each driver's distinct name, club and country from current results to their ratings.

    Each rating comes from the driver's latest session in a category and is grouped by the display
    name used in that session. A driver who changed name or club therefore has multiple rows; for
    one row per driver, see ``driver_profiles``. Pass the stored snapshot as ``current_df`` to
    avoid recomputing it.
    """
    category_cols = ("license_category", "license_category_id")
    driver_results = with_headers(
        history.where(is_driver()), headers, *category_cols, "end_time", how="left"
    )
    recency_cols = ["end_time", "loaddate", "subsession_id", "simsession_number"]
    last_sessions = latest_by_key(
        driver_results,
        ["cust_id", "license_category"],
        [*recency_cols, "newi_rating", "display_name"],
    )
    ratings = pivot_max(
        last_sessions,
        ["cust_id", "display_name"],
        "license_category_id",
        "newi_rating",
        RATING_COLUMNS,
        STARTING_RATING,
    )
    if current_df is None:
        current_df = current_results(history, DRIVER_ATTRIBUTES)
    driver_attributes = fill_nulls_with_defaults(
        current_df.where(is_driver()).select("cust_id", *DRIVER_ATTRIBUTES)
    )
    return driver_attributes.distinct().join(
        ratings.drop("display_name").distinct(), "cust_id"
    )


def get_closing_ratings(appearances: DataFrame, results: DataFrame) -> DataFrame:
    """Return each driver's rating from their last session of a season, if it was a rated race.

    ``appearances`` only needs the driver, season and start time of every result, in any version.
    ``results`` holds current results with their session's season and start time. A race appears
    once for each of the driver's seasons with that latest start time, regardless of category.
    """
    latest_starts = max_per_group(
        appearances, ["cust_id", *CATEGORY_SEASON_COLUMNS], "start_time"
    )
    rated_races = results.where(is_main_race()).where(is_rated())
    closing_races = join_group_max(
        rated_races, latest_starts, ["cust_id"], "start_time"
    )
    return closing_races.select(
        "cust_id", *CATEGORY_SEASON_COLUMNS, "newi_rating", "subsession_id"
    )


def build_rating_distribution(closing_ratings: DataFrame) -> DataFrame:
    """Add the rating band, total count, season rank and prior-year values to closing ratings."""
    closing_ratings, total_count = stage_and_count(closing_ratings)
    order_by = [F.desc("newi_rating"), "cust_id", "subsession_id"]
    ranked_df = with_row_numbers(
        closing_ratings, CATEGORY_SEASON_COLUMNS, order_by, "row_num"
    ).select(
        "cust_id",
        *CATEGORY_SEASON_COLUMNS,
        "newi_rating",
        rating_band().alias("irating_group"),
        total_count.alias("total_count"),
        "row_num",
    )
    return with_prior_period(
        ranked_df,
        ["cust_id", "license_category", "season_quarter"],
        "season_year",
        {
            "prior_year_rating": "newi_rating",
            "prior_year_irating_group": "irating_group",
            "prior_year_row_num": "row_num",
        },
    )


def get_current_results_with_sessions(
    history: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return current results sorted by key, with any matching session header as ``parent``."""
    sessions = deduplicate_headers(headers, *SERVED_HEADER)
    return sorted_current_with_parents(history, RESULT_KEY, "loaddate", sessions)


def publish_snapshot(warehouse: Warehouse, current_df: DataFrame) -> DataFrame:
    """Publish sorted current results as the snapshot, retaining the previous version."""
    return warehouse.table("results_snapshot").publish(
        build_snapshot(current_df), keep_previous=True
    )


def publish_serving_table(warehouse: Warehouse, current_df: DataFrame) -> DataFrame:
    """Publish the rows from ``get_current_results_with_sessions`` that have a session header."""
    serving_df = (
        current_df.where("parent IS NOT NULL").select("*", "parent.*").drop("parent")
    )
    return warehouse.table("serve_results").publish(serving_df)


def publish_drivers(
    warehouse: Warehouse,
    history: DataFrame,
    headers: DataFrame,
    current_df: DataFrame | None = None,
) -> DataFrame:
    """Publish the output of ``build_driver_dimension``, sorted by driver."""
    drivers = build_driver_dimension(history, headers, current_df)
    return warehouse.table("dim_drivers").publish(
        drivers, ["cust_id", *DRIVER_ATTRIBUTES]
    )


def publish_distribution(warehouse: Warehouse, closing_ratings: DataFrame) -> DataFrame:
    """Publish the rating distribution built from the output of ``get_closing_ratings``."""
    return warehouse.table("rating_distribution").publish(
        build_rating_distribution(closing_ratings)
    )


def publish_reporting_tables(
    warehouse: Warehouse, headers: DataFrame, history: DataFrame | None = None
) -> None:
    """Rebuild all four reporting tables with a single shuffle of the wide history rows.

    The dimension reads the stored snapshot and the distribution reads the stored serving table,
    so each runs after its upstream table. ``history`` defaults to the warehouse's result history.
    """
    if history is None:
        history = warehouse.result_history().read()

    def publish_snapshot_and_drivers() -> None:
        publish_drivers(
            warehouse, history, headers, publish_snapshot(warehouse, current_df)
        )

    def publish_serving_and_distribution() -> None:
        serving_df = publish_serving_table(warehouse, current_df)
        publish_distribution(warehouse, get_closing_ratings(serving_df, serving_df))

    with (
        tuned_for_wide_rows(warehouse.spark),
        cached(get_current_results_with_sessions(history, headers)) as current_df,
    ):
        run_concurrently(
            warehouse.spark,
            publish_snapshot_and_drivers,
            publish_serving_and_distribution,
        )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute row count, driver count and rating sum for the stored history and reporting tables."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        rating_expr = (
            " + ".join(RATING_COLUMNS.values())
            if name == "dim_drivers"
            else "newi_rating"
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(F.when(is_driver(), F.col("cust_id"))).alias("drivers"),
            F.expr(f"coalesce(sum({rating_expr}), 0) AS rating_sum"),
        )

    tables = {"result_history": warehouse.result_history()}
    tables |= {name: warehouse.table(name) for name in REPORTING_TABLES}
    return reduce(
        DataFrame.union,
        (compute_totals(name, table.read()) for name, table in tables.items()),
    )


def refresh_results(
    warehouse: Warehouse, landing_dir: str, headers: DataFrame, run_time: str | datetime
) -> DataFrame:
    """Ingest any pending files, republish all reporting tables and return control totals."""
    ingest_files(warehouse, landing_dir, run_time)
    publish_reporting_tables(warehouse, headers)
    return compute_control_totals(warehouse)


def check_drivers(drivers: DataFrame, history: DataFrame) -> DataFrame:
    """Check the driver dimension for completeness, unique ids and consistency with the history."""
    has_negative_rating = F.least(*RATING_COLUMNS.values()) < 0
    required_cols = dict(
        zip(("name", "club", "country"), DRIVER_ATTRIBUTES, strict=True)
    )
    blank_checks = {
        f"{label}_filled": F.expr(f"nvl({name}, '') = ''")
        for label, name in required_cols.items()
    }
    id_counts = count_keys_by_side(
        {"in_drivers": drivers, "in_history": history}, "cust_id"
    )
    return quality_report(
        check_rows(drivers, {**blank_checks, "ratings_known": has_negative_rating}),
        check_unique(drivers, ["cust_id"], "cust_id_unique"),
        check_rows(
            id_counts.where("in_drivers > 0"),
            {"cust_id_in_history": F.expr("in_history = 0")},
        ),
        check_rows(
            id_counts.where("in_history > 0").where(is_driver()),
            {"history_covered": F.expr("in_drivers = 0")},
        ),
    )


def rebuild_and_check_drivers(
    warehouse: Warehouse, history: DataFrame, headers: DataFrame
) -> DataFrame:
    """Run the daily model build: publish the driver dimension, then validate the stored table."""
    return check_drivers(publish_drivers(warehouse, history, headers), history)


def results_snapshot(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the current version of every result, cast to the narrower reporting types.

    One row per result key. Null and out-of-range values in non-key columns get default values.
    """
    history = read_input(spark, inputs, "result_history")
    return nest_result_columns(
        publish_snapshot(Warehouse(spark), get_sorted_current_results(history))
    )


def serve_results(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the serving table: current results joined to their session headers.

    Values are unchanged from the history. Results without a session header are excluded.
    """
    history, headers = read_inputs(spark, inputs, "result_history", "session_headers")
    serving_df = publish_serving_table(
        Warehouse(spark), get_current_results_with_sessions(history, headers)
    )
    return nest_columns(nest_result_columns(serving_df), SERVED_GROUPS)


def dim_drivers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the driver dimension: names, club, country and the latest rating in six categories.

    Categories that a driver has not entered default to the starting rating.
    """
    history, headers = read_inputs(spark, inputs, "result_history", "session_headers")
    return publish_drivers(Warehouse(spark), history, headers)


def rating_distribution(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each driver's closing rating per season, with prior-year values.

    The closing rating comes from the driver's last session of any type, and is included only if
    that was a rated race. For exactly one row per rated driver and season, see
    ``season_leaderboard``.
    """
    history, headers = read_inputs(spark, inputs, "result_history", "session_headers")
    session_cols = (*CATEGORY_SEASON_COLUMNS, "start_time")
    appearances = with_headers(history, headers, *session_cols)
    results = with_headers(
        current_results(history, ["newi_rating"]), headers, *session_cols
    )
    return publish_distribution(
        Warehouse(spark), get_closing_ratings(appearances, results)
    )


def refresh_reporting_tables(
    spark: SparkSession, data_dir: str, run_time: str = TRIAL_RUN_TIME
) -> DataFrame:
    """Return control totals after ingesting pending files and republishing all reporting tables.

    One row for the history and one for each of the four tables, all computed from stored data.
    """
    landing_dir = input_location(data_dir, "result_files")
    headers = read_input(spark, data_dir, "session_headers")
    return refresh_results(
        create_scratch_warehouse(spark, data_dir), landing_dir, headers, run_time
    )


def build_and_test_drivers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rebuild the driver dimension and return the outcome of each data quality check.

    A failed check is reported as a row with its failure count and does not raise an error.
    """
    history, headers = read_inputs(spark, inputs, "result_history", "session_headers")
    return rebuild_and_check_drivers(Warehouse(spark), history, headers)
