"""Car and track change history, derived from daily catalog snapshots (fetches).

The catalog history tables store each distinct state once. Only the snapshots show when a car or
track reverted to an earlier state or was removed from the catalog.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators.changes import column_changes
from gridledger.operators.joins import join_valid_at
from gridledger.operators.latest import latest_by_key
from gridledger.operators.ranking import with_row_numbers
from gridledger.operators.sequences import collapse_runs
from gridledger.plans.ingest.catalogs import CARS, TRACKS, Catalog
from gridledger.plans.views import read_races
from gridledger.session import run_concurrently
from gridledger.sources.inputs import Inputs, read_input, read_inputs
from gridledger.sources.scratch import stage


def deduplicate_snapshots(
    fetches: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Keep one row per key and snapshot, resolving conflicts by the greatest ``value_columns``."""
    return latest_by_key(
        fetches.select(key, "fetched_at", *value_columns),
        [key, "fetched_at"],
        value_columns,
    )


def value_periods(
    fetches: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive snapshots with equal values into validity periods."""
    runs = collapse_runs(
        deduplicate_snapshots(fetches, key, value_columns),
        [key],
        ["fetched_at"],
        value_columns,
    )
    return runs.select(
        key,
        "valid_from",
        "valid_to",
        *value_columns,
        F.col("run_length").alias("fetches"),
    )


def join_catalogs_as_of(
    races: DataFrame, cars: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Join race results to the latest car and track snapshots as of the race start."""
    car_columns = ("hp", "car_weight")
    track_columns = ("track_name", "corners_per_lap")
    car_periods, track_periods = run_concurrently(
        races.sparkSession,
        lambda: stage(value_periods(cars, "car_id", car_columns).drop("fetches")),
        lambda: stage(value_periods(tracks, "track_id", track_columns).drop("fetches")),
    )
    races_with_cars = join_valid_at(races, car_periods, "car_id", "start_time")
    return join_valid_at(
        races_with_cars, track_periods, "track_id", "start_time"
    ).selectExpr(
        "subsession_id",
        "cust_id",
        "car_id",
        "track_id",
        "start_time",
        *car_columns,
        *track_columns,
        "CASE WHEN laps_complete > 0 AND corners_per_lap > 0"
        " THEN incidents / (double(laps_complete) * corners_per_lap) END AS incidents_per_corner",
    )


def item_changes(fetches: DataFrame, catalog: Catalog) -> DataFrame:
    """Diff each item's schema columns against the previous snapshot containing that item."""
    value_columns = [name for name in catalog.schema.names if name != catalog.entity]
    return column_changes(
        deduplicate_snapshots(fetches, "item_id", value_columns),
        ["item_id"],
        "fetched_at",
    )


def item_presence(fetches: DataFrame) -> DataFrame:
    """Return when each item was first and last seen, and how many snapshots in between omit it."""
    fetch_times = fetches.select("fetched_at").distinct()
    ranked_times = with_row_numbers(fetch_times, [], [F.desc("fetched_at")], "age")
    item_fetches = (
        fetches.select("item_id", "fetched_at")
        .distinct()
        .join(ranked_times, "fetched_at")
    )
    return item_fetches.groupBy("item_id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("fetches"),
        F.expr("max(age) - min(age) + 1 - count(*) AS missed_fetches"),
        F.expr("min(age) = 1 AS still_listed"),
    )


def _build_catalog_report(
    spark: SparkSession,
    inputs: Inputs,
    report_fn: Callable[[DataFrame, Catalog], DataFrame],
) -> DataFrame:
    """Apply ``report_fn`` to the car and track catalogs and union the results.

    Each catalog's key is first renamed to ``item_id``, and rows with a null key are dropped.
    """

    def build_report(catalog: Catalog, input_name: str) -> DataFrame:
        fetches = read_input(spark, inputs, input_name).withColumnRenamed(
            catalog.entity, "item_id"
        )
        report = report_fn(fetches.where("item_id IS NOT NULL"), catalog)
        return report.select(F.lit(catalog.name).alias("catalog_name"), "*")

    car_report, track_report = run_concurrently(
        spark,
        lambda: build_report(CARS, "car_fetches"),
        lambda: build_report(TRACKS, "track_fetches"),
    )
    return car_report.union(track_report)


def car_spec_periods(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the validity periods of each car's power, weight, price and retired status.

    Absence from a snapshot does not close a period. Reverting to earlier values starts a new one.
    """
    cars = read_input(spark, inputs, "car_fetches")
    return value_periods(cars, "car_id", ("hp", "car_weight", "price", "retired"))


def races_with_catalog_as_of(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return every race result with the car and track attributes valid at its start time.

    Later snapshots are never used, so races before the first snapshot have null attributes.
    """
    columns = ("car_id", "incidents", "laps_complete", "track_id", "start_time")
    cars, tracks = read_inputs(spark, inputs, "car_fetches", "track_fetches")
    return join_catalogs_as_of(read_races(spark, inputs, *columns), cars, tracks)


def catalog_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return car and track changes between snapshots, with the old and new values.

    There is one row per changed column. Unlike the catalog history tables, this includes reverts.
    """
    return _build_catalog_report(spark, inputs, item_changes)


def catalog_presence(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report which cars and tracks were added later, were missing from snapshots or were removed.

    There is one row per car or track. ``still_listed`` means it is in its catalog's latest snapshot.
    """
    return _build_catalog_report(
        spark, inputs, lambda fetches, _: item_presence(fetches)
    )
