"""Schedule analytics: change detection, fulfilment, weather incident rates and weekly turnout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.clock import iso_instant
from gridledger.functions.racing import has_retired, is_race_event
from gridledger.operators.nested import deduplicate_array_by_key
from gridledger.operators.ordered import group_and_order, previous
from gridledger.plans.ingest.seasons import (
    get_current_weeks,
    read_seasons,
    build_weeks_schema,
)
from gridledger.plans.views import deduplicate_headers, read_races
from gridledger.schemas.types import BIGINT, STRING, array_of, record
from gridledger.sources.inputs import Inputs, read_input, read_inputs

WEEK_KEY = ["season_id", "race_week_num"]

# Minimum precipitation chance, in percent, for a week to be classified as wet.
WET_PRECIP_THRESHOLD = 50


def detect_schedule_changes(season_docs: DataFrame) -> DataFrame:
    """Diff consecutive season snapshots for added or removed weeks and track or lap limit changes."""
    schema = build_weeks_schema(
        record(track=record(track_id=BIGINT), race_lap_limit=BIGINT)
    )
    snapshots = deduplicate_array_by_key(
        read_seasons(season_docs, schema), "schedules", "race_week_num"
    )
    week_map_sql = """map_from_entries(transform(
        coalesce(schedules, array()),
        week -> (week.race_week_num, struct(week.track.track_id, week.race_lap_limit))))"""
    schedules = snapshots.selectExpr(
        "doc_id", "season_id", "fetched_at", f"{week_map_sql} AS weeks"
    )
    week_pairs_sql = "map_zip_with(before, weeks, (week, old, new) -> struct(old, new))"
    return (
        group_and_order(schedules, ["season_id"], ["fetched_at", "doc_id"])
        .add(before=previous("weeks"))
        .rows()
        .selectExpr("*", f"explode({week_pairs_sql}) AS (race_week_num, week)")
        .where("NOT week.old <=> week.new")
        .selectExpr(
            "doc_id",
            "race_week_num",
            "season_id",
            "fetched_at",
            "CASE WHEN week.old IS NULL THEN 'added' WHEN week.new IS NULL THEN 'removed'"
            " ELSE 'changed' END AS change_type",
            "week.old.track_id AS old_track_id",
            "week.new.track_id AS new_track_id",
            "week.old.race_lap_limit AS old_lap_limit",
            "week.new.race_lap_limit AS new_lap_limit",
        )
    )


def compute_fulfilment(season_docs: DataFrame, headers: DataFrame) -> DataFrame:
    """Reconcile each week's scheduled start times with the races that actually ran."""
    times_schema = record(
        race_time_descriptors=array_of(record(session_times=array_of(STRING)))
    )
    slots_sql = "flatten(array_compact(race_time_descriptors.session_times))"
    planned_slots = (
        get_current_weeks(season_docs, times_schema)
        .selectExpr(*WEEK_KEY, f"explode_outer({slots_sql}) AS slot")
        .select(*WEEK_KEY, iso_instant(F.col("slot")).alias("start_time"))
    )
    actual_races = deduplicate_headers(
        headers.where(is_race_event()), *WEEK_KEY, "start_time", "num_drivers"
    )
    per_start_time = (
        planned_slots.unionByName(actual_races, allowMissingColumns=True)
        .groupBy(*WEEK_KEY, "start_time")
        .agg(
            F.expr("bool_or(subsession_id IS NULL) AS is_planned"),
            F.count("subsession_id").alias("races"),
            F.expr("sum(coalesce(num_drivers, 0)) AS entrants"),
        )
    )
    per_week = per_start_time.groupBy(WEEK_KEY).agg(
        F.bool_or("is_planned").alias("is_planned"),
        F.expr("count_if(is_planned AND start_time IS NOT NULL) AS slots"),
        F.expr("count_if(is_planned AND races > 0) AS slots_run"),
        F.sum("races").alias("races"),
        F.expr("sum(if(is_planned, 0, races)) AS off_schedule_races"),
        F.sum("entrants").alias("entrants"),
    )
    return per_week.where("is_planned").drop("is_planned")


def compute_incident_rates_by_outlook(
    races: DataFrame, season_docs: DataFrame
) -> DataFrame:
    """Compute retirement counts and incidents per lap by category and weekly weather outlook."""
    weather_schema = record(
        weather=record(weather_summary=record(precip_chance=BIGINT))
    )
    forecasts = get_current_weeks(season_docs, weather_schema).selectExpr(
        *WEEK_KEY, "weather.weather_summary.precip_chance AS chance"
    )
    valid_filter_sql = "FILTER (WHERE incidents IS NOT NULL AND laps_complete > 0)"
    per_race = races.groupBy("subsession_id", "license_category_id", *WEEK_KEY).agg(
        F.count("*").alias("starts"),
        F.count_if(has_retired()).alias("retirements"),
        F.expr(f"sum(incidents) {valid_filter_sql} AS incidents"),
        F.expr(f"sum(laps_complete) {valid_filter_sql} AS laps"),
    )
    outlook_sql = f"""CASE
        WHEN chance IS NULL THEN 'unknown' WHEN chance <= 0 THEN 'dry'
        WHEN chance < {WET_PRECIP_THRESHOLD} THEN 'mixed' ELSE 'wet' END"""
    return (
        per_race.join(forecasts, WEEK_KEY, "left")
        .groupBy("license_category_id", F.expr(outlook_sql).alias("outlook"))
        .agg(
            F.count("*").alias("races"),
            F.sum("starts").alias("starts"),
            F.sum("retirements").alias("retirements"),
            F.expr("sum(incidents) / sum(laps) AS incidents_per_lap"),
        )
    )


def compute_weekly_turnout(races: DataFrame) -> DataFrame:
    """Count weekly starts and drivers: total, new to the season and retained from the prior week."""
    driver_weeks = races.dropna(subset=WEEK_KEY).groupBy(*WEEK_KEY, "cust_id").count()
    # Window partitions are small: one row per week of a season.
    prev_week_sql = "lag(race_week_num) OVER (PARTITION BY season_id, cust_id ORDER BY race_week_num)"
    return (
        driver_weeks.withColumn("week_before", F.expr(prev_week_sql))
        .groupBy(WEEK_KEY)
        .agg(
            F.sum("count").alias("starts"),
            F.count("*").alias("drivers"),
            F.expr("count_if(week_before IS NULL) AS new_drivers"),
            F.expr("count_if(week_before + 1 = race_week_num) AS returning_drivers"),
        )
    )


def schedule_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the schedule changes between consecutive snapshots of each season.

    One row per week that was added, was removed, or had its track or lap limit changed.
    """
    return detect_schedule_changes(read_input(spark, inputs, "season_docs"))


def schedule_fulfilment(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count each week's scheduled slots that ran and the races that ran off schedule.

    Weeks with no races are kept; races in weeks missing from the schedule are ignored.
    """
    return compute_fulfilment(
        *read_inputs(spark, inputs, "season_docs", "session_headers")
    )


def weather_incident_rates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return incident rates and retirement counts by chance of rain.

    One row per category and outlook: dry, mixed, wet or unknown.
    """
    result_columns = ("incidents", "laps_complete", "reason_out_id")
    races = read_races(spark, inputs, *result_columns, "license_category_id", *WEEK_KEY)
    return compute_incident_rates_by_outlook(
        races, read_input(spark, inputs, "season_docs")
    )


def season_weekly_turnout(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count each week's total drivers, new drivers and drivers retained from the prior week.

    One row per season and week with at least one race start.
    """
    return compute_weekly_turnout(read_races(spark, inputs, *WEEK_KEY))
