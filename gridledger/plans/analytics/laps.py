"""Per-car race analytics derived from lap charts.

All of a session's laps come from one lap chart row, which bounds the size of every window
partition and median aggregation in this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gridledger.operators.joins import join_null_safe
from gridledger.operators.sequences import as_of_join
from gridledger.plans.ingest.details import deduplicate_laps
from gridledger.plans.views import read_races
from gridledger.schemas.results import MAIN_SIMSESSION_NUMBER
from gridledger.sources.inputs import Inputs, read_input
from gridledger.sources.scratch import stage

CAR_KEY = ("subsession_id", "group_id")
PIT_EVENT = "pitted"

# A clean lap is timed, has no events and is not the opening lap.
_CLEAN_LAP_TIME = """CASE
    WHEN lap_number >= 2 AND lap_time > 0 AND coalesce(array_size(lap_events), 0) = 0
    THEN lap_time END"""


def _lap_window() -> WindowSpec:
    return Window.partitionBy(*CAR_KEY).orderBy("lap_number")


def race_summaries(laps: DataFrame) -> DataFrame:
    """Aggregate each car's clean-lap pace and consistency, position changes and laps led."""
    position_gain_sql = "if(before.lap_number = lap_number - 1, before.lap_position - lap_position, NULL)"
    return (
        laps.withColumn(
            "before", F.lag(F.struct("lap_number", "lap_position")).over(_lap_window())
        )
        .withColumns(
            {"gain": F.expr(position_gain_sql), "clean_time": F.expr(_CLEAN_LAP_TIME)}
        )
        .groupBy(*CAR_KEY)
        .agg(
            F.count("clean_time").alias("clean_laps"),
            F.median("clean_time").alias("median_lap"),
            F.stddev_samp("clean_time").alias("lap_stddev"),
            F.expr("sum(greatest(gain, 0)) AS places_gained"),
            F.expr("sum(greatest(-gain, 0)) AS places_lost"),
            F.expr("count_if(lap_number >= 1 AND lap_position = 1) AS laps_led"),
        )
    )


def summarise_stints(laps: DataFrame) -> DataFrame:
    """Compute pace and time lost per lap for each stint. A new stint starts after every pit lap."""
    prior_laps_window = _lap_window().rowsBetween(Window.unboundedPreceding, -1)
    time_delta_sql = "max_by(clean_time, clean_lap) - min_by(clean_time, clean_lap)"
    return (
        laps.where("lap_number >= 1")
        .withColumn(
            "pitted", F.expr(f"array_contains(lap_events, '{PIT_EVENT}') IS TRUE")
        )
        .withColumn("stint_no", F.count_if("pitted").over(prior_laps_window) + 1)
        .withColumn("clean_time", F.expr(_CLEAN_LAP_TIME))
        .withColumn("clean_lap", F.expr("nvl2(clean_time, lap_number, NULL)"))
        .groupBy(*CAR_KEY, "stint_no")
        .agg(
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            F.count("*").alias("laps"),
            F.bool_or("pitted").alias("ended_in_pit"),
            F.avg("clean_time").alias("avg_clean_lap"),
            F.expr(
                f"try_divide({time_delta_sql}, max(clean_lap) - min(clean_lap)) AS fall_off"
            ),
        )
    )


def find_lap_mismatches(races: DataFrame, laps: DataFrame) -> DataFrame:
    """Find drivers whose official lap count or best lap differs from the lap chart.

    Only sessions present in both sources are reported.
    """
    chart_stats = (
        laps.where("group_id > 0")
        .groupBy("subsession_id", F.col("group_id").alias("cust_id"))
        .agg(
            F.max("lap_number").alias("chart_laps"),
            F.expr("min(lap_time) FILTER (WHERE lap_time > 0) AS chart_best"),
        )
    )
    official_results = races.selectExpr(
        "subsession_id",
        "cust_id",
        "true AS has_result",
        "laps_complete AS result_laps",
        "if(best_lap_time > 0, best_lap_time, NULL) AS result_best",
    )
    mismatch_type_sql = """CASE
        WHEN has_result IS NULL THEN 'no_result'
        WHEN chart_laps IS NULL THEN 'no_laps'
        WHEN NOT result_laps <=> chart_laps THEN 'lap_count'
        WHEN NOT result_best <=> chart_best THEN 'best_lap' END"""
    joined = official_results.join(chart_stats, ["subsession_id", "cust_id"], "full")
    comparison = stage(joined.withColumn("problem", F.expr(mismatch_type_sql)))
    sessions_in_both = (
        comparison.groupBy("subsession_id")
        .agg(F.expr("count(has_result) > 0 AND count(chart_laps) > 0 AS has_both"))
        .where("has_both")
    )
    mismatches = comparison.where("problem IS NOT NULL")
    compared_columns = ("result_laps", "chart_laps", "result_best", "chart_best")
    return join_null_safe(
        mismatches, sessions_in_both, ["subsession_id"], "left_semi"
    ).select("subsession_id", "cust_id", "problem", *compared_columns)


def assign_events_to_laps(event_logs: DataFrame, laps: DataFrame) -> DataFrame:
    """Match each main race event to its car's next completed lap using a forward as-of join."""
    events = event_logs.where(
        F.col("simsession_number") == MAIN_SIMSESSION_NUMBER
    ).select("subsession_id", "event_seq", "event_code", "group_id", "session_time")
    completed_laps = laps.where("lap_number >= 1")
    lap_ends = completed_laps.select(
        *CAR_KEY, "session_time", "lap_number", "lap_position"
    )
    return as_of_join(
        events.distinct(), lap_ends, CAR_KEY, "session_time", forward=True
    )


def read_laps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the lap charts, deduplicated to one row per session, car and lap."""
    return deduplicate_laps(read_input(spark, inputs, "lap_charts"))


def lap_race_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one summary row per car and race.

    Positions are compared only between consecutive laps, so changes across a gap are ignored.
    """
    return race_summaries(read_laps(spark, inputs))


def pit_stints(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each car's stints between pit stops.

    ``fall_off`` is the time lost per lap from a stint's first clean lap to its last.
    """
    return summarise_stints(read_laps(spark, inputs))


def reconcile_laps_with_results(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return mismatches between the official results and the lap charts.

    Each mismatched driver and race has one row, reporting the first failed check: missing result,
    missing laps, lap count or best lap.
    """
    races = read_races(spark, inputs, "laps_complete", "best_lap_time")
    return find_lap_mismatches(races, read_laps(spark, inputs))


def events_by_lap(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each logged race event with its lap number and position.

    Events after a car's last lap, or with no car, time or lap chart, are kept with a null lap.
    """
    return assign_events_to_laps(
        read_input(spark, inputs, "event_logs"), read_laps(spark, inputs)
    )
