"""Race analytics: standings, field strength, head-to-head records, lap records and car balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions.clock import floor_div
from gridledger.functions.racing import is_rated
from gridledger.operators.joins import join_null_safe
from gridledger.operators.ordered import (
    lead_value,
    group_and_order,
    row_number,
    previous,
    running_min,
)
from gridledger.operators.pairs import head_to_head_records
from gridledger.operators.ranking import leaderboard, with_row_numbers
from gridledger.plans.ingest.seasons import read_latest_seasons
from gridledger.plans.views import read_races
from gridledger.schemas.seasons import SEASON
from gridledger.schemas.types import only
from gridledger.sources.inputs import Inputs, read_input
from gridledger.sources.scratch import stage


def compute_standings(races: DataFrame, season_docs: DataFrame) -> DataFrame:
    """Compute season standings from each driver's best weekly scores, excluding drop weeks."""
    season_rules = read_latest_seasons(
        season_docs, only(SEASON, "max_weeks", "drops")
    ).selectExpr("season_id", "max_weeks - drops AS weeks_that_count")
    weekly_scores = (
        races.where("official_session")
        .dropna(subset=["season_id", "race_week_num"])
        .groupBy("season_id", "cust_id", "race_week_num")
        .agg(F.expr("max(coalesce(champ_points, 0)) AS score"))
    )
    # Window partitions are small: one row per week of a season.
    score_window = Window.partitionBy("season_id", "cust_id").orderBy(F.desc("score"))
    totals = (
        weekly_scores.join(season_rules, "season_id", "left")
        .withColumn("week_rank", F.row_number().over(score_window))
        .withColumn("counts", F.expr("coalesce(week_rank <= weeks_that_count, true)"))
        .groupBy("season_id", "cust_id")
        .agg(
            F.count("*").alias("weeks_raced"),
            F.count_if("counts").alias("weeks_counted"),
            F.expr("sum(if(counts, score, 0)) AS points"),
        )
    )
    ranked = leaderboard(totals, ["season_id"], "points", "cust_id")
    return ranked.select(*totals.columns, F.col("rank").alias("standing"))


def compute_field_strengths(races: DataFrame) -> DataFrame:
    """Compute each race's mean rating, split number and count of drivers rated above the winner."""
    entrants = stage(
        races.select(
            "subsession_id",
            "session_id",
            F.when(is_rated("oldi_rating"), F.col("oldi_rating")).alias("rating"),
            F.expr("CASE WHEN finish_position = 0 THEN cust_id END AS winner_id"),
        )
    )
    winners = entrants.where("winner_id IS NOT NULL").groupBy("subsession_id")
    winners = winners.agg(F.min_by("rating", "winner_id").alias("winner_rating"))
    field_stats = (
        join_null_safe(entrants, winners, ["subsession_id"], "left")
        .groupBy("subsession_id", "session_id")
        .agg(
            F.count("*").alias("drivers"),
            F.count("rating").alias("rated_drivers"),
            floor_div(F.sum("rating"), F.nullifzero(F.count("rating"))).alias(
                "field_strength"
            ),
            F.min("winner_id").alias("winner_id"),
            F.expr("sum(int(rating > winner_rating)) AS stronger_rivals"),
        )
        .where("rated_drivers > 0")
    )
    split_order = [F.desc("field_strength"), "subsession_id"]
    return with_row_numbers(
        field_stats, ["session_id"], split_order, "split_no"
    ).selectExpr(
        "subsession_id",
        "session_id",
        "drivers",
        "rated_drivers",
        "field_strength",
        "nvl2(session_id, split_no, NULL) AS split_no",
        "winner_id",
        "stronger_rivals",
    )


def compute_head_to_head(races: DataFrame) -> DataFrame:
    """Count how often each driver finished ahead, for pairs with at least two races in common."""
    finishers = races.where("finish_position >= 0").selectExpr(
        "subsession_id AS group", "cust_id AS member", "finish_position AS place"
    )
    return head_to_head_records(finishers).withColumnsRenamed(
        {
            "member_a": "cust_id_a",
            "member_b": "cust_id_b",
            "last_group": "last_subsession_id",
        }
    )


def compute_lap_records(races: DataFrame) -> DataFrame:
    """Return the record-setting race laps per track and car, with when each was set and broken."""
    track_car_key = ["track_id", "car_id"]
    timed_laps = races.where("best_lap_time > 0").dropna(subset=track_car_key)
    return (
        group_and_order(
            timed_laps,
            track_car_key,
            ["start_time", "best_lap_time", "subsession_id", "cust_id"],
        )
        .add(record=running_min("best_lap_time"))
        .where("best_lap_time = record")
        .add(record_before=previous("record"))
        .where("NOT record <=> record_before")
        .add(record_no=row_number(), broken_at=lead_value("start_time"))
        .rows()
        .selectExpr(
            *track_car_key,
            "record_no",
            "subsession_id",
            "cust_id",
            "best_lap_time",
            "start_time AS set_at",
            "record_before - record AS improvement",
            "broken_at",
        )
    )


def compute_class_balance(races: DataFrame) -> DataFrame:
    """Compute each car's share of starts, wins and average pace ratio per class and season."""
    class_season_key = ["season_year", "season_quarter", "car_class_id"]
    per_race = (
        races.dropna(subset=[*class_season_key, "car_id"])
        .withColumn(
            "lap", F.expr("CASE WHEN best_lap_time > 0 THEN double(best_lap_time) END")
        )
        .groupBy(*class_season_key, "car_id", "subsession_id")
        .agg(
            F.count("*").alias("starts"),
            F.expr("count_if(finish_position_in_class = 0) AS class_wins"),
            F.count("lap").alias("timed"),
            F.sum("lap").alias("lap_sum"),
            F.min("lap").alias("fastest"),
        )
    )
    # Both windows have small partitions: one row per car model.
    class_fastest_lap = F.min("fastest").over(
        Window.partitionBy("subsession_id", "car_class_id")
    )
    class_starts = F.sum("starts").over(Window.partitionBy(*class_season_key))
    return (
        per_race.withColumn("ratio_sum", F.col("lap_sum") / class_fastest_lap)
        .groupBy(*class_season_key, "car_id")
        .agg(
            F.sum("starts").alias("starts"),
            F.sum("class_wins").alias("class_wins"),
            F.expr("try_divide(sum(ratio_sum), sum(timed)) AS avg_pace_ratio"),
        )
        .withColumn("start_share", F.col("starts") / class_starts)
        .select(
            *class_season_key,
            "car_id",
            "starts",
            "start_share",
            "class_wins",
            "avg_pace_ratio",
        )
    )


def season_standings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the championship standings for each season.

    Only official races score points. Drivers tied on points share a standing.
    """
    session_columns = ("official_session", "season_id", "race_week_num")
    races = read_races(spark, inputs, "champ_points", *session_columns)
    return compute_standings(races, read_input(spark, inputs, "season_docs"))


def race_field_strength(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each race's field strength and the number of drivers rated above its winner.

    ``split_no`` numbers the splits of a session by descending field strength.
    """
    columns = ("oldi_rating", "finish_position", "session_id")
    return compute_field_strengths(read_races(spark, inputs, *columns))


def head_to_head(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return head-to-head records for drivers who raced each other more than once.

    One row per pair, with the smaller id first. A tied position counts for neither driver.
    """
    return compute_head_to_head(read_races(spark, inputs, "finish_position"))


def track_record_progression(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the lap record history for each track and car.

    Tying a record does not set a new one. ``broken_at`` is null for the current record.
    """
    columns = ("car_id", "best_lap_time", "track_id", "start_time")
    return compute_lap_records(read_races(spark, inputs, *columns))


def car_class_balance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare car usage and performance within each class and season.

    The pace ratio is a best lap time divided by the class's fastest in that race, so 1 is best.
    """
    result_columns = (
        "car_id",
        "car_class_id",
        "finish_position_in_class",
        "best_lap_time",
    )
    return compute_class_balance(
        read_races(spark, inputs, *result_columns, "season_year", "season_quarter")
    )
