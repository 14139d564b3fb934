"""Iteratively fitted models of driver strength and pace, independent of the service's rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators.joins import join_null_safe
from gridledger.operators.ordered import group_total, group_and_order, running_sum
from gridledger.operators.reciprocals import ReciprocalSums
from gridledger.plans.views import read_races
from gridledger.sources.inputs import Inputs
from gridledger.sources.scratch import stage

ITERATIONS = 10


def _with_pairwise_counts(finishers: DataFrame) -> DataFrame:
    """Add each finisher's ``field`` size, ``tied`` count (including self) and ``beaten`` count."""
    position_key = ["subsession_id", "finish_position"]
    position_counts = finishers.groupBy(position_key).agg(F.count("*").alias("tied"))
    pairwise_counts = (
        group_and_order(position_counts, ["subsession_id"], ["finish_position"])
        .add(level_or_ahead=running_sum("tied"), field=group_total("tied"))
        .rows()
        .selectExpr(*position_key, "field", "tied", "field - level_or_ahead AS beaten")
    )
    return finishers.join(pairwise_counts, position_key)


def fit_bradley_terry(races: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Fit Bradley-Terry strengths to finishing order using minorization-maximization (MM).

    Each driver gets one pseudo-win and one pseudo-loss against an opponent of strength 1 to keep
    strengths finite. Pairwise comparisons are never materialized: a sum over a driver's opponents
    is the sum over the rest of the field minus the sum over drivers tied with them.
    """
    finishers = _with_pairwise_counts(stage(races.where("finish_position >= 0")))
    finishers = stage(
        finishers.where("field > tied").withColumnRenamed("cust_id", "member")
    )
    race_groups = finishers.selectExpr(
        "member", "(subsession_id, -1L) AS group", "field size", "1 sign"
    )
    tie_groups = finishers.where("tied > 1").selectExpr(
        "member", "(subsession_id, finish_position)", "tied", "-1"
    )
    reciprocal_sums = ReciprocalSums(race_groups.union(tie_groups))

    def update_strengths(drivers: DataFrame) -> DataFrame:
        strength_sql = "(wins + 1) / (2 / (value + 1) + exposure)"
        return stage(
            drivers.selectExpr("member", "duels", "wins", f"{strength_sql} AS value")
        )

    totals = finishers.groupBy("member").agg(
        F.expr("sum(field - tied) AS duels"), F.expr("sum(beaten) AS wins")
    )
    # Strengths are initialized to 1, so each comparison adds 1/2 to the initial exposure.
    drivers = update_strengths(
        totals.selectExpr("*", "1D AS value", "duels / 2 AS exposure")
    )
    exposure = F.expr("sum(sign * total) AS exposure")
    for _ in range(iterations - 1):
        drivers = update_strengths(
            reciprocal_sums.of(drivers).groupBy(drivers.columns).agg(exposure)
        )
    return drivers.selectExpr("member AS cust_id", "duels", "wins", "value AS strength")


def fit_pace_factors(races: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Estimate each driver's best lap times as a multiple of the track and car baseline.

    Log lap time is modelled as a track-car effect plus a driver effect. The two are fitted by
    alternating least squares, with driver factors regularized towards 1.
    """
    track_car_key = ["track_id", "car_id"]
    lap_stats = stage(
        races.where("best_lap_time > 0")
        .dropna(subset=track_car_key)
        .groupBy("cust_id", *track_car_key)
        .agg(F.count("*").alias("laps"), F.sum(F.ln("best_lap_time")).alias("log_time"))
    )
    driver_effects = lap_stats.groupBy("cust_id").agg(
        F.sum("laps").alias("races"), F.lit(0.0).alias("effect")
    )
    residual_sql = "sum(log_time - laps * effect)"
    for _ in range(iterations):
        track_car_effects = (
            join_null_safe(lap_stats, driver_effects, ["cust_id"])
            .groupBy(track_car_key)
            .agg(F.expr(f"{residual_sql} / sum(laps) AS effect"))
        )
        driver_effects = stage(
            join_null_safe(lap_stats, track_car_effects, track_car_key)
            .groupBy("cust_id")
            .agg(
                F.sum("laps").alias("races"),
                F.expr(f"{residual_sql} / (sum(laps) + 1) AS effect"),
            )
        )
    return driver_effects.select(
        "cust_id", "races", F.exp("effect").alias("pace_factor")
    )


def pairwise_driver_strength(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each driver's pairwise comparison count, wins and estimated strength.

    A driver of strength s beats one of strength t with probability s / (s + t).
    """
    return fit_bradley_terry(read_races(spark, inputs, "finish_position"))


def driver_pace_factors(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each driver's pace factor; below 1 is faster than others with the same track and car.

    Regularization keeps the factor close to 1 for drivers with few races.
    """
    return fit_pace_factors(
        read_races(spark, inputs, "car_id", "best_lap_time", "track_id")
    )
