"""Models trained on data before a cutoff to predict outcomes at or after it.

Each result includes the actual outcome alongside the prediction for evaluation. To avoid data
leakage, features use only information available at prediction time.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.clock import DAY, as_instant, whole_units_between
from gridledger.functions.racing import has_retired, is_rated
from gridledger.operators.joins import join_null_safe
from gridledger.operators.ordered import group_and_order, running_sum
from gridledger.operators.regression import fit_expectation, fit_probability
from gridledger.plans.views import MID_2024, read_attendance, read_races
from gridledger.sources.inputs import Inputs
from gridledger.sources.scratch import stage

LAPSE_DAYS = 90

# Number of earlier cutoffs used to train the lapse (churn) model, one prediction horizon apart.
LAPSE_TRAINING_CUTOFFS = 3

_PRE_RACE_COLUMNS = (
    "oldi_rating",
    "old_cpi",
    "starting_position",
    "start_time",
    "end_time",
)


def _driver_features() -> list[Column]:
    """Return the log-scaled pre-race rating (``skill``) and corners per incident (``care``)."""
    log_rating = F.when(is_rated("oldi_rating"), F.ln("oldi_rating"))
    return [log_rating.alias("skill"), F.ln("old_cpi").alias("care")]


def _with_prior_race_sums(races: DataFrame, sum_exprs: Mapping[str, str]) -> DataFrame:
    """Add running sums of SQL expressions over the driver's races that ended before each start."""
    start_events = races.selectExpr("*", "start_time AS _at", "false AS _is_end")
    end_events = races.selectExpr(
        "cust_id",
        "subsession_id",
        "greatest(start_time, end_time) AS _at",
        "true AS _is_end",
        *(f"double({expr}) AS _{name}" for name, expr in sum_exprs.items()),
    )
    events = start_events.unionByName(end_events, allowMissingColumns=True)
    return (
        group_and_order(events, ["cust_id"], ["_at", "_is_end", "subsession_id"])
        .add(**{name: running_sum(f"_{name}") for name in sum_exprs})
        .rows()
        .where("NOT _is_end")
        .select(*races.columns, *sum_exprs)
        .fillna(0.0, list(sum_exprs))
    )


def predict_retirement_probability(
    races: DataFrame, cutoff: str | datetime
) -> DataFrame:
    """Predict the probability of retirement (DNF) for each start at or after the cutoff."""
    starts = races.where("reason_out_id IS NOT NULL").select(
        "subsession_id",
        "cust_id",
        "start_time",
        "end_time",
        has_retired().alias("retired"),
        *_driver_features(),
        F.expr("try_divide(starting_position, num_drivers) AS grid"),
    )
    # Smooth with a prior of one retirement in seven starts to limit the effect of small samples.
    retirement_log_odds = F.expr(
        "ln((past_retirements + 1) / (past_starts - past_retirements + 6))"
    )
    sum_exprs = {"past_starts": "1", "past_retirements": "retired"}
    starts = stage(
        _with_prior_race_sums(starts, sum_exprs).withColumn(
            "record", retirement_log_odds
        )
    )
    is_before_cutoff = F.col("start_time") < F.lit(as_instant(cutoff))
    probability = fit_probability(
        starts.where(is_before_cutoff), "retired", ["skill", "care", "grid", "record"]
    )
    scoring_set = starts.where(~is_before_cutoff)
    return scoring_set.select(
        "subsession_id", "cust_id", "retired", probability.alias("probability")
    )


def predict_expected_finishes(races: DataFrame, cutoff: str | datetime) -> DataFrame:
    """Predict the finish position for each start at or after the cutoff.

    The model predicts the offset from mid-field using features relative to the field average.
    """
    starts = races.where("finish_position >= 0").select(
        "subsession_id",
        "cust_id",
        "start_time",
        "end_time",
        "finish_position",
        "num_drivers",
        *_driver_features(),
        F.expr("CASE WHEN starting_position >= 0 THEN starting_position END AS grid"),
    )
    finish_percentile_sql = (
        "(finish_position + 0.5D) / greatest(num_drivers, finish_position + 1D)"
    )
    starts = _with_prior_race_sums(
        starts, {"past_starts": "1", "past_finishes": f"{finish_percentile_sql} - 0.5D"}
    )
    starts = stage(
        starts.withColumn("form", F.expr("past_finishes / (past_starts + 3)"))
    )

    feature_columns = ("grid", "skill", "care", "form")
    field_stats = starts.groupBy("subsession_id").agg(
        F.count("*").alias("field_size"),
        *(F.avg(name).alias(f"field_{name}") for name in feature_columns),
    )
    # Scale by field size, since the same advantage is worth more positions in a larger field.
    # The grid feature is already measured in positions, so it is not scaled.
    relative_features = {
        name: F.expr(f"({name} - field_{name}) * (field_size - 1)")
        for name in feature_columns
    }
    relative_features |= {
        "grid": F.expr("grid - field_grid"),
        "middle": F.expr("(field_size - 1) / 2"),
    }
    features = stage(
        join_null_safe(starts, field_stats, ["subsession_id"]).withColumns(
            relative_features
        )
    )

    is_before_cutoff = F.col("start_time") < F.lit(as_instant(cutoff))
    training_set = features.where(is_before_cutoff).withColumn(
        "behind_middle", F.expr("least(finish_position, field_size - 1) - middle")
    )
    prediction = F.col("middle") + fit_expectation(
        training_set, "behind_middle", feature_columns
    )
    clamped_prediction = F.least(
        F.greatest(prediction, F.lit(0)), F.col("field_size") - 1
    )
    return features.where(~is_before_cutoff).select(
        "subsession_id",
        "cust_id",
        "finish_position",
        "field_size",
        clamped_prediction.alias("predicted_position"),
    )


def predict_lapse_probability(
    attendance: DataFrame, cutoff: str | datetime, horizon_days: int = LAPSE_DAYS
) -> DataFrame:
    """Predict each driver's probability of having no session in the ``horizon_days`` after the cutoff.

    Only drivers seen before the cutoff are scored. The model is trained on the same features and
    label computed at earlier cutoffs, so every training label is fully observed by ``cutoff``.
    """
    day_offset = whole_units_between(
        F.lit(as_instant(cutoff)), "start_time", DAY
    ).alias("day")
    session_count = F.count_distinct("subsession_id").alias("sessions")
    daily_sessions = attendance.groupBy("cust_id", day_offset).agg(session_count)
    feature_exprs = {
        "idle": "ln(min(age) FILTER (WHERE age > 0))",
        "idle_days": "min(age) FILTER (WHERE age > 0)",
        "tenure": "ln(max(age))",
        "active_days": "ln(count_if(age > 0))",
        "last_month": "log1p(count_if(age BETWEEN 1 AND 30))",
        "last_quarter": "log1p(count_if(age BETWEEN 1 AND 90))",
    }
    features = stage(
        daily_sessions.selectExpr(
            "*", f"explode(sequence(0, {LAPSE_TRAINING_CUTOFFS})) AS rehearsal"
        )
        .withColumn("age", F.expr(f"-day - rehearsal * {horizon_days}"))
        .groupBy("cust_id", "rehearsal")
        .agg(
            F.expr("sum(sessions) FILTER (WHERE age > 0) AS past_sessions"),
            F.expr(f"count_if(age <= 0 AND age > -{horizon_days}) = 0 AS lapsed"),
            *(F.expr(expr).alias(name) for name, expr in feature_exprs.items()),
        )
        .where("past_sessions > 0")
    )
    probability = fit_probability(
        features.where("rehearsal > 0"), "lapsed", list(feature_exprs)
    )
    scoring_set = features.where("rehearsal = 0")
    return scoring_set.select(
        "cust_id", "past_sessions", "lapsed", probability.alias("probability")
    )


def predict_retirement(
    spark: SparkSession, inputs: Inputs, cutoff: str = MID_2024
) -> DataFrame:
    """Predict each driver's probability of not finishing each race at or after the cutoff.

    The features are rating, corners per incident, grid position and retirement history.
    """
    races = read_races(
        spark, inputs, "reason_out_id", "num_drivers", *_PRE_RACE_COLUMNS
    )
    return predict_retirement_probability(races, cutoff)


def predict_finish_position(
    spark: SparkSession, inputs: Inputs, cutoff: str = MID_2024
) -> DataFrame:
    """Predict each driver's finish position in each race at or after the cutoff.

    Positions are 0-based, and predictions are clamped to ``[0, field_size - 1]``.
    """
    races = read_races(
        spark, inputs, "finish_position", "num_drivers", *_PRE_RACE_COLUMNS
    )
    return predict_expected_finishes(races, cutoff)


def predict_driver_lapse(
    spark: SparkSession, inputs: Inputs, cutoff: str = MID_2024
) -> DataFrame:
    """Predict each driver's probability of being inactive for the 90 days after the cutoff.

    The features are recency, tenure and frequency of activity before the cutoff.
    """
    return predict_lapse_probability(
        read_attendance(spark, inputs, "start_time"), cutoff
    )
