"""Driver segmentation and series recommendations."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.clock import as_instant
from gridledger.functions.racing import has_retired, is_rated
from gridledger.operators.joins import join_null_safe
from gridledger.operators.periods import filter_time_range
from gridledger.operators.ranking import (
    stage_and_count,
    top_per_group,
    with_row_numbers,
)
from gridledger.plans.views import MID_2024, read_attendance, read_races
from gridledger.sources.inputs import Inputs
from gridledger.sources.scratch import stage

MIN_STARTS_FOR_REGULAR = 5

# Weight of the popularity prior, as an equivalent number of drivers with the same home series.
POPULARITY_WEIGHT = 50


def segment_drivers(
    races: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster regular drivers with k-means on standardised activity, rating and safety features."""
    drivers = stage(
        races.where(is_rated())
        .dropna(subset=["incidents", "reason_out_id"])
        .groupBy("cust_id")
        .agg(
            F.count("*").alias("starts"),
            F.avg("newi_rating").alias("avg_rating"),
            F.avg("incidents").alias("avg_incidents"),
            F.avg(has_retired().cast("double")).alias("retirement_rate"),
        )
        .where(F.col("starts") >= MIN_STARTS_FOR_REGULAR)
    )
    features = ("ln(starts)", "avg_rating", "avg_incidents", "retirement_rate")
    stats = drivers.selectExpr(
        *(f"(avg({f}), stddev_pop({f}))" for f in features)
    ).first()
    standardised = [
        (F.expr(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats, strict=True)
        if stddev
    ]
    if not standardised:
        return drivers.withColumn("segment", F.lit(0).cast("bigint"))
    feature_df = drivers.withColumn("features", array_to_vector(F.array(*standardised)))
    model = KMeans(k=num_segments, seed=seed).fit(feature_df)
    return model.transform(feature_df).selectExpr(
        *drivers.columns, "bigint(prediction) AS segment"
    )


def series_recommendations(
    attendance: DataFrame, cutoff: str | datetime, top_n: int = 5
) -> DataFrame:
    """For each driver active before ``cutoff``, return the top series they had not yet entered.

    A driver's home series is the one they entered most. A series' score is the number of drivers
    with the same home series who entered it, plus its weighted share of all drivers.

    This avoids a cross join of drivers and series. For a driver who entered n series, the best
    ``top_n`` are among the first n + ``top_n`` of the home series and overall popularity rankings.
    """
    driver_series = stage(
        filter_time_range(attendance, "start_time", None, as_instant(cutoff))
        .where("series_id IS NOT NULL")
        .groupBy("cust_id", "series_id")
        .agg(F.count_distinct("subsession_id").alias("sessions"))
    )
    drivers, driver_count = stage_and_count(
        driver_series.groupBy("cust_id").agg(
            F.expr("min_by(series_id, (-sessions, series_id)) AS home"),
            F.count("*").alias("known"),
        )
    )
    weighted_share = POPULARITY_WEIGHT * F.count("*") / driver_count
    popularity = stage(
        driver_series.groupBy("series_id").agg(weighted_share.alias("score"))
    )
    home_scores = (
        driver_series.join(drivers, "cust_id")
        .groupBy("home", "series_id")
        .count()
        .join(popularity, "series_id")
        .selectExpr("home", "series_id", "count + score AS score")
    )
    score_order = [F.desc("score"), "series_id"]
    scores = home_scores.unionByName(popularity, allowMissingColumns=True)
    rankings = stage(with_row_numbers(scores, ["home"], score_order, "rank"))
    candidate_ranks = drivers.selectExpr(
        "cust_id",
        "explode(array(home, NULL)) AS home",
        f"explode(sequence(1, known + {top_n})) AS rank",
    )
    candidates = (
        join_null_safe(candidate_ranks, rankings, ["home", "rank"])
        .groupBy("cust_id", "series_id")
        .agg(F.max("score").alias("score"))
        .join(driver_series, ["cust_id", "series_id"], "left_anti")
    )
    recommendations = top_per_group(candidates, ["cust_id"], score_order, top_n)
    return recommendations.select("cust_id", "place", "series_id")


def driver_segments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster drivers with at least five starts into five segments.

    Segment numbers are arbitrary labels; the four metric columns describe each segment.
    """
    return segment_drivers(
        read_races(spark, inputs, "incidents", "reason_out_id", "newi_rating")
    )


def recommend_series(
    spark: SparkSession, inputs: Inputs, cutoff: str = MID_2024
) -> DataFrame:
    """Recommend five new series per driver, based on attendance before ``cutoff``.

    A driver with fewer than five series left to enter gets all the remaining ones.
    """
    return series_recommendations(
        read_attendance(spark, inputs, "series_id", "start_time"), cutoff
    )
