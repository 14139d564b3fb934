"""Approximate distinct counts and quantiles, using mergeable sketches to avoid shuffling rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.clock import utc_month
from gridledger.operators.pairs import tiled_pairs
from gridledger.operators.ranking import stage_and_count
from gridledger.plans.analytics.laps import read_laps
from gridledger.plans.analytics.ratings import read_season_ratings
from gridledger.plans.views import read_attendance, with_headers
from gridledger.schemas.sessions import CATEGORY_SEASON_COLUMNS
from gridledger.sources.inputs import Inputs, read_input
from gridledger.sources.warehouse import Warehouse

# With 2^14 entries, a distinct count has a standard error below 1%.
SKETCH_BITS = 14

# A quantile's rank error is at most group size / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    *exact_aggs: Column,
) -> DataFrame:
    """Compute ``exact_aggs`` per key, plus the named quantiles from a single shared sketch."""
    approx_quantiles = F.percentile_approx(
        value_column, list(quantiles.values()), QUANTILE_ACCURACY
    )
    summaries = df.groupBy(*keys).agg(*exact_aggs, approx_quantiles.alias("quantiles"))
    quantile_columns = {
        name: F.col("quantiles")[index] for index, name in enumerate(quantiles)
    }
    return summaries.withColumns(quantile_columns).drop("quantiles")


def driver_sketches(attendance: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of active drivers per month and category."""
    return (
        attendance.where("license_category_id IS NOT NULL")
        .groupBy(utc_month("start_time").alias("month_start"), "license_category_id")
        .agg(F.hll_sketch_agg("cust_id", SKETCH_BITS).alias("sketch"))
    )


def active_drivers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct drivers per month and category, per month, per category and overall.

    Rolled-up dimensions are null.
    """
    month_column = "month_start"
    category_column = "license_category_id"
    driver_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("drivers")
    grouped = sketches.groupingSets(
        [[month_column, category_column], [month_column], [category_column]],
        month_column,
        category_column,
    )
    return grouped.agg(driver_count).unionByName(
        sketches.agg(driver_count), allowMissingColumns=True
    )


def category_overlap(attendance: DataFrame) -> DataFrame:
    """Estimate driver union and intersection sizes for each category pair using theta sketches."""
    category_sketches, category_count = stage_and_count(
        attendance.where("license_category_id IS NOT NULL")
        .groupBy(F.col("license_category_id").alias("member"))
        .agg(F.theta_sketch_agg("cust_id", SKETCH_BITS).alias("sketch"))
    )
    union_sql = f"theta_sketch_estimate(theta_union(a.sketch, b.sketch, {SKETCH_BITS}))"
    intersection_sql = "theta_sketch_estimate(theta_intersection(a.sketch, b.sketch))"
    return tiled_pairs(
        category_sketches.withColumns({"group": F.lit(0), "size": category_count})
    ).selectExpr(
        "a.member AS category_a",
        "b.member AS category_b",
        f"{union_sql} AS either_drivers",
        f"least({intersection_sql}, {union_sql}) AS shared_drivers",
    )


def rating_cutoffs(ratings: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th rating percentiles per category and season."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    driver_count = F.count("*").alias("drivers")
    return _with_quantiles(
        ratings, CATEGORY_SEASON_COLUMNS, "newi_rating", quantiles, driver_count
    )


def lap_time_quantiles(laps: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each track's timed lap count, best lap and approximate p05, p50 and p95 lap times."""
    timed_laps = with_headers(
        laps.where("lap_number >= 1 AND lap_time > 0"), headers, "track_id"
    )
    return _with_quantiles(
        timed_laps.where("track_id IS NOT NULL"),
        ["track_id"],
        "lap_time",
        {"p05": 0.05, "p50": 0.5, "p95": 0.95},
        F.count("*").alias("laps"),
        F.min("lap_time").alias("best_lap"),
    )


def approx_active_drivers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish monthly sketches and merge them to estimate active drivers by month and category.

    A null month or category marks a total over that dimension. The standard error is below 1%.
    """
    sketches = driver_sketches(
        read_attendance(spark, inputs, "start_time", "license_category_id")
    )
    return active_drivers(Warehouse(spark).table("driver_sketches").publish(sketches))


def approx_category_overlap(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the number of drivers shared by each pair of categories.

    The standard error is below 1% of the number of drivers in the union of the two categories.
    """
    return category_overlap(read_attendance(spark, inputs, "license_category_id"))


def approx_rating_cutoffs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate rating percentiles per category and season.

    Each percentile is an observed rating, without interpolation. The driver count is exact.
    """
    return rating_cutoffs(read_season_ratings(spark, inputs))


def approx_lap_time_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate lap time percentiles per track.

    All timed laps are included, whether clean or not. The lap count and best lap are exact.
    """
    headers = read_input(spark, inputs, "session_headers")
    return lap_time_quantiles(read_laps(spark, inputs), headers)
