"""Rating analytics: per-season distributions and changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions.clock import utc_month
from gridledger.functions.racing import is_rated, rating_band
from gridledger.operators.joins import with_prior_period
from gridledger.operators.latest import last_value
from gridledger.operators.ordered import (
    group_and_order,
    row_number,
    previous,
    running_max,
    trailing_values,
)
from gridledger.operators.ranking import leaderboard, top_per_group
from gridledger.plans.views import CAREER_KEY, RACE_ORDER, read_races
from gridledger.schemas.sessions import CATEGORY_SEASON_COLUMNS
from gridledger.sources.inputs import Inputs
from gridledger.sources.scratch import stage


def get_season_ratings(races: DataFrame) -> DataFrame:
    """Return each driver's latest valid rating per category and season."""
    rated_races = races.where(is_rated()).dropna(subset=CATEGORY_SEASON_COLUMNS)
    latest_rating = last_value("newi_rating", RACE_ORDER).alias("newi_rating")
    return rated_races.groupBy(*CATEGORY_SEASON_COLUMNS, "cust_id").agg(latest_rating)


def read_season_ratings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read races from the inputs and apply ``get_season_ratings``."""
    return get_season_ratings(
        read_races(spark, inputs, "newi_rating", "start_time", *CATEGORY_SEASON_COLUMNS)
    )


def rank_season_ratings(ratings: DataFrame) -> DataFrame:
    """Add leaderboard position, percentile and year-over-year changes to season ratings."""
    with_prior_year = with_prior_period(
        leaderboard(ratings, CATEGORY_SEASON_COLUMNS, "newi_rating", "cust_id"),
        ["cust_id", "license_category", "season_quarter"],
        "season_year",
        {"prior_rating": "newi_rating", "prior_row_num": "row_num"},
    )
    return with_prior_year.selectExpr(
        *ratings.columns,
        "row_num",
        "field_size",
        "(field_size - rank + 1) / field_size AS percentile",
        "newi_rating - prior_rating AS rating_change",
        "prior_row_num - row_num AS places_gained",
    )


def compute_band_shares(ratings: DataFrame) -> DataFrame:
    """Compute each rating band's driver count, share and cumulative share within its season."""
    band_counts = ratings.groupBy(
        *CATEGORY_SEASON_COLUMNS, rating_band().alias("irating_group")
    ).agg(F.count("*").alias("drivers"))
    season_window = Window.partitionBy(*CATEGORY_SEASON_COLUMNS)
    total = F.sum("drivers").over(season_window)
    running_total = F.sum("drivers").over(season_window.orderBy("irating_group"))
    return band_counts.withColumns(
        {"share": F.col("drivers") / total, "cumulative_share": running_total / total}
    )


def count_band_transitions(ratings: DataFrame) -> DataFrame:
    """Count drivers per year-over-year rating band transition; a null band means unrated."""
    # Emit each rating twice: as this year's to_band and as next year's from_band.
    endpoints = ratings.withColumn("band", rating_band()).selectExpr(
        "license_category",
        "season_quarter",
        "cust_id",
        "stack(2, season_year, NULL, band, season_year + 1, band, NULL)"
        " AS (season_year, from_band, to_band)",
    )
    transitions = (
        endpoints.groupBy(*CATEGORY_SEASON_COLUMNS, "cust_id")
        .agg(F.max("from_band").alias("from_band"), F.max("to_band").alias("to_band"))
        .groupBy(*CATEGORY_SEASON_COLUMNS, "from_band", "to_band")
        .agg(F.count("*").alias("drivers"))
    )
    was_raced = (
        F.count("to_band").over(Window.partitionBy(*CATEGORY_SEASON_COLUMNS)) > 0
    )
    return (
        transitions.withColumn("was_raced", was_raced)
        .where("was_raced")
        .drop("was_raced")
    )


def rank_top_gainers(races: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` drivers per category and season by net gain over their rated races."""
    rated_races = races.where(is_rated() & is_rated("oldi_rating")).dropna(
        subset=CATEGORY_SEASON_COLUMNS
    )
    gains = rated_races.groupBy(*CATEGORY_SEASON_COLUMNS, "cust_id").agg(
        F.count("*").alias("races"), F.expr("sum(newi_rating - oldi_rating) AS gain")
    )
    top_gainers = top_per_group(
        gains, CATEGORY_SEASON_COLUMNS, [F.desc("gain"), "cust_id"], top_n
    )
    return top_gainers.select(
        *CATEGORY_SEASON_COLUMNS, "place", "cust_id", "races", "gain"
    )


def filter_rated_races(races: DataFrame) -> DataFrame:
    """Keep races that affect a rating: those with a valid rating and a license category."""
    return races.where(is_rated()).where("license_category_id IS NOT NULL")


def build_rating_timeline(races: DataFrame) -> DataFrame:
    """Return each career's rated races with the running peak, moving average and rating gaps."""
    timeline = group_and_order(filter_rated_races(races), CAREER_KEY, RACE_ORDER).add(
        race_no=row_number(),
        peak_rating=running_max("newi_rating"),
        recent=trailing_values("newi_rating", 10),
        carried=previous("newi_rating"),
    )
    moving_avg = F.expr(
        "aggregate(recent, 0D, (sum, rating) -> sum + rating) / size(recent)"
    )
    unexplained_change = F.when(
        is_rated("oldi_rating"), F.expr("oldi_rating - carried")
    )
    return timeline.rows().select(
        *CAREER_KEY,
        "race_no",
        "subsession_id",
        "start_time",
        "newi_rating",
        "peak_rating",
        moving_avg.alias("avg_last_10"),
        unexplained_change.alias("unexplained_change"),
    )


def compute_monthly_ratings(races: DataFrame) -> DataFrame:
    """Compute forward-filled month-end ratings per driver and category.

    Covers every month in which anyone had a rated race, starting from the career's first.
    """
    monthly_ratings = stage(
        filter_rated_races(races)
        .groupBy(*CAREER_KEY, utc_month("start_time").alias("raced_in"))
        .agg(
            last_value("newi_rating", RACE_ORDER).alias("rating"),
            F.max("start_time").alias("last_race_at"),
            F.count("*").alias("races"),
        )
    )
    # The collected list and each window partition are small: at most one entry per month.
    month_starts = monthly_ratings.agg(F.collect_set(F.unix_date("raced_in"))).first()[
        0
    ]
    in_fill_range = (
        "day >= unix_date(raced_in) AND coalesce(day < unix_date(next_raced_in), true)"
    )
    career_window = Window.partitionBy(*CAREER_KEY).orderBy("raced_in")
    return (
        monthly_ratings.withColumn(
            "next_raced_in", F.lead("raced_in").over(career_window)
        )
        .withColumn("calendar", F.lit(month_starts).cast("array<int>"))
        .withColumn("day", F.expr(f"explode(filter(calendar, day -> {in_fill_range}))"))
        .selectExpr(
            *CAREER_KEY,
            "date_from_unix_date(day) AS month_start",
            "rating",
            "last_race_at",
            "if(day = unix_date(raced_in), races, 0) AS races",
        )
    )


def season_leaderboard(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank rated drivers, with exactly one row per driver, category and season.

    Uses the latest valid rating of the season. Ties are broken by driver id.
    """
    return rank_season_ratings(read_season_ratings(spark, inputs))


def rating_histogram(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count drivers per rating band in each category and season.

    Bands are 50 points wide and identified by their lower bound; empty bands are omitted.
    """
    return compute_band_shares(read_season_ratings(spark, inputs))


def rating_band_migration(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count year-over-year rating band transitions, including new and churned drivers.

    Each season is compared with the same quarter of the prior year. Transitions are attributed to
    the later season.
    """
    return count_band_transitions(read_season_ratings(spark, inputs))


def top_rating_gainers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the ten drivers with the largest rating gain in each category and season.

    The gain is summed over races with valid pre-race and post-race ratings, and may be negative.
    """
    return rank_top_gainers(
        read_races(
            spark, inputs, "oldi_rating", "newi_rating", *CATEGORY_SEASON_COLUMNS
        )
    )


def driver_rating_timeline(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each driver's rating per race, with gaps that indicate missing or amended results.

    ``unexplained_change`` is 0 when the pre-race rating matches the previous post-race rating.
    """
    columns = ("oldi_rating", "newi_rating", "license_category_id", "start_time")
    return build_rating_timeline(read_races(spark, inputs, *columns))


def month_end_ratings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each driver's rating per category and month, forward-filling months without races.

    ``races`` is 0 in a forward-filled month.
    """
    columns = ("newi_rating", "license_category_id", "start_time")
    return compute_monthly_ratings(read_races(spark, inputs, *columns))
