"""Driver analytics: profiles, career statistics and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions.clock import utc_month
from gridledger.functions.racing import has_retired, is_driver, is_rated
from gridledger.operators.latest import last_value
from gridledger.operators.ordered import group_and_order, running_sum
from gridledger.operators.sequences import collapse_runs
from gridledger.plans.views import (
    CAREER_KEY,
    RACE_ORDER,
    current_results,
    read_attendance,
    read_races,
    with_headers,
)
from gridledger.schemas.results import (
    DRIVER_ATTRIBUTES,
    RATING_COLUMNS,
    STARTING_RATING,
)
from gridledger.sources.inputs import Inputs, read_inputs


def build_profiles(history: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each driver's latest name, club and country, and latest valid rating per category."""
    current = current_results(
        history.where(is_driver()), [*DRIVER_ATTRIBUTES, "newi_rating"]
    )
    results = with_headers(
        current, headers, "end_time", "license_category_id", how="left"
    )
    order_by = ("end_time", "subsession_id", "simsession_number", "simsession_type")
    rating_aggs = [
        F.coalesce(
            last_value(
                "newi_rating",
                order_by,
                is_rated() & F.expr(f"license_category_id = {category_id}"),
            ),
            F.lit(STARTING_RATING),
        ).alias(name)
        for category_id, name in RATING_COLUMNS.items()
    ]
    profiles = results.groupBy("cust_id").agg(
        *(last_value(name, order_by).alias(name) for name in DRIVER_ATTRIBUTES),
        *rating_aggs,
        F.min("end_time").alias("first_seen"),
        F.max("end_time").alias("last_seen"),
    )
    # Count sessions separately: a distinct count would add a shuffle for all the aggregates above.
    session_counts = history.groupBy("cust_id").agg(
        F.count_distinct("subsession_id").alias("sessions")
    )
    seen_columns = ("first_seen", "last_seen")
    return profiles.join(session_counts, "cust_id").select(
        *profiles.drop(*seen_columns).columns, "sessions", *seen_columns
    )


def career_stats(races: DataFrame) -> DataFrame:
    """Aggregate career totals and the longest incident-free streak per driver and category."""
    total_aggs = {
        "starts": F.count("*"),
        "wins": F.expr("count_if(finish_position = 0)"),
        "podiums": F.expr("count_if(finish_position BETWEEN 0 AND 2)"),
        "retirements": F.count_if(has_retired()),
        "laps": F.expr("sum(coalesce(laps_complete, 0))"),
        "laps_led": F.expr("sum(coalesce(laps_lead, 0))"),
        "incidents": F.expr("sum(coalesce(incidents, 0))"),
    }
    # Gaps and islands: each race with nonzero or null incidents starts a new group, so the clean
    # races in a group form a single streak.
    streak_groups = (
        group_and_order(races, CAREER_KEY, RACE_ORDER)
        .add(stretch=running_sum(F.expr("int(NOT incidents <=> 0)")))
        .rows()
        .groupBy(*CAREER_KEY, "stretch")
        .agg(
            *(agg.alias(name) for name, agg in total_aggs.items()),
            F.expr("count_if(incidents = 0) AS streak"),
            F.expr("count_if(finish_position >= 0) AS placed"),
            F.expr(
                "sum(finish_position + 1D) FILTER (WHERE finish_position >= 0) AS places"
            ),
        )
    )
    return streak_groups.groupBy(*CAREER_KEY).agg(
        *(F.sum(name).alias(name) for name in total_aggs),
        F.expr("try_divide(sum(places), sum(placed)) AS avg_finish"),
        F.max("streak").alias("longest_clean_streak"),
    )


def identity_periods(races: DataFrame) -> DataFrame:
    """Collapse each driver's consecutive races with the same name and club into periods."""
    runs = collapse_runs(races, ["cust_id"], RACE_ORDER, ["display_name", "club_name"])
    return runs.withColumnsRenamed({"run_no": "period_no", "run_length": "races"})


def license_periods(races: DataFrame) -> DataFrame:
    """Collapse races into periods of unchanged post-race license level per driver and category."""
    licensed_races = races.dropna(subset=["license_category_id", "new_license_level"])
    runs = collapse_runs(
        licensed_races, CAREER_KEY, ("end_time", "subsession_id"), ["new_license_level"]
    )
    return runs.withColumnsRenamed(
        {
            "run_no": "period_no",
            "new_license_level": "license_level",
            "run_length": "races",
        }
    )


def retention(attendance: DataFrame) -> DataFrame:
    """Compute monthly retention, with drivers grouped into cohorts by first active month."""
    active_months = attendance.select(
        "cust_id", utc_month("start_time").alias("month")
    ).distinct()
    # In both windows, each partition has at most one row per month.
    cohorts = (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("cust_id"))
        )
        .withColumn(
            "months_since", F.months_between("month", "cohort_month").cast("bigint")
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_drivers"))
        .withColumn(
            "cohort_size",
            F.max("active_drivers").over(Window.partitionBy("cohort_month")),
        )
    )
    return cohorts.withColumn("retention", F.expr("active_drivers / cohort_size"))


def regional_totals(races: DataFrame) -> DataFrame:
    """Roll up drivers, starts, wins and incident rate by club, by country and overall."""
    driver_totals = races.groupBy("country_code", "club_name", "cust_id").agg(
        F.count("*").alias("starts"),
        F.expr("count_if(finish_position = 0) AS wins"),
        F.sum("incidents").alias("incidents"),
        F.count("incidents").alias("reported"),
    )
    # A rollup of empty input has no grand total row, so add a zero-valued placeholder to force one.
    placeholder_row = races.sparkSession.sql("SELECT 0L AS starts, 0L AS wins")
    grain_sql = "CASE grouping_id() WHEN 0 THEN 'club' WHEN 1 THEN 'country' ELSE 'all' END AS grain"
    totals = (
        driver_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("country_code", "club_name")
        .agg(
            F.expr(grain_sql),
            F.count_distinct("cust_id").alias("drivers"),
            F.sum("starts").alias("starts"),
            F.sum("wins").alias("wins"),
            F.expr("try_divide(sum(incidents), sum(reported)) AS incidents_per_start"),
        )
        .where("starts > 0 OR grain = 'all'")
    )
    return totals.select("grain", *totals.drop("grain").columns)


def driver_profiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return a driver dimension with exactly one row per driver.

    Unlike ``dim_drivers``, ratings ignore unrated sessions and a name or club change adds no row.
    """
    return build_profiles(
        *read_inputs(spark, inputs, "result_history", "session_headers")
    )


def driver_career_stats(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each driver's starts, wins, podiums, retirements, laps and incidents per category.

    A null incident count ends a clean streak. ``avg_finish`` is 1-based, so a win counts as 1.
    """
    outcome_columns = (
        "finish_position",
        "reason_out_id",
        "laps_complete",
        "laps_lead",
        "incidents",
    )
    return career_stats(
        read_races(spark, inputs, *outcome_columns, "license_category_id", "start_time")
    )


def driver_identity_periods(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the validity periods of each driver's name and club.

    Strings are compared exactly, and reverting to an earlier name or club starts a new period.
    """
    return identity_periods(
        read_races(spark, inputs, "display_name", "club_name", "start_time")
    )


def driver_license_periods(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the validity periods of each driver's license level per category.

    A level is valid from the end of the race that awarded it. Races with a null level are skipped.
    """
    columns = ("new_license_level", "license_category_id", "end_time")
    return license_periods(read_races(spark, inputs, *columns))


def driver_retention_cohorts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return how many drivers from each monthly cohort are active in subsequent months.

    Any session type counts as activity, and drivers who return after a gap are counted again.
    """
    return retention(read_attendance(spark, inputs, "start_time"))


def club_country_totals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return race totals per country and club, per country and overall.

    A driver who changed clubs is counted in each club, but only once in each higher-level total.
    """
    columns = ("country_code", "club_name", "finish_position", "incidents")
    return regional_totals(read_races(spark, inputs, *columns))
