"""Propagation of corrections from amended and backfilled races to all downstream ratings.

The service amends a race, or delivers it late, without updating subsequent races, so those start
from a stale rating. A rating mismatch between consecutive races of a career is repaired if it has
one of two causes:

* ``amended``: a previous version of the earlier race had a different final rating;
* ``backfilled``: the earlier race was loaded later, and both have the same starting rating.

Any other mismatch indicates a race missing from the history, and its gain or loss is preserved.

A repair also changes the rating gains of later races. A higher-rated driver is expected to do
better, so the same finish earns them less and their opponents more. The service does not publish
its formula, so each official race keeps its reported gain, minus the mean reversion rate (*pull*)
times the difference between the driver's correction and the field's mean correction. The rate is
estimated from the history.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.racing import is_main_race, is_driver, is_rated
from gridledger.operators.decay import with_decayed_sum
from gridledger.operators.ordered import (
    group_total,
    group_and_order,
    row_number,
    previous,
    running_sum,
)
from gridledger.operators.skew import find_skewed_groups
from gridledger.plans.analytics.ratings import filter_rated_races
from gridledger.plans.views import (
    CAREER_KEY,
    RACE_ORDER,
    get_race_results,
    with_headers,
)
from gridledger.sources.inputs import Inputs, read_inputs
from gridledger.sources.scratch import cached, release_staged_tables, stage

# Convergence tolerance. Smaller rating changes are floating-point summation error.
NOISE = 1e-9

# Convergence is superlinear, so a few dozen iterations are usually enough.
MAX_PASSES = 1_000

# Target number of entrants per partition cached between iterations.
ENTRANTS_PER_TASK = 1_000_000

# Defaults for the mean reversion fit. Ratings outside this range are source data errors, and no
# rating system removes more than half of a driver's rating advantage in one race.
PLAUSIBLE_RATINGS = (0, 20_000)
MAX_PULL = 0.5

# A starting rating that matches no version of the previous race implies a missing race in between.
# The missing race is assumed to have started from the first rating delivered for the previous one.
_REPAIR = """CASE
    WHEN oldi_rating = before.newi_rating THEN NULL
    WHEN was_held THEN ('amended' AS cause, before.newi_rating - oldi_rating AS amount)
    WHEN oldi_rating = before.oldi_rating AND before.first_load > first_load
        THEN ('backfilled' AS cause, before.newi_rating - oldi_rating AS amount)
    WHEN before.newi_rating <> before.first_rating
        THEN ('amended' AS cause, before.newi_rating - before.first_rating AS amount)
    END"""


def _filter_rated_versions(history: DataFrame) -> DataFrame:
    return history.where(is_main_race() & is_driver() & is_rated())


def rated_races(history: DataFrame, headers: DataFrame) -> DataFrame:
    """Return current race results that have a session header and both an old and a new rating.

    Each row includes ``first_load`` and, if the result was reloaded later, ``first_rating``.
    """
    result_key = ["subsession_id", "cust_id"]
    first_rating = "min_by(newi_rating, (loaddate, newi_rating))"
    versions = _filter_rated_versions(history)
    first_loads = versions.groupBy(result_key).agg(
        F.min("loaddate").alias("first_load"),
        F.expr(
            f"if(min(loaddate) < max(loaddate), {first_rating}, NULL) AS first_rating"
        ),
    )
    current = get_race_results(history, "finish_position", "oldi_rating", "newi_rating")
    header_cols = ("license_category_id", "start_time", "official_session")
    enriched = with_headers(
        current.where(is_rated("oldi_rating")), headers, *header_cols
    )
    return filter_rated_races(enriched).join(first_loads, result_key)


def _with_repairs(races: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``repair``, the adjustment to each race's starting rating based on the previous race."""
    race_info = F.struct(
        "subsession_id", "oldi_rating", "newi_rating", "first_load", "first_rating"
    )
    lagged = (
        group_and_order(races, CAREER_KEY, RACE_ORDER)
        .add(before=previous(race_info))
        .rows()
        .withColumn("race_before", F.col("before.subsession_id"))
    )
    past_ratings = versions.selectExpr(
        "cust_id",
        "subsession_id AS race_before",
        "newi_rating AS oldi_rating",
        "true AS was_held",
    )
    joined = lagged.join(
        past_ratings.distinct(), ["cust_id", "race_before", "oldi_rating"], "left"
    )
    return joined.select(*races.columns, F.expr(_REPAIR).alias("repair"))


def fit_mean_reversion(
    races: DataFrame,
    rating_range: tuple[int, int] = PLAUSIBLE_RATINGS,
    max_pull: float = MAX_PULL,
) -> float:
    """Estimate the gain lost per rating point above the field, controlling for finish position.

    Uses a least-squares fit within official races and returns 0 if there is no such effect. Amended
    races are excluded because penalties do not follow the rating formula. Ratings outside
    ``rating_range`` are also excluded. The result is capped at ``max_pull``, which must be below 1.
    """
    in_range = [
        F.col(name).between(*rating_range) for name in ("oldi_rating", "newi_rating")
    ]
    covariance_pairs = {
        "lead_lead": ("oldi_rating", "oldi_rating"),
        "lead_gain": ("oldi_rating", "newi_rating - oldi_rating"),
        "place_lead": ("finish_position", "oldi_rating"),
        "place_gain": ("finish_position", "newi_rating - oldi_rating"),
        "place_place": ("finish_position", "finish_position"),
    }
    # Normalize finish position by field size so that large and small races can be pooled.
    cross_products = [
        F.expr(
            f"covar_pop({a}, {b}) * pow(count(*), {1 - name.count('place')}) AS {name}"
        )
        for name, (a, b) in covariance_pairs.items()
    ]
    sums = (
        races.where(
            F.expr("official_session AND finish_position >= 0")
            & in_range[0]
            & in_range[1]
        )
        .groupBy("subsession_id")
        .agg(
            *cross_products, F.expr("count_if(newi_rating <> first_rating) AS amended")
        )
        .where("amended = 0")
        .selectExpr(
            *(f"coalesce(sum({name}), 0) AS {name}" for name in covariance_pairs)
        )
        .first()
    )
    variance_product = sums.lead_lead * sums.place_place
    if math.isclose(variance_product, sums.place_lead**2):
        return 0.0
    numerator = sums.place_lead * sums.place_gain - sums.place_place * sums.lead_gain
    reversion = numerator / (variance_product - sums.place_lead**2)
    return max(0.0, min(reversion, max_pull))


def _replay_with_field_corrections(
    entrants: DataFrame, field_means: DataFrame, reversion: float
) -> DataFrame:
    """Add ``carried`` and ``knock_on``, given each race's mean correction in ``field``."""
    means = field_means.select("subsession_id", "field").hint("shuffle_hash")
    adjustment = reversion * (F.col("field") - F.col("repaired"))
    adjusted = entrants.join(means, "subsession_id").withColumn("push", adjustment)
    pre_race_correction = F.expr(f"repaired + (knock_on - push) / {1 - reversion!r}D")
    replayed = with_decayed_sum(
        adjusted.drop("field"), CAREER_KEY, "push", 1 - reversion, "knock_on"
    )
    return replayed.withColumn("carried", pre_race_correction)


def _update_field_corrections(replayed: DataFrame, field_means: DataFrame) -> DataFrame:
    """Update each race's mean correction, ``field``, if it has ``moved`` beyond the tolerance."""
    # Summation order alone can change a mean by this much, which matters for huge corrections.
    rounding_error = 2 * sys.float_info.epsilon * F.sum(F.abs("carried"))
    new_means = replayed.groupBy("subsession_id").agg(
        F.avg("carried").alias("mean"),
        F.greatest(rounding_error, F.lit(NOISE)).alias("noise"),
    )
    joined = new_means.join(
        field_means.drop("moved").hint("shuffle_hash"), "subsession_id"
    )
    return joined.selectExpr(
        "subsession_id",
        "abs(mean - field) > noise AS moved",
        "if(moved, mean, field) AS field",
    )


def _propagate_corrections(official: DataFrame, reversion: float) -> DataFrame:
    """Compute the corrections at each career ``step`` by fixed-point iteration.

    ``carried`` is the pre-race correction and ``knock_on`` is the cumulative change in gains.

    Replaying races sequentially would leave the cluster idle. Instead, each iteration replays all
    careers in parallel against the previous iteration's field means, propagating every correction
    one opponent further. Races depend only on earlier ones, so this converges to the same result as
    a chronological replay.

    The entrants never change and stay partitioned by race, so an iteration writes only one row per
    race. If any race is skewed, they are shuffled each iteration instead so the join can be split.
    """
    entrants = by_race = official.select(
        "subsession_id", *CAREER_KEY, "step", "steps", "repaired"
    )
    if not find_skewed_groups(entrants, ["subsession_id"]):
        parallelism = entrants.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            parallelism, math.ceil(entrants.count() / ENTRANTS_PER_TASK)
        )
        by_race = entrants.repartition(num_partitions, "subsession_id")
    with cached(by_race):
        means = stage(
            by_race.groupBy("subsession_id").agg(F.avg("repaired").alias("field"))
        )
        for _ in range(MAX_PASSES):
            replayed = _replay_with_field_corrections(by_race, means, reversion)
            previous_means, means = means, stage(
                _update_field_corrections(replayed, means)
            )
            release_staged_tables(previous_means)
            if means.where("moved").isEmpty():
                converged = _replay_with_field_corrections(entrants, means, reversion)
                return converged.select(*CAREER_KEY, "step", "carried", "knock_on")
    raise RuntimeError(f"the ratings still move after {MAX_PASSES} passes")


def replayed_ratings(
    history: DataFrame,
    headers: DataFrame,
    reversion: float | None = None,
    rating_range: tuple[int, int] = PLAUSIBLE_RATINGS,
    max_pull: float = MAX_PULL,
) -> DataFrame:
    """Return each rated race with its reported and replayed ratings, rounded to whole points.

    ``correction`` is the adjustment to the starting rating, and ``gain_correction`` is the
    adjustment to the race's gain. If the ``reversion`` rate is None, ``fit_mean_reversion``
    estimates it within the given limits. A rate of 0 preserves every reported gain.
    """
    races = stage(rated_races(history, headers))
    is_official = F.expr("int(official_session IS TRUE)")
    careers = stage(
        group_and_order(
            _with_repairs(races, _filter_rated_versions(history)),
            CAREER_KEY,
            RACE_ORDER,
        )
        .add(
            race_no=row_number(),
            repaired=running_sum(F.expr("coalesce(repair.amount, 0)")),
            step=running_sum(is_official),
            steps=group_total(is_official),
        )
        .rows()
    )
    reversion = (
        fit_mean_reversion(races, rating_range, max_pull)
        if reversion is None
        else reversion
    )
    if 1 - reversion < 1:
        corrections = _propagate_corrections(
            careers.where("official_session"), reversion
        )
        careers = careers.join(corrections, [*CAREER_KEY, "step"], "left")
    else:
        careers = careers.withColumns(
            {"carried": F.col("repaired"), "knock_on": F.lit(0)}
        )
    post_race_correction = "repaired + bigint(round(coalesce(knock_on, 0)))"
    pre_race_correction = (
        f"if(official_session, bigint(round(carried)), {post_race_correction})"
    )
    return careers.selectExpr(
        *CAREER_KEY,
        "race_no",
        "subsession_id",
        "start_time",
        "oldi_rating",
        "newi_rating",
        "repair.cause",
        f"{pre_race_correction} AS correction",
        f"{post_race_correction} - correction AS gain_correction",
        "oldi_rating + correction AS replayed_oldi_rating",
        f"newi_rating + {post_race_correction} AS replayed_newi_rating",
    )


def replay_ratings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Recompute all ratings with amendments and backfills propagated to later races.

    Returns one row per driver and rated race, with ``cause`` set where a repair begins. A repair
    decays over the driver's later races and propagates transitively to their opponents.
    """
    return replayed_ratings(
        *read_inputs(spark, inputs, "result_history", "session_headers")
    )
