"""Test rating replay against synthetic driver histories with known correct ratings."""

import random
from datetime import timedelta
from statistics import fmean

import pytest

from gridledger.plans.analytics import corrections
from gridledger.plans.analytics.corrections import (
    fit_mean_reversion,
    rated_races,
    replayed_ratings,
)
from gridledger.sources.scratch import stage
from tests.support import (
    at,
    make_input_df,
    make_header_row,
    make_race_row,
    collect_sorted_tuples,
)

LATER = at("2024-06-01")


def make_rated_row(subsession_id, old_rating, new_rating, driver=7, **overrides):
    return make_race_row(
        subsession_id,
        driver,
        oldi_rating=old_rating,
        newi_rating=new_rating,
        **overrides
    )


def run_rating_replay(spark, history):
    # IDs decrease over time, so the replay must order races by start time rather than ID.
    headers = [
        make_header_row(-n, at("2023-01-01") + timedelta(days=n)) for n in range(60)
    ]
    history = [row | {"subsession_id": -row["subsession_id"]} for row in history]
    return replayed_ratings(
        make_input_df(spark, "result_history", history),
        make_input_df(spark, "session_headers", headers * 2),
    )


def generate_career(driver, num_races, rng):
    """Return a driver's source result rows and the expected rating after each delivered race."""
    history, expected = [], []
    reported_rating = true_rating = 1350
    for race in range(num_races):
        gain = rng.choice([-40, 30, 70])
        scenario = (
            rng.choice(["amended", "backfilled", "lost"]) if race % 2 else "plain"
        )
        row = make_rated_row(race, reported_rating, reported_rating + gain, driver)
        true_rating += gain
        if scenario == "backfilled":
            history.append(row | {"loaddate": LATER})
        else:
            reported_rating += gain
        if scenario == "amended":
            true_rating -= 3
            history += [
                row,
                row | {"newi_rating": reported_rating - 3, "loaddate": LATER},
            ]
        if scenario == "plain":
            history += [row, row]
        if scenario != "lost":
            expected.append((driver, len(expected) + 1, true_rating))
    return history, expected


def test_replay_recovers_true_ratings(either_spark):
    rng = random.Random(1)
    careers = [
        generate_career(driver, num_races, rng)
        for driver, num_races in [(1, 60), (2, 9), (3, 1)]
    ]
    replayed_df = run_rating_replay(
        either_spark, [row for history, _ in careers for row in history]
    )
    expected = [row for _, ratings in careers for row in ratings]
    assert (
        collect_sorted_tuples(replayed_df, "cust_id", "race_no", "replayed_newi_rating")
        == expected
    )


def test_amendment_propagates_across_missing_race_and_is_applied_once(spark):
    history = [
        make_rated_row(1, 1350, 1400),
        make_rated_row(1, 1350, 1390, loaddate=LATER),
        make_rated_row(3, 1450, 1500),
        make_rated_row(3, 1450, 1505, loaddate=LATER),
        make_rated_row(4, 1505, 1600),
    ]
    assert collect_sorted_tuples(
        run_rating_replay(spark, history), "race_no", "cause", "correction"
    ) == [
        (1, None, 0),
        (2, "amended", -10),
        (3, None, -10),
    ]


def test_replay_excludes_team_practice_unrated_and_headerless_results(spark):
    history = [
        make_rated_row(1, 1350, 1400),
        make_rated_row(2, -1, -1),
        make_rated_row(3, None, 1),
        make_rated_row(4, 1400, 1, simsession_type=3),
        make_rated_row(5, 1400, 1, driver=0),
        make_rated_row(99, 1400, 1),
        make_rated_row(6, 1400, 1410),
    ]
    actual = collect_sorted_tuples(
        run_rating_replay(spark, history), "race_no", "replayed_newi_rating"
    )
    assert actual == [(1, 1400), (2, 1410)]


def generate_league(mean_reversion, penalties, penalty=90):
    """Return the history, headers and sequentially computed expected ratings for 80 races.

    Winners of the races in ``penalties`` are penalized retroactively, after later races were rated.
    """
    rng = random.Random(2)
    reported_ratings = {driver: rng.randrange(1000, 2500) for driver in range(1, 13)}
    driver_corrections = dict.fromkeys(reported_ratings, 0.0)
    history, headers, expected = [], [], {}
    for race in range(80):
        is_official = race % 7 != 0
        start_time = at("2023-01-01") + timedelta(days=race)
        headers.append(
            make_header_row(-race, start_time, official_session=is_official or None)
        )
        entrants = rng.sample(sorted(reported_ratings), rng.randint(1, 6))
        mean_rating = fmean(reported_ratings[driver] for driver in entrants)
        mean_correction = fmean(driver_corrections[driver] for driver in entrants)
        for position, driver in enumerate(entrants):
            old_rating = reported_ratings[driver]
            if is_official:
                base_gain = 160 * (0.5 - (position + 0.5) / len(entrants))
                reported_ratings[driver] += round(
                    base_gain - mean_reversion * (old_rating - mean_rating)
                )
                driver_corrections[driver] -= mean_reversion * (
                    driver_corrections[driver] - mean_correction
                )
            history.append(
                make_rated_row(
                    -race,
                    old_rating,
                    reported_ratings[driver],
                    driver,
                    finish_position=position,
                )
            )
            if position == 0 and race in penalties:
                amendment = {
                    "newi_rating": reported_ratings[driver] - penalty,
                    "loaddate": LATER,
                }
                history.append(history[-1] | amendment)
                driver_corrections[driver] -= penalty
            expected[-race, driver] = (
                reported_ratings[driver] + driver_corrections[driver]
            )
    return history, headers, expected


def test_penalty_propagation_to_later_opponents_matches_sequential_replay(either_spark):
    history, headers, expected = generate_league(0.4, penalties={3, 14, 40})
    replayed_df = replayed_ratings(
        make_input_df(either_spark, "result_history", history),
        make_input_df(either_spark, "session_headers", headers),
    )
    actual = collect_sorted_tuples(
        replayed_df, "subsession_id", "cust_id", "replayed_newi_rating"
    )
    assert {(race, driver): rating for race, driver, rating in actual} == pytest.approx(
        expected, abs=1
    )
    assert (
        len(
            set(
                collect_sorted_tuples(
                    replayed_df.where("gain_correction <> 0"), "cust_id"
                )
            )
        )
        == 12
    )


@pytest.mark.parametrize("pull", [0.0005, 0.37])
def test_replay_is_exact_with_explicit_mean_reversion(spark, monkeypatch, pull):
    history, headers, expected = generate_league(
        pull, penalties={3, 14, 40}, penalty=701
    )
    input_dfs = make_input_df(spark, "result_history", history), make_input_df(
        spark, "session_headers", headers
    )
    replayed_df = replayed_ratings(*input_dfs, pull)
    actual = collect_sorted_tuples(
        replayed_df, "subsession_id", "cust_id", "replayed_newi_rating"
    )
    assert actual == sorted((*key, round(rating)) for key, rating in expected.items())
    assert not replayed_df.where("gain_correction <> 0").isEmpty()

    monkeypatch.setattr(corrections, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="still move"):
        replayed_ratings(*input_dfs, pull)


@pytest.mark.parametrize("pull", [0, 0.0005, 0.05])
def test_fits_mean_reversion_from_reported_gains(spark, pull):
    history, headers, _ = generate_league(pull, penalties=())
    history.append(make_rated_row(-1, 1500, 2**40, driver=99, finish_position=0))
    races_df = rated_races(
        make_input_df(spark, "result_history", history),
        make_input_df(spark, "session_headers", headers),
    )
    assert fit_mean_reversion(races_df) == pytest.approx(pull, abs=0.001)
    assert fit_mean_reversion(races_df, max_pull=1e-5) == pytest.approx(
        min(pull, 1e-5), abs=1e-5
    )
    assert fit_mean_reversion(races_df) > 0 or not pull


def test_each_iteration_stages_one_row_per_race_and_large_corrections_converge(
    spark, monkeypatch
):
    history, headers, expected = generate_league(
        0.01, penalties={3, 14, 40}, penalty=-(2**40)
    )
    row_counts = []

    def stage_spy(df):
        staged_df = stage(df)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(corrections, "stage", stage_spy)
    input_dfs = make_input_df(spark, "result_history", history), make_input_df(
        spark, "session_headers", headers
    )
    replayed_df = replayed_ratings(*input_dfs, 0.01)
    actual = collect_sorted_tuples(
        replayed_df, "subsession_id", "cust_id", "replayed_newi_rating"
    )
    assert {(race, driver): rating for race, driver, rating in actual} == pytest.approx(
        expected, abs=0.51
    )
    assert set(row_counts[2:]) == {
        sum(bool(header["official_session"]) for header in headers)
    }
