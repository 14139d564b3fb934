"""Test reports on small inputs with hand-computed expected results."""

import json

from gridledger.plans.analytics.drivers import driver_license_periods
from gridledger.plans.analytics.equipment import catalog_presence
from gridledger.plans.analytics.schedules import season_weekly_turnout
from gridledger.plans.analytics.teams import team_records
from gridledger.plans.warehouse.audits import incomplete_classifications
from tests.support import (
    at,
    make_input_df,
    make_header_row,
    make_race_row,
    make_result_document,
    collect_sorted_tuples,
)


def make_inputs(spark, **rows_by_table):
    return {
        name: make_input_df(spark, name, rows) for name, rows in rows_by_table.items()
    }


def day(day_of_month):
    return at(f"2024-01-0{day_of_month}")


def test_catalog_presence_counts_missed_fetches_and_flags_removed_items(spark):
    fetch_days_by_car = {1: [1, 1, 2, 3, 4], 2: [1, 4], 3: [2, 3], None: [1]}
    cars = [
        {"car_id": car_id, "fetched_at": day(n)}
        for car_id, days in fetch_days_by_car.items()
        for n in days
    ]
    tracks = [{"track_id": 1, "fetched_at": day(2)}]
    inputs = make_inputs(spark, car_fetches=cars, track_fetches=tracks)
    assert collect_sorted_tuples(catalog_presence(spark, inputs)) == [
        ("cars", 1, day(1), day(4), 4, 0, True),
        ("cars", 2, day(1), day(4), 2, 2, True),
        ("cars", 3, day(2), day(3), 2, 0, False),
        ("tracks", 1, day(2), day(2), 1, 0, True),
    ]


def test_reports_missing_and_duplicate_positions_only_for_latest_solo_results(spark):
    positions_by_race = {1: [0, 1, 2, -1], 2: [0, 3], 3: [0, 1, 1], 4: [0, 0], 5: [4]}
    history = [
        make_race_row(race, driver, finish_position=position)
        for race, positions in positions_by_race.items()
        for driver, position in enumerate(positions, 1)
    ]
    history.append(make_race_row(4, 2, finish_position=1, loaddate=day(2)))
    history.append(make_race_row(5, 0, finish_position=0))
    actual_df = incomplete_classifications(
        spark, make_inputs(spark, result_history=history)
    )
    assert collect_sorted_tuples(actual_df) == [(2, 2, 2, 0), (3, 3, 0, 1)]


def test_team_records_use_latest_document_per_session(spark):
    def make_team_result(name, position, laps, driver_ids):
        outcome = {
            "display_name": name,
            "finish_position": position,
            "laps_complete": laps,
        }
        driver_results = [{"cust_id": driver} for driver in driver_ids]
        return outcome | {
            "team_id": -5,
            "incidents": 2,
            "driver_results": driver_results,
        }

    documents = [
        make_result_document(1, make_team_result("Old", 0, 10, [1, 9])),
        make_result_document(2, make_team_result("Old", 0, 20, [1, 2])),
        make_result_document(3, make_team_result("New", 3, None, [2, 3])),
        make_result_document(1, make_team_result("Old", 2, 11, [1])),
    ]
    files = [{"file_id": 1, "path": "results/a.json", "body": json.dumps(documents)}]
    actual_df = team_records(spark, make_inputs(spark, result_files=files))
    assert collect_sorted_tuples(actual_df) == [(-5, "New", 3, 1, 2, 31, 6, 3)]


def test_weekly_turnout_distinguishes_new_and_retained_drivers(spark):
    drivers_by_race = {1: [1, 2], 2: [1], 3: [1, 3], 4: [2, 3]}
    week_by_race = {1: 0, 2: 0, 3: 1, 4: 2}
    inputs = make_inputs(
        spark,
        result_history=[
            make_race_row(n, driver)
            for n in drivers_by_race
            for driver in drivers_by_race[n]
        ],
        session_headers=[
            make_header_row(n, day(n), season_id=8, race_week_num=week_by_race[n])
            for n in week_by_race
        ],
    )
    expected = [(8, 0, 3, 2, 2, 0), (8, 1, 2, 2, 1, 1), (8, 2, 2, 2, 0, 1)]
    assert collect_sorted_tuples(season_weekly_turnout(spark, inputs)) == expected


def test_license_period_ends_only_when_level_changes(spark):
    levels = dict(enumerate([4, None, 4, 5, 4], 1))
    inputs = make_inputs(
        spark,
        result_history=[
            make_race_row(n, 7, new_license_level=level) for n, level in levels.items()
        ],
        session_headers=[make_header_row(n, day(n), end_time=day(n)) for n in levels],
    )
    columns = ("period_no", "license_level", "races", "valid_from", "valid_to")
    assert collect_sorted_tuples(driver_license_periods(spark, inputs), *columns) == [
        (1, 4, 2, day(1), day(4)),
        (2, 5, 1, day(4), day(5)),
        (3, 4, 1, day(5), None),
    ]
