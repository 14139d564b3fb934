"""Every query against the SQL that states its result, on ordinary, awkward and empty inputs.

A query's SQL is the constant of the same name in the ``_sql`` module beside it. The ``crowded``
cases lower the size limits so far that the awkward inputs take the routes meant for hot keys.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from gridledger.queries import all_queries
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()


def get_reference_sql(query):
    module = f"{query.__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), query.__name__.upper(), None
    )


QUERIES_WITH_REFERENCE_SQL = [
    name for name, query in QUERIES.items() if get_reference_sql(query)
]
QUERIES_WITH_SKEW_HANDLING = """
    backfill_gaps car_spec_periods catalog_presence compact_history driver_career_stats
    driver_identity_periods driver_license_periods driver_rating_timeline events_by_lap head_to_head
    load_event_logs load_latency pairwise_driver_strength race_field_strength
    races_with_catalog_as_of rating_distribution result_amendments result_version_intervals
    results_snapshot schedule_changes season_leaderboard season_standings serve_results
    stream_driver_sittings track_record_progression
""".split()
CASES = [
    (name, kind)
    for kind in ("sample", "rough", "empty")
    for name in QUERIES_WITH_REFERENCE_SQL
]
CASES += [(name, "crowded") for name in QUERIES_WITH_SKEW_HANDLING]


@pytest.fixture(scope="module")
def outcomes(request, spark, crowded_spark, data_root, rough_dir, empty_dir):
    """The selected cases, run a few at a time because each one keeps few cores busy."""
    setups = {
        "sample": (spark, str(data_root / "sf0.01")),
        "rough": (spark, rough_dir),
        "crowded": (crowded_spark, rough_dir),
        "empty": (spark, empty_dir),
    }

    def run(name, kind):
        session, data_dir = setups[kind]
        query = QUERIES[name]
        return query(session, data_dir).toArrow(), run_sql(
            data_dir, get_reference_sql(query)
        )

    selected = [
        (item.callspec.params["name"], item.callspec.params["kind"])
        for item in request.session.items
        if item.originalname == test_query_returns_what_its_sql_states.__name__
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run, *case) for case in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "kind"), CASES)
def test_query_returns_what_its_sql_states(outcomes, name, kind):
    found, expected = outcomes[name, kind].result()
    assert_same_rows(found, expected)
    assert found.num_rows or kind == "empty"


def test_only_estimates_and_models_go_without_sql():
    assert set(QUERIES) - set(QUERIES_WITH_REFERENCE_SQL) == {
        "approx_active_drivers",
        "approx_category_overlap",
        "approx_lap_time_quantiles",
        "approx_rating_cutoffs",
        "catalog_changes",
        "driver_segments",
        "predict_driver_lapse",
        "predict_finish_position",
        "predict_retirement",
        "recommend_series",
        "replay_ratings",
        "version_schedules",
    }
