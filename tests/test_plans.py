"""Tests for the physical plan properties that queries need to scale to large inputs."""

import re

import pytest

from gridledger.operators import latest
from gridledger.operators.lookup import KeyFilter
from gridledger.plans import views
from gridledger.plans.analytics import laps, ratings
from gridledger.plans.ingest.documents import index_simsessions
from gridledger.plans.warehouse.reporting import get_current_results_with_sessions
from gridledger.plans.warehouse.versions import snapshot_as_of
from gridledger.sources.inputs import read_input
from gridledger.sources.scratch import stage
from tests.support import NO_AUTO_BROADCAST_SETTINGS, get_physical_plan, settings


@pytest.fixture(autouse=True)
def as_if_nothing_were_small(spark):
    with settings(spark, NO_AUTO_BROADCAST_SETTINGS):
        yield


@pytest.fixture
def history(spark, rough_dir):
    return read_input(spark, rough_dir, "result_history")


def steps(df):
    """Return the operator names in a DataFrame's physical plan, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_race_filter_is_pushed_down_and_later_columns_are_pruned(history):
    plan = get_physical_plan(views.get_race_results(history, "finish_position"))
    assert re.search(r"PushedFilters: .*EqualTo\(simsession_type,6\)", plan)
    assert "newi_rating" not in plan


def test_selecting_one_rating_shuffles_few_columns(history, monkeypatch):
    staged_plans = []
    monkeypatch.setattr(
        latest,
        "stage",
        lambda df: staged_plans.append(get_physical_plan(df)) or stage(df),
    )
    tiebreak_plan = steps(views.get_race_results(history, "newi_rating"))
    (column_count,) = re.findall(r"\) Exchange\nInput \[(\d+)\]", *staged_plans)
    assert int(column_count) <= 6
    assert tiebreak_plan.index("BroadcastHashJoin") < tiebreak_plan.index(
        "WindowGroupLimit"
    )


def test_current_results_applies_window_group_limit_before_shuffle(history):
    plan = steps(views.current_results(history))
    assert plan.index("WindowGroupLimit") < plan.index("Exchange")


def test_sorted_snapshot_uses_one_shuffle_and_one_sort(history):
    plan = steps(views.get_sorted_current_results(history))
    assert (plan.count("Exchange"), plan.count("Sort")) == (1, 1)


def test_results_with_sessions_shuffles_and_sorts_wide_rows_once(
    spark, rough_dir, history
):
    current_df = get_current_results_with_sessions(
        history, read_input(spark, rough_dir, "session_headers")
    )
    column_counts = map(
        int,
        re.findall(
            r"\) (?:Exchange|Sort)\nInput \[(\d+)\]", get_physical_plan(current_df)
        ),
    )
    assert sum(column_count > 20 for column_count in column_counts) == 2


def test_key_filter_skips_files_without_matching_sessions(spark, tmp_path):
    first_id = 50_000_000
    spark.range(first_id, first_id + 40_000, numPartitions=40).write.parquet(
        str(tmp_path / "held")
    )
    sessions_df = spark.range(first_id + 39_990, first_id + 40_010).union(
        spark.range(first_id, first_id + 1)
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        filtered_df = KeyFilter(sessions_df, ["id"]).apply(
            spark.read.parquet(str(tmp_path / "held"))
        )
        assert len(filtered_df.collect()) == 11
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2 * 1000


def test_read_input_does_not_modify_session_config(spark, rough_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.codegen.maxFields")
    original_conf = session.conf.getAll
    read_input(session, rough_dir, "result_history")
    assert session.conf.getAll == original_conf


def test_time_travel_shuffles_wide_rows_once(spark, rough_dir):
    assert steps(snapshot_as_of(spark, rough_dir)).count("Exchange") == 2


@pytest.mark.parametrize("query", [laps.lap_race_summary, laps.pit_stints])
def test_lap_reports_reuse_chart_selection_shuffle(spark, rough_dir, query):
    assert steps(query(spark, rough_dir)).count("Exchange") == 1


def test_leaderboard_avoids_single_partition_and_cross_joins(crowded_spark, rough_dir):
    plan = get_physical_plan(ratings.season_leaderboard(crowded_spark, rough_dir))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)


def test_json_is_parsed_in_jvm_with_unused_fields_pruned(spark, rough_dir):
    plan = get_physical_plan(
        index_simsessions(read_input(spark, rough_dir, "result_files"))
    )
    assert "team_id" in plan
    assert not re.search("newi_rating|Python", plan)


def test_only_narrow_scans_use_whole_stage_codegen(history):
    assert "ColumnarToRow" in steps(history.select("subsession_id", "cust_id"))
    assert "ColumnarToRow" not in steps(history)
