"""End-to-end tests of the warehouse CLI, from adopting an existing history to running reports."""

import pytest

from gridledger.cli import main
from gridledger.plans.analytics.ratings_sql import RATING_HISTOGRAM
from gridledger.plans.warehouse.reporting_sql import REFRESH_REPORTING_TABLES
from gridledger.queries import all_queries
from gridledger.sources.inputs import input_location
from tests.support import assert_same_rows, run_sql, separate_run

RUN_TIME = "2025-01-06 00:00:00+00:00"


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def run(spark, warehouse, data_dir, capsys):
    def run_command(*args):
        with separate_run():
            main(["--data", data_dir, "--warehouse", warehouse.root, *args], spark)
        return capsys.readouterr().out

    return run_command


def test_results_are_refreshed_rolled_back_and_queried(run, warehouse, data_dir):
    run("adopt-history", input_location(data_dir, "result_history"))
    run("hourly", "--now", "2020-01-01 00:00:00+00:00", "--hours", "2")
    run("--publish-as", "bands", "query", "rating_histogram")
    assert_same_rows(
        warehouse.table("bands").read(), run_sql(data_dir, RATING_HISTOGRAM)
    )

    count_sql = "SELECT count(*) FROM results_snapshot"
    output_before_refresh = run("sql", count_sql)
    landing_dir = input_location(data_dir, "result_files")
    run("--publish-as", "totals", "refresh", landing_dir, "--run-time", RUN_TIME)
    assert_same_rows(
        warehouse.table("totals").read(), run_sql(data_dir, REFRESH_REPORTING_TABLES)
    )
    assert run("sql", count_sql) != output_before_refresh
    run("roll-back", "results_snapshot")
    assert run("sql", count_sql) == output_before_refresh

    replaced_tables = {
        location.split("/")[-2] for location in run("unused").splitlines()
    }
    assert replaced_tables == {
        "dim_drivers",
        "fetches",
        "rating_distribution",
        "serve_results",
    }

    with pytest.raises(FileExistsError):
        run("adopt-history", input_location(data_dir, "result_history"))


def test_jobs_populate_empty_warehouse(run, warehouse, data_dir):
    run("backfill", "2024-12-01 00:00:00+00:00", "2024-12-08 00:00:00+00:00")
    for job in (
        "repair",
        "follow-batches",
        "follow-activity",
        "catalogs",
        "details",
        "compact",
    ):
        run(job)
    for job in ("triage", "split", "follow-files", "ingest"):
        run(job, input_location(data_dir, "result_files"))
    assert "history_covered" in run("drivers")

    views = warehouse.register_views()
    for view in (
        "results_history",
        "cars_history",
        "sittings",
        "laps",
        "archived_result_files",
    ):
        assert view in views
        assert not warehouse.spark.table(view).isEmpty()


def test_query_accepts_parameters_and_runs_without_warehouse(spark, data_dir, capsys):
    main(
        ["--data", data_dir, "query", "snapshot_as_of", "--as-of", "2000-01-01T00:00Z"],
        spark,
    )
    (header,) = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert header.endswith("|superseded|")


def test_job_requires_warehouse_option(capsys):
    with pytest.raises(SystemExit):
        main(["compact"])
    assert "--warehouse is required" in capsys.readouterr().err


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert [name for name in all_queries() if name not in help_text] == []
