"""Shared fixtures: a single Spark application for all tests and the input data directories."""

import os
from pathlib import Path

import pytest

from gridledger.operators.pairs import TILE_SETTING
from gridledger.operators.skew import GROUP_LIMIT_SETTING
from gridledger.session import build_session
from gridledger.sources.tables import Table
from gridledger.sources.warehouse import Warehouse
from tests.rough_data import EdgeCaseDataGenerator, write_empty_inputs


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with a half-hour offset and DST to expose any logic that does not use UTC.
    spark_conf = {
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """Return a session that treats groups of more than three rows as skewed."""
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, "3")
    session.conf.set(TILE_SETTING, "3")
    return session


@pytest.fixture(params=["spark", "crowded_spark"])
def either_spark(request):
    """Run a test on both the default and the skew-handling code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    return EdgeCaseDataGenerator(seed=1).write(tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def untuned_warehouse(spark, tmp_path):
    """Return a warehouse whose session uses Spark's default codegen limits."""
    session = spark.newSession()
    session.conf.unset("spark.sql.codegen.maxFields")
    session.conf.unset("spark.sql.codegen.hugeMethodLimit")
    return Warehouse(session, tmp_path / "warehouse")


@pytest.fixture
def method_limits(monkeypatch):
    """Record the codegen ``hugeMethodLimit`` values in effect when tables are written."""
    original_build, limits = Table.build, set()

    def build_spy(table, df, *args, **kwargs):
        limits.add(int(df.sparkSession.conf.get("spark.sql.codegen.hugeMethodLimit")))
        return original_build(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "build", build_spy)
    return limits
