"""Expire old versions of the reporting tables to keep storage bounded across publishes.

Each table's pointer records when a version was replaced, so a publish needs no other state from
earlier runs. An application deletes only the expired versions that it wrote. Versions written by
other applications are left to the storage owner, who can list them with the ``expired`` job.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.clock import as_instant
from gridledger.plans.views import MID_2024
from gridledger.plans.warehouse.reporting import (
    REPORTING_TABLES,
    publish_reporting_tables,
)
from gridledger.schemas.types import BIGINT, STRING, record
from gridledger.session import run_concurrently
from gridledger.sources.inputs import Inputs, read_inputs
from gridledger.sources.warehouse import Warehouse

_REPORT_SCHEMA = record(
    run=BIGINT,
    table_name=STRING,
    live_rows=BIGINT,
    stored_rows=BIGINT,
    freed_rows=BIGINT,
)


class StorageStats(NamedTuple):
    """Row counts from a table's files after old versions are expired."""

    table_name: str
    live_rows: int
    stored_rows: int
    freed_rows: int


def expire_table(warehouse: Warehouse, name: str, grace: timedelta) -> StorageStats:
    """Delete the versions of a published table that were replaced at least ``grace`` ago."""
    table = warehouse.table(name)
    count_before = table.stored_rows()
    table.expire(grace)
    count_after = table.stored_rows()
    return StorageStats(
        name, table.read().count(), count_after, count_before - count_after
    )


def publish_and_expire(
    root: str, history: DataFrame, headers: DataFrame, grace: timedelta
) -> list[StorageStats]:
    """Publish the reporting tables to the warehouse at ``root``, then delete expired versions.

    ``grace`` gives readers of a replaced version time to finish. The previous version of the
    snapshot is retained.
    """
    warehouse = Warehouse(history.sparkSession, root, keep_replaced=True)
    publish_reporting_tables(warehouse, headers, history)
    expiry_tasks = (
        partial(expire_table, warehouse, name, grace) for name in REPORTING_TABLES
    )
    return run_concurrently(warehouse.spark, *expiry_tasks)


def expire_replaced_tables(
    spark: SparkSession,
    inputs: Inputs,
    grace_seconds: int = 0,
    first_until: str = "2024-01-01 00:00:00+00:00",
    second_until: str = MID_2024,
) -> DataFrame:
    """Return live, stored and freed row counts per reporting table for three publish runs.

    The first two runs use the history loaded before ``first_until`` and ``second_until``,
    respectively. The third uses the full history.
    """
    history, headers = read_inputs(spark, inputs, "result_history", "session_headers")
    cutoffs = map(as_instant, (first_until, second_until))
    histories = [
        *(history.where(F.col("loaddate") < cutoff) for cutoff in cutoffs),
        history,
    ]
    root = Warehouse(spark).root
    grace = timedelta(seconds=grace_seconds)
    report_rows = [
        (run, *stats)
        for run, run_history in enumerate(histories, 1)
        for stats in publish_and_expire(root, run_history, headers, grace)
    ]
    return spark.createDataFrame(report_rows, _REPORT_SCHEMA)
