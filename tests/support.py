"""Test helpers for building small inputs and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from gridledger.sources import folders
from gridledger.sources.inputs import INPUT_SCHEMAS

NO_AUTO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_RANGE_SETTINGS = {
    "spark.gridledger.rowsPerRange": "50",
    "spark.sql.shuffle.partitions": "2",
}


def at(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_race_row(session, driver, **overrides):
    """Build a history row for a driver's result in a main race."""
    key = {"subsession_id": session, "simsession_number": 0, "simsession_type": 6}
    return key | {"cust_id": driver, "loaddate": at("2024-01-01")} | overrides


def make_header_row(session, start, **overrides):
    """Build the header row for a 30-minute race that is published at its end time."""
    end = start + timedelta(minutes=30)
    times = {"start_time": start, "end_time": end, "published_at": end}
    return (
        {"subsession_id": session, "event_type": 5, "license_category_id": 1}
        | times
        | overrides
    )


def make_result_document(session, *entries):
    """Build a session's result document with the given main race entries."""
    race = {"simsession_number": 0, "simsession_type": 6, "results": list(entries)}
    return {"subsession_id": session, "session_results": [race]}


def make_arrow_table(name, rows):
    """Build an Arrow table with the named input's schema; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name]))


def make_input_df(spark, name, rows):
    """Build a DataFrame with the named input's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def append_input_file(data_dir, name, rows):
    """Append rows to the named input in ``data_dir`` as a new Parquet file."""
    folder = Path(data_dir) / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        folder / f"{len(list(folder.iterdir())):04d}.parquet",
    )


def records(df):
    """Collect a DataFrame as a list of dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def sort_rows(rows):
    """Sort tuples in ascending order, nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_tuples(df, *columns):
    """Collect the given columns of a DataFrame (all by default) as sorted tuples."""
    return sort_rows(
        tuple(row.values()) for row in records(df.select(*columns or ["*"]))
    )


def get_physical_plan(df):
    """Return a DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(data_dir, sql):
    """Run DuckDB SQL against the inputs in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(row):
    exact_values = [value for value in row.values() if not isinstance(value, float)]
    rounded_floats = [
        f"{value:.6g}" if isinstance(value, float) else "" for value in row.values()
    ]
    return repr(exact_values), rounded_floats


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return repr(left) == repr(right) or math.isclose(
            left, right, rel_tol=1e-9, abs_tol=1e-9
        )
    return left == right


def assert_same_rows(*results):
    """Assert two DataFrames or Arrow tables have the same columns and rows, ignoring row order."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in results
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sorted_results = (
        sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert not mismatched_columns, {
            name: (actual_row[name], expected_row[name]) for name in mismatched_columns
        }


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_at(owner, name, call=1):
    """Expect the block to be stopped by a made-up outage at a given call of ``owner.name``."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise OSError("made-up outage")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(owner, name, fail_on_nth_call)
        yield


@contextmanager
def separate_run():
    """Simulate a separate application run that has not created any folders yet."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "_claimed", set())
        yield
