"""Shared views over the result history, used as the input to most jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridledger.functions.racing import is_main_race, is_driver
from gridledger.operators.latest import current_versions
from gridledger.operators.layout import sorted_current_versions
from gridledger.operators.nested import nest_columns
from gridledger.schemas.results import RESULT_GROUPS, RESULT_HISTORY, RESULT_KEY
from gridledger.sources.inputs import Inputs, read_input

# A driver has a separate career and rating in each license category.
CAREER_KEY = ("cust_id", "license_category_id")
RACE_ORDER = ("start_time", "subsession_id")

# Default cutoff timestamp for jobs that split data by time.
MID_2024 = "2024-07-01 00:00:00+00:00"


def deduplicate_headers(headers: DataFrame, *columns: str) -> DataFrame:
    """Return one row per session with ``columns``; repeated source headers are exact duplicates."""
    return headers.select("subsession_id", *columns).distinct()


def with_headers(
    df: DataFrame, headers: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join session header ``columns`` onto ``df``. An inner join drops rows without a header."""
    return df.join(deduplicate_headers(headers, *columns), "subsession_id", how)


def current_results(
    history: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest version of each result, limited to its key and ``columns`` if given."""
    return current_versions(history, RESULT_KEY, "loaddate", columns)


def get_sorted_current_results(history: DataFrame) -> DataFrame:
    """Return the latest version of each result with all columns, sorted by key for writing."""
    return sorted_current_versions(history, RESULT_KEY, "loaddate")


def get_race_results(history: DataFrame, *columns: str) -> DataFrame:
    """Return the session id, driver id and ``columns`` of drivers' current main race results."""
    races = current_results(history.where(is_main_race()).where(is_driver()), columns)
    return races.drop("simsession_number", "simsession_type")


def get_attendance(history: DataFrame, headers: DataFrame, *columns: str) -> DataFrame:
    """Return a row for every version of each driver result, with session header ``columns``."""
    entries = history.where(is_driver()).select("subsession_id", "cust_id")
    return with_headers(entries, headers, *columns)


def read_races(spark: SparkSession, inputs: Inputs, *columns: str) -> DataFrame:
    """Apply ``get_race_results`` to the inputs, adding any requested header columns.

    Requesting a header column drops sessions without a header. If the inputs include the published
    serving table and it has those header columns, it is read instead to avoid shuffling the
    history and joining the headers.
    """
    result_cols = [name for name in columns if name in RESULT_HISTORY.names]
    header_cols = [name for name in columns if name not in result_cols]
    serving_df = inputs.get("serve_results") if isinstance(inputs, Mapping) else None
    if (
        serving_df is not None
        and header_cols
        and set(header_cols) <= set(serving_df.columns)
    ):
        races = serving_df.where(is_main_race() & is_driver())
        return races.select("subsession_id", "cust_id", *result_cols, *header_cols)

    races = get_race_results(read_input(spark, inputs, "result_history"), *result_cols)
    if not header_cols:
        return races
    return with_headers(
        races, read_input(spark, inputs, "session_headers"), *header_cols
    )


def read_attendance(spark: SparkSession, inputs: Inputs, *columns: str) -> DataFrame:
    """Read the result history and session headers and apply ``get_attendance``."""
    history = read_input(spark, inputs, "result_history")
    return get_attendance(
        history, read_input(spark, inputs, "session_headers"), *columns
    )


def nest_result_columns(results: DataFrame) -> DataFrame:
    """Group related result columns into structs."""
    return nest_columns(results, RESULT_GROUPS)
