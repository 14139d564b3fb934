"""Readers for the warehouse's raw inputs, each a Parquet file or directory under one data root."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridledger.functions.names import type_to_sql
from gridledger.schemas.catalogs import CAR_FETCH, TRACK_FETCH
from gridledger.schemas.results import LANDED_FILE, RESULT_BATCH, RESULT_HISTORY
from gridledger.schemas.seasons import FORECAST, SEASON_FETCH
from gridledger.schemas.sessions import LAP_CHART, LOG_EVENT, SESSION_HEADER

# A data directory path, or a mapping from input name to DataFrame.
Inputs = str | Mapping[str, DataFrame]

INPUT_SCHEMAS = {
    "result_history": RESULT_HISTORY,
    "result_batches": RESULT_BATCH,
    "result_files": LANDED_FILE,
    "session_headers": SESSION_HEADER,
    "lap_charts": LAP_CHART,
    "event_logs": LOG_EVENT,
    "season_docs": SEASON_FETCH,
    "weather_forecasts": FORECAST,
    "car_fetches": CAR_FETCH,
    "track_fetches": TRACK_FETCH,
}


def input_location(data_dir: str, name: str) -> str:
    """Return the path of the named input."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(
        f"SELECT inline(CAST(array() AS array<{type_to_sql(schema)}>)) LIMIT 0"
    )


def read_parquet(spark: SparkSession, schema: StructType, *locations: str) -> DataFrame:
    """Read only the ``schema`` columns, by name, from Parquet files, directories or globs."""
    return spark.read.schema(schema).parquet(*locations)


def read_input(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read the named input with its declared schema."""
    if isinstance(inputs, Mapping):
        return inputs[name]
    return read_parquet(spark, INPUT_SCHEMAS[name], input_location(inputs, name))


def read_inputs(spark: SparkSession, inputs: Inputs, *names: str) -> list[DataFrame]:
    """Read the named inputs in the given order."""
    return [read_input(spark, inputs, name) for name in names]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions.

    Inputs are so highly compressed that one split can take minutes to parse or validate. A
    DataFrame with enough partitions is returned unchanged, so large inputs are not shuffled.
    """
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )
