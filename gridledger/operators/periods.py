"""Time windows and hourly periods. All are half-open, so adjacent intervals never overlap."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.clock import (
    EPOCH,
    HOUR,
    hour_start,
    to_microseconds,
    period_label,
)


def filter_time_range(
    df: DataFrame, time_col: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return rows with ``start <= time_col < end``. A None bound leaves that side unbounded."""
    if start is not None:
        df = df.where(F.col(time_col) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(time_col) < F.lit(end))
    return df


def with_period(df: DataFrame, time_col: str, origin: datetime = EPOCH) -> DataFrame:
    """Add ``period``, the label of the hour containing ``time_col``, aligned to ``origin``."""
    return df.withColumn("period", period_label(hour_start(time_col, origin)))


def count_hours(start: datetime, end: datetime) -> int:
    """Count the whole hours from ``start`` to ``end``, or return 0 if the range is reversed."""
    return max((end - start) // HOUR, 0)


def hour_periods(spark: SparkSession, start: datetime, end: datetime) -> DataFrame:
    """Return one row per whole hour from ``start`` to ``end``. ``run_order`` 1 is the latest."""
    hours = count_hours(start, end)
    start_us = to_microseconds(start - EPOCH)
    step_us = to_microseconds(HOUR)
    periods = spark.range(hours).selectExpr(
        f"timestamp_micros({start_us} + id * {step_us}) AS period_start",
        f"timestamp_micros({start_us} + (id + 1) * {step_us}) AS period_end",
        f"{hours} - id AS run_order",
    )
    return periods.withColumn("period", period_label("period_start"))
