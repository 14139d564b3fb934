"""Tests for column expressions, run with a non-UTC session time zone."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gridledger.functions import clock
from gridledger.functions.keys import surrogate_key
from gridledger.functions.racing import rating_band
from tests.support import at, records


def evaluate_expression(spark, data_type, values, expression):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row["result"] for row in records(df.select(expression.alias("result")))]


def test_as_instant_requires_utc_offset():
    assert clock.as_instant("2024-12-01 02:00:00+02:00") == at("2024-12-01")
    with pytest.raises(ValueError, match="offset"):
        clock.as_instant("2024-12-01 00:00:00")


def test_floor_and_ceil_to_hour_round_only_partial_hours():
    assert clock.floor_to_hour(at("2024-01-01 10:59")) == at("2024-01-01 10:00")
    assert clock.ceil_to_hour(at("2024-01-01 10:01")) == at("2024-01-01 11:00")
    assert clock.floor_to_hour(at("2024-01-01")) == clock.ceil_to_hour(at("2024-01-01"))


def test_hour_day_and_month_truncation_uses_utc(spark):
    timestamps = [at("2024-01-31 23:59:59.999999"), at("1969-12-31 23:30")]
    parts = F.struct(
        clock.period_label(clock.hour_start("value")).alias("hour"),
        clock.utc_date("value").alias("day"),
        clock.utc_month("value").alias("month"),
    )
    assert evaluate_expression(spark, "timestamp", timestamps, parts) == [
        {
            "hour": "2024-01-31_23-00-00",
            "day": date(2024, 1, 31),
            "month": date(2024, 1, 1),
        },
        {
            "hour": "1969-12-31_23-00-00",
            "day": date(1969, 12, 31),
            "month": date(1969, 12, 1),
        },
    ]


def test_floor_div_is_exact_beyond_double_precision(spark):
    numbers = [2**62 + 1, -(2**62) - 1, -1, 0]
    quotients = evaluate_expression(
        spark, "bigint", numbers, clock.floor_div(F.col("value"), 3)
    )
    assert quotients == [number // 3 for number in numbers]


def test_iso_date_parses_only_valid_iso_dates(spark):
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024",
        "tbd",
        "",
        None,
    ]
    dates = evaluate_expression(
        spark, "string", date_strings, clock.iso_date(F.col("value"))
    )
    assert dates == [date(2024, 2, 29), *[None] * 7]


def test_iso_instant_preserves_fractional_seconds_and_defaults_to_utc(spark):
    expected = {
        "2024-05-01T10:00:00.123Z": at("2024-05-01 10:00:00.123"),
        "2024-05-01T12:00:00+02:00": at("2024-05-01 10:00"),
        "2024-05-01T10:00Z": at("2024-05-01 10:00"),
        "2024-05-01T10:00:00": at("2024-05-01 10:00"),
        "2024-05-01T25:00:00Z": None,
        "now": None,
    }
    timestamps = evaluate_expression(
        spark, "string", expected, clock.iso_instant(F.col("value"))
    )
    assert timestamps == list(expected.values())


def test_rating_bands_round_down(spark):
    bands = evaluate_expression(
        spark, "bigint", [0, 49, 50, -1, -51, None], rating_band("value")
    )
    assert bands == [0, 0, 50, -50, -100, None]


def test_surrogate_keys_are_unique_and_non_null(spark):
    parts = [None, -1, 0, 1, 2**16, 2**47, 2**63 - 1]
    pairs = [(major, minor) for major in parts for minor in parts]
    key_expr = surrogate_key("value.major", "value.minor")
    keys = evaluate_expression(
        spark, "struct<major:bigint,minor:bigint>", pairs, key_expr
    )
    assert None not in keys
    assert len(set(keys)) == len(pairs)
    assert keys[pairs.index((1, 1))] == 65_537
