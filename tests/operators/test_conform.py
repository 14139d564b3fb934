"""Tests for conforming DataFrames to a declared schema."""

from datetime import date

import pytest

from gridledger.operators.conform import (
    conform_to_schema,
    fill_nulls_with_defaults,
    find_schema_violations,
)
from gridledger.schemas.types import DATE, INT, SMALLINT, STRING, TIMESTAMP, record
from tests.support import at, collect_sorted_tuples

NARROW_SCHEMA = record(laps=INT, change=SMALLINT)


@pytest.fixture
def wide(spark):
    rows = [(1, 255, 2**31 - 1), (2, 256, 2**31), (3, -1, None)]
    return spark.createDataFrame(rows, "id int, change bigint, laps bigint")


def test_columns_are_resolved_by_name(spark):
    df = spark.createDataFrame(
        [("x", "2024-02-29", 7)], "extra string, opens string, id bigint"
    )
    conformed_df = conform_to_schema(df, record(id=INT, name=STRING, opens=DATE))
    assert conformed_df.dtypes == [("id", "int"), ("name", "string"), ("opens", "date")]
    assert collect_sorted_tuples(conformed_df) == [(7, None, date(2024, 2, 29))]


def test_out_of_range_values_become_null(wide):
    assert collect_sorted_tuples(conform_to_schema(wide, NARROW_SCHEMA)) == [
        (None, None),
        (None, None),
        (2**31 - 1, 255),
    ]


def test_strict_mode_raises_on_out_of_range_value(wide):
    assert collect_sorted_tuples(
        conform_to_schema(wide.where("id = 1"), NARROW_SCHEMA, strict=True)
    ) == [(2**31 - 1, 255)]
    with pytest.raises(Exception, match="a value of change does not fit smallint"):
        conform_to_schema(wide.where("id = 3"), NARROW_SCHEMA, strict=True).collect()


def test_fills_nulls_with_type_defaults_except_in_excluded_columns(spark):
    nulls_df = conform_to_schema(
        spark.range(1), record(key=INT, laps=INT, name=STRING, seen=TIMESTAMP)
    )
    assert collect_sorted_tuples(fill_nulls_with_defaults(nulls_df, keep=["key"])) == [
        (None, 0, "", at("1970-01-01"))
    ]


def test_schema_violations_list_invalid_columns(wide):
    assert collect_sorted_tuples(
        find_schema_violations(wide, NARROW_SCHEMA),
        "id",
        "null_columns",
        "misfit_columns",
    ) == [
        (2, [], ["laps", "change"]),
        (3, ["laps"], ["change"]),
    ]
