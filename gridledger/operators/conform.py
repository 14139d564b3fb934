"""Conform DataFrames to a schema by column name, with explicit handling of invalid values."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from gridledger.functions.clock import iso_date, iso_instant
from gridledger.functions.names import quoted, type_to_sql
from gridledger.schemas.types import BOOLEAN, DATE, SMALLINT, STRING, TIMESTAMP

# Spark has no unsigned byte type, so smallint is used instead and restricted to this range.
UNSIGNED_BYTE_RANGE = (0, 255)

_STRING_PARSERS = {DATE: iso_date, TIMESTAMP: iso_instant}
_NULL_DEFAULTS = {
    STRING: "''",
    BOOLEAN: "false",
    DATE: "date_from_unix_date(0)",
    TIMESTAMP: "timestamp_micros(0)",
}


def _safe_cast_sql(name: str, source: DataType, target: DataType) -> str:
    """Build SQL that casts the column to ``target``, yielding null for invalid values."""
    column = quoted(name)
    if type_to_sql(source) == type_to_sql(target):
        return column
    cast_sql = f"try_cast({column} AS {type_to_sql(target)})"
    if target == SMALLINT:
        low, high = UNSIGNED_BYTE_RANGE
        return f"CASE WHEN {cast_sql} BETWEEN {low} AND {high} THEN {cast_sql} END"
    return cast_sql


def conform_to_schema(
    df: DataFrame, schema: StructType, strict: bool = False
) -> DataFrame:
    """Select, order and cast the columns of ``df`` to match ``schema``.

    Extra columns are dropped and missing ones are filled with null. Strings are parsed as dates
    or timestamps only if they are ISO 8601. Values that cannot be cast become null, or fail the
    job if ``strict`` is set.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    casts: dict[str, Column] = {}
    for field in schema:
        name = field.name
        source = source_types.get(field.name)
        target = field.dataType
        if source is None:
            casts[name] = F.lit(None).cast(target)
        elif source == STRING and target in _STRING_PARSERS:
            casts[name] = _STRING_PARSERS[target](F.col(quoted(name)))
        elif type_to_sql(source) != type_to_sql(target):
            casts[name] = F.expr(_safe_cast_sql(name, source, target))
        if strict and source is not None and name in casts:
            cast_error = F.raise_error(
                f"a value of {name} does not fit {target.simpleString()}"
            )
            cast_failed = F.col(quoted(name)).isNotNull() & casts[name].isNull()
            casts[name] = F.when(cast_failed, cast_error).otherwise(casts[name])
    return (df.withColumns(casts) if casts else df).selectExpr(
        *map(quoted, schema.names)
    )


def fill_nulls_with_defaults(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Fill nulls with zero, false, an empty string or the Unix epoch, except in ``keep``."""

    def fill_sql(name: str, data_type: DataType) -> str:
        fill = _NULL_DEFAULTS.get(data_type, f"CAST(0 AS {type_to_sql(data_type)})")
        return (
            quoted(name)
            if name in keep
            else f"coalesce({quoted(name)}, {fill}) {quoted(name)}"
        )

    return df.selectExpr(*(fill_sql(field.name, field.dataType) for field in df.schema))


def find_schema_violations(df: DataFrame, schema: StructType) -> DataFrame:
    """Return rows in which a ``schema`` column is null or cannot be cast to its declared type.

    The offending columns are listed in two added arrays, ``null_columns`` and ``misfit_columns``.
    """

    def matching_columns_sql(conditions: dict[str, str]) -> str:
        # concat_ws and split support codegen, whereas an array filter would be interpreted.
        cases = "".join(
            f", if({check}, '{name}', NULL)" for name, check in conditions.items()
        )
        return f"array_remove(split(concat_ws(','{cases}), ','), '')"

    source_types = {field.name: field.dataType for field in df.schema}
    casts = {
        f.name: _safe_cast_sql(f.name, source_types[f.name], f.dataType) for f in schema
    }
    null_checks = {name: f"{quoted(name)} IS NULL" for name in schema.names}
    cast_checks = {
        name: f"{quoted(name)} IS NOT NULL AND ({cast_sql}) IS NULL"
        for name, cast_sql in casts.items()
        if cast_sql != quoted(name)
    }
    violation_checks = ", ".join(f"({cast_sql}) IS NULL" for cast_sql in casts.values())
    return df.where(f"array_contains(array({violation_checks}), true)").selectExpr(
        "*",
        f"{matching_columns_sql(null_checks)} AS null_columns",
        f"{matching_columns_sql(cast_checks)} AS misfit_columns",
    )
