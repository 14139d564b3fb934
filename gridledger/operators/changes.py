"""Column-level change detection between consecutive snapshots of a record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from gridledger.functions.names import listed, quoted
from gridledger.operators.ordered import group_and_order, previous
from gridledger.schemas.types import DOUBLE, TIMESTAMP, drop_fields

_TO_STRING_SQL = {
    DOUBLE: "nvl2({0}, format_string('%.6f', {0}), NULL)",
    TIMESTAMP: "string(unix_micros({0}))",
}


def _column_change_sql(field: StructField) -> str:
    """Build SQL for a struct of column name and old and new string values, or null if unchanged."""
    is_nested = isinstance(field.dataType, ArrayType | StructType)
    to_string_sql = (
        "to_json({0})"
        if is_nested
        else _TO_STRING_SQL.get(field.dataType, "string({0})")
    )
    old = f"_before.{quoted(field.name)}"
    new = quoted(field.name)
    return (
        f"CASE WHEN NOT {old} <=> {new} THEN struct('{field.name}' AS column_name,"
        f" {to_string_sql.format(old)} AS old_value, {to_string_sql.format(new)} AS new_value) END"
    )


def column_changes(
    snapshots: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return one row for each column that changed since the key's previous snapshot.

    ``snapshots`` must have one row per key and ``order_col``. Comparison is null-safe. Values are
    strings: doubles with six decimals, timestamps as epoch microseconds, arrays and structs as JSON.
    """
    value_schema = drop_fields(snapshots.schema, *keys, order_col)
    return (
        group_and_order(snapshots, keys, [order_col])
        .add(_before=previous(F.expr(f"struct({listed(value_schema.names)})")))
        .rows()
        .where("_before IS NOT NULL")
        .selectExpr(
            *keys,
            order_col,
            f"explode(array({', '.join(map(_column_change_sql, value_schema))})) AS change",
        )
        .where("change IS NOT NULL")
        .select(*keys, order_col, "change.*")
    )
