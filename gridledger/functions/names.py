"""Helpers for rendering column names and data types as SQL.

Expressions over sixty columns are written as SQL strings because Spark builds those in a single
JVM call, whereas ``Column`` objects need several calls per column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import ArrayType, DataType, StructType


def quoted(name: str) -> str:
    """Quote an identifier so it is valid SQL even if it is a keyword or contains a hyphen."""
    return "`" + name.replace("`", "``") + "`"


def listed(names: Iterable[str]) -> str:
    """Quote identifiers and join them with commas."""
    return ", ".join(map(quoted, names))


def type_to_sql(dtype: DataType) -> str:
    """Render a data type as a SQL type string with quoted field names."""
    if isinstance(dtype, StructType):
        fields = ",".join(
            f"{quoted(field.name)}:{type_to_sql(field.dataType)}" for field in dtype
        )
        return f"struct<{fields}>"
    if isinstance(dtype, ArrayType):
        return f"array<{type_to_sql(dtype.elementType)}>"
    return dtype.simpleString()
