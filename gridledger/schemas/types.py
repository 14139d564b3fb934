"""Short names for writing wide schemas, and ways to derive one schema from another."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
SMALLINT = ShortType()
STRING = StringType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()

# A JSON object with all its fields, declared or not.
VARIANT_MAP = MapType(STRING, VARIANT)


def record(*parts: StructType, **fields: DataType) -> StructType:
    """A struct of the fields of ``parts`` and ``fields``; a repeated name takes its last type."""
    merged = {field.name: field.dataType for part in parts for field in part} | fields
    return StructType([StructField(name, kind) for name, kind in merged.items()])


def array_of(element: DataType) -> ArrayType:
    """A list whose elements may be null."""
    return ArrayType(element)


def only(schema: StructType, *names: str) -> StructType:
    """The named fields of ``schema``."""
    return StructType([schema[name] for name in names])


def drop_fields(schema: StructType, *names: str) -> StructType:
    """All fields of ``schema`` but the named ones."""
    return StructType([field for field in schema if field.name not in names])
