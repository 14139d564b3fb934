"""JSON parsing with strict syntax validation and lenient type handling.

By default, ``from_json`` does the opposite: it accepts truncated input or trailing content, and it
nulls a whole array if one element has the wrong type. Wrapping the input in an envelope detects
the syntax errors, and the rare record that loses an array is reparsed element by element. Valid
records are parsed once.

Spark also reformats numbers that it reads as strings, so numbers in string fields are quoted first.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from gridledger.functions.names import quoted, type_to_sql
from gridledger.schemas.types import BOOLEAN, STRING, VARIANT, array_of, record
from gridledger.session import set_default_configs

# A random key that is absent from the input, so it can only come from the envelope.
_SENTINEL = f"_{uuid.uuid4().hex}"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', '_flawed')"
)


def _from_json_sql(json_expr: str, schema: DataType) -> str:
    return f"from_json({json_expr}, '{type_to_sql(schema)}', {_STRICT_JSON_OPTIONS})"


def _has_typed_array(schema: DataType) -> bool:
    """Return whether ``schema`` has a typed array. String and variant arrays accept any value."""
    if isinstance(schema, StructType):
        return any(_has_typed_array(field.dataType) for field in schema)
    return isinstance(schema, ArrayType) and schema.elementType not in (STRING, VARIANT)


def _has_null_array_sql(expr: str, schema: DataType, depth: int = 0) -> str:
    """Build SQL that checks whether any typed array within ``expr`` is null."""
    if isinstance(schema, StructType):
        return " OR ".join(
            _has_null_array_sql(f"{expr}.{quoted(field.name)}", field.dataType, depth)
            for field in schema
            if _has_typed_array(field.dataType)
        )
    if not _has_typed_array(schema.elementType):
        return f"{expr} IS NULL"
    element_check = _has_null_array_sql(
        f"element{depth}", schema.elementType, depth + 1
    )
    return f"{expr} IS NULL OR exists({expr}, element{depth} -> {element_check})"


def _with_untyped_elements(schema: DataType) -> DataType:
    if not _has_typed_array(schema):
        return schema
    if isinstance(schema, ArrayType):
        return array_of(VARIANT)
    return record(
        **{field.name: _with_untyped_elements(field.dataType) for field in schema}
    )


def _cast_elements_sql(expr: str, schema: DataType, depth: int) -> str:
    """Build SQL that converts ``expr``, parsed with untyped array elements, to ``schema``."""
    if not _has_typed_array(schema):
        return expr
    if isinstance(schema, ArrayType):
        element = _parse_by_element_sql(
            f"to_json(element{depth})", schema.elementType, depth + 1
        )
        return f"transform({expr}, element{depth} -> get({element}, 0))"
    fields = ", ".join(
        f"{_cast_elements_sql(f'{expr}.{quoted(field.name)}', field.dataType, depth)}"
        f" AS {quoted(field.name)}"
        for field in schema
    )
    return f"CASE WHEN {expr} IS NOT NULL THEN struct({fields}) END"


def _parse_by_element_sql(expr: str, schema: DataType, depth: int = 0) -> str:
    """Build SQL for the array of JSON values in ``expr``, parsing each array element separately."""
    values = _from_json_sql(
        f"concat('[', {expr}, ']')", array_of(_with_untyped_elements(schema))
    )
    if not _has_typed_array(schema):
        return values
    return f"transform({values}, value{depth} -> {_cast_elements_sql(f'value{depth}', schema, depth)})"


def _iter_nested_fields(schema: DataType) -> Iterator[StructField]:
    if isinstance(schema, ArrayType):
        yield from _iter_nested_fields(schema.elementType)
    elif isinstance(schema, StructType):
        for field in schema:
            yield field
            yield from _iter_nested_fields(field.dataType)


def _quote_decimals_sql(json_expr: str, schema: DataType) -> str:
    """Build SQL that quotes decimal numbers in the string fields of ``json_expr``."""
    fields = list(_iter_nested_fields(schema))
    names = {f.name for f in fields} - {f.name for f in fields if f.dataType != STRING}
    if not names:
        return json_expr
    number_pattern = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
    # Few colons precede a decimal, so check for one before matching the field name.
    key_lookbehind = rf'(?<="(?:{"|".join(map(re.escape, sorted(names)))})"\s{{0,8}}:)'
    pattern = (
        rf":(?=\s*+(?:-0|-?\d++[.eE])){key_lookbehind}\s*({number_pattern})(?=\s*[,}}])"
    )
    return f"""regexp_replace({json_expr}, r'{pattern}', ':"$1"')"""


def _is_valid_json_sql(json_expr: str) -> str:
    """Build SQL that checks whether ``json_expr`` is exactly one JSON value.

    Only a single value is valid both inside an array and as the value of an object key.
    """
    envelopes = (
        f"""concat('{{"_":{opening}', {json_expr}, '{closing},"{_SENTINEL}":true}}')"""
        for opening, closing in ("[]", "  ")
    )
    schema = record(**{_SENTINEL: BOOLEAN})
    return " AND ".join(
        f"{_from_json_sql(envelope, schema)}.{_SENTINEL}" for envelope in envelopes
    )


def parse_validated_json(json_col: str, schema: DataType) -> Column:
    """Parse more fields from a column whose syntax and arrays ``with_parsed_json`` validated."""
    return F.expr(_from_json_sql(_quote_decimals_sql(quoted(json_col), schema), schema))


def with_parsed_json(
    df: DataFrame, json_col: str, schema: DataType, output_col: str
) -> DataFrame:
    """Parse ``json_col`` with ``schema`` and add the result as ``output_col``.

    The result is null unless the input is exactly one well-formed value of that type. Fields not in
    the schema are ignored. Missing or mistyped fields and elements become null without affecting
    the rest of the value. String fields accept any value as JSON text.

    If ``schema`` contains variants, the session is configured to allow duplicate keys in them,
    unless that option has been set explicitly.
    """
    if "variant" in schema.simpleString():
        set_default_configs(
            df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
        )
    json_col, json_expr = quoted(json_col), _quote_decimals_sql(
        quoted(json_col), schema
    )
    # Input that escapes the wrapping array causes an extra or missing key in the enclosing map.
    envelope = (
        f"""concat('{{"{_SENTINEL}":{{"_":[', {json_expr}, '],"{_SENTINEL}":[]}}}}')"""
    )
    envelope_schema = record(
        **{_SENTINEL: MapType(STRING, array_of(schema))}, _flawed=STRING
    )
    has_expected_keys = f"map_keys({_SENTINEL}) = array('_', '{_SENTINEL}')"
    # Spark keeps parsing after an error, so only a parse that skips the value validates its syntax.
    is_valid = (
        f"if(_flawed IS NULL, {has_expected_keys}, {_is_valid_json_sql(json_col)})"
    )
    values = f"{_SENTINEL}['_']"
    if _has_typed_array(schema):
        reparse = (
            f"_flawed IS NOT NULL AND ({_has_null_array_sql(values, array_of(schema))})"
        )
        values = f"CASE WHEN {reparse} THEN {_parse_by_element_sql(json_expr, schema)} ELSE {values} END"
    # Generators avoid repeated parsing: unlike projections, they are never inlined into filters.
    return (
        df.selectExpr(
            "*", f"inline(array({_from_json_sql(envelope, envelope_schema)}))"
        )
        .selectExpr(
            "*", f"explode(array(CASE WHEN {is_valid} THEN {values} END)) AS _read"
        )
        .withColumn(output_col, F.expr("CASE WHEN size(_read) = 1 THEN _read[0] END"))
        .drop(_SENTINEL, "_flawed", "_read")
    )
