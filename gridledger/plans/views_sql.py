"""Shared helpers for the DuckDB reference SQL that defines each query's expected output.

The ``*_sql`` modules favor simplicity over scalability. Jobs never run this SQL; tests compare
job output against its results.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql.types import ArrayType, DataType, StructType

from gridledger.schemas.results import RESULT_GROUPS, RESULT_HISTORY, STAGED_RESULT
from gridledger.schemas.types import BIGINT, BOOLEAN, DATE, DOUBLE, STRING, TIMESTAMP


def names(columns: Iterable[str], prefix: str = "") -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(f'{prefix}"{name}"' for name in columns)


def null_safe_equals_sql(left: str, right: str, columns: Iterable[str]) -> str:
    """Build a null-safe equality predicate on ``columns`` between two tables."""
    return " AND ".join(
        f'{left}."{c}" IS NOT DISTINCT FROM {right}."{c}"' for c in columns
    )


def nested_columns_sql(
    columns: Iterable[str], groups: Mapping[str, Sequence[str]]
) -> str:
    """Build a select list that packs each column group into a struct."""
    select_exprs = []
    for column in columns:
        group = next(
            (name for name, members in groups.items() if column in members), None
        )
        if group is None:
            select_exprs.append(f'"{column}"')
        elif column == groups[group][0]:
            select_exprs.append(f"struct_pack({names(groups[group])}) AS {group}")
    return ", ".join(select_exprs)


def parse_date_sql(text: str) -> str:
    """Build an expression that parses a yyyy-MM-dd date, or yields null if it is invalid."""
    pattern = r"'\d{4}-\d{2}-\d{2}'"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) THEN try_cast({text} AS DATE) END"


def cast_json_sql(value: str, dtype: DataType, depth: int = 0) -> str:
    """Build an expression that casts a JSON value to ``dtype``, or null on a type mismatch."""
    text = f"json_extract_string({value}, '$')"
    if dtype == STRING:
        return text
    if dtype == DATE:
        return parse_date_sql(text)
    if isinstance(dtype, StructType):
        fields = ", ".join(
            f"'{f.name}': {field(value, f.name, f.dataType, depth)}" for f in dtype
        )
        json_types, result = "'OBJECT'", f"{{{fields}}}"
    elif isinstance(dtype, ArrayType):
        cast_fn = f"lambda e{depth}: {cast_json_sql(f'e{depth}', dtype.elementType, depth + 1)}"
        json_types = "'ARRAY'"
        result = f"list_transform(json_extract({value}, '$[*]'), {cast_fn})"
    else:
        json_types, sql_type = {
            BIGINT: ("'BIGINT', 'UBIGINT'", "BIGINT"),
            DOUBLE: ("'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE"),
            BOOLEAN: ("'BOOLEAN'", "BOOLEAN"),
            TIMESTAMP: ("'VARCHAR'", "TIMESTAMPTZ"),
        }[dtype]
        result = f"try_cast({text} AS {sql_type})"
    return f"CASE WHEN json_type({value}) IN ({json_types}) THEN {result} END"


def field(value: str, path: str, dtype: DataType = BIGINT, depth: int = 0) -> str:
    """Build an expression that extracts the JSON field at ``path`` as ``dtype``."""
    return cast_json_sql(f"json_extract({value}, '$.{path}')", dtype, depth)


def fields(value: str, schema: StructType) -> str:
    """Build a select list that extracts each field in ``schema`` from a JSON object."""
    return ", ".join(
        f'{field(value, f.name, f.dataType)} AS "{f.name}"' for f in schema
    )


def unnest_json_sql(value: str, path: str, alias: str) -> str:
    """Build a select list unnesting a JSON array as ``alias`` with a 0-based ``<alias>_index``."""
    elements = f"json_extract({value}, '$.{path}[*]')"
    return f"unnest({elements}) AS {alias}, generate_subscripts({elements}, 1) - 1 AS {alias}_index"


def utc_month_sql(timestamp: str) -> str:
    """Build an expression for the first day of a timestamp's UTC month."""
    return f"date_trunc('month', {timestamp} AT TIME ZONE 'UTC')::DATE"


def utc_hour_sql(timestamp: str) -> str:
    """Build an expression that truncates a timestamp to the UTC hour."""
    return f"(date_trunc('hour', {timestamp} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


KEY = "subsession_id, simsession_number, simsession_type, cust_id"
DATA_COLUMNS = names(STAGED_RESULT.names)
NESTED_RESULT_COLUMNS = nested_columns_sql(RESULT_HISTORY.names, RESULT_GROUPS)


def latest_per_key_sql(source: str, key: str = KEY) -> str:
    """Build a subquery for the last loaded row per key; ties go to the greatest column values."""
    order = ", ".join(
        f'"{name}" DESC NULLS LAST' for name in ["loaddate", *STAGED_RESULT.names]
    )
    return f"(FROM {source} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"


HEADERS = "(SELECT DISTINCT * FROM session_headers)"
CURRENT_RESULTS = latest_per_key_sql("result_history")
IS_DRIVER_MAIN_RACE = "simsession_type = 6 AND simsession_number = 0 AND cust_id <> 0"
RACE_RESULTS = f"(FROM {CURRENT_RESULTS} WHERE {IS_DRIVER_MAIN_RACE})"
RACES = f"(FROM {RACE_RESULTS} JOIN {HEADERS} USING (subsession_id))"
ATTENDANCE = f"""(
    SELECT DISTINCT cust_id, h.* FROM result_history JOIN {HEADERS} h USING (subsession_id)
    WHERE cust_id <> 0)"""
