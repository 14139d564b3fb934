"""Flatten nested documents into rows and nest flat columns into structs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.names import listed, quoted


def unnest(
    df: DataFrame, column: str, index_col: str | None = None, keep_empty: bool = False
) -> DataFrame:
    """Explode an array of structs into rows with the parent's columns and the element's fields.

    ``index_col`` names a column for the element's zero-based position. A null element yields a row
    with null fields. A null or empty array yields no rows, or one row with a null position if
    ``keep_empty`` is set.
    """
    parent_cols = [quoted(name) for name in df.columns if name != column]
    explode = "posexplode_outer" if keep_empty else "posexplode"
    index_exprs = [f"bigint(_index) AS {quoted(index_col)}"] if index_col else []
    exploded_df = df.selectExpr(
        *parent_cols, f"{explode}({quoted(column)}) AS (_index, _element)"
    )
    return exploded_df.selectExpr(*parent_cols, *index_exprs, "_element.*")


def extract(df: DataFrame, struct_col: str, parent_keys: Sequence[str]) -> DataFrame:
    """Flatten the non-null values of ``struct_col`` into a child table with ``parent_keys``."""
    return df.where(F.col(struct_col).isNotNull()).select(
        *parent_keys, f"{struct_col}.*"
    )


def deduplicate_array_by_key(df: DataFrame, column: str, key: str) -> DataFrame:
    """Deduplicate an array of structs, keeping only the first element per non-null ``key``."""
    entry_sql = f"struct(item.{quoted(key)} AS key, at, item)"
    entries_sql = f"transform({quoted(column)}, (item, at) -> {entry_sql})"
    is_first = "tag.key IS NOT NULL AND NOT tag.key <=> get(_sorted, at - 1).key"
    return (
        df.withColumn("_sorted", F.expr(f"sort_array({entries_sql})"))
        .withColumn(column, F.expr(f"filter(_sorted, (tag, at) -> {is_first}).item"))
        .drop("_sorted")
    )


def nest_columns(df: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace each group of columns with a struct at the position of the group's first column."""
    struct_exprs = {
        fields[0]: f"struct({listed(fields)}) AS {quoted(name)}"
        for name, fields in groups.items()
    }
    dropped_cols = {field for fields in groups.values() for field in fields[1:]}
    output_cols = [name for name in df.columns if name not in dropped_cols]
    return df.selectExpr(
        *(struct_exprs.get(name, quoted(name)) for name in output_cols)
    )
