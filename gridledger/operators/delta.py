"""Find a batch's new rows by whole-row comparison with the history, and upsert rows by key.

The set and multiset differences each use one aggregation over the union of both sides. Duplicates
are counted before the shuffle, comparisons are null-safe, and arrays and structs compare by value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.names import quoted
from gridledger.operators.joins import join_null_safe
from gridledger.operators.skew import get_shuffle_partitions

# Number of copies of a row that one task generates when expanding duplicate counts.
COPIES_PER_TASK = 100_000


def _count_rows_by_side(staged: DataFrame, held: DataFrame, stamp: str) -> DataFrame:
    """Return each distinct row with its earliest staged ``stamp`` and its count on each side."""
    compare_cols = [name for name in held.columns if name != stamp]
    quoted_cols = [quoted(name) for name in compare_cols]
    combined_df = staged.selectExpr(
        *quoted_cols, quoted(stamp), "true AS _is_staged"
    ).union(held.selectExpr(*quoted_cols, "NULL", "false"))
    return combined_df.groupBy(compare_cols).agg(
        F.min(stamp).alias(stamp),
        F.expr("count_if(_is_staged) AS _staged"),
        F.expr("count_if(NOT _is_staged) AS _held"),
    )


def unseen_rows(staged: DataFrame, held: DataFrame, stamp: str) -> DataFrame:
    """Return the distinct staged rows missing from ``held``, each with its earliest ``stamp``.

    The ``stamp`` column is ignored when comparing rows.
    """
    return (
        _count_rows_by_side(staged, held, stamp)
        .where("_held = 0")
        .drop("_staged", "_held")
    )


def surplus_rows(staged: DataFrame, held: DataFrame, stamp: str) -> DataFrame:
    """Return the multiset difference ``staged`` minus ``held``, ignoring ``stamp``."""
    chunks_df = (
        _count_rows_by_side(staged, held, stamp)
        .where("_staged > _held")
        .withColumn(
            "_left",
            F.expr(f"explode(sequence(_staged - _held, 1, -{COPIES_PER_TASK}))"),
        )
    )
    return (
        chunks_df.repartition(get_shuffle_partitions(chunks_df))
        .withColumn(
            "_copy", F.expr(f"explode(sequence(1, least(_left, {COPIES_PER_TASK})))")
        )
        .drop("_staged", "_held", "_left", "_copy")
    )


def upsert_layers(layers: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Upsert ``layers`` in order, keeping each key's rows from the last layer that contains it.

    Only keys from the later layers are aggregated, so a large base layer joins to a small table.
    """
    if len(layers) == 1:
        return layers[0]
    indexed_layers = [df.withColumn("_layer", F.lit(i)) for i, df in enumerate(layers)]
    updates_df = reduce(DataFrame.union, indexed_layers[1:])
    last_layer_df = updates_df.groupBy(*keys).agg(F.max("_layer").alias("_last_layer"))
    return (
        join_null_safe(
            reduce(DataFrame.union, indexed_layers[:-1]), last_layer_df, keys, "left"
        )
        .where("_last_layer IS NULL OR _last_layer = _layer")
        .drop("_layer", "_last_layer")
        .unionByName(layers[-1])
    )
