"""Select the latest row per key and pivot values into columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.names import listed, quoted
from gridledger.operators.lookup import KeyFilter
from gridledger.sources.scratch import stage

# Shuffling up to this many columns only to break ties is cheaper than rescanning the history.
MAX_IDLE_COLUMNS = 8


def _first_row_per_key(df: DataFrame, keys: Sequence[str], order_sql: str) -> DataFrame:
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {listed(keys)} ORDER BY {order_sql})"
    )
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def first_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by`` ascending with nulls first."""
    return _first_row_per_key(df, keys, listed(order_by))


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, treating nulls as lowest.

    Spark plans this as a window group limit on both sides of the shuffle, so each task emits at
    most one row per key, however many versions a skewed key has.
    """
    return _first_row_per_key(
        df, keys, ", ".join(f"{quoted(name)} DESC" for name in order_by)
    )


def current_versions(
    history: DataFrame,
    keys: Sequence[str],
    stamp: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return each key's latest row by ``stamp``; ties go to the greatest row in column order.

    If ``columns`` is given, only those columns and the keys are returned and shuffled, and the
    keys must be integers or timestamps. Full rows are compared only for the few keys whose latest
    rows conflict in those columns. Even then, columns after the last requested one are not read.
    """
    tiebreakers = [
        name for name in history.columns if name != stamp and name not in keys
    ]
    if columns is None:
        return latest_by_key(history, keys, [stamp, *tiebreakers])
    while tiebreakers and tiebreakers[-1] not in columns:
        tiebreakers.pop()

    def deduplicate_full_rows(df: DataFrame) -> DataFrame:
        return latest_by_key(df, keys, [stamp, *tiebreakers]).select(*keys, *columns)

    if len(set(tiebreakers) - set(columns)) <= MAX_IDLE_COLUMNS:
        return deduplicate_full_rows(history)
    stamp_sql = quoted(stamp)
    values_sql = f"struct({listed(columns)}) AS wanted"
    newest_first = f"{stamp_sql} IS NULL, -CAST({stamp_sql} AS decimal(26, 6))"
    latest = history.groupBy(*keys).agg(
        F.expr(f"max(struct({stamp_sql}, {values_sql})).wanted AS _greatest"),
        F.expr(f"min(struct({newest_first}, {values_sql})).wanted AS _least"),
    )
    latest = stage(
        latest.select(*keys, "_greatest.*", F.expr("_least = _greatest AS _agreed"))
    )
    conflicts_df = KeyFilter(latest.where("NOT _agreed"), keys).apply(history)
    return (
        latest.where("_agreed")
        .drop("_agreed")
        .union(deduplicate_full_rows(conflicts_df))
    )


def last_value(
    column: str, order_by: Sequence[str], where: Column | None = None
) -> Column:
    """Aggregate to the last non-null ``column`` value by ``order_by``, where nulls sort first."""
    is_eligible = (
        F.col(column).isNotNull()
        if where is None
        else F.col(column).isNotNull() & where
    )
    return F.max_by(column, F.when(is_eligible, F.struct(*order_by)))


def pivot_max(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    value: str,
    columns: Mapping[Any, str],
    default: Any,
) -> DataFrame:
    """Pivot to one row per key with the maximum ``value`` for each category in ``columns``.

    Categories without a value get ``default``.
    """
    pivot_cols = [
        F.coalesce(
            F.max(F.when(F.col(category) == code, F.col(value))), F.lit(default)
        ).alias(name)
        for code, name in columns.items()
    ]
    return df.groupBy(*keys).agg(*pivot_cols)
