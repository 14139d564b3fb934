"""Skew-tolerant window calculations over ordered groups of any size.

A window processes each group in one task, which fails when one driver or category holds a third
of the data. This module checks group sizes first. Non-skewed groups use a plain window. Skewed
groups are range partitioned into blocks of consecutive rows; each block is computed independently
and then corrected using one-row summaries of the surrounding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridledger.operators.joins import join_null_safe
from gridledger.operators.skew import find_skewed_groups
from gridledger.sources.scratch import stage

# Blocks are hash partitioned across tasks, so several blocks per task balance the load.
BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class WindowCalculation:
    """A window calculation that can be computed per block and combined across a group."""

    within: Callable[[WindowSpec], Column]
    """Compute the local result, treating the window as the whole group."""
    hand_over: Callable[[Column], Column]
    """Summarize a block by aggregating its first and last rows, given the local result."""
    receive: Callable[[Column, WindowSpec], Column]
    """Compute a block's carry value from the group's block summaries."""
    correct: Callable[[Column, Column], Column]
    """Combine the carry value and the local result into the final value."""


def _at(boundary_col: str, value: Column | str) -> Column:
    return F.max_by(value, boundary_col)


def _running_aggregate(
    aggregate: Callable, combine: Callable, value: Column | str
) -> WindowCalculation:
    return WindowCalculation(
        within=lambda w: aggregate(value).over(
            w.rowsBetween(Window.unboundedPreceding, 0)
        ),
        hand_over=lambda local: _at("_closes_block", local),
        receive=lambda summary, w: aggregate(summary).over(
            w.rowsBetween(Window.unboundedPreceding, -1)
        ),
        correct=combine,
    )


def running_sum(value: Column | str) -> WindowCalculation:
    """Compute the sum of ``value`` up to and including the current row."""
    return _running_aggregate(
        F.sum, lambda carry, local: F.coalesce(carry + local, carry, local), value
    )


def running_max(value: Column | str) -> WindowCalculation:
    """Compute the maximum ``value`` up to and including the current row."""
    return _running_aggregate(F.max, F.greatest, value)


def running_min(value: Column | str) -> WindowCalculation:
    """Compute the minimum ``value`` up to and including the current row."""
    return _running_aggregate(F.min, F.least, value)


def forward_fill(value: Column | str) -> WindowCalculation:
    """Get the last non-null ``value`` up to and including the current row."""
    return _running_aggregate(
        lambda column: F.last(column, ignorenulls=True),
        lambda carry, local: F.coalesce(local, carry),
        value,
    )


def row_number() -> WindowCalculation:
    """Compute the one-based row number as a bigint."""
    running_count = running_sum(F.lit(1))
    return replace(
        running_count, within=lambda w: F.row_number().over(w).cast("bigint")
    )


def group_total(value: Column | str) -> WindowCalculation:
    """Compute the sum of ``value`` over the whole group."""

    def sum_over(column: Column | str, window: WindowSpec) -> Column:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(column).over(full_window)

    return WindowCalculation(
        lambda w: sum_over(value, w), F.max, sum_over, lambda carry, _: carry
    )


def previous(value: Column | str) -> WindowCalculation:
    """Get ``value`` from the previous row (lag), or null for the first row."""
    return WindowCalculation(
        within=lambda w: F.lag(value).over(w),
        hand_over=lambda _: _at("_closes_block", value),
        receive=lambda summary, w: F.lag(summary).over(w),
        correct=lambda carry, local: F.when(F.col("_opens_block"), carry).otherwise(
            local
        ),
    )


def lead_value(value: Column | str) -> WindowCalculation:
    """Get ``value`` from the next row (lead), or null for the last row."""
    return WindowCalculation(
        within=lambda w: F.lead(value).over(w),
        hand_over=lambda _: _at("_opens_block", value),
        receive=lambda summary, w: F.lead(summary).over(w),
        correct=lambda carry, local: F.when(F.col("_closes_block"), carry).otherwise(
            local
        ),
    )


def trailing_values(value: Column | str, count: int) -> WindowCalculation:
    """Collect ``value`` over the last ``count`` rows, including the current row.

    ``value`` must never be null.
    """

    def tail(values: Column) -> Column:
        return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)

    return WindowCalculation(
        within=lambda w: F.collect_list(value).over(w.rowsBetween(1 - count, 0)),
        hand_over=lambda local: _at("_closes_block", local),
        receive=lambda summary, w: F.flatten(
            F.collect_list(summary).over(w.rowsBetween(-count, -1))
        ),
        correct=lambda carry, local: tail(F.concat(carry, local)),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows. Create with ``group_and_order`` and get the result with ``rows``."""

    keys: tuple[str, ...]
    order: tuple[Column | str, ...]
    ordinary: DataFrame
    crowded: DataFrame | None

    def add(self, **steps: WindowCalculation) -> OrderedGroups:
        """Add one column for each named window calculation."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        unskewed_df = self.ordinary.withColumns(
            {n: s.within(window) for n, s in steps.items()}
        )
        skewed_df = None if self.crowded is None else self._add_by_blocks(steps)
        return replace(self, ordinary=unskewed_df, crowded=skewed_df)

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter by ``condition``; later calculations see only the matching rows."""
        skewed_df = None if self.crowded is None else self.crowded.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), crowded=skewed_df)

    def rows(self) -> DataFrame:
        """Return all rows with the added columns."""
        if self.crowded is None:
            return self.ordinary
        return self.ordinary.unionByName(self.crowded.drop("_block"))

    def _add_by_blocks(self, steps: dict[str, WindowCalculation]) -> DataFrame:
        block_keys = [*self.keys, "_block"]
        block_window = Window.partitionBy(*block_keys).orderBy(*self.order)
        group_window = Window.partitionBy(*self.keys).orderBy("_block")
        boundary_flags = {
            "_opens_block": F.lag("_block").over(block_window).isNull(),
            "_closes_block": F.lead("_block").over(block_window).isNull(),
        }
        # Block boundaries are sampled, so materialize the result to keep both reads consistent.
        local_df = stage(
            self.crowded.withColumns(
                {n: s.within(block_window) for n, s in steps.items()} | boundary_flags
            )
        )
        carry_cols = {name: f"_passed_{name}" for name in steps}
        carry_df = (
            local_df.where("_opens_block OR _closes_block")
            .groupBy(*block_keys)
            .agg(
                *(s.hand_over(F.col(n)).alias(carry_cols[n]) for n, s in steps.items())
            )
            .withColumns(
                {
                    carry_cols[n]: s.receive(F.col(carry_cols[n]), group_window)
                    for n, s in steps.items()
                }
            )
        )
        return (
            join_null_safe(local_df, stage(carry_df), block_keys)
            .withColumns(
                {n: s.correct(F.col(carry_cols[n]), F.col(n)) for n, s in steps.items()}
            )
            .drop(*boundary_flags, *carry_cols.values())
        )


def group_and_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> OrderedGroups:
    """Group ``df`` by ``keys``, including null keys, for calculations ordered by ``order_by``.

    The ordering should have few ties, because tied rows stay in the same block.
    """
    df = stage(df)
    skew = find_skewed_groups(df, keys)
    if skew is None:
        return OrderedGroups(tuple(keys), tuple(order_by), df, None)
    skewed_df = (
        df.where(skew.has_row)
        .repartitionByRange(BLOCKS_PER_TASK * skew.tasks, *keys, *order_by)
        .withColumn("_block", F.spark_partition_id())
    )
    return OrderedGroups(
        tuple(keys), tuple(order_by), df.where(~skew.has_row), skewed_df
    )
