"""Run-length encoding, sessionization and as-of joins over ordered groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.clock import add_duration
from gridledger.operators.ordered import (
    lead_value,
    group_and_order,
    forward_fill,
    row_number,
    previous,
    running_max,
    running_min,
)


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Collapse consecutive rows with null-safe equal ``value_cols`` into one row per run.

    The first ``order_by`` column is the timestamp. Each run has ``run_no``, ``run_length``,
    ``valid_from`` and ``valid_to``, which is the start of the next run (null for the last).
    """
    time_col = order_by[0]
    state = F.struct(*value_cols)
    return (
        group_and_order(df, keys, order_by)
        .add(
            _row=row_number(),
            _began=running_min(time_col),
            _next=lead_value(
                F.struct(state.alias("state"), F.col(time_col).alias("moment"))
            ),
        )
        .where(~F.col("_next.state").eqNullSafe(state))
        .add(run_no=row_number(), _last_run=previous(F.struct("_row", "_next.moment")))
        .rows()
        .select(
            *keys,
            "run_no",
            *value_cols,
            F.expr("_row - coalesce(_last_run._row, 0) AS run_length"),
            F.expr("coalesce(_last_run.moment, _began) AS valid_from"),
            F.expr("_next.moment AS valid_to"),
        )
    )


def sessionize_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: timedelta,
    output_col: str,
) -> DataFrame:
    """Group spans into sessions and add the session start time as ``output_col``.

    A span continues a session if it starts at most ``max_gap`` after the end of any earlier span.
    Start times must be unique within each group.
    """
    if not keys:
        single_group = spans.withColumn("_together", F.lit(True))
        return sessionize_spans(
            single_group, ["_together"], start, end, max_gap, output_col
        ).drop("_together")
    is_same_session = F.col(start) <= add_duration("_end_before", max_gap)
    return (
        group_and_order(spans, keys, [start])
        .add(_reach=running_max(end))
        .add(_end_before=previous("_reach"))
        .add(
            **{
                output_col: forward_fill(
                    F.when(is_same_session, None).otherwise(F.col(start))
                )
            }
        )
        .rows()
        .drop("_reach", "_end_before")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    forward: bool = False,
) -> DataFrame:
    """Join each ``left`` row to its key's latest ``right`` row at or before ``time_col``.

    With ``forward``, match the earliest row at or after it. Ties are broken by the remaining
    ``right`` columns in order: backward joins take the greatest and forward joins the least. Null
    keys and timestamps never match. Both sides are unioned and sorted once, which avoids comparing
    each row with every ``right`` row for its key.
    """
    join_cols = [*keys, time_col]
    value_cols = [name for name in right.columns if name not in join_cols]
    grouped = right.dropna(subset=join_cols).groupBy(*join_cols)
    right = grouped.agg(
        (F.min if forward else F.max)(F.struct(*value_cols)).alias("_mark")
    )
    # The hash tie-breaker lets many rows with the same timestamp be split into blocks.
    timeline = left.withColumn("_tie", F.xxhash64(*left.columns)).unionByName(
        right, allowMissingColumns=True
    )
    time_order: Column = (
        F.desc_nulls_first(time_col) if forward else F.asc_nulls_first(time_col)
    )
    return (
        group_and_order(timeline, keys, [time_order, F.asc_nulls_first("_tie")])
        .add(_match=forward_fill("_mark"))
        .rows()
        .where("_tie IS NOT NULL")
        .select(*left.columns, "_match.*")
    )
