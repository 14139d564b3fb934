"""Exponentially decayed running sums over numbered sequences of any length."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.names import listed
from gridledger.operators.joins import join_null_safe

# Maximum number of steps in one chunk of a sequence.
LONGEST_STRETCH = 32_768


def with_decayed_sum(
    df: DataFrame, keys: Sequence[str], value: str, retention: float, name: str
) -> DataFrame:
    """Add column ``name``: the row's ``value`` plus ``retention`` times the previous row's sum.

    Each key's rows must have a ``step`` running from 1 to the row count, ``steps``. Sequences are
    split into chunks long enough for a row's weight to decay below double precision. Each chunk
    then depends only on the previous one, so a long sequence can be distributed across tasks.
    If the decay is too slow for that, the per-chunk sums are combined recursively.
    """
    if not 0 < retention < 1:
        raise ValueError(f"retention must lie between 0 and 1: {retention}")
    chunk_size = math.ceil(math.log(sys.float_info.epsilon, retention))
    if chunk_size > LONGEST_STRETCH:
        return _with_slow_decay_sum(df, keys, value, retention, name)
    chunk = f"(step - 1) div {chunk_size}"
    last_chunk = f"(steps - 1) div {chunk_size}"
    decay = f"pow({retention!r}D, step - _stretch * {chunk_size})"
    window = (
        f"PARTITION BY {listed(keys)}, _stretch ORDER BY step ROWS UNBOUNDED PRECEDING"
    )
    return (
        df.withColumn(
            "_stretch",
            F.expr(f"explode(sequence({chunk}, least({chunk} + 1, {last_chunk})))"),
        )
        .withColumn(name, F.expr(f"{decay} * sum(({value}) / {decay}) OVER ({window})"))
        .where(f"_stretch = {chunk}")
        .drop("_stretch")
    )


def _with_slow_decay_sum(
    df: DataFrame, keys: Sequence[str], value: str, retention: float, name: str
) -> DataFrame:
    chunk_size = LONGEST_STRETCH
    decay = f"pow({retention!r}D, step - _stretch * {chunk_size})"
    window = (
        f"PARTITION BY {listed(keys)}, _stretch ORDER BY step ROWS UNBOUNDED PRECEDING"
    )
    chunked_df = df.withColumn(
        "_stretch", F.expr(f"(step - 1) div {chunk_size}")
    ).withColumn("_unfaded", F.expr(f"sum(({value}) / {decay}) OVER ({window})"))
    chunk_sums_df = chunked_df.where(f"step % {chunk_size} = 0").select(
        *keys,
        F.expr(f"{decay} * _unfaded AS _end"),
        F.expr(f"step div {chunk_size} AS step"),
        F.expr(f"steps div {chunk_size} AS steps"),
    )
    totals_df = with_decayed_sum(
        chunk_sums_df, keys, "_end", retention**chunk_size, "_total"
    )
    carryover_df = totals_df.select(*keys, "step", "_total").toDF(
        *keys, "_stretch", "_brought"
    )
    return (
        join_null_safe(chunked_df, carryover_df, [*keys, "_stretch"], "left")
        .withColumn(name, F.expr(f"{decay} * (_unfaded + coalesce(_brought, 0))"))
        .drop("_stretch", "_unfaded", "_brought")
    )
