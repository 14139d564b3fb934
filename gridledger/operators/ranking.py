"""Ranks and totals over groups too large for one task, such as all drivers of a season."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.operators.ordered import (
    group_total,
    group_and_order,
    row_number,
    previous,
    running_max,
)
from gridledger.sources.scratch import stage


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers within each group, or across all rows if ``keys`` is empty."""
    if not keys:
        single_group = df.withColumn("_together", F.lit(True))
        return with_row_numbers(single_group, ["_together"], order_by, output_col).drop(
            "_together"
        )
    return group_and_order(df, keys, order_by).add(**{output_col: row_number()}).rows()


def leaderboard(
    df: DataFrame, keys: Sequence[str], score_col: str, entity_col: str
) -> DataFrame:
    """Rank each group by ``score_col`` descending, ordering ties by ``entity_col``.

    Adds ``row_num``, ``rank`` (shared by equal scores) and the group's ``field_size``.
    """
    is_new_rank = F.expr(f"row_num = 1 OR NOT ({score_col} <=> _score_before)")
    return (
        group_and_order(df, keys, [F.desc(score_col), entity_col])
        .add(
            row_num=row_number(),
            field_size=group_total(F.lit(1)),
            _score_before=previous(score_col),
        )
        .add(rank=running_max(F.when(is_new_rank, F.col("row_num"))))
        .rows()
        .drop("_score_before")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with their row number as ``place``.

    Up to Spark's window group limit threshold, each task shuffles only its local top rows. Above
    it, all rows are numbered and then filtered.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if top_n > threshold:
        return with_row_numbers(df, keys, order_by, "place").where(f"place <= {top_n}")
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("place", row_num).where(f"place <= {top_n}")
    return top_rows.withColumn("place", F.col("place").cast("bigint"))


def stage_and_count(df: DataFrame) -> tuple[DataFrame, Column]:
    """Stage ``df`` and return it with its row count as a literal column.

    An unpartitioned window would move all rows to one task, while a staged table is cheap to count.
    """
    staged = stage(df)
    return staged, F.lit(staged.count()).cast("bigint")
