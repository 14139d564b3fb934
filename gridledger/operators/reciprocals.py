"""Pairwise sums of 1 / (own value + other value) over the other members of a group.

Small groups are summed directly. In large groups, similar values are binned and only the bins are
paired, as in Greengard and Rokhlin's fast multipole method. This gives the same totals to double
precision in linear time. Neither method materializes a row per pair of members.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.operators.joins import join_null_safe
from gridledger.operators.pairs import get_tile_size

# Ratio between adjacent bin centres. Sixteen orders of magnitude need fewer than 400 bins.
# Each series term is then at least 20 times smaller than the previous one, and the first omitted
# term is below double precision.
BIN_RATIO = 1.1
SERIES_TERMS = 13


def _direct_sums(members: DataFrame) -> DataFrame:
    group_values = F.expr("collect_list(value) OVER (PARTITION BY group)")
    total = F.expr("aggregate(everyone, 0D, (sum, other) -> sum + 1 / (value + other))")
    return (
        members.withColumn("everyone", group_values)
        .withColumn("total", total)
        .drop("everyone")
    )


def _polynomial_sql(coefficients: Sequence[str], variable: str) -> str:
    """Build SQL for a polynomial in Horner form, given coefficients in ascending degree."""
    return reduce(
        lambda acc, coeff: f"({coeff} + {variable} * {acc})", reversed(coefficients)
    )


def _series_sums(members: DataFrame) -> DataFrame:
    """Compute the reciprocal sums with a series expansion around the bin centres.

    With offsets a and b below the two bin centres, and u = 1 / (the sum of those centres),
    a pair's reciprocal is the sum of C(j + k, k) a^j b^k u^(j + k + 1) over all j and k.
    """
    log_step = math.log(BIN_RATIO)
    degrees = range(SERIES_TERMS)
    binned = members.selectExpr(
        "*",
        f"exp(rint(ln(value) / {log_step}D) * {log_step}D) AS centre",
        "centre - value AS below",
    )
    bins = binned.groupBy("group", "centre").agg(
        *(F.expr(f"sum(pow(below, {k})) AS power_sum_{k}") for k in degrees)
    )

    def coefficient_sql(j: int) -> str:
        terms = [
            f"{math.comb(j + k, k)} * power_sum_{k}" for k in range(SERIES_TERMS - j)
        ]
        return (
            f"sum(pow(u, {j + 1}) * {_polynomial_sql(terms, 'u')}) AS coefficient_{j}"
        )

    coefficients = (
        bins.select("group", "centre")
        .join(bins.withColumnRenamed("centre", "other_centre"), "group")
        .withColumn("u", F.expr("1 / (centre + other_centre)"))
        .groupBy("group", "centre")
        .agg(*(F.expr(coefficient_sql(j)) for j in degrees))
    )
    total = _polynomial_sql([f"coefficient_{j}" for j in degrees], "below")
    with_coefficients = join_null_safe(binned, coefficients, ["group", "centre"])
    return with_coefficients.selectExpr(*members.columns, f"{total} AS total")


class ReciprocalSums:
    """Computes reciprocal sums over fixed groups for successive sets of values."""

    def __init__(self, members: DataFrame):
        """``members`` is a materialized table of ``group``, ``member`` and the group's ``size``."""
        is_large_group = F.col("size") > get_tile_size(members)
        self._small = members.where(~is_large_group)
        self._crowded = (
            None
            if members.where(is_large_group).isEmpty()
            else members.where(is_large_group)
        )

    def of(self, values: DataFrame) -> DataFrame:
        """Join the members to ``values`` and add ``total``. Each ``value`` must be positive."""
        totals = _direct_sums(self._small.join(values, "member"))
        if self._crowded is not None:
            totals = totals.unionByName(
                _series_sums(self._crowded.join(values, "member"))
            )
        # Both methods pair each member with itself, so subtract that term.
        return totals.withColumn("total", F.expr("total - 1 / (2 * value)"))
