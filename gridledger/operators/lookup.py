"""Look up a small set of keys in a large table without a shuffle or a full scan."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from gridledger.functions.names import quoted
from gridledger.operators.joins import join_null_safe

# Maximum number of 8-byte key values to broadcast (tens of megabytes).
MAX_BROADCAST_VALUES = 2_000_000

# Maximum number of key ranges pushed down to a scan. Every scanned row is checked against each.
MAX_SCAN_RANGES = 32

# Maximum number of histogram buckets used to choose those ranges.
MAX_BUCKETS = 16_384


def _collect_histogram(df: DataFrame, number: str) -> list[Row]:
    """Collect the ``size``, ``low`` and ``high`` of each non-empty bucket.

    Buckets are widened until there are at most ``MAX_BUCKETS``.
    """
    for shift in range(0, 64, 7):
        histogram_df = df.groupBy(F.expr(f"shiftright(bigint({number}), {shift})")).agg(
            F.count("*").alias("size"),
            F.expr(f"min({number}) low"),
            F.expr(f"max({number}) high"),
        )
        buckets = histogram_df.orderBy("low").limit(MAX_BUCKETS + 1).collect()
        if len(buckets) <= MAX_BUCKETS:
            break
    return buckets


def covering_ranges(
    spans: Sequence[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge disjoint ``spans`` into at most ``max_ranges`` ranges, splitting at the widest gaps."""
    spans = sorted(spans)
    widest_first = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    boundaries = sorted({0, *widest_first[: max_ranges - 1], len(spans)})
    return [
        (spans[start][0], spans[stop - 1][1]) for start, stop in pairwise(boundaries)
    ]


class KeyFilter:
    """Filter a large table to the rows whose integer or timestamp keys occur in a small one.

    Ranges covering clusters of the leading key are pushed down to the Parquet scan, so one old
    session in a batch does not force a read of everything since. The keys are counted first: small
    sets are broadcast to avoid shuffling the large table, and larger ones use a shuffle join.
    """

    def __init__(self, wanted: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        wanted = wanted.select(self.keys).distinct()
        key_types = [field.dataType for field in wanted.schema]
        if not all(
            isinstance(key_type, IntegralType | TimestampType) for key_type in key_types
        ):
            raise TypeError(
                f"keys must be integers or timestamps: {wanted.schema.simpleString()}"
            )

        leading_key = numeric_key = quoted(self.keys[0])
        range_sql = "{0} BETWEEN {1} AND {2}"
        if isinstance(key_types[0], TimestampType):
            numeric_key = f"unix_micros({leading_key})"
            range_sql = "{0} BETWEEN timestamp_micros({1}) AND timestamp_micros({2})"
        buckets = _collect_histogram(wanted, numeric_key)
        spans = [
            (bucket.low, bucket.high) for bucket in buckets if bucket.low is not None
        ]
        predicates = [
            range_sql.format(leading_key, *bounds)
            for bounds in covering_ranges(spans, MAX_SCAN_RANGES)
        ]
        if len(spans) < len(buckets):
            predicates.append(f"{leading_key} IS NULL")
        self._in_range = " OR ".join(predicates) or "false"

        can_broadcast = (
            sum(b.size for b in buckets) * len(self.keys) <= MAX_BROADCAST_VALUES
        )
        self._wanted = F.broadcast(wanted) if can_broadcast else wanted

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are in the lookup set."""
        return join_null_safe(
            df.where(self._in_range), self._wanted, self.keys, "left_semi"
        )
