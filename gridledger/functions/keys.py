"""Deterministic surrogate keys, derived only from column values so they are stable across runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MINOR_BITS = 16
_MAJOR_BITS = 63 - _MINOR_BITS


def surrogate_key(major: str, minor: str) -> Column:
    """Build a non-null bigint key from two integer columns, such as season and week.

    In-range pairs are bit-packed and cannot collide. Pairs with a null, negative or oversized value
    are hashed into the negative range, which bit-packed keys never use.
    """
    return F.expr(f"""CASE
            WHEN {major} BETWEEN 0 AND {2**_MAJOR_BITS - 1}
             AND {minor} BETWEEN 0 AND {2**_MINOR_BITS - 1}
            THEN shiftleft(bigint({major}), {_MINOR_BITS}) + {minor}
            ELSE ~shiftrightunsigned(xxhash64(to_json(array({major}, {minor}))), 1)
        END""")
