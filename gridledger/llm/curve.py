"""Hilbert curve sort keys that place documents with similar vocabulary close together."""

from __future__ import annotations

from functools import cache

import numpy as np

from gridledger.llm.arrays import RaggedArray, below, hash64

HASHED_DIMENSIONS = 1024

# Five axes of 12 bits each give a 60-bit key.
CURVE_DIMENSIONS = 5
AXIS_BITS = 12


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of integer coordinates.

    Follows Skilling, "Programming the Hilbert Curve" (2004): undo the reflections and swaps at each
    level, interleave the bits, and decode the result as a Gray code.
    """
    axes = coords.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level) & 1 == 1
            swap_bits = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_bits)
            axis ^= swap_bits
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | ((axis >> level) ^ keys) & 1
    return keys


@cache
def _projection_matrix() -> np.ndarray:
    signs = below(hash64(np.arange(HASHED_DIMENSIONS * CURVE_DIMENSIONS)), 2) * 2.0 - 1
    return signs.reshape(HASHED_DIMENSIONS, CURVE_DIMENSIONS)


def curve_keys(tokens: RaggedArray) -> np.ndarray:
    """Compute a Hilbert curve key for each list of token ids.

    A document's vector holds the square roots of its hashed tokens' relative frequencies, so it has
    unit norm and each random projection is approximately standard normal. The logistic function
    then spreads the projections over the axes, so scaling needs no pass over the corpus.
    """
    buckets = below(
        hash64(np.arange(int(tokens.values.max(initial=0)) + 1)), HASHED_DIMENSIONS
    )
    bins = tokens.owners * HASHED_DIMENSIONS + buckets[tokens.values]
    counts = np.bincount(bins, minlength=len(tokens) * HASHED_DIMENSIONS).reshape(
        len(tokens), -1
    )
    projections = (
        np.sqrt(counts / np.maximum(tokens.sizes, 1)[:, None]) @ _projection_matrix()
    )
    unit_coords = 1 / (1 + np.exp(-1.7 * projections))
    return hilbert_keys(
        (unit_coords * ((1 << AXIS_BITS) - 1)).astype(np.int64), AXIS_BITS
    )
