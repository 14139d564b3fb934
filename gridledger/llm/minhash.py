"""One-permutation MinHash with optimal densification.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash (Li, Owen
and Zhang, 2012). An empty bin probes the others in its own random order and copies the first
non-empty one (Shrivastava, 2017). Two sets then collide in any given bin with probability equal to
their Jaccard similarity, even for small sets.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from gridledger.llm.arrays import RaggedArray, below, hash64

EMPTY_BIN = np.iinfo(np.uint64).max


@cache
def _build_probe_table(bins: int) -> np.ndarray:
    """Build a table whose row ``n`` holds the bin that each bin probes on its ``n``-th attempt."""
    return np.argsort(hash64(np.arange(bins * bins)).reshape(bins, bins), axis=0)


def compute_signatures(shingle_sets: RaggedArray, bins: int) -> np.ndarray:
    """Compute a MinHash signature of ``bins`` values for each set of 64-bit shingle hashes.

    All empty sets get the same signature. Each value is rehashed with its bin index to decorrelate
    copies of the same shingle.
    """
    min_hashes = np.full(len(shingle_sets) * bins, EMPTY_BIN, np.uint64)
    np.minimum.at(
        min_hashes,
        shingle_sets.owners * bins + below(shingle_sets.values, bins),
        shingle_sets.values,
    )

    is_filled = min_hashes != EMPTY_BIN
    empty_slots = np.flatnonzero(~is_filled & np.repeat(shingle_sets.sizes > 0, bins))
    bin_indices = empty_slots % bins
    for probe in _build_probe_table(bins):
        if not len(empty_slots):
            break
        source_slots = empty_slots - bin_indices + probe[bin_indices]
        min_hashes[empty_slots] = min_hashes[source_slots]
        unresolved = np.flatnonzero(~is_filled[source_slots])
        empty_slots = empty_slots[unresolved]
        bin_indices = bin_indices[unresolved]
    return hash64(min_hashes.reshape(-1, bins) ^ hash64(np.arange(bins)))


def bins_per_band(similarity: float, bins: int, miss_rate: float) -> int:
    """Return the largest LSH band width with a false negative rate of at most ``miss_rate``.

    The rate is evaluated at the given Jaccard ``similarity``. Falls back to 1 if no width qualifies.
    """
    valid_widths = (
        n for n in range(bins, 0, -1) if (1 - similarity**n) ** (bins // n) <= miss_rate
    )
    return next(valid_widths, 1)


def band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """Return one 64-bit LSH key per complete band of ``width`` bins in each signature."""
    num_bands = signatures.shape[1] // width
    return (
        signatures[:, : num_bands * width]
        .reshape(-1, num_bands, width)
        .sum(axis=2)
        .view(np.int64)
    )
