"""NumPy utilities for ragged arrays and vectorised integer hashing."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each integer. Distinct integers never collide."""
    hashes = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS, strict=True):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def below(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash uniformly to a bucket in ``[0, num_buckets)`` using its high bits."""
    return ((hashes >> 32) * num_buckets >> 32).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def find_run_bounds(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last row index of each run, given a mask of run starts."""
    offsets = np.flatnonzero(np.append(is_start, True))
    return offsets[:-1], offsets[1:] - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def distinct(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence per distinct value, and each value's dictionary code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return unique_indices, codes


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists in a flat array: list ``n`` is ``values[bounds[n]:bounds[n + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.values[self.bounds[number] : self.bounds[number + 1]]

    @cached_property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the lists at ``indices``, in the given order."""
        sizes = self.sizes[indices]
        return RaggedArray(
            self.values[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of lists."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def sum(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per list. ``terms`` holds one number, boolean or row for each value."""
        dtype = np.int64 if terms.dtype == bool else terms.dtype
        sums = np.zeros((len(self), *terms.shape[1:]), dtype)
        non_empty = np.flatnonzero(self.sizes)
        sums[non_empty] = np.add.reduceat(terms, self.bounds[non_empty], dtype=dtype)
        return sums


def to_arrow_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_arrow_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at element offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
