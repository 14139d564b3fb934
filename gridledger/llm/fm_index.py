"""An FM-index over one shard of passages, with vectorised matching statistics.

The index (Ferragina and Manzini, 2000) stores the Burrows-Wheeler transform of the passages in an
entropy-compressed wavelet tree; the text and suffix array are discarded. A second wavelet tree
stores the document id of each suffix, so matches can be restricted to earlier documents. A match is
extended to the left by backward search and, when that fails, truncated on the right
(Ohlebusch, Gog and Kügel, 2010), so a passage takes at most two steps per symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from gridledger.llm.arrays import RaggedArray, sizes_to_offsets, run_start_mask

# Masks for the lowest 0 to 63 bits of a word.
LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A rank/select bit vector, packed into words with a cumulative popcount before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.size, self.zeros = len(bits), len(bits) - self._before[-1]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index = positions >> 6
        low_bits = self._words.take(word_index) & LOW_BIT_MASKS.take(positions & 63)
        return self._before.take(word_index) + np.bitwise_count(low_bits)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each zero-based rank."""
        word_index = np.searchsorted(self._before, ranks, "right") - 1
        bits = self._words[word_index]
        remaining = ranks - self._before[word_index]
        positions = np.zeros_like(ranks)
        for width in (32, 16, 8, 4, 2, 1):
            positions += width * (
                np.bitwise_count(bits & LOW_BIT_MASKS.take(positions + width))
                <= remaining
            )
        return 64 * word_index + positions


def _partition_by_bit(values: np.ndarray, shift: int) -> BitVector:
    """Stably partition ``values`` in place by one bit, returning those bits in original order."""
    is_set = values & (1 << shift) != 0
    values[:] = np.concatenate([values.compress(~is_set), values.compress(is_set)])
    return BitVector(is_set)


def _descend_level(
    level: BitVector, bit: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero count before each position and its next-level position for ``bit``."""
    ones = level.rank(positions)
    zeros = positions - ones
    return zeros, zeros + bit * (ones - zeros + level.zeros)


class WaveletTree:
    """A sequence of small integers, stored as one bit vector per bit position.

    Each level uses the wavelet matrix layout of Claude and Navarro (2012), which needs no pointers
    and therefore suits a large, word-level alphabet.
    """

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint32)
        shifts = reversed(range(int(values.max()).bit_length()))
        self._levels = {shift: _partition_by_bit(values, shift) for shift in shifts}
        self.bits = len(values) * len(self._levels)

    def _descend(
        self, values: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per level, the values' bits, the preceding zero counts and the next positions."""
        for shift, level in self._levels.items():
            bit = (values >> shift) & 1
            zeros, positions = _descend_level(level, bit, positions)
            yield bit, zeros, positions

    def leaf_places(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's occurrence count before its position, plus its leaf's offset."""
        for _, _, next_positions in self._descend(values, positions):
            positions = next_positions
        return positions

    def count_below(self, values: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Count the entries in ``[intervals[0], intervals[1])`` that are less than each value."""
        counts = np.zeros(len(values), np.int64)
        for bit, zeros, _ in self._descend(values, intervals):
            counts += bit * (zeros[1] - zeros[0])
        return counts


class CompressedWaveletTree:
    """A wavelet tree in which frequent values have short paths.

    The alphabet is partitioned by frequency (Barbay, Gagie, Navarro and Nekrich, 2010). The r-th
    most frequent value is stored as the bit length of r, in a shallow tree, plus the bits after r's
    leading one. Those bits take no more space than the sequence's zero-order entropy.
    Longer codes are stored first, so each level covers only the codes that have that bit position.
    """

    def __init__(self, values: np.ndarray):
        self._codes = 1 + np.argsort(np.argsort(-np.bincount(values)))
        self._lengths = (np.frexp(self._codes)[1] - 1).astype(np.int8)
        lengths = self._lengths[values]
        self._by_length = WaveletTree(lengths)
        length_range = np.arange(self._lengths.max() + 1)
        order, n_longer = self._longest_first(lengths)
        self._leaf_to_level = n_longer - self._by_length.leaf_places(
            length_range, np.zeros_like(length_range)
        )

        codes = self._codes.astype(np.uint32)[values[order]]
        shifts = reversed(range(len(length_range) - 1))
        self._levels = {
            shift: _partition_by_bit(codes[: n_longer[shift]], shift)
            for shift in shifts
        }
        self.bits = self._by_length.bits + sum(
            level.size for level in self._levels.values()
        )

    def leaf_places(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Like ``WaveletTree.leaf_places``, but only for values that occur in the sequence."""
        lengths = self._lengths[values]
        positions = self._leaf_to_level[lengths] + self._by_length.leaf_places(
            lengths, positions
        )
        order, n_longer = self._longest_first(lengths)
        codes = self._codes[values[order]]
        next_positions = positions.take(order, axis=-1)
        for shift, level in self._levels.items():
            active = slice(n_longer[shift])
            _, next_positions[..., active] = _descend_level(
                level, (codes[active] >> shift) & 1, next_positions[..., active]
            )
        positions[..., order] = next_positions
        return positions

    def _longest_first(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a stable argsort by descending length and the count of longer codes per length."""
        counts = np.bincount(lengths, minlength=len(self._codes).bit_length())
        return np.argsort(-lengths, kind="stable"), len(lengths) - np.cumsum(counts)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling: each pass doubles the compared length for the suffixes still tied.
    """
    suffix_array = np.arange(len(text))
    tied = np.arange(len(text))
    ranks, prefix_len = text.copy(), 1
    while len(tied):
        starts = suffix_array[tied]
        keys = ranks[starts] << 32 | ranks.take(starts + prefix_len, mode="clip")
        key_order = np.argsort(keys)
        suffix_array[tied] = starts = starts[key_order]
        is_run_start = run_start_mask(keys[key_order])
        ranks[starts] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.roll(is_run_start, -1)))
        prefix_len = 2 * prefix_len
    return suffix_array


class FMIndex:
    """A substring index over a text with a unique last symbol and a document id per position.

    A pattern is represented by its suffix array *interval*: the sorted suffixes that start with it.
    """

    def __init__(self, text: np.ndarray, doc_ids: np.ndarray, max_depth: int):
        suffix_array = build_suffix_array(text)
        self._rows = len(text)
        self._preceding = CompressedWaveletTree(text[suffix_array - 1])
        self._owners = WaveletTree(doc_ids[suffix_array])
        alphabet = np.arange(text.max() + 1)
        leaf_starts = self._preceding.leaf_places(alphabet, np.zeros_like(alphabet))
        self._leaf_to_row = sizes_to_offsets(np.bincount(text))[:-1] - leaf_starts

        # For each pattern length, set a bit at every boundary between suffix array intervals.
        boundaries = np.zeros((max_depth, len(text) + 1), bool)
        symbols = text.astype(np.uint32)
        boundaries[:, [0, -1]] = True
        for length in range(1, max_depth):
            last_symbols = symbols.take(suffix_array + (length - 1), mode="clip")
            boundaries[length, :-1] = boundaries[length - 1, :-1] | run_start_mask(
                last_symbols
            )
        self._borders = BitVector(boundaries.ravel())

    def extend(self, intervals: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each pattern's interval after prepending a symbol (one backward search step)."""
        return self._leaf_to_row[symbols] + self._preceding.leaf_places(
            symbols, intervals
        )

    def shorten(self, intervals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each pattern's interval after truncating it to a length below ``max_depth``."""
        offsets = lengths * (self._rows + 1)
        boundary_ranks = self._borders.rank(offsets + intervals[0] + 1)
        return (
            self._borders.select(np.stack([boundary_ranks - 1, boundary_ranks]))
            - offsets
        )

    def occurs_before(self, intervals: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return whether each pattern occurs in a document with a lower id than the one given."""
        return self._owners.count_below(doc_ids, intervals) > 0


def matching_statistics(
    passages: RaggedArray, doc_ids: np.ndarray, query_mask: np.ndarray, max_length: int
) -> np.ndarray:
    """Return, per start position, the longest match length in a document with a lower id.

    Lengths are capped at ``max_length``. All passages are indexed. Those in ``query_mask`` are then
    matched right to left in one vectorised pass; positions in the others get 0.
    """
    # Unique separators precede each passage and end the text, so no match can cross a boundary.
    separators = passages.values.max() + 1 + np.arange(len(passages) + 1)
    text = np.insert(passages.values, passages.bounds, separators)
    doc_ids = np.unique(doc_ids, return_inverse=True)[1]
    index = FMIndex(
        text, np.append(np.repeat(doc_ids, passages.sizes + 1), 0), max_length
    )

    statistics = np.zeros_like(passages.values)
    active = np.flatnonzero(query_mask & (passages.sizes > 0))
    positions = passages.bounds[active + 1] - 1
    lengths = np.zeros_like(active)
    intervals = np.repeat([[0], [len(text)]], len(active), axis=1)
    while len(active):
        extended = index.extend(intervals, passages.values[positions])
        matched = index.occurs_before(extended, doc_ids[active])
        should_advance = matched | (lengths == 0)
        lengths = np.where(
            matched, lengths + 1, np.clip(lengths - 1, 0, max_length - 1)
        )
        extended[:, ~matched] = index.shorten(intervals[:, ~matched], lengths[~matched])
        statistics[positions] = lengths
        positions = positions - should_advance
        in_bounds = positions >= passages.bounds[active]
        intervals = extended.compress(in_bounds, axis=1)
        active = active[in_bounds]
        positions = positions[in_bounds]
        lengths = lengths[in_bounds]
    return np.minimum(statistics, max_length)
