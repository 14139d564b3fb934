"""Vectorized word splitting and hashing for text columns, without a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from gridledger.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sizes_to_offsets,
    run_start_mask,
    hash64,
)

# Masks for the first 0 to 8 bytes of a little-endian 64-bit integer.
BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Words longer than this many bytes are rare and are hashed individually.
LONG_WORD_THRESHOLD = 32


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Lookup tables of word bytes. All include non-ASCII bytes, so UTF-8 characters are never split.
NOT_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")
ALPHABETIC = _byte_class(rb"[A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """Words from a batch of texts, indexed consecutively and stored as byte ranges of one buffer."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    """Word offsets: text ``n`` spans ``bounds[n]`` to ``bounds[n + 1]``, exclusive."""

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def locate(self, word_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each word index to its text index and its position within that text."""
        text_idx = np.searchsorted(self.bounds, word_idx, "right") - 1
        return text_idx, word_idx - self.bounds[text_idx]

    def bytes_at(self, offsets: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each offset as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[offsets] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        lengths = self.ends - self.starts
        hashes = hash64(
            self.bytes_at(self.starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        pending_idx = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD_THRESHOLD, 8):
            next_bytes = self.bytes_at(
                self.starts[pending_idx] + offset, lengths[pending_idx] - offset
            )
            hashes[pending_idx] = hash64(hashes[pending_idx] ^ next_bytes)
            pending_idx = pending_idx[lengths[pending_idx] > offset + 8]
        for i in pending_idx:
            hashes[i] = xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]])
        return hashes

    def grams(self, ngram_size: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram starting at each word, truncated at its text's end."""
        weights = hash64(np.arange(ngram_size)) | 1
        sums = self.hashes.copy()
        for offset in range(1, ngram_size):
            terms = self.hashes[offset:] * weights[offset]
            terms[self.remaining[:-offset] <= offset] = 0
            sums[:-offset] += terms
        return hash64(sums)

    def strings(self, word_idx: np.ndarray) -> pa.Array:
        """Return the words at the given indices as an Arrow string array."""
        offsets = np.zeros(2 * len(self) + 1, np.int64)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        separators_and_words = pa.Array.from_buffers(
            pa.large_string(), 2 * len(self), buffers
        )
        return separators_and_words.take(2 * word_idx + 1)

    def passages(self, first_idx: np.ndarray, last_idx: np.ndarray) -> list[str]:
        """Return the text of each inclusive word range, preserving the original separators."""
        spans = zip(
            self.starts[first_idx].tolist(), self.ends[last_idx].tolist(), strict=True
        )
        return [self.data[start:end].decode() for start, end in spans]


def split_words(
    texts: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = False
) -> Words:
    """Split texts into maximal runs of ``word_bytes``.

    ``lower`` lowercases ASCII letters only. Null text has no words.
    """
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8])
    is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
    transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = transitions[0::2] + 1
    ends = transitions[1::2] + 1
    bounds = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in encoded])
    )
    return Words(data.lower() if lower else data, starts, ends, bounds)


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's distinct shingles of ``shingle_size`` lowercased words as sorted hashes.

    A shorter text yields a single shingle of all its words; a text with no words yields none.
    """
    words = split_words(texts, lower=True)
    is_shingle_start = words.remaining >= shingle_size
    is_shingle_start[words.bounds[:-1][words.counts > 0]] = True
    shingles = RaggedArray(words.grams(shingle_size), words.bounds).keep(
        is_shingle_start
    )
    for start, end in pairwise(shingles.bounds.tolist()):
        shingles.values[start:end].sort()
    return shingles.keep(run_start_mask(shingles.values, shingles.owners))
