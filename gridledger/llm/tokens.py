"""Encode a text column as token ids using the ``tokenizers`` library.

Tokenizers that discard whitespace encode each word independently. For those, each worker caches
token ids per word, and only cache misses are sent to the tokenizer.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gridledger.llm.arrays import (
    RaggedArray,
    below,
    sizes_to_offsets,
    distinct,
    concat_ranges,
)
from gridledger.llm.words import split_words

# Per-worker word cache: the number of slots, and the token id count above which it is cleared.
REMEMBERED_WORDS = 1 << 22
REMEMBERED_IDS = 1 << 24

# Batch size for encoding uncached words.
WORDS_PER_CALL = 256

# A tokenizer can encode word by word if the whitespace in this text does not affect its token ids.
SPACING_PROBE = " Words  apart,\tor\non\r\n\n1 2 lines . it 's é 字 字 "


class TextEncoder:
    """Encodes texts without adding special tokens. Null is treated as an empty string."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_encodings = self._encode_whole([SPACING_PROBE]), self._encode_words(
            SPACING_PROBE.split()
        )
        self._by_word = np.array_equal(*(ids.values for ids in probe_encodings))
        self._slots = np.zeros(
            REMEMBERED_WORDS, [("word", "u8"), ("start", "i4"), ("size", "i4")]
        )
        id_dtype = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._ids = np.empty(REMEMBERED_IDS, id_dtype)
        self._used = 0

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        if not self._by_word:
            return self._encode_whole(texts.fill_null("").to_pylist())
        words = split_words(texts)
        unique_idx, inverse_idx = distinct(words.hashes)
        hashes = words.hashes[unique_idx]
        if self._used > REMEMBERED_IDS:
            self._slots[:], self._used = 0, 0
        entries = self._slots[below(hashes, len(self._slots))]
        cache_misses = np.flatnonzero(entries["word"] != hashes)
        entries[cache_misses] = self._learn(
            hashes[cache_misses], words.strings(unique_idx[cache_misses]).to_pylist()
        )

        starts = entries["start"][inverse_idx]
        sizes = entries["size"][inverse_idx]
        return RaggedArray(
            self._ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[words.bounds],
        )

    def _learn(self, hashes: np.ndarray, words: list[str]) -> np.ndarray:
        encoded = self._encode_words(words)
        end = self._used + len(encoded.values)
        if end > len(self._ids):
            self._ids = np.pad(self._ids, (0, end - len(self._ids)))
        self._ids[self._used : end] = encoded.values
        fields = hashes, self._used + encoded.bounds[:-1], encoded.sizes
        entries = np.rec.fromarrays(fields, self._slots.dtype)
        self._slots[below(hashes, len(self._slots))], self._used = entries, end
        return entries

    def _encode_whole(self, texts: list[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int64
        )
        return RaggedArray(ids, sizes_to_offsets(list(map(len, encodings))))

    def _encode_words(self, words: list[str]) -> RaggedArray:
        ids, sizes = [], []
        for batch in batched(words, WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            sizes += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return RaggedArray(np.array(ids, np.int64), sizes_to_offsets(sizes))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """Return this process's cached encoder, reused across tasks.

    Tokenizer parallelism is disabled by default because each task has only one core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
