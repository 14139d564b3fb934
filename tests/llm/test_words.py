"""Tests for vectorised tokenisation and shingling against a plain Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridledger.llm import tasks
from gridledger.llm.words import shingle_sets, split_words
from tests.llm.corpus import words_of

TEXTS = st.lists(st.none() | st.text("aAb é字\n\t\x00 ", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_regex_reference(texts):
    words = split_words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in words_of(text)]
    assert words.strings(np.arange(len(words))).to_pylist() == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert len(set(zip(expected, words.hashes, strict=True))) == len(set(words.hashes))
    assert len(set(words.hashes)) == len(set(expected))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_shingles_are_distinct_and_do_not_span_documents(texts):
    batch_shingles = shingle_sets(pa.array(texts, pa.string()), 3)
    for row_index, text in enumerate(texts):
        words = words_of((text or "").replace("A", "a"))
        expected = {
            tuple(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
        }
        assert batch_shingles.sizes[row_index] == len(expected)
        assert np.array_equal(
            batch_shingles[row_index], shingle_sets(pa.array([text], pa.string()), 3)[0]
        )


def test_word_hash_depends_on_every_byte():
    words = ["a" * size for size in range(1, 70)]
    words += [
        word[:n] + "b" + word[n + 1 :] for word in words for n in range(len(word))
    ]
    assert len(set(split_words(pa.array(words)).hashes)) == len(words)


def test_chunks_are_bounded_and_preserve_all_rows():
    texts = [None, "x" * 3 * tasks.CHUNK_BYTES, *[""] * 3 * tasks.CHUNK_ROWS, "y"]
    chunks = list(tasks.iter_chunks([pa.record_batch({"text": texts})]))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert [len(chunk) for chunk in chunks] == [2, *[tasks.CHUNK_ROWS] * 3, 1]
