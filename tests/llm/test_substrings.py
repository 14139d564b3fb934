"""Tests that sharded FM-index deduplication removes the same windows as a brute-force lookup."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridledger.llm.arrays import RaggedArray, sizes_to_offsets
from gridledger.llm.fm_index import (
    BitVector,
    CompressedWaveletTree,
    WaveletTree,
    matching_statistics,
    build_suffix_array,
)
from gridledger.llm.substrings import RepeatedPassageDetector, repeated_passage_removal
from gridledger.llm.substrings_sql import REPEATED_PASSAGE_REMOVAL
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    run_reference_sql,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, records, sort_rows, collect_sorted_tuples


def find_duplicate_positions(rows, window_size):
    """For each (doc_id, words) row, return positions in windows shared with a lower doc_id."""
    windows = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for _, words in rows
    ]
    min_doc_ids = {}
    for (doc_id, _), doc_windows in zip(rows, windows, strict=True):
        for window in doc_windows if doc_id is not None else []:
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    return [
        {
            position
            for start, window in enumerate(doc_windows)
            if doc_id is not None and min_doc_ids[window] < doc_id
            for position in range(start, start + window_size)
        }
        for (doc_id, _), doc_windows in zip(rows, windows, strict=True)
    ]


def brute_force_deduplicate(rows, window_size=13):
    tokenized = [(doc_id, words_of(text)) for doc_id, text in rows]
    return sort_rows(
        (
            doc_id,
            len(words),
            len(removed),
            " ".join(word for i, word in enumerate(words) if i not in removed),
        )
        for (doc_id, words), removed in zip(
            tokenized, find_duplicate_positions(tokenized, window_size), strict=True
        )
    )


def generate_overlapping_texts():
    """Generate rows that mix slices of a shared word list, random words and a repeated phrase."""
    rng = Random(7)
    shared_words = generate_words("stock", 700)
    rows = []
    for doc_id in rng.sample(range(-50, 500), 120):
        words = []
        for segment in range(rng.randrange(6)):
            start = rng.randrange(700)
            length = rng.choice([5, 12, 13, 14, 40, 300])
            shared_slice = shared_words[start : start + length]
            random_words = generate_words(f"{doc_id} {segment}", length)
            words += rng.choice(
                [shared_slice, shared_words[:30], random_words, ["la", "di"] * 9]
            )
        rows.append((doc_id, "".join(word + rng.choice(" \n\t") for word in words)))
    return rows


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=150), st.data())
def test_wavelet_counts_and_suffix_array_match_brute_force(values, data):
    low = data.draw(st.integers(0, len(values)))
    high = data.draw(st.integers(low, len(values)))
    bound = data.draw(st.sampled_from(values))
    tree = WaveletTree(np.array(values))
    span = np.array([[low], [high]])
    assert tree.count_below(np.array([bound]), span) == sum(
        value < bound for value in values[low:high]
    )
    start, end = tree.leaf_places(np.array([bound]), span)
    assert end - start == values[low:high].count(bound)
    text = [*values, 10]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 70), min_size=1, max_size=200))
def test_compressed_tree_rank_matches_prefix_counts(values):
    queries = [
        (value, position)
        for value in set(values)
        for position in range(len(values) + 1)
    ]
    symbols, positions = np.array(queries).T
    tree = CompressedWaveletTree(np.array(values))
    starts, ends = tree.leaf_places(symbols, np.stack([0 * positions, positions]))
    assert (ends - starts).tolist() == [
        values[:position].count(value) for value, position in queries
    ]


def test_compressed_tree_size_depends_on_entropy_not_alphabet_size():
    samples = np.random.default_rng(0).zipf(1.3, 200_000)
    _, values, counts = np.unique(samples, return_inverse=True, return_counts=True)
    entropy = -counts @ np.log2(counts / len(values))
    bits = CompressedWaveletTree(values).bits
    assert bits <= entropy + 4 * len(values)
    assert bits < WaveletTree(values).bits / 2


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.lists(st.integers(0, 2), min_size=1)),
        min_size=1,
    ),
    st.integers(1, 6),
)
def test_matching_statistics_equal_brute_force(rows, max_length):
    def compute_match_length(doc_id, suffix):
        earlier_texts = [
            bytes(symbols) for other_id, symbols in rows if other_id < doc_id
        ]
        prefixes = (
            bytes(suffix[:length])
            for length in range(1, min(max_length, len(suffix)) + 1)
        )
        return sum(any(prefix in text for text in earlier_texts) for prefix in prefixes)

    doc_ids, sequences = zip(*rows, strict=True)
    passages = RaggedArray(
        np.concatenate(sequences), sizes_to_offsets(list(map(len, sequences)))
    )
    actual = matching_statistics(
        passages, np.array(doc_ids), np.ones(len(rows), bool), max_length
    )
    expected = [
        compute_match_length(doc_id, symbols[i:])
        for doc_id, symbols in rows
        for i in range(len(symbols))
    ]
    assert actual.tolist() == expected


def test_select_is_inverse_of_rank():
    bits = np.random.default_rng(1).random(5000) < np.linspace(0, 1, 5000) ** 4
    vector = BitVector(bits)
    set_positions = np.flatnonzero(bits)
    assert vector.rank(set_positions).tolist() == list(range(len(set_positions)))
    assert vector.select(vector.rank(set_positions)).tolist() == set_positions.tolist()


@pytest.mark.parametrize(
    "finder",
    [
        RepeatedPassageDetector(),
        RepeatedPassageDetector(max_occurrences=3, shard_bytes=1),
        RepeatedPassageDetector(window_words=4, anchor_words=2, max_occurrences=20),
    ],
)
def test_deduplication_matches_brute_force(spark, finder):
    rows = generate_overlapping_texts()
    result_df = finder.remove(documents(spark, rows)).drop("removed")
    assert collect_sorted_tuples(result_df) == brute_force_deduplicate(
        rows, finder.window_words
    )


def test_removed_ranges_are_merged_and_matching_is_case_sensitive(spark):
    shared_text = generate_text(1, 20)
    rows = [
        (1, shared_text),
        (2, f"new {shared_text} {shared_text} new {shared_text}"),
        (3, shared_text.upper()),
    ]
    actual = records(
        RepeatedPassageDetector().remove(documents(spark, rows)).orderBy("doc_id")
    )
    spans = [{"start": 1, "end": 41}, {"start": 42, "end": 62}]
    assert [row["removed"] for row in actual] == [[], spans, []]


def test_handles_edge_case_rows(spark):
    texts = dict(EDGE_CASE_ROWS)
    rows = [
        *EDGE_CASE_ROWS,
        (9008, generate_text("other", 15) + " " + generate_text("lowest", 20)),
        (
            9010,
            f"{texts[9005][1000:]} {generate_text('no id', 40)} {texts[9009]} {texts[9008]}",
        ),
        (None, generate_text("lowest", 20)),
    ]
    detector = RepeatedPassageDetector(shard_bytes=1)
    result_df = detector.remove(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted_tuples(result_df.drop("removed")) == brute_force_deduplicate(
        rows
    )
    assert records(detector.remove(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = run_reference_sql(data_dir, "documents", REPEATED_PASSAGE_REMOVAL)
    assert_same_rows(repeated_passage_removal(spark, data_dir), expected)
