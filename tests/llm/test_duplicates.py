"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from gridledger.llm.arrays import RaggedArray
from gridledger.llm.duplicates import (
    NearDuplicateDetector,
    cluster_similar_sets,
    near_duplicate_groups,
)
from gridledger.llm.duplicates_sql import NEAR_DUPLICATE_GROUPS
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


def get_shingles(text):
    words = words_of((text or "").encode().lower().decode())
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def brute_force_duplicate_groups(rows, threshold_pct):
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            min_root, max_root = sorted([components[a], components[b]])
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in components.items()
    )


def generate_near_duplicates():
    """Generate near-threshold duplicate clusters, a long transitive chain and unrelated texts."""
    rng = Random(4)
    texts = [generate_text(seed, 1 + seed) for seed in range(30)]
    for seed, (num_words, num_copies) in enumerate([(150, 120), (60, 30), (25, 10)]):
        for _ in range(num_copies):
            words = generate_words(f"cloud {seed}", num_words)
            for _ in range(rng.randrange(5)):
                index = rng.randrange(len(words))
                words[index : index + 1] = rng.choice(
                    [[], ["new"], [words[index].upper()]]
                )
            texts.append(" ".join(words))
    chain_words = generate_words("chain", 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("percent", "slice_shingles"), [(80, 10**6), (85, 10**6), (85, 3000)]
)
def test_groups_match_brute_force(spark, percent, slice_shingles):
    rows = generate_near_duplicates()
    groups_df = NearDuplicateDetector(percent, slice_shingles=slice_shingles).groups(
        documents(spark, rows)
    )
    assert collect_sorted_tuples(groups_df) == brute_force_duplicate_groups(
        rows, percent
    )


def test_pages_sharing_only_boilerplate_skip_cross_slice_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        NearDuplicateDetector, "_visits", lambda *_: pytest.fail("slices were paired")
    )
    rows = [
        (doc_id, f"{generate_text('template', 200)} {generate_text(doc_id, 30)}")
        for doc_id in range(300)
    ]
    rows.append((300, rows[150][1] + " more"))
    actual = collect_sorted_tuples(
        NearDuplicateDetector(85, slice_shingles=5000).groups(documents(spark, rows))
    )
    assert actual == brute_force_duplicate_groups(rows, 85)
    assert [row[0] for row in actual if not row[3]] == [300]


def test_similarity_threshold_is_inclusive(spark):
    words_a = generate_words(1, 104)
    words_b = generate_words(2, 104)
    rows = list(
        enumerate(map(" ".join, [words_a, words_a[:89], words_b, words_b[:88]]))
    )
    groups_df = NearDuplicateDetector(percent=85).groups(documents(spark, rows))
    assert collect_sorted_tuples(groups_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_similar_sets_are_clustered_even_when_dissimilar_to_pivot():
    sets = RaggedArray(
        np.array([1, 2, 7, 8, 1, 2, 3, 4, 5, 1, 2, 3, 4]), np.array([0, 4, 9, 13])
    )
    assert cluster_similar_sets(sets, np.array([10, 11, 12]), 80).tolist() == [
        10,
        11,
        11,
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = dict(EDGE_CASE_ROWS)[9005]
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text + " more"),
        (2, long_text[:9000]),
        (3, generate_text("no id", 40)),
    ]
    groups_df = NearDuplicateDetector().groups(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted_tuples(groups_df) == sort_rows(
        (
            doc_id,
            len(get_shingles(text)),
            1 if doc_id == 9005 else doc_id,
            doc_id != 9005,
        )
        for doc_id, text in rows
    )
    assert records(NearDuplicateDetector().groups(documents(spark, []))) == []


def test_doc_id_with_two_texts_merges_both_components(spark):
    rows = [
        (1, generate_text(1, 50)),
        (2, generate_text(1, 50)),
        (2, generate_text(2, 50)),
        (3, generate_text(2, 51)),
    ]
    assert (
        collect_sorted_tuples(
            NearDuplicateDetector().groups(documents(spark, rows)), "component_id"
        )
        == [(1,)] * 4
    )


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (6, "A B C"),
        (7, None),
        (8, ""),
        (None, "a b c"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = NearDuplicateDetector().deduplicate(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "kept") for doc_id in (None, 5, 7, 8)
    ]


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = run_reference_sql(data_dir, "documents", NEAR_DUPLICATE_GROUPS)
    assert_same_rows(near_duplicate_groups(spark, data_dir), expected)
