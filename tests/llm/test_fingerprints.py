"""Tests that fingerprints give unbiased Jaccard similarity estimates, even for very short texts."""

from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridledger.llm.arrays import RaggedArray, below, hash64
from gridledger.llm.fingerprints import Fingerprinter, to_hex, document_fingerprints
from gridledger.llm.minhash import bins_per_band, compute_signatures
from gridledger.llm.tasks import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import records


def compute_similarities(spark, pairs, fingerprinter=Fingerprinter()):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("a"), fingerprinter.fingerprint("b")
    )
    return [row[0] for row in pairs_df.select(similarity).collect()]


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize(
    ("length", "shift"), [(8, 1), (8, 4), (34, 10), (904, 100), (904, 600)]
)
def test_similarity_estimates_are_unbiased(spark, bits, length, shift):
    word_lists = (generate_words(seed, length + shift) for seed in range(200))
    pairs = [
        (" ".join(words[:length]), " ".join(words[shift:])) for words in word_lists
    ]
    num_shingles = length - 4
    expected = (num_shingles - shift) / (num_shingles + shift)
    estimates = compute_similarities(spark, pairs, Fingerprinter(bits=bits))
    assert mean(estimates) == pytest.approx(expected, abs=0.03)
    assert mean(abs(value - expected) for value in estimates) < 0.06


def test_bin_uses_own_min_hash_or_is_densified_from_non_empty_bin():
    hashes, num_bins = hash64(np.arange(40)), 64
    min_hashes = {}
    for bin_index, value in zip(below(hashes, num_bins), hashes, strict=True):
        min_hashes[bin_index] = min(value, min_hashes.get(bin_index, value))
    (signature,) = compute_signatures(RaggedArray(hashes, np.array([0, 40])), num_bins)
    for bin_index, salt in enumerate(hash64(np.arange(num_bins))):
        candidates = (
            [min_hashes[bin_index]]
            if bin_index in min_hashes
            else list(min_hashes.values())
        )
        assert signature[bin_index] in hash64(np.array(candidates) ^ salt)


def test_bins_per_band_increases_with_threshold():
    assert [
        bins_per_band(similarity, 256, 1e-5) for similarity in (0.5, 0.8, 0.85)
    ] == [2, 6, 7]


def test_similarity_is_one_for_equal_shingle_sets_and_uses_full_text(spark):
    long_text = generate_text(1, 100_000)
    pairs = [
        ("A b\nC", "a  B c"),
        (None, " "),
        (long_text, long_text),
        (long_text, long_text + generate_text(2, 100_000)),
    ]
    *identical_scores, half_overlap_score = compute_similarities(spark, pairs)
    assert identical_scores == [1, 1, 1]
    assert half_overlap_score == pytest.approx(0.5, abs=0.1)
    assert compute_similarities(spark, [(None, "word")])[0] < 0.1


def test_fingerprints_every_edge_case_row(spark):
    fingerprint_col = to_hex(Fingerprinter().fingerprint("text")).alias("print")
    actual = records(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).select(
            "text", fingerprint_col
        )
    )
    assert [len(row["print"]) for row in actual] == [256] * len(EDGE_CASE_ROWS)
    assert len({row["print"] for row in actual}) == len(
        {(text or "").strip() for _, text in EDGE_CASE_ROWS}
    )
    assert records(documents(spark, []).select(fingerprint_col)) == []


def test_similarity_is_null_for_null_fingerprint(spark):
    fingerprinter = Fingerprinter()
    similarity = fingerprinter.likeness(
        F.lit(None).cast("array<bigint>"), fingerprinter.fingerprint(F.lit("a"))
    )
    assert spark.range(1).select(similarity).first()[0] is None


def test_rejects_bins_not_aligned_to_64_bit_words():
    with pytest.raises(ValueError, match="64-bit"):
        Fingerprinter(bins=10)


def test_query_assigns_same_fingerprint_to_duplicates(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs_df = read_table(spark, data_dir, "documents")
    fingerprints_df = document_fingerprints(spark, data_dir).join(docs_df, "doc_id")
    distinct_count = docs_df.select("text").distinct().count()
    assert (
        fingerprints_df.select("text", "fingerprint").distinct().count()
        == distinct_count
        < fingerprints_df.count()
    )
