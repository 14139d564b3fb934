"""Tests that sequence packing preserves all token IDs, leaves no gaps and groups similar texts."""

import zlib
from collections import defaultdict
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridledger.llm import tokens
from gridledger.llm.curve import hilbert_keys
from gridledger.llm.packing import CurvePacker, default_tokenizer, packed_pieces
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    run_reference_sql,
    generate_text,
    with_conflicting_columns,
)
from tests.support import records, sort_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def sort_and_check_contiguous(pieces_df, sequence_length):
    """Return the pieces sorted by sequence and offset, asserting that they are contiguous."""
    sorted_pieces = records(pieces_df.orderBy("sequence_id", "offset"))
    position = 0
    for piece in sorted_pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            position, sequence_length
        )
        assert 0 < piece["length"] <= sequence_length - piece["offset"]
        position += piece["length"]
    return sorted_pieces


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 16)
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 64)
    tokenizer_json = (
        Path(default_tokenizer()).with_name(name).read_text(encoding="utf-8")
    )
    encoder = tokens.TextEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = (
        st.sampled_from([*" \n\x0b\x1c ́'sΣİ1.", "the", "<|endoftext|>"]) | st.text()
    )

    @settings(deadline=None, database=None, max_examples=200)
    @given(st.lists(st.lists(fragments).map("".join), max_size=4))
    def assert_matches_reference(texts):
        actual = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [actual[i].tolist() for i in range(len(texts))] == expected

    assert_matches_reference()


def test_edge_case_rows_round_trip(either_spark, ids_of):
    rows = [
        *EDGE_CASE_ROWS,
        (9008, "another text"),
        *((n, generate_text(n, 7 * n)) for n in range(60)),
    ]
    pieces_df = CurvePacker(sequence_tokens=512).pieces(
        with_conflicting_columns(documents(either_spark, rows))
    )
    reassembled = []
    for piece in sort_and_check_contiguous(pieces_df, 512):
        if piece["start"] == 0:
            reassembled.append((piece["doc_id"], piece["doc_tokens"], []))
        assert (piece["doc_id"], piece["start"]) == (
            reassembled[-1][0],
            len(reassembled[-1][2]),
        )
        reassembled[-1][2].extend(np.frombuffer(piece["ids"], "<u4").tolist())
    expected = [
        (doc_id, len(token_ids := ids_of(text)), token_ids) for doc_id, text in rows
    ]
    assert sort_rows(reassembled) == sort_rows(expected)
    assert records(CurvePacker().pieces(documents(either_spark, []))) == []


def test_hilbert_order_clusters_documents_by_vocabulary(spark):
    languages = [*SYLLABLES] * 100
    rows = [
        (doc_id, generate_text(doc_id, 400, lang))
        for doc_id, lang in enumerate(languages)
    ]
    pieces = sort_and_check_contiguous(
        CurvePacker().pieces(documents(spark, rows)), 4096
    )
    assert (
        sum(
            languages[a["doc_id"]] != languages[b["doc_id"]]
            for a, b in pairwise(pieces)
        )
        < 20
    )


@pytest.mark.parametrize(("words", "last_ids"), [(11, 4), (12, 8)])
def test_pads_only_last_sequence_to_power_of_two(spark, ids_of, words, last_ids):
    packer = CurvePacker(sequence_tokens=8)
    sequences_df = packer.sequences(
        packer.pieces(documents(spark, [(1, "a " * words)])), pad_id=7
    )
    actual = [
        np.frombuffer(token_ids, "<u4").tolist()
        for *_, token_ids in collect_sorted_tuples(sequences_df)
    ]
    padded_ids = ids_of("a " * words) + [7] * 8
    assert actual == [padded_ids[:8], padded_ids[8 : 8 + last_ids]]


def test_query_checksums_cover_all_token_ids(spark, data_root, ids_of):
    data_dir = str(data_root / "sf0.01")
    rows = run_reference_sql(data_dir, "documents", "FROM documents").to_pylist()
    ids_by_doc = {row["doc_id"]: ids_of(row["text"]) for row in rows}
    covered_counts = defaultdict(int)
    for piece in sort_and_check_contiguous(packed_pieces(spark, data_dir), 4096):
        doc_id, start, length, checksum, doc_tokens, *_ = piece.values()
        assert (start, doc_tokens) == (covered_counts[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids_by_doc[doc_id][start : start + length], "<u4")
        )
        covered_counts[doc_id] += length
    assert covered_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
