"""Pack documents into training sequences along a space-filling curve.

Each document is tokenized once and assigned a Hilbert key based on its tokens. Only the keys and
lengths are range-sorted. A running total gives each document its offset in a global token stream,
which is split at every multiple of the sequence length. As a result, each sequence contains related
documents and only the last one can need padding.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridledger.llm.arrays import to_arrow_binary, sizes_to_offsets, concat_ranges
from gridledger.llm.curve import curve_keys
from gridledger.llm.tasks import (
    Columns,
    select_id_and_text,
    map_chunks,
    read_table,
    materialize_and_free_shuffle,
)
from gridledger.llm.tokens import worker_encoder
from gridledger.operators.ordered import group_and_order, running_sum

ENCODED_SCHEMA = "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,"
    " offset bigint, ids binary"
)


def default_tokenizer() -> str:
    """Return the path of the word-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder that has one"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@dataclass(frozen=True)
class CurvePacker:
    """Splits tokenized documents into pieces that fill sequences. Token ids are little-endian uint32."""

    tokenizer_file: str = field(default_factory=default_tokenizer)
    """Path to a ``tokenizers`` JSON file, which is read on the driver and sent to the tasks."""
    end_id: int = 2
    """The token id appended to each document."""
    sequence_tokens: int = 4096

    def pieces(self, documents: DataFrame) -> DataFrame:
        """Split documents at sequence boundaries and return one row per piece.

        The columns are ``doc_id``; ``start`` and ``length`` within the document's ``doc_tokens``;
        the zero-based ``sequence_id`` and the ``offset`` in that sequence; and the token ``ids``.

        A null or empty text yields only the end token, and a long one spans several sequences. Every
        row is packed, including duplicates and rows with a null id; curve key ties are broken by id.
        Other columns are ignored, and empty input produces empty output.
        """
        tokenizer_json = Path(self.tokenizer_file).read_text(encoding="utf-8")
        # Keep token ids in the smallest dtype that fits until the documents are split.
        max_token_id = max(
            self.end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        id_dtype = np.min_scalar_type(max_token_id).newbyteorder("<")

        encode_chunk = partial(self._encode, tokenizer_json, id_dtype)
        encoded_df = map_chunks(
            select_id_and_text(documents), encode_chunk, ENCODED_SCHEMA
        ).withColumns(
            {"checksum": F.crc32("ids"), "line": F.monotonically_increasing_id()}
        )
        encoded_df = materialize_and_free_shuffle(encoded_df)
        sort_keys = ["curve_key", "doc_id", "checksum", "line"]
        offsets_df = (
            group_and_order(
                encoded_df.select(*sort_keys, "doc_tokens", F.lit(0).alias("all")),
                ["all"],
                sort_keys,
            )
            .add(through=running_sum("doc_tokens"))
            .rows()
            .selectExpr("line", "through - doc_tokens AS place")
        )
        with_offsets_df = encoded_df.join(offsets_df, "line").select(
            "doc_id", "doc_tokens", "place", "ids"
        )
        return map_chunks(
            with_offsets_df, partial(self._cut, id_dtype), PIECE_SCHEMA, sized_by="ids"
        )

    def sequences(self, pieces_df: DataFrame, pad_id: int = 0) -> DataFrame:
        """Assemble one row per sequence with ``doc_ids``, ``offsets``, ``n_tokens`` and padded ``ids``.

        A sequence whose length is a power of two is not padded.
        """
        grouped_df = pieces_df.groupBy("sequence_id").agg(
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            ),
            F.sum("length").alias("n_tokens"),
        )
        ids_sql = "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more))"
        padded_size_sql = (
            f"int(4 * if(bit_count(n_tokens) = 1, n_tokens, {self.sequence_tokens}))"
        )
        return grouped_df.selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "n_tokens",
            f"rpad({ids_sql}, {padded_size_sql}, X'{pad_id.to_bytes(4, 'little').hex()}') AS ids",
        )

    def _encode(
        self, tokenizer_json: str, id_dtype: np.dtype, chunk: pa.RecordBatch
    ) -> Columns:
        tokens = worker_encoder(tokenizer_json).encode(chunk["text"])
        ids = np.insert(tokens.values.astype(id_dtype), tokens.bounds[1:], self.end_id)
        sizes = tokens.sizes + 1
        return (
            chunk["doc_id"],
            curve_keys(tokens),
            sizes,
            to_arrow_binary(ids, sizes_to_offsets(sizes)),
        )

    def _cut(self, id_dtype: np.dtype, chunk: pa.RecordBatch) -> Columns:
        seq_len = self.sequence_tokens
        doc_starts = chunk["place"].to_numpy()
        doc_lengths = chunk["doc_tokens"].to_numpy()
        piece_counts = (
            (doc_starts + doc_lengths - 1) // seq_len - doc_starts // seq_len + 1
        )
        rows = np.repeat(np.arange(len(chunk)), piece_counts)
        sequence_ids = concat_ranges(doc_starts // seq_len, piece_counts)
        piece_starts = np.maximum(doc_starts[rows], sequence_ids * seq_len)
        piece_lengths = (
            np.minimum((doc_starts + doc_lengths)[rows], (sequence_ids + 1) * seq_len)
            - piece_starts
        )
        ids = np.frombuffer(b"".join(chunk["ids"].to_pylist()), id_dtype).astype("<u4")
        return (
            chunk["doc_id"].take(rows),
            piece_starts - doc_starts[rows],
            piece_lengths,
            doc_lengths[rows],
            sequence_ids,
            piece_starts % seq_len,
            to_arrow_binary(ids, sizes_to_offsets(piece_lengths)),
        )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    pieces_df = CurvePacker().pieces(read_table(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
