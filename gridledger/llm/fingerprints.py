"""Compact fingerprints for estimating text similarity without access to the original texts.

A fingerprint is the lowest few bits of each bin of a one-permutation MinHash signature, packed into
64-bit words: 128 bytes by default. Truncation causes random collisions, which the estimate
corrects for (Li and König, "b-Bit Minwise Hashing", 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.arrays import to_arrow_lists
from gridledger.llm.minhash import compute_signatures
from gridledger.llm.tasks import read_table, map_text_column
from gridledger.llm.words import shingle_sets


@dataclass(frozen=True)
class Fingerprinter:
    """Column functions to compute and compare fingerprints. Comparing requires equal settings."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins <= 0
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "bins of 1, 2, 4, 8 or 16 bits must fill whole 64-bit words"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """The fingerprint of a whole text of any length, as ``array<bigint>``.

        It depends on nothing but the text's set of lower-cased word shingles, so repeated rows get
        equal fingerprints and no other row or column matters. Null, empty and blank texts share
        one fingerprint, which is unlike all others.
        """
        return map_text_column(self._pack, "array<bigint>", text)

    def likeness(self, first: Column | str, second: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints; null if either is null."""
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = F.lit(int(np.uint64(lowest_bits).view(np.int64)))

        def count_mismatched_bins(left: Column, right: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(left.bitwiseXOR(right), n)
                for n in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(mask)
            )

        mismatches_per_word = F.zip_with(first, second, count_mismatched_bins)
        mismatches = F.aggregate(
            mismatches_per_word, F.lit(0), lambda acc, count: acc + count
        )
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    def _pack(self, texts: pa.Array) -> pa.Array:
        signatures = compute_signatures(
            shingle_sets(texts, self.shingle_words), self.bins
        )
        bit_fields = (signatures & ((1 << self.bits) - 1)).reshape(-1, 64 // self.bits)
        packed = (bit_fields << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(
            axis=1
        )
        n_words = self.bins * self.bits // 64
        return to_arrow_lists(
            packed.view(np.int64), np.arange(len(texts) + 1) * n_words
        )


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lower-case hexadecimal string."""
    hex_words = F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0"))
    return F.lower(F.array_join(hex_words, ""))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint, for storage and later comparison without the text."""
    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", Fingerprinter().fingerprint("text").alias("fingerprint")
    )
