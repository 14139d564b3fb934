"""Substring deduplication: remove passages found in an earlier document, using per-shard FM-indexes.

Searching every shard for every document would be quadratic in the corpus size. Shards are
therefore partitioned by content, which guarantees that identical word windows are co-located:

1. A window's *anchor* is its minimizer: the minimum hash of its short word n-grams. Identical
   windows have the same anchor, and adjacent windows usually do too, so a text has few anchors.
2. Each repeated anchor is assigned a *bucket* (the ``home`` column), keyed by one of the word
   blocks containing it. The anchors of a copied passage pick the same block, so it is not split.
3. A task packs whole buckets into shards, indexes each shard and queries it with its own passages.
   A window is a duplicate if the matching statistic of its first word reaches the window length.
4. Anchors too frequent for one shard are salted across several buckets, each of which is
   deduplicated locally. Only windows with no earlier match in their bucket go on to another pass,
   in which identical windows share one bucket, or far fewer buckets than before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.arrays import (
    RaggedArray,
    to_arrow_lists,
    run_start_mask,
    distinct,
    hash64,
    concat_ranges,
    find_run_bounds,
)
from gridledger.llm.fm_index import matching_statistics
from gridledger.llm.tasks import (
    Columns,
    iter_chunks,
    select_id_and_text,
    map_chunks,
    map_stream,
    read_table,
    materialize_and_free_shuffle,
)
from gridledger.llm.words import Words, split_words
from gridledger.operators.joins import join_null_safe
from gridledger.sources.scratch import release_staged_tables

# Block size in words. A run of windows never crosses a block boundary.
BLOCK_WORDS = 128

# A run of consecutive windows that have the same anchor.
ANCHORED_RUN_SCHEMA = "anchor bigint, doc_id bigint, start int, windows int"

# A passage routed to bucket ``home``; ``homes`` is the number of buckets that may hold its windows.
# Shard output uses the same schema, with null text marking a duplicate span.
PASSAGE_SCHEMA = (
    "doc_id bigint, version bigint, start int, end int, home bigint, homes bigint,"
    " is_later boolean, text string"
)


@dataclass(frozen=True)
class RepeatedPassageDetector:
    """Finds word sequences that also occur in a document with a smaller id.

    Only ``window_words`` affects the result; the other settings control sharding.
    """

    window_words: int = 13
    """Minimum length of a duplicate passage, in words."""
    anchor_words: int = 6
    """Anchor n-gram size. Smaller values give fewer anchors but more chance matches."""
    max_occurrences: int = 2048
    """Approximate limit on occurrences of one anchor per bucket."""
    shard_bytes: int = 4 << 20
    """Target shard size. No new bucket is added once a shard reaches it."""

    def __post_init__(self):
        sizes = self.window_words, self.anchor_words, self.shard_bytes
        if min(sizes) < 1 or self.max_occurrences < 2:
            raise ValueError(
                "all settings must be positive, and max_occurrences at least 2"
            )

    def remove(self, documents: DataFrame) -> DataFrame:
        """Remove duplicate passages from each document.

        Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` and ``removed`` for each row.
        Words are split on ASCII whitespace and compared without normalization, over the full
        original texts. ``kept_text`` joins the remaining words with single spaces, and ``removed``
        lists the removed word ranges as ``start`` and exclusive ``end``.

        Null text has no words. Rows that share an id are not deduplicated against each other, and
        each produces an output row; rows with a null id are excluded from matching. Other columns
        are ignored, and empty input gives empty output.
        """
        texts_df = select_id_and_text(documents).withColumn(
            "version", F.xxhash64("text")
        )
        with_id_df = texts_df.where("doc_id IS NOT NULL").drop("version")
        routes_df = materialize_and_free_shuffle(
            self._routes(map_chunks(with_id_df, self._anchor_runs, ANCHORED_RUN_SCHEMA))
        )
        routed_df = join_null_safe(texts_df, routes_df.hint("merge"), ["doc_id"])
        passages_df = map_chunks(routed_df, self._cut_passages, PASSAGE_SCHEMA)
        span_dfs = []
        while not span_dfs or not passages_df.isEmpty():
            partitioned_df = (
                passages_df.repartition("home").distinct().sortWithinPartitions("home")
            )
            searched_df = materialize_and_free_shuffle(
                map_stream(partitioned_df, self._search_shards, PASSAGE_SCHEMA)
            )
            span_dfs.append(searched_df.where("text IS NULL"))
            passages_df = searched_df.where("text IS NOT NULL")
        release_staged_tables(routes_df)

        repeats_df = (
            reduce(DataFrame.union, span_dfs)
            .groupBy("doc_id")
            .agg(F.collect_set(F.struct("start", "end", "version")).alias("repeats"))
        )
        annotated_df = join_null_safe(
            texts_df, repeats_df, ["doc_id"], "left"
        ).selectExpr(
            "doc_id",
            "text",
            "filter(repeats, found -> found.version = version) AS repeats",
        )
        return map_chunks(
            annotated_df,
            _remove_repeated_spans,
            "doc_id bigint, n_words bigint, n_removed bigint, kept_text string,"
            " removed array<struct<start: bigint, end: bigint>>",
        )

    def _anchor_runs(self, chunk: pa.RecordBatch) -> Columns:
        words = split_words(chunk["text"])
        anchor_words = min(self.anchor_words, self.window_words)
        ngram_hashes = words.grams(anchor_words).view(np.int64)
        min_hashes = ngram_hashes.copy()
        for offset in range(1, self.window_words - anchor_words + 1):
            np.minimum(
                min_hashes[:-offset], ngram_hashes[offset:], out=min_hashes[:-offset]
            )

        window_counts = np.maximum(words.counts - self.window_words + 1, 0)
        anchors = min_hashes[words.remaining >= self.window_words]
        starts = concat_ranges(np.zeros_like(window_counts), window_counts)
        first_idx, last_idx = find_run_bounds(
            run_start_mask(anchors) | (starts % BLOCK_WORDS == 0)
        )
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), window_counts)
        return (
            anchors[first_idx],
            doc_ids[first_idx],
            starts[first_idx],
            last_idx - first_idx + 1,
        )

    def _routes(self, anchor_runs_df: DataFrame) -> DataFrame:
        """Per document, assign buckets to runs with repeated anchors and flag possible duplicates."""
        block_hash_sql = f"xxhash64(doc_id, start DIV {BLOCK_WORDS})"
        repeated_anchors_df = (
            anchor_runs_df.groupBy("anchor")
            .agg(
                F.count("*").alias("occurrences"),
                F.min("doc_id").alias("first_id"),
                F.expr(f"min({block_hash_sql}) AS home"),
            )
            .where("occurrences > 1")
        )
        # Round up to a power of four so that most anchors in a passage get the same bucket count.
        bucket_count_sql = (
            f"bigint(pow(4, ceil(log(4, ceil(occurrences / {self.max_occurrences})))))"
        )
        route = F.expr(
            f"struct(start, windows, home ^ pmod({block_hash_sql}, homes) AS home, homes,"
            " doc_id > first_id AS is_later)"
        )
        bucketed_df = join_null_safe(
            anchor_runs_df,
            repeated_anchors_df.withColumn("homes", F.expr(bucket_count_sql)),
            ["anchor"],
        )
        return bucketed_df.groupBy("doc_id").agg(F.collect_set(route).alias("routes"))

    def _cut_passages(self, chunk: pa.RecordBatch) -> Columns:
        """Merge adjacent runs routed to the same bucket and extract their text.

        Consecutive duplicate rows are skipped, as they would produce the same passages.
        """
        chunk = chunk.filter(
            run_start_mask(chunk["doc_id"].to_numpy(), chunk["version"].to_numpy())
        )
        words = split_words(chunk["text"])
        routes = chunk["routes"].flatten()
        row_idx = np.repeat(
            np.arange(len(chunk)), pc.list_value_length(chunk["routes"])
        )
        starts, window_counts, *routing_columns = map(np.asarray, routes.flatten())
        # Texts that share an id also get each other's routes, so clip routes to the text length.
        ends = np.minimum(
            starts + window_counts, words.counts[row_idx] - self.window_words + 1
        )
        valid_idx = np.flatnonzero(ends > starts)
        order = valid_idx[np.lexsort((starts[valid_idx], row_idx[valid_idx]))]
        row_idx, starts, ends, buckets, bucket_counts, is_later = (
            column[order] for column in (row_idx, starts, ends, *routing_columns)
        )
        is_passage_start = run_start_mask(
            row_idx, buckets, bucket_counts, starts // BLOCK_WORDS
        ) | (starts != np.roll(ends, 1))
        first_idx, last_idx = find_run_bounds(is_passage_start)
        row_idx, starts, ends = (
            row_idx[first_idx],
            starts[first_idx],
            ends[last_idx] + self.window_words - 1,
        )
        return (
            chunk["doc_id"].take(row_idx),
            chunk["version"].take(row_idx),
            starts,
            ends,
            buckets[first_idx],
            bucket_counts[first_idx],
            np.logical_or.reduceat(is_later, first_idx),
            words.passages(
                words.bounds[row_idx] + starts, words.bounds[row_idx] + ends - 1
            ),
        )

    def _shards(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack passages into shards without splitting a bucket. Input must be sorted by ``home``."""
        buffered_chunks, buffered_bytes = [], 0
        for chunk in iter_chunks(batches):
            if buffered_bytes >= self.shard_bytes:
                split_idx = np.searchsorted(
                    chunk["home"], buffered_chunks[-1]["home"][-1].as_py(), "right"
                )
                if split_idx < len(chunk):
                    yield pa.concat_batches([*buffered_chunks, chunk[:split_idx]])
                    buffered_chunks = []
                    buffered_bytes = 0
                    chunk = chunk[split_idx:]
            buffered_chunks.append(chunk)
            buffered_bytes += chunk.nbytes
        if buffered_chunks:
            yield pa.concat_batches(buffered_chunks)

    def _search_shards(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in self._shards(batches):
            words = split_words(shard["text"])
            _, symbols = distinct(words.strings(np.arange(len(words))))
            match_lengths = matching_statistics(
                RaggedArray(symbols, words.bounds),
                shard["doc_id"].to_numpy(),
                np.asarray(shard["is_later"]),
                self.window_words,
            )
            is_repeat = match_lengths == self.window_words
            yield self._intervals(shard, words, np.flatnonzero(is_repeat))
            is_salted = np.repeat(shard["homes"].to_numpy() > 1, words.counts)
            is_unresolved = (
                is_salted & ~is_repeat & (words.remaining >= self.window_words)
            )
            if is_unresolved.any():
                yield self._passed_on(shard, words, np.flatnonzero(is_unresolved))

    def _intervals(
        self, shard: pa.RecordBatch, words: Words, window_starts: np.ndarray
    ) -> Columns:
        """Merge consecutive duplicate windows into spans."""
        first_idx, last_idx = find_run_bounds(
            run_start_mask(window_starts - np.arange(len(window_starts)))
        )
        row_idx, starts = words.locate(window_starts[first_idx])
        ends = starts + last_idx - first_idx + self.window_words
        return (
            *_to_document_ranges(shard, row_idx, starts, ends),
            *[pa.nulls(len(row_idx))] * 4,
        )

    def _passed_on(
        self, shard: pa.RecordBatch, words: Words, window_starts: np.ndarray
    ) -> Columns:
        """Emit a next-pass passage for each window that may occur earlier in another bucket."""
        row_idx, positions = words.locate(window_starts)
        next_bucket_counts = -(
            -shard["homes"].to_numpy()[row_idx] // self.max_occurrences
        )
        salts = (
            hash64(shard["home"].to_numpy()[row_idx]).view(np.int64)
            % next_bucket_counts
        )
        return (
            *_to_document_ranges(
                shard, row_idx, positions, positions + self.window_words
            ),
            words.grams(self.window_words).view(np.int64)[window_starts] ^ salts,
            next_bucket_counts,
            shard["is_later"].take(row_idx),
            words.passages(window_starts, window_starts + self.window_words - 1),
        )


def _to_document_ranges(
    shard: pa.RecordBatch, passage_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Convert passage-relative word ranges to ranges in the source documents."""
    doc_ids, versions, offsets = (
        shard.select(["doc_id", "version", "start"]).take(passage_idx).columns
    )
    return doc_ids, versions, offsets.to_numpy() + starts, offsets.to_numpy() + ends


def _remove_repeated_spans(chunk: pa.RecordBatch) -> Columns:
    words = split_words(chunk["text"])
    repeats = chunk["repeats"]
    offsets = np.repeat(words.bounds[:-1], pc.list_value_length(repeats).fill_null(0))
    start_counts, end_counts = (
        np.bincount(
            offsets + repeats.flatten().field(field_name).to_numpy(),
            minlength=len(words) + 1,
        )
        for field_name in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    kept_idx = RaggedArray(np.arange(len(words)), words.bounds).keep(~is_removed)
    kept_words = to_arrow_lists(
        words.strings(kept_idx.values).cast(pa.string()), kept_idx.bounds
    )
    row_idx, positions = words.locate(np.flatnonzero(is_removed))
    first_idx, last_idx = find_run_bounds(
        run_start_mask(row_idx, positions - np.arange(len(positions)))
    )
    spans = pa.StructArray.from_arrays(
        [positions[first_idx], positions[last_idx] + 1], ["start", "end"]
    )
    return (
        chunk["doc_id"],
        words.counts,
        words.counts - kept_idx.sizes,
        pc.binary_join(kept_words, " "),
        to_arrow_lists(
            spans, np.searchsorted(row_idx[first_idx], np.arange(len(chunk) + 1))
        ),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences seen in earlier documents; return word counts and a text digest."""
    deduplicated_df = RepeatedPassageDetector().remove(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
