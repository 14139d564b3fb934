"""Word-level language identification with a conditional random field (CRF).

Each word's features are its prefixes, suffixes, byte n-grams and per-language lexicon membership.
The learned transitions use neighbouring words to disambiguate a word shared by several languages,
while still allowing a switch within a sentence. Labels are only available per document, so the model
is trained on synthetic code-switched text built from short segments of different documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.arrays import (
    RaggedArray,
    below,
    sizes_to_offsets,
    run_start_mask,
    distinct,
    hash64,
    concat_ranges,
    find_run_bounds,
)
from gridledger.llm.crf import LinearChainCRF, fit_crf
from gridledger.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    select_id_and_text,
    map_chunks,
    read_table,
    map_text_column,
)
from gridledger.llm.words import ALPHABETIC, Words, split_words

UNDETERMINED = "und"

SPAN_SCHEMA = "doc_id bigint, first_word bigint, n_words bigint, lang string, score double, span string"

# The model is sent to every task, so both the hashed features per label and the labels are capped.
NUM_FEATURES = 1 << 16
MAX_LANGUAGES = 256

# Lengths in UTF-8 bytes.
AFFIX_LENGTHS = (1, 2, 3, 4)
NGRAM_LENGTHS = (2, 4)

# Minimum occurrences in a language's sample for a word to be included in its lexicon.
MIN_LEXICON_COUNT = 3

# Synthetic training data: mean words per segment (run), and segments per sequence and per batch.
RUN_WORDS = 24
CHAIN_RUNS = 8
BATCH_RUNS = 256
TRAINING_EPOCHS = 2


def _read(texts: pa.Array) -> tuple[Words, RaggedArray, RaggedArray, Words]:
    """Tokenize texts into ``(words, word indices, vocabulary ids, vocabulary)``.

    The indices and ids are grouped by text and only cover words that contain a letter.
    """
    words = split_words(texts, ALPHABETIC, lower=True)
    unique_indices, vocab_ids = distinct(words.hashes)
    vocab = pc.utf8_lower(words.strings(unique_indices))
    has_letter = pc.match_substring_regex(vocab, r"\pL").to_numpy(zero_copy_only=False)
    word_indices = RaggedArray(np.arange(len(words)), words.bounds).keep(
        has_letter[vocab_ids]
    )
    return (
        words,
        word_indices,
        RaggedArray(vocab_ids[word_indices.values], word_indices.bounds),
        split_words(vocab),
    )


@dataclass(frozen=True)
class Lexicons:
    """Hashes of common words, each with a fingerprint of the set of languages that use it."""

    words: np.ndarray
    marks: np.ndarray

    def features(self, vocab: Words) -> RaggedArray:
        """Return the hashed features of each word."""
        lengths = vocab.ends - vocab.starts
        lexicon_indices = (
            pc.index_in(vocab.hashes, pa.array(self.words)).fill_null(-1).to_numpy()
        )
        word_features = [
            lexicon_indices.astype(np.uint64),
            np.append(self.marks, np.uint64(0))[lexicon_indices],
        ]
        for length in AFFIX_LENGTHS:
            affix_lengths = np.minimum(lengths, length)
            word_features += [
                vocab.bytes_at(start, affix_lengths)
                for start in (vocab.starts, vocab.ends - affix_lengths)
            ]

        bounds = sizes_to_offsets(len(word_features) + len(NGRAM_LENGTHS) * lengths)
        values = np.empty(bounds[-1], np.uint64)
        salts = iter(hash64(np.arange(len(word_features) + len(NGRAM_LENGTHS))))
        for slot, value in enumerate(word_features):
            values[bounds[:-1] + slot] = value ^ next(salts)
        offsets = concat_ranges(vocab.starts, lengths)
        remaining_bytes = np.repeat(vocab.ends, lengths) - offsets
        for i, length in enumerate(NGRAM_LENGTHS):
            slots = concat_ranges(
                bounds[:-1] + len(word_features) + i * lengths, lengths
            )
            values[slots] = vocab.bytes_at(
                offsets, np.minimum(remaining_bytes, length)
            ) ^ next(salts)
        return RaggedArray(below(hash64(values), NUM_FEATURES), bounds)


@dataclass(frozen=True)
class LanguageModel:
    """Predicts the language of every word in texts of any length.

    Each result depends only on the row's text, so duplicate rows and null ids need no special
    handling. Empty input produces empty output.
    """

    languages: Sequence[str]
    lexicons: Lexicons
    chain: LinearChainCRF

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the dominant language (``lang_pred``) and its word share (``score``).

        Each word contributes its probability to each language, and ties are broken alphabetically.
        A text that is null or has no letters gets ``und`` with a score of 0.
        """
        return_type = "struct<lang_pred: string, score: double>"
        return map_text_column(
            self._identify, return_type, text, size=self._chunk_bytes
        )

    def keep_identified(
        self,
        documents: DataFrame,
        languages: Sequence[str] | None = None,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

        Texts without letters are always dropped. A model trained on no languages keeps all others.
        """

        def is_accepted(texts: pa.Array) -> pa.Array:
            labels, scores = self._identify(texts).flatten()
            is_confident = pc.and_(
                pc.greater(scores, 0), pc.greater_equal(scores, min_score)
            )
            allowed_languages = pa.array(
                self.languages if languages is None else languages, pa.string()
            )
            return pc.and_(is_confident, pc.is_in(labels, allowed_languages))

        return documents.where(
            map_text_column(is_accepted, "boolean", "text", size=self._chunk_bytes)
        )

    def spans(self, documents: DataFrame) -> DataFrame:
        """Return each single-language span of words with its position and mean probability.

        Words are runs of letters. ``span`` contains the span's text with A to Z lower-cased.
        """
        return map_chunks(
            select_id_and_text(documents),
            self._spans,
            SPAN_SCHEMA,
            size=self._chunk_bytes,
        )

    @property
    def _chunk_bytes(self) -> int:
        """Chunk size in bytes, reduced for many languages since each adds memory per word."""
        return min(CHUNK_BYTES, 8 * CHUNK_BYTES // len(self.languages))

    def _label(self, texts: pa.Array) -> tuple[Words, RaggedArray, np.ndarray]:
        words, word_indices, sequences, vocab = _read(texts)
        vocab_potentials = self.chain.potentials(self.lexicons.features(vocab))
        potentials = vocab_potentials.take(sequences.values, axis=0)
        return (
            words,
            word_indices,
            self.chain.marginals(potentials, run_start_mask(sequences.owners)),
        )

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        _, word_indices, marginals = self._label(texts)
        shares = (
            word_indices.sum(marginals) / np.maximum(word_indices.sizes, 1)[:, None]
        )
        label_ids = np.where(
            word_indices.sizes > 0, shares.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        scores = shares.max(axis=1).round(6)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def _spans(self, chunk: pa.RecordBatch) -> Columns:
        words, word_indices, marginals = self._label(chunk["text"])
        labels = marginals.argmax(axis=1)
        span_starts, span_ends = find_run_bounds(
            run_start_mask(word_indices.owners, labels)
        )
        rows = word_indices.owners[span_starts]
        sizes = span_ends - span_starts + 1
        return (
            chunk["doc_id"].take(rows),
            span_starts - word_indices.bounds[rows],
            sizes,
            pa.array(self.languages).take(labels[span_starts]),
            np.add.reduceat(marginals.max(axis=1), span_starts) / sizes,
            words.passages(
                word_indices.values[span_starts], word_indices.values[span_ends]
            ),
        )


def _sample_excerpts(
    labelled_df: DataFrame, per_language: int, excerpt_chars: int
) -> list[tuple[str, str]]:
    """Sample distinct ``(language, excerpt)`` pairs, roughly balanced across languages."""
    counts = labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"a model can tell at most {MAX_LANGUAGES} languages apart")
    if not counts:
        return []
    doc_count = F.create_map(*(F.lit(value) for row in counts for value in row))[
        F.col("lang")
    ]
    # Approximate rank of each document in a random ordering within its language.
    rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * doc_count
    start = f"1 + pmod(hash(text), greatest(length(text) - {excerpt_chars} + 1, 1))"
    excerpt = F.expr(f"substring(text, {start}, {excerpt_chars}) AS excerpt")
    sampled_df = labelled_df.where(rank < 2 * per_language).select(
        "lang", excerpt, rank.alias("place")
    )
    deduplicated_df = sampled_df.groupBy("lang", "excerpt").agg(
        F.min("place").alias("place")
    )
    rows = (
        deduplicated_df.orderBy("place", "lang", "excerpt")
        .limit(per_language * len(counts))
        .collect()
    )
    return [(row.lang, row.excerpt) for row in rows if row.excerpt]


def _iter_training_batches(
    sequences: RaggedArray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of shuffled segments as ``(word indices, sequence start mask)``."""
    for _ in range(TRAINING_EPOCHS):
        split_mask = rng.random(len(sequences.values)) < 1 / RUN_WORDS
        segment_starts, segment_ends = find_run_bounds(
            run_start_mask(sequences.owners) | split_mask
        )
        num_batches = min(
            max(len(segment_starts) // BATCH_RUNS, 16), len(segment_starts)
        )
        for batch in np.array_split(
            rng.permutation(len(segment_starts)), max(num_batches, 1)
        ):
            sizes = segment_ends[batch] - segment_starts[batch] + 1
            sequence_ids = np.repeat(np.arange(len(batch)) // CHAIN_RUNS, sizes)
            yield concat_ranges(segment_starts[batch], sizes), run_start_mask(
                sequence_ids
            )


def fit_language_model(
    documents: DataFrame,
    per_language: int = 250,
    excerpt_chars: int = 1500,
    seed: int = 0,
) -> LanguageModel:
    """Train a language identifier on a bounded sample of the documents with a non-null ``lang``.

    The sample averages at most ``per_language`` documents per language, taking up to
    ``excerpt_chars`` characters from a random offset in each. Excerpts are deduplicated. If there
    is no labelled text, the model only predicts ``und``.
    """
    labelled_df = documents.selectExpr(
        "doc_id", "string(text) AS text", "string(lang) AS lang"
    )
    sample = _sample_excerpts(
        labelled_df.where("lang IS NOT NULL"), per_language, excerpt_chars
    )
    languages = sorted({lang for lang, _ in sample}) or [UNDETERMINED]
    _, _, sequences, vocab = _read(pa.array([text for _, text in sample], pa.string()))
    labels = np.array([languages.index(lang) for lang, _ in sample], np.int64)[
        sequences.owners
    ]

    pairs, counts = np.unique(
        sequences.values * len(languages) + labels, return_counts=True
    )
    vocab_ids, language_ids = np.divmod(
        pairs[counts >= MIN_LEXICON_COUNT], len(languages)
    )
    group_starts, _ = find_run_bounds(run_start_mask(vocab_ids))
    lexicons = Lexicons(
        vocab.hashes[vocab_ids[group_starts]],
        np.add.reduceat(hash64(language_ids), group_starts),
    )

    features = lexicons.features(vocab)
    batches = (
        (features.take(sequences.values[indices]), start_mask, labels[indices])
        for indices, start_mask in _iter_training_batches(
            sequences, np.random.default_rng(seed)
        )
    )
    return LanguageModel(
        languages, lexicons, fit_crf(batches, NUM_FEATURES, len(languages))
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 20% of the documents from training."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    held_out = F.expr("crc32(string(doc_id)) % 5 = 0")
    model = fit_language_model(documents.where(~held_out))
    predictions_df = documents.select(
        "doc_id", held_out.alias("held_out"), model.identify().alias("found")
    )
    return predictions_df.select("doc_id", "held_out", "found.*")
