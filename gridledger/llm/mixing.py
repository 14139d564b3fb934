"""Temperature-based source mixing with block sampling up to a token budget.

A source's weight is its token share raised to an exponent and normalised: 1 keeps the original
shares and 0 gives uniform weights. A lower exponent increases the entropy of the mix but upsamples
small sources more. Bisection finds the highest exponent that reaches the target entropy or, if that
would exceed a source's epoch limit, the lowest exponent within the limit.

Each source's documents are hashed into blocks. Every *epoch* (pass over a source) reads its blocks
in a new random order until the source's token budget is exhausted. Only the small block table is
sorted; the documents are shuffled once, by block, which spreads large sources across partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions.names import quoted
from gridledger.llm.tasks import (
    read_table,
    materialize_and_free_shuffle,
    map_text_column,
)
from gridledger.llm.words import split_words
from gridledger.operators.joins import join_null_safe
from gridledger.operators.ordered import group_and_order, running_sum

ADDED_COLUMNS = ("n_tokens", "weight", "epoch", "progress")


def estimate_token_count(text: Column | str = "text") -> Column:
    """Estimate tokens cheaply as the word count plus one end token. A null text counts as 1."""
    return map_text_column(lambda texts: split_words(texts).counts + 1, "bigint", text)


def _bisect(predicate: Callable[[float], bool], feasible: float, limit: float) -> float:
    """Find the value closest to ``limit`` satisfying ``predicate``, which must hold at ``feasible``."""
    if predicate(limit):
        return limit
    while abs(feasible - limit) > 1e-12:
        midpoint = (feasible + limit) / 2
        feasible, limit = (
            (midpoint, limit) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


@dataclass(frozen=True)
class TemperatureMix:
    """Samples a training mix from documents with a ``source`` column."""

    target_entropy: float = 0.98
    """Target entropy of the weights, as a fraction of the entropy of uniform weights."""
    max_epochs: float = 2.0
    """Maximum number of passes over a source. Takes precedence over ``target_entropy``."""
    budget_share: float = 1.0
    """Token budget, as a multiple of the corpus token count."""
    block_documents: int = 128
    """Approximate number of documents per block in the largest source."""
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.target_entropy <= 1 and 0 < self.budget_share <= self.max_epochs
        ):
            raise ValueError(
                "need 0 <= target_entropy <= 1 and 0 < budget_share <= max_epochs"
            )

    def exponent(self, sizes: np.ndarray, counts: np.ndarray) -> float:
        """Solve for the sampling exponent, given ``counts[i]`` sources of size ``sizes[i]``."""
        shares = sizes / (sizes @ counts)

        def compute_weights(exponent: float) -> np.ndarray:
            return shares**exponent / (shares**exponent @ counts)

        def meets_target_entropy(exponent: float) -> bool:
            entropy = (
                -(compute_weights(exponent) * np.log(compute_weights(exponent)))
                @ counts
            )
            return entropy >= self.target_entropy * math.log(counts.sum())

        def is_within_epoch_limit(exponent: float) -> bool:
            return (
                self.budget_share * (compute_weights(exponent) / shares).max()
                <= self.max_epochs
            )

        return max(
            _bisect(meets_target_entropy, 0.0, 1.0),
            _bisect(is_within_epoch_limit, 1.0, 0.0),
        )

    def draw(
        self, documents: DataFrame, token_count: Column | None = None
    ) -> DataFrame:
        """Return one row, with all input columns, for each time a document is sampled.

        ``token_count`` defaults to ``estimate_token_count``; nulls and values below 1 count as 1.
        Four columns are added, replacing any of the same name: ``n_tokens``, the source's
        ``weight``, the zero-based ``epoch``, and ``progress``, the fraction of the source's budget
        consumed at the document's midpoint. Sorting by ``progress`` keeps the mix constant throughout.

        Documents are never truncated: one is included if its first half fits, so a source is within
        half a document of its budget. Null sources and ids are treated as ordinary values, duplicate
        rows are separate documents, and ties are broken by id. Empty input produces empty output.
        """
        passthrough_cols = [
            quoted(name)
            for name in documents.columns
            if name.lower() not in ADDED_COLUMNS
        ]
        token_counts_df = documents.select(
            F.struct(*passthrough_cols).alias("document"),
            "source",
            "doc_id",
            F.greatest(
                estimate_token_count() if token_count is None else token_count, F.lit(1)
            ).alias("n_tokens"),
        )
        max_source_docs = (
            documents.groupBy("source").count().agg(F.max("count")).first()[0] or 1
        )
        doc_hash = F.xxhash64("doc_id", "n_tokens", F.lit(self.seed))
        bucketed_df = token_counts_df.withColumn(
            "block", F.pmod(doc_hash, -(-max_source_docs // self.block_documents))
        )
        blocks_df = materialize_and_free_shuffle(
            bucketed_df.groupBy("source", "block").agg(F.sum("n_tokens").alias("size"))
        )

        # The window and the join use the same key, so the documents are shuffled only once.
        block_key = F.struct("source", "block")
        block_window = Window.partitionBy("slot").orderBy(doc_hash, "doc_id")
        cumulative_tokens = F.sum("n_tokens").over(
            block_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        schedule_df = self._turns(blocks_df).select(
            block_key.alias("slot"), "weight", "budget", "epoch", "spent"
        )
        sampled_df = (
            bucketed_df.withColumn("slot", block_key)
            .withColumn("middle", cumulative_tokens - F.col("n_tokens") / 2)
            .join(schedule_df, "slot")
            .withColumn("progress", F.expr("(spent + middle) / budget"))
            .where("progress < 1")
        )
        return sampled_df.select("document.*", *ADDED_COLUMNS)

    def _budgets(self, blocks_df: DataFrame) -> DataFrame:
        """Compute each source's token ``total``, sampling ``weight`` and token ``budget``."""
        sources_df = blocks_df.groupBy("source").agg(F.sum("size").alias("total"))
        # Safe to collect for any number of sources: n tokens give fewer than sqrt(2n) distinct totals.
        histogram = sorted(sources_df.groupBy("total").count().collect()) or [(1, 1)]
        sizes, counts = np.array(histogram, float).T
        exponent = self.exponent(sizes, counts)
        weight = F.pow("total", exponent) / float(sizes**exponent @ counts)
        budget = weight * (self.budget_share * float(sizes @ counts))
        return sources_df.withColumns({"weight": weight, "budget": budget})

    def _turns(self, blocks_df: DataFrame) -> DataFrame:
        """Return each (block, epoch) that starts within budget, with the tokens ``spent`` before it."""
        epochs = F.expr("sequence(0, int(ceil(budget / total)) - 1)")
        budgeted_df = join_null_safe(blocks_df, self._budgets(blocks_df), ["source"])
        block_epochs_df = budgeted_df.withColumn("epoch", F.explode(epochs))
        sort_keys = [
            "epoch",
            F.xxhash64("source", "epoch", "block", F.lit(self.seed)),
            "block",
        ]
        cumulative_df = (
            group_and_order(block_epochs_df, ["source"], sort_keys)
            .add(through=running_sum("size"))
            .rows()
        )
        return cumulative_df.withColumn("spent", F.expr("through - size")).where(
            "spent < budget"
        )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document sampling schedule for a token budget equal to the corpus size."""
    documents = read_table(spark, data_dir, "documents")
    token_counts_df = materialize_and_free_shuffle(
        documents.select("doc_id", "source", estimate_token_count().alias("n_tokens"))
    )
    return TemperatureMix().draw(token_counts_df, F.col("n_tokens"))
