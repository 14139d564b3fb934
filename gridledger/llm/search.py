"""Exact top-k maximum inner product search, using one ball tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size; a task
searches one shard for one block. Shards are searched in waves, each several times larger than the
last. After each wave, every query's k-th score becomes its pruning threshold, so later shards prune
from the first tree node onwards and return only candidates that would enter the top k.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.ball_tree import NO_SCORE, BallTreeNode, TopKSearch
from gridledger.llm.tasks import read_table, materialize_and_free_shuffle, ship_package
from gridledger.sources.scratch import release_staged_tables

WAVE_GROWTH = 8

# The inner product of two vectors fits in 64 bits if both squared norms are below this limit.
MAX_SQUARED_NORM = 9e18


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, quantizing ``embedding`` as ``floor(scale * x)``.

    A row is dropped if its id or embedding is null, a component is null or not finite, or the norm
    is too large for 64-bit scores. Duplicate ids keep the lexicographically greatest vector. Other
    columns are ignored.
    """
    squared_norm_sql = (
        f"aggregate(embedding, 0D, (total, x) -> total + pow({scale} * double(x), 2))"
    )
    valid_df = embeddings.select("vec_id", "embedding").where(
        f"vec_id IS NOT NULL AND {squared_norm_sql} < {MAX_SQUARED_NORM}"
    )
    vector = F.expr(f"transform(embedding, x -> floor({scale} * double(x)))")
    quantized_df = valid_df.select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )
    return quantized_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    column_lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(lengths.max() for lengths in column_lengths)
    matrices = [np.zeros((len(lengths), width), np.int64) for lengths in column_lengths]
    for matrix, lengths, column in zip(matrices, column_lengths, columns, strict=True):
        matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(column).to_numpy()
    return matrices


@dataclass(frozen=True)
class InnerProductSearch:
    """Finds each query's top ``k`` inner products. Shard and block sizes do not affect results."""

    k: int = 10
    shard_vectors: int = 16_384
    block_queries: int = 8_192

    def top(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the top matches as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Both inputs must come from ``quantize``. Self-matches are excluded and ties go to the
        smaller id. A query gets fewer than ``k`` rows if there are fewer candidates, so the result
        is empty if either input is. Short or empty vectors are zero-padded.
        """
        num_shards = max(1, -(-candidates.count() // self.shard_vectors))
        num_blocks = max(1, -(-queries.count() // self.block_queries))
        sharded_df = candidates.selectExpr(
            "vec_id",
            "vector",
            f"int(pmod(xxhash64(vec_id), {num_shards})) AS shard",
            f"explode(sequence(0, {num_blocks - 1})) AS block",
        )
        query_blocks_df = queries.selectExpr(
            "vec_id AS query_id",
            "vector AS query",
            f"int(pmod(hash(vec_id), {num_blocks})) AS block",
        )
        unbounded_df = query_blocks_df.withColumn("floor", F.lit(NO_SCORE))
        top_k_df = self._ranked(self._wave(sharded_df, unbounded_df, range(1)))
        next_shard = 1
        while next_shard < num_shards:
            shard_range = range(next_shard, min(next_shard * WAVE_GROWTH, num_shards))
            previous_df = materialize_and_free_shuffle(top_k_df)
            thresholds_df = previous_df.where(F.col("rank") == self.k).select(
                "query_id", "score"
            )
            bounded_df = query_blocks_df.join(
                thresholds_df, "query_id", "left"
            ).withColumn("floor", F.coalesce("score", F.lit(NO_SCORE)))
            matches_df = self._wave(sharded_df, bounded_df, shard_range).unionByName(
                previous_df.drop("rank")
            )
            top_k_df = materialize_and_free_shuffle(self._ranked(matches_df))
            next_shard = shard_range.stop
            release_staged_tables(previous_df)
        return top_k_df

    def _wave(
        self, sharded_df: DataFrame, query_blocks_df: DataFrame, shard_range: range
    ) -> DataFrame:
        ship_package(sharded_df.sparkSession)
        shard_ids = F.explode(F.sequence(F.lit(shard_range[0]), F.lit(shard_range[-1])))
        return (
            sharded_df.where(F.col("shard").between(shard_range[0], shard_range[-1]))
            .groupBy("shard", "block")
            .cogroup(
                query_blocks_df.withColumn("shard", shard_ids).groupBy("shard", "block")
            )
            .applyInArrow(
                lambda shard, block: self._search(shard, block),
                "query_id bigint, vec_id bigint, score bigint",
            )
        )

    def _search(self, shard: pa.Table, block: pa.Table) -> pa.Table:
        column_names = ["query_id", "vec_id", "score"]
        if not len(shard) or not len(block):
            return pa.table([np.empty(0, np.int64)] * 3, column_names)
        points, queries = _to_padded_matrices(shard["vector"], block["query"])
        query_ids = block["query_id"].to_numpy()
        search = TopKSearch(query_ids, queries, block["floor"].to_numpy(), self.k)
        search.run(BallTreeNode(shard["vec_id"].to_numpy(), points))
        has_match = search.scores != NO_SCORE
        return pa.table(
            [
                query_ids[has_match.nonzero()[0]],
                search.found[has_match],
                search.scores[has_match],
            ],
            column_names,
        )

    def _ranked(self, matches_df: DataFrame) -> DataFrame:
        rank = F.expr(
            "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
        )
        ranked_df = matches_df.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked_df.where(F.col("rank") <= self.k)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matches among all embeddings for each id divisible by 100."""
    vectors_df = materialize_and_free_shuffle(
        quantize(read_table(spark, data_dir, "embeddings"))
    )
    return InnerProductSearch().top(vectors_df.where("vec_id % 100 = 0"), vectors_df)
