"""Tests that branch-and-bound search matches brute force and prunes most candidates if possible."""

import math

import numpy as np
import pytest

from gridledger.llm.ball_tree import NO_SCORE, BallTreeNode, TopKSearch
from gridledger.llm.search import InnerProductSearch, quantize, top_inner_products
from gridledger.llm.search_sql import TOP_INNER_PRODUCTS
from tests.llm.corpus import run_reference_sql, with_conflicting_columns
from tests.support import assert_same_rows, records, collect_sorted_tuples


def make_quantized_vectors(spark, rows):
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return quantize(with_conflicting_columns(embeddings_df))


def brute_force_neighbors(rows, k, query_stride=1):
    vectors = {
        vec_id: [math.floor(1024 * x) for x in embedding] for vec_id, embedding in rows
    }
    neighbors = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_stride == 0):
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(vectors[query_id], vector, strict=False)),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbors


def generate_clustered_vectors(count):
    rng = np.random.default_rng(5)
    return rng.normal(size=(30, 8))[rng.integers(30, size=count)] + rng.normal(
        scale=0.02, size=(count, 8)
    )


@pytest.mark.parametrize(
    "search", [InnerProductSearch(), InnerProductSearch(10, 150, 20)]
)
def test_results_match_brute_force_with_many_ties(spark, search):
    points = generate_clustered_vectors(1500)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = make_quantized_vectors(spark, rows)
    result_df = search.top(vectors_df.where("vec_id % 25 = 0"), vectors_df)
    assert collect_sorted_tuples(result_df) == brute_force_neighbors(rows, 10, 25)


def test_bounds_prune_candidates_and_score_threshold_prunes_more():
    points = (1024 * generate_clustered_vectors(20_000)).astype(np.int64)
    ids = np.arange(len(points))

    def run_search(min_scores):
        search = TopKSearch(ids[:50], points[:50], min_scores, 5)
        search.run(BallTreeNode(ids, points))
        return search

    baseline = run_search(np.full(50, NO_SCORE))
    assert baseline.compared < 0.4 * 50 * len(points)
    thresholded = run_search(2 * baseline.scores[:, 0])
    assert thresholded.compared < baseline.compared / 2
    assert (thresholded.scores == NO_SCORE).all()


def test_handles_edge_case_rows(spark):
    valid_rows = list(
        enumerate([[0.5, -0.0001], [1e6 + 0.001, 2e6], [-1e6, 3.0, 7.0], [], [0.0]], 1)
    )
    invalid_embeddings = [
        [None, 1.0],
        [math.nan],
        [math.inf, 0.0],
        [-math.inf],
        [1e30],
        None,
    ]
    rows = [
        *valid_rows,
        *enumerate(invalid_embeddings, 10),
        valid_rows[0],
        (5, [-1.0]),
        (None, [1.0]),
    ]
    vectors_df = make_quantized_vectors(spark, rows)
    assert collect_sorted_tuples(
        InnerProductSearch().top(vectors_df, vectors_df)
    ) == brute_force_neighbors(valid_rows, 10)

    empty_df = make_quantized_vectors(spark, [])
    single_row_df = make_quantized_vectors(spark, valid_rows[:1])
    for queries_df, candidates_df in [
        (empty_df, vectors_df),
        (vectors_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert records(InnerProductSearch().top(queries_df, candidates_df)) == []


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = run_reference_sql(data_dir, "embeddings", TOP_INNER_PRODUCTS)
    assert_same_rows(top_inner_products(spark, data_dir), expected)
