"""Tests that temperature sampling meets its entropy target or epoch cap and per-source budgets."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridledger.llm.mixing import ADDED_COLUMNS, TemperatureMix, temperature_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    NO_AUTO_BROADCAST_SETTINGS,
    get_physical_plan,
    records,
    settings,
    sort_rows,
    collect_sorted_tuples,
)

SOURCES = ["big"] * 1200 + ["middle"] * 300 + ["small"] * 80 + [None] * 40
ROWS = [
    (doc_id, "word " * (doc_id % 19), None, source)
    for doc_id, source in enumerate(SOURCES)
]
SIZES = np.array([9000.0, 500.0, 50.0])
COUNTS = np.array([1.0, 3.0, 2.0])


def compute_source_weights(exponent):
    powers = np.repeat(SIZES, COUNTS.astype(int)) ** exponent
    return powers / powers.sum()


def test_exponent_meets_target_entropy():
    weights = compute_source_weights(
        TemperatureMix(0.9, max_epochs=100).exponent(SIZES, COUNTS)
    )
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.9 * math.log(6))


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = TemperatureMix(0.9, max_epochs=3, budget_share=1.5).exponent(
        SIZES, COUNTS
    )
    assert (
        1.5 * compute_source_weights(exponent) / compute_source_weights(1)
    ).max() == pytest.approx(3)


def test_corpus_meeting_target_entropy_is_not_reweighted():
    assert TemperatureMix(0.1).exponent(SIZES, COUNTS) == 1


def test_each_source_fills_token_budget_epoch_by_epoch(either_spark):
    mix = TemperatureMix(0.9, max_epochs=3.5, block_documents=50)
    samples_by_source = defaultdict(list)
    for row in records(mix.draw(documents(either_spark, ROWS))):
        samples_by_source[row["source"]].append(row)

    token_totals = Counter()
    for _, text, _, source in ROWS:
        token_totals[source] += len(words_of(text)) + 1
    exponent = mix.exponent(np.array(list(token_totals.values()), float), np.ones(4))
    assert samples_by_source.keys() == token_totals.keys()
    for source, rows in samples_by_source.items():
        weight = token_totals[source] ** exponent / sum(
            total**exponent for total in token_totals.values()
        )
        budget = weight * token_totals.total()
        tokens_used = 0
        for row in sorted(rows, key=lambda row: row["progress"]):
            assert row["weight"] == pytest.approx(weight)
            assert row["epoch"] == tokens_used // token_totals[source]
            assert row["progress"] == pytest.approx(
                (tokens_used + row["n_tokens"] / 2) / budget
            )
            tokens_used += row["n_tokens"]
        assert abs(tokens_used - budget) <= 19 / 2
        assert len({(row["doc_id"], row["epoch"]) for row in rows}) == len(rows)
    assert max(row["epoch"] for row in samples_by_source[None]) == 3


def test_sample_depends_on_seed_not_partitioning(spark):
    def collect_sample(df, seed):
        return collect_sorted_tuples(
            TemperatureMix(seed=seed, block_documents=50).draw(df), "doc_id", "epoch"
        )

    docs_df = documents(spark, ROWS)
    assert (
        collect_sample(docs_df, 1)
        == collect_sample(docs_df.repartition(7), 1)
        != collect_sample(docs_df, 2)
    )


def test_single_source_edge_case_rows_are_sampled_once(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    sampled_df = TemperatureMix().draw(docs_df)
    assert sampled_df.columns == [*docs_df.drop(*ADDED_COLUMNS).columns, *ADDED_COLUMNS]
    expected = [
        (doc_id, len(words_of(text)) + 1, 0, "block") for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_tuples(
        sampled_df, "doc_id", "n_tokens", "epoch", "block"
    ) == sort_rows(expected)
    assert records(TemperatureMix().draw(documents(spark, []))) == []


def test_documents_are_shuffled_once_regardless_of_block_count(spark):
    with settings(spark, NO_AUTO_BROADCAST_SETTINGS):
        plan = get_physical_plan(TemperatureMix().draw(documents(spark, ROWS)))
    assert len(re.findall(r"\) Exchange\nInput .*document#", plan)) == 1


def test_null_or_non_positive_token_count_defaults_to_one(spark):
    sampled_df = TemperatureMix().draw(
        documents(spark, ROWS[:5]), F.expr("nullif(doc_id - 1, 2)")
    )
    assert collect_sorted_tuples(sampled_df, "doc_id", "n_tokens") == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 3),
    ]


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        TemperatureMix(budget_share=3)


def test_query_source_weights_sum_to_one(spark, data_root):
    weights_df = temperature_mix(spark, str(data_root / "sf0.001")).select(
        "source", "weight"
    )
    assert sum(
        weight for _, weight in collect_sorted_tuples(weights_df.distinct())
    ) == pytest.approx(1)
