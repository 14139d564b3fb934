"""Tests that each stage's output feeds the next, including edge cases. All PII is synthetic."""

from concurrent.futures import ThreadPoolExecutor, wait

import pyarrow.parquet as pq

import corpus_pipeline
from gridledger.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    make_documents_table,
    generate_text,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples
from tests.test_lost_executors import simulate_executor_loss

CLEAN_ROWS = [
    (
        doc_id,
        generate_text(doc_id, 60, lang),
        lang,
        "small" if doc_id % 4 == 0 else "large",
    )
    for doc_id, lang in enumerate([*SYLLABLES] * 40)
]
INJECTED_ROWS = [
    (200, " ".join(generate_text(200, 30, lang) for lang in SYLLABLES), None, "small"),
    (201, CLEAN_ROWS[0][1] + " more", "aa", "small"),
    (202, generate_text(202, 60) + " kim@example.com", "aa", "small"),
]


def collect_texts_by_stage(spark, docs_df):
    input_dtypes, rows_by_stage = docs_df.dtypes, {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, "unused"))
        assert docs_df.dtypes == input_dtypes
        rows_by_stage[name] = collect_sorted_tuples(docs_df, "doc_id", "text")
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused")
    assert collect_sorted_tuples(
        pieces_df.where("start = 0"), "doc_id"
    ) == collect_sorted_tuples(docs_df, "doc_id")
    return {name: dict(rows) for name, rows in rows_by_stage.items()}


def test_stages_filter_deduplicate_redact_and_sample(spark):
    outputs = collect_texts_by_stage(
        spark, documents(spark, CLEAN_ROWS + INJECTED_ROWS)
    )
    assert outputs["language_id"].keys() == {*range(120), 201, 202}
    assert outputs["near_dedup"].keys() == outputs["pii"].keys() == {*range(120), 202}
    assert [
        doc_id
        for doc_id, text in outputs["pii"].items()
        if text != outputs["near_dedup"][doc_id]
    ] == [202]
    dropped_ids = outputs["pii"].keys() - outputs["mixing"].keys()
    assert len(dropped_ids) == 24 and {
        CLEAN_ROWS[doc_id][3] for doc_id in dropped_ids
    } == {"large"}


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    outputs = collect_texts_by_stage(
        spark, with_conflicting_columns(documents(spark, CLEAN_ROWS + EDGE_CASE_ROWS))
    )
    assert not {9001, 9002, 9003, 9007} & outputs["language_id"].keys()
    assert {9005, 9008, None} <= outputs["pii"].keys()


def test_each_stage_handles_edge_cases_and_empty_input_in_isolation(spark):
    for _, transform in corpus_pipeline.STAGES:
        assert records(
            transform(
                spark,
                with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
                "unused",
            )
        )
        assert records(transform(spark, documents(spark, []), "unused")) == []


def test_pipeline_recovers_from_executor_loss(spark, tmp_path):
    pq.write_table(
        make_documents_table(CLEAN_ROWS + INJECTED_ROWS), tmp_path / "documents.parquet"
    )
    expected = collect_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path)))
    tracker = spark.sparkContext.statusTracker()
    seen_stage_ids = set()
    loss_count = 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: collect_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path)))
        )
        while not wait([future], timeout=0.005).done:
            seen_stage_ids.update(tracker.getActiveStageIds())
            if len(seen_stage_ids) >= (loss_count + 2) ** 2:
                simulate_executor_loss(spark)
                loss_count += 1
    assert loss_count and future.result() == expected
