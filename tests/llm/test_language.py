"""Tests for exact linear-chain CRF inference and language identification on unseen text."""

from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from gridledger.llm.arrays import RaggedArray
from gridledger.llm.crf import LinearChainCRF
from gridledger.llm.language import fit_language_model, language_predictions
from gridledger.llm.tasks import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    make_documents_table,
    generate_text,
    with_conflicting_columns,
)
from tests.support import records, sort_rows, collect_sorted_tuples

LABELLED_ROWS = [
    (doc_id, generate_text(doc_id, 80, lang), lang)
    for doc_id, lang in enumerate([*SYLLABLES] * 40)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(documents(spark, [*LABELLED_ROWS, *EDGE_CASE_ROWS]))
    )


def compute_path_weights(potentials, transitions):
    return {
        path: np.prod(potentials[range(len(path)), path])
        * np.exp(sum(transitions[step] for step in pairwise(path)))
        for path in product(range(len(transitions)), repeat=len(potentials))
    }


def test_marginals_match_sum_over_all_paths():
    rng = np.random.default_rng(1)
    crf = LinearChainCRF(None, rng.normal(size=(3, 3)))
    potentials = rng.random((9, 3))
    expected = np.zeros((9, 3))
    for start, end in pairwise([0, 1, 6, 9]):
        weights = compute_path_weights(potentials[start:end], crf.transitions)
        for path, weight in weights.items():
            expected[range(start, end), path] += weight / sum(weights.values())
    assert crf.marginals(potentials, np.isin(range(9), [0, 1, 6])) == pytest.approx(
        expected
    )


def test_evidence_propagates_across_long_sequence():
    potentials = np.ones((1000, 2))
    potentials[500] = [1, 1e-9]
    marginals = LinearChainCRF(None, 8 * np.eye(2)).marginals(
        potentials, np.arange(1000) == 0
    )
    assert marginals[:, 0] == pytest.approx(
        0.5 + 0.5 * np.tanh(4) ** abs(np.arange(1000) - 500)
    )


def test_log_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    crf = LinearChainCRF(rng.normal(size=(4, 2)), rng.normal(size=(2, 2)))
    features = RaggedArray(rng.integers(4, size=10), np.arange(0, 11, 2))
    labels = (0, 0, 1, 1, 0)

    def compute_log_likelihood():
        weights = compute_path_weights(crf.potentials(features), crf.transitions)
        return np.log(weights[labels] / sum(weights.values()))

    gradients = crf.gradient(features, np.arange(5) == 0, np.array(labels))
    for parameters, gradient in zip(
        [crf.weights, crf.transitions], gradients, strict=True
    ):
        for index in np.ndindex(parameters.shape):
            baseline = compute_log_likelihood()
            parameters[index] += 1e-7
            assert (compute_log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_code_switched_text_is_labelled_per_word(spark, model):
    segments = [("aa", 7), ("bb", 4), ("cc", 9), ("aa", 3)]
    texts = [
        generate_text(f"unseen {lang} {count}", count, lang) for lang, count in segments
    ]
    docs_df = documents(spark, [(1, ", ".join(texts))])
    assert collect_sorted_tuples(
        model.spans(docs_df), "first_word", "lang", "n_words", "span"
    ) == [
        (start, *segment, text)
        for start, segment, text in zip([0, 7, 11, 20], segments, texts, strict=True)
    ]
    prediction = docs_df.select(model.identify()).first()[0]
    assert (prediction.lang_pred, prediction.score) == (
        "aa",
        pytest.approx(10 / 23, abs=0.03),
    )
    assert (model.chain.transitions.argmax(axis=1) == range(3)).all()


def test_prediction_uses_full_text(spark, model):
    docs_df = documents(
        spark,
        [(1, generate_text(1, 40_000, "aa") + " " + generate_text(1, 60_000, "bb"))],
    )
    assert tuple(docs_df.select(model.identify()).first()[0]) == (
        "bb",
        pytest.approx(0.6, abs=0.01),
    )


def test_handles_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    for row in records(docs_df.select("text", model.identify().alias("found"))):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["found"]["lang_pred"] in (SYLLABLES if has_letter else ["und"])
        assert (0 < row["found"]["score"] <= 1) == has_letter
    assert not {9001, 9002, 9003, 9007} & {
        doc_id for (doc_id,) in collect_sorted_tuples(model.spans(docs_df), "doc_id")
    }
    assert records(model.spans(documents(spark, []))) == []


def test_filters_out_mixed_unidentified_and_disallowed_languages(spark, model):
    mixed_text = " ".join(generate_text(1, 30, lang) for lang in SYLLABLES)
    rows = [
        (1, generate_text(1, 9)),
        (2, generate_text(2, 9, "cc")),
        (3, mixed_text),
        (4, "42"),
        (5, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert model.keep_identified(docs_df).columns == docs_df.columns
    assert collect_sorted_tuples(model.keep_identified(docs_df), "doc_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_tuples(model.keep_identified(docs_df, ["cc"]), "doc_id") == [
        (2,)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, "word", None)], [(1, None, "aa"), (2, "", "aa")]]
)
def test_untrained_model_has_only_und_label_and_keeps_non_empty_text(spark, rows):
    untrained_model = fit_language_model(documents(spark, rows))
    docs_df = documents(spark, [(1, "a"), (2, "")])
    assert untrained_model.languages == ["und"]
    assert collect_sorted_tuples(
        untrained_model.keep_identified(docs_df), "doc_id"
    ) == [(1,)]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def write_and_predict(dir_name, rows):
        (tmp_path / dir_name).mkdir()
        pq.write_table(
            make_documents_table(rows), tmp_path / dir_name / "documents.parquet"
        )
        return collect_sorted_tuples(
            language_predictions(spark, str(tmp_path / dir_name))
        )

    baseline = write_and_predict("honest", LABELLED_ROWS)
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    relabelled_rows = [
        (doc_id, text, "zz" if doc_id in held_out_ids else lang)
        for doc_id, text, lang in LABELLED_ROWS
    ]
    assert held_out_ids and write_and_predict("relabelled", relabelled_rows) == baseline
    assert [row[::2] for row in baseline] == sort_rows(
        row[::2] for row in LABELLED_ROWS
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labelled_df = read_table(spark, data_dir, "documents")
    held_out_df = (
        language_predictions(spark, data_dir)
        .where("held_out")
        .join(labelled_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97
