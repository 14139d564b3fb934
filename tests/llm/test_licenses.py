"""Tests that the license scan's filtered join matches a brute-force block/template comparison."""

import re
from itertools import pairwise
from random import Random

import pytest

from gridledger.llm.licenses import LICENSE_TEMPLATES, license_labels, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    run_reference_sql,
    generate_text,
    with_conflicting_columns,
)
from tests.support import records, sort_rows, collect_sorted_tuples


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_matches(text, min_percent):
    templates = [
        (label, tokenize(template_text)) for label, template_text in LICENSE_TEMPLATES
    ]
    words = tokenize(text)
    stride = max(len(tokens) for _, tokens in templates)
    matches = set()
    for start in range(0, len(words), stride):
        block_bigrams = set(pairwise(words[start : start + 2 * stride + 1]))
        for label, template_bigrams in (
            (label, set(pairwise(tokens))) for label, tokens in templates
        ):
            if 100 * len(block_bigrams & template_bigrams) >= min_percent * len(
                template_bigrams
            ):
                matches.add(
                    (
                        start,
                        label,
                        len(block_bigrams & template_bigrams) / len(template_bigrams),
                    )
                )
    return sorted(matches)


def generate_corrupted_notices(seed):
    rng, words = Random(seed), []
    for segment in range(4):
        words += generate_words((seed, segment).__repr__(), rng.randrange(50))
        words += [
            word
            for word in rng.choice(LICENSE_TEMPLATES)[1].split()
            if rng.random() > 0.07
        ]
    return " ".join(words)


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_scan_matches_brute_force(spark, percent):
    rows = [(doc_id, generate_corrupted_notices(doc_id)) for doc_id in range(150)]
    actual = records(scan_licenses(documents(spark, rows), percent=percent))
    matches = {
        row["doc_id"]: [tuple(match.values()) for match in row["matches"]]
        for row in actual
    }
    assert matches == {
        doc_id: brute_force_matches(text, percent) for doc_id, text in rows
    }
    assert sum(map(len, matches.values())) > 300


def test_reports_phrase_counts_and_positions(spark):
    rows = [
        (1, "Under the MIT\nlicense; é CC-BY-NC, cc by nc"),
        (2, "under the mit"),
        (3, "license. See the GNU General Public License, version 3"),
        (4, "under the mit licensed, ÀPACHE license version 2"),
        (5, generate_text(5, 200_000) + " Apache License, Version 2.0"),
    ]
    assert collect_sorted_tuples(
        scan_licenses(documents(spark, rows).coalesce(1)).drop("matches")
    ) == [
        (1, 11, 3, 0, 8, "cc-by-nc,mit", "cc-by-nc,mit", 1),
        (2, 3, 0, None, None, "", "", 0),
        (3, 9, 0, None, None, "", "gpl-3", 1),
        (4, 8, 0, None, None, "", "", 0),
        (5, 200_005, 1, 200_000, 200_000, "apache-2", "apache-2", 1),
    ]


def test_reworded_notice_is_scored_by_containment(spark):
    text = (
        "# Permission is hereby granted, free of charge, to anyone obtaining a copy\n"
        "# of this software and associated documentation files"
    )
    assert collect_sorted_tuples(
        scan_licenses(documents(spark, [(1, text)]), percent=80), "labels", "score"
    ) == [("mit", 16 / 19)]


def test_source_headers_and_urls_match_only_expected_label(spark):
    header = "under the terms of the GNU {}General Public License as\n * published by the Free"
    labels = {
        header.format(""): "gpl",
        header.format("Lesser "): "lgpl",
        "// SPDX-License-Identifier: GPL-2.0-only": "gpl-2",
        "# SPDX-License-Identifier: AGPL-3.0-or-later": "agpl",
        "/* SPDX-License-Identifier: BSD-3-Clause */": "bsd",
        "See https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
        "Choose one at https://creativecommons.org/licenses/": "",
    }
    result_df = scan_licenses(documents(spark, list(enumerate(labels))))
    assert collect_sorted_tuples(result_df, "doc_id", "labels") == list(
        enumerate(labels.values())
    )


def test_scans_edge_case_rows_independently(spark):
    rows = [*EDGE_CASE_ROWS, (9008, "All rights reserved"), (None, "CC BY-SA")]
    result_df = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    labels = {"All rights reserved": "all-rights-reserved", "CC BY-SA": "cc-by-sa"}
    expected = [
        (doc_id, len(tokenize(text)), labels.get(text, "")) for doc_id, text in rows
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "n_words", "labels") == sort_rows(
        expected
    )
    assert records(scan_licenses(documents(spark, []))) == []


def test_query_counts_all_phrase_occurrences(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows = run_reference_sql(
        data_dir, "documents", "SELECT doc_id, text FROM documents"
    ).to_pylist()
    phrase_pattern = re.compile(
        rb"(?= (under the mit license|apache license version 2|cc by nc) )"
    )
    expected = [
        (
            row["doc_id"],
            len(phrase_pattern.findall(b" ".join([b"", *tokenize(row["text"]), b""]))),
        )
        for row in rows
    ]
    assert collect_sorted_tuples(
        license_labels(spark, str(data_dir)), "doc_id", "n_base"
    ) == sorted(expected)


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), templates=[("short", "MIT")])
