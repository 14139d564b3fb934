"""License notice detection using an exact set-similarity join of text blocks and templates.

A token is a word bigram. A block *contains* a template if it has at least a given fraction of the
template's tokens, so matching tolerates differences in line wrapping, punctuation and minor
wording. Blocks overlap by half and are twice as long as the longest template, so every notice fits
entirely within one. The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008): tokens are ordered by corpus frequency, and the prefix, length and positional
filters prune only pairs that cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.arrays import RaggedArray, to_arrow_lists, sizes_to_offsets
from gridledger.llm.tasks import (
    Columns,
    select_id_and_text,
    map_chunks,
    read_table,
    materialize_and_free_shuffle,
)
from gridledger.llm.words import ALPHANUMERIC, Words, split_words
from gridledger.operators.joins import join_null_safe

LabelledTexts = Sequence[tuple[str, str]]

# Phrases that assign a label on an exact match of consecutive words.
LICENSE_PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

# Common notice wordings, SPDX tags, URLs and distinctive sentences from the license texts.
LICENSE_TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("agpl", "SPDX-License-Identifier: AGPL"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    ("apache-2", "apache.org/licenses/LICENSE-2.0"),
    ("bsd", "SPDX-License-Identifier: BSD"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by", "creativecommons.org/licenses/by/4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "creativecommons.org/licenses/by-nc"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-nd", "creativecommons.org/licenses/by-nd"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-sa", "creativecommons.org/licenses/by-sa"),
    ("cc0", "CC0 1.0 Universal"),
    ("cc0", "creativecommons.org/publicdomain/zero"),
    ("gpl", "GNU General Public License as published"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl", "SPDX-License-Identifier: LGPL"),
    ("mit", "Released under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    ("mpl-2", "Mozilla Public License, v. 2.0"),
    ("mpl-2", "SPDX-License-Identifier: MPL-2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Templates are broadcast to every executor, so their total size is capped.
MAX_TEMPLATE_WORDS = 200_000

SCAN_SCHEMA = (
    "doc_id bigint, n_words bigint, places array<bigint>, phrases array<string>,"
    " blocks array<array<int>>"
)


def _words(texts: pa.Array | list[str]) -> Words:
    return split_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)


def _find_phrase_positions(
    words: Words, phrases: LabelledTexts
) -> tuple[pa.Array, pa.Array]:
    """Return the start positions and labels of the exact phrase matches in each text."""
    phrase_words = _words([text for _, text in phrases])
    matches = [np.empty((2, 0), np.int64)]
    for phrase_id in np.flatnonzero(phrase_words.counts):
        phrase = RaggedArray(phrase_words.hashes, phrase_words.bounds)[phrase_id]
        starts = np.flatnonzero(words.hashes == phrase[0])
        starts = starts[words.remaining[starts] >= len(phrase)]
        starts = starts[
            (words.hashes[starts[:, None] + np.arange(len(phrase))] == phrase).all(1)
        ]
        matches.append(np.stack([starts, np.full_like(starts, phrase_id)]))
    starts, phrase_ids = np.concatenate(matches, axis=1)
    order = np.argsort(starts)
    bounds = np.searchsorted(starts[order], words.bounds)
    labels = pa.array([label for label, _ in phrases], pa.string()).take(
        phrase_ids[order]
    )
    return to_arrow_lists(words.locate(starts[order])[1], bounds), to_arrow_lists(
        labels, bounds
    )


def _block_token_sets(words: Words, vocabulary: np.ndarray, stride: int) -> pa.Array:
    """Return each text's per-block token sets, dropping non-template tokens as they cannot match."""
    tokens = pc.index_in(words.grams(2), pa.array(vocabulary)).fill_null(-1).to_numpy()
    in_vocab_indices = np.flatnonzero(tokens >= 0)
    rows, positions = words.locate(in_vocab_indices)
    block_offsets = sizes_to_offsets(-(-words.counts // stride))
    block_ids = block_offsets[rows] + np.maximum(
        positions // stride - np.array([[0], [1]]), 0
    )
    pairs = np.unique(block_ids * len(vocabulary) + tokens[in_vocab_indices])
    blocks, tokens = np.divmod(pairs, len(vocabulary))
    token_sets = to_arrow_lists(
        tokens, np.searchsorted(blocks, np.arange(block_offsets[-1] + 1))
    )
    return to_arrow_lists(token_sets, block_offsets)


def _scan(
    phrases: LabelledTexts, vocabulary: np.ndarray, stride: int, chunk: pa.RecordBatch
) -> Columns:
    words = _words(chunk["text"])
    positions, labels = _find_phrase_positions(words, phrases)
    return (
        chunk["doc_id"],
        words.counts,
        positions,
        labels,
        _block_token_sets(words, vocabulary, stride),
    )


def containment_join(
    blocks_df: DataFrame, templates: Sequence[tuple[str, set[int]]], percent: int
) -> DataFrame:
    """Join each block to the templates it contains, adding ``label`` and ``containment``.

    The ``tokens`` column of ``blocks_df`` must hold a set of zero-based template token ids.
    """
    token_counts = dict(
        blocks_df.select(F.explode("tokens")).groupBy("col").count().collect()
    )
    vocabulary = range(1 + max(max(tokens) for _, tokens in templates))
    ranks = np.argsort(
        np.argsort([token_counts.get(token, 0) for token in vocabulary], kind="stable")
    )

    template_ranks = [sorted(ranks[list(tokens)].tolist()) for _, tokens in templates]
    min_overlaps = [-(-percent * len(tokens) // 100) for tokens in template_ranks]
    template_columns = {
        "template": range(len(templates)),
        "label": [label for label, _ in templates],
        "wanted": template_ranks,
        "needed": min_overlaps,
    }
    templates_df = blocks_df.sparkSession.createDataFrame(pa.table(template_columns))
    prefixes_df = templates_df.selectExpr(
        "template",
        "needed",
        "explode(slice(wanted, 1, size(wanted) - needed + 1)) AS token",
    )

    ranks_sql = f"CAST(split('{','.join(map(str, ranks))}', ',') AS array<bigint>)"
    probes_df = (
        blocks_df.where(F.size("tokens") >= min(min_overlaps))
        .withColumn(
            "held",
            F.expr(f"sort_array(transform(tokens, token -> {ranks_sql}[token]))"),
        )
        .selectExpr(
            "*", f"posexplode(slice(held, 1, size(held) - {min(min_overlaps)} + 1))"
        )
        .withColumnsRenamed({"pos": "place", "col": "token"})
    )
    candidates_df = (
        probes_df.join(F.broadcast(prefixes_df), "token")
        .where("size(held) >= needed AND size(held) - place >= needed")
        .join(F.broadcast(templates_df.drop("needed")), "template")
        .withColumn("common", F.array_intersect("held", "wanted"))
    )
    # The join emits a pair once per shared prefix token; deduplicate by keeping only the first.
    return candidates_df.where(
        "size(common) >= needed AND token = array_min(common)"
    ).select(
        *blocks_df.columns,
        "label",
        F.expr("size(common) / size(wanted) AS containment"),
    )


def scan_licenses(
    documents: DataFrame,
    templates: LabelledTexts = LICENSE_TEMPLATES,
    phrases: LabelledTexts = LICENSE_PHRASES,
    percent: int = 85,
) -> DataFrame:
    """Detect the licenses mentioned anywhere in each row's text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    In addition to ``doc_id`` and ``n_words``, the output has these columns:

    - ``n_base``, ``first_word``, ``last_word`` and ``base_labels``: the number of exact matches of
      ``phrases``, the start positions of the first and last (null if none), and their labels;
    - ``labels``: the phrase labels plus those of ``templates`` at least ``percent`` contained
      in a block;
    - ``score``: 1 for an exact phrase match, otherwise the highest matched containment, or 0;
    - ``matches``: the block start position, label and containment of each template match.

    Labels are deduplicated, sorted and comma-separated. A null text has no words. Rows are processed
    independently, including duplicates and rows with a null id. Other columns are ignored, and empty
    input produces empty output.
    """
    words = _words([text for _, text in templates])
    if not 0 < len(words) <= MAX_TEMPLATE_WORDS or words.counts.min() < 2:
        raise ValueError(
            f"templates need two words each and at most {MAX_TEMPLATE_WORDS} in all"
        )
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    bigrams = RaggedArray(words.grams(2), words.bounds).keep(words.remaining > 1)
    vocabulary, token_ids = np.unique(bigrams.values, return_inverse=True)
    tokens = RaggedArray(token_ids, bigrams.bounds)
    template_sets = [
        (label, set(tokens[i].tolist())) for i, (label, _) in enumerate(templates)
    ]
    stride = int(words.counts.max())

    scan_chunk = partial(_scan, phrases, vocabulary, stride)
    scanned_df = map_chunks(select_id_and_text(documents), scan_chunk, SCAN_SCHEMA)
    scanned_df = materialize_and_free_shuffle(
        scanned_df.withColumn("line", F.monotonically_increasing_id())
    )
    blocks_df = scanned_df.selectExpr("line", "posexplode(blocks) AS (block, tokens)")
    match_sql = f"struct(bigint(block) * {stride} AS block_start, label, containment)"
    matches_df = (
        containment_join(blocks_df, template_sets, percent)
        .groupBy("line")
        .agg(F.expr(f"sort_array(collect_set({match_sql})) AS matches"))
    )

    def format_labels_sql(labels: str) -> str:
        return f"array_join(sort_array(array_distinct({labels})), ',')"

    return join_null_safe(scanned_df, matches_df, ["line"], "left").selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places) AS first_word",
        "array_max(places) AS last_word",
        f"{format_labels_sql('phrases')} AS base_labels",
        f"{format_labels_sql('concat(phrases, nvl(matches.label, array()))')} AS labels",
        "if(size(places) > 0, 1D, nvl(array_max(matches.containment), 0D)) AS score",
        "nvl(matches, array()) AS matches",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and its number of block-template matches."""
    licenses_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.withColumn("n_matches", F.size("matches").cast("bigint")).drop(
        "matches"
    )
