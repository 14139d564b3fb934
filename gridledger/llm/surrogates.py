"""Pseudonymise personal data (PII) and secrets with realistic surrogate values.

Each distinct entity in the corpus gets a candidate surrogate derived from a keyed hash. A single
aggregation rejects candidates that collide with real values or assigned surrogates, and those
entities are retried. Each entity therefore has the same surrogate everywhere, distinct entities
stay distinct, and no real address, number or family name in the corpus is reused as a surrogate.
Only documents that mention an entity are shuffled; the rest pass through unchanged.
"""

from __future__ import annotations

import hashlib
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.entities import (
    PREFILTER_PATTERN,
    Mention,
    find_mentions,
    format_surrogate,
    generate_surrogate,
)
from gridledger.llm.tasks import (
    Columns,
    map_chunks,
    read_table,
    materialize_and_free_shuffle,
    map_text_column,
)

# Session config for the surrogate key. Spark redacts it in logs because its name contains "secret".
KEY_SETTING = "spark.gridledger.surrogateSecret"

# Each attempt resolves most remaining entities, unless a format has too few possible values.
MAX_ATTEMPTS = 100

MENTIONS_SCHEMA = (
    "array<struct<start: int, end: int, kind: string, value: string, gender: string>>"
)


def _find_batch_mentions(texts: pa.Array) -> list[list[Mention]]:
    prefilter_results = zip(
        texts,
        pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist(),
        strict=True,
    )
    return [
        find_mentions(text.as_py()) if is_match else []
        for text, is_match in prefilter_results
    ]


def _generate_candidates(key: bytes, attempt: int, chunk: pa.RecordBatch) -> Columns:
    candidates = [
        generate_surrogate(key, **entity, attempt=attempt)
        for entity in chunk.to_pylist()
    ]
    return chunk["kind"], chunk["value"], candidates


def _apply_replacements(texts: pa.Array, replacements: pa.ListArray) -> list[str]:
    rewritten_texts = []
    for text, sorted_replacements in zip(
        texts.to_pylist(), replacements.to_pylist(), strict=True
    ):
        parts, cursor = [], 0
        for start, end, kind, surrogate in map(dict.values, sorted_replacements):
            parts += [
                text[cursor:start],
                format_surrogate(text[start:end], kind, surrogate),
            ]
            cursor = end
        rewritten_texts.append("".join(parts) + text[cursor:])
    return rewritten_texts


def assign_surrogates(entities: DataFrame, key: str | None = None) -> DataFrame:
    """Assign a distinct ``surrogate`` to each ``kind`` and ``value``; input also needs ``gender``.

    If two entities get the same candidate, the smaller value keeps it. The pool of given names is
    too small to exclude real ones, so they may serve as surrogates for each other. ``key`` defaults
    to the session's ``KEY_SETTING``, then to a digest of all entities. That digest cannot be
    reproduced without the original values, but it changes with the corpus.
    """
    pending_df = materialize_and_free_shuffle(
        entities.groupBy("kind", "value").agg(F.min("gender").alias("gender"))
    )
    key = key or entities.sparkSession.conf.get(KEY_SETTING, None)
    if not key:
        checksums = (
            F.bit_xor(F.xxhash64(F.lit(seed), "kind", "value")) for seed in range(4)
        )
        key = str(tuple(pending_df.agg(*checksums).first()))
    secret = hashlib.sha256(key.encode()).digest()

    # A row with a null value only reserves its surrogate so that it cannot be assigned.
    reserved_df = pending_df.where("kind <> 'given_name'").selectExpr(
        "kind", "string(NULL) AS value", "value AS surrogate"
    )
    for attempt in range(MAX_ATTEMPTS):
        schema = "kind string, value string, surrogate string"
        candidates_df = map_chunks(
            pending_df,
            partial(_generate_candidates, secret, attempt),
            schema,
            sized_by="value",
        )
        blocklist_df = reserved_df.withColumn("value", F.lit(None))
        assigned_df = materialize_and_free_shuffle(
            candidates_df.where("value <> surrogate")
            .unionByName(blocklist_df)
            .groupBy("kind", "surrogate")
            .agg(
                F.min("value").alias("value"),
                F.expr("every(value IS NOT NULL) AS is_free"),
            )
            .where("is_free")
            .drop("is_free")
        )
        reserved_df = reserved_df.unionByName(assigned_df)
        if assigned_df.count() == pending_df.count():
            return reserved_df.where("value IS NOT NULL")
        pending_df = materialize_and_free_shuffle(
            pending_df.join(assigned_df, ["kind", "value"], "left_anti")
        )
    raise RuntimeError(
        f"no free surrogate for {pending_df.count()} entities; their format is used up"
    )


def replace_personal_data(
    documents: DataFrame, key: str | None = None, kinds_column: str | None = None
) -> DataFrame:
    """Replace every entity in each document's full ``text``; see ``assign_surrogates``.

    Entities are e-mail and IP addresses, telephone, card, account and social security numbers,
    access keys, labelled secrets and people's names. Text without entities, including null or empty
    text, is unchanged. ``n_chars``, if present, is recomputed for changed text; all other columns
    are preserved, whatever their names. Duplicate rows are kept and stay identical, ids may be
    null, and empty input gives empty output. If ``kinds_column`` is given, that column lists the
    kind of each mention replaced in the row.
    """
    wrapped_df = documents.select(F.struct("*").alias("row"))
    mentions_col = map_text_column(_find_batch_mentions, MENTIONS_SCHEMA, "row.text")
    # Predicate pushdown would duplicate a plain UDF column in the filter; a generator prevents that.
    annotated_df = wrapped_df.select(
        "row", F.explode(F.array(mentions_col)).alias("mentions")
    )
    pii_df = materialize_and_free_shuffle(
        annotated_df.where("size(mentions) > 0").withColumn(
            "line", F.monotonically_increasing_id()
        )
    )
    mentions_df = pii_df.select("line", F.inline("mentions"))
    replacements_df = (
        mentions_df.join(assign_surrogates(mentions_df, key), ["kind", "value"])
        .groupBy("line")
        .agg(
            F.expr(
                "sort_array(collect_list((start, end, kind, surrogate))) AS replacements"
            )
        )
    )
    text_col = map_text_column(
        _apply_replacements, "string", "row.text", F.col("replacements")
    )
    rewritten_df = pii_df.join(replacements_df, "line").withColumn("text", text_col)

    changed_row = F.col("row").withField("text", F.col("text"))
    unchanged_row = F.col("row")
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        changed_row = changed_row.withField("n_chars", length)
    if kinds_column:
        changed_row = changed_row.withField(kinds_column, F.col("replacements.kind"))
        unchanged_row = unchanged_row.withField(
            kinds_column, F.array().cast("array<string>")
        )
    no_pii_df = wrapped_df.where(F.size(mentions_col) == 0).select(
        unchanged_row.alias("row")
    )
    return no_pii_df.union(rewritten_df.select(changed_row)).select("row.*")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text with the count and kinds of replaced mentions."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(documents, kinds_column="kinds").selectExpr(
        "doc_id",
        "text",
        "bigint(size(kinds)) AS n_replaced",
        "array_join(sort_array(array_distinct(kinds)), ',') AS kinds",
    )
