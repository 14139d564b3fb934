"""Pre-load checks on pending input: load impact, header reconciliation and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridledger.operators.delta import unseen_rows
from gridledger.operators.drift import profile_fields
from gridledger.operators.lookup import KeyFilter
from gridledger.operators.parsing import with_parsed_json
from gridledger.plans.ingest.documents import (
    get_latest_documents,
    read_documents,
    parse_headers,
)
from gridledger.plans.ingest.loading import stage_results
from gridledger.plans.views import deduplicate_headers
from gridledger.schemas.results import DOCUMENT_HEADER, RESULT_KEY, VERSION_KEY
from gridledger.schemas.seasons import WEEK_DOCUMENT, SEASON_DOCUMENT
from gridledger.schemas.types import VARIANT_MAP, array_of, record
from gridledger.session import run_concurrently
from gridledger.sources.inputs import (
    Inputs,
    read_input,
    read_inputs,
    ensure_min_partitions,
)
from gridledger.sources.scratch import stage


def compute_batch_impact(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Count the rows per batch that a load would quarantine, skip, or append as new or amended."""
    staged = stage_results(batches, F.col("batch_at"))
    existing = KeyFilter(staged, ["subsession_id"]).apply(history)
    appended = stage(
        unseen_rows(staged, existing, "loaddate").groupBy(*VERSION_KEY).count()
    )
    # Existing results get a null load date here, so they sort before every batch.
    first_versions = (
        appended.unionByName(existing.select(*RESULT_KEY), allowMissingColumns=True)
        .groupBy(*RESULT_KEY)
        .agg(F.min(F.struct("loaddate", "count")).alias("first"))
        .where("first.loaddate IS NOT NULL")
    )
    counts = (
        batches.selectExpr(
            "batch_at", "1L", "bigint(subsession_id IS NULL)", "0L", "0L"
        )
        .union(appended.selectExpr("loaddate", "0L", "0L", "count", "0L"))
        .union(
            first_versions.selectExpr("first.loaddate", "0L", "0L", "0L", "first.count")
        )
        .toDF("batch_at", "delivered", "keyless", "appended", "debuts")
    )
    return counts.groupBy("batch_at").agg(
        F.sum("delivered").alias("delivered_rows"),
        F.sum("keyless").alias("keyless_rows"),
        F.expr("sum(delivered - keyless - appended) AS repeated_rows"),
        F.sum("debuts").alias("new_rows"),
        F.expr("sum(appended - debuts) AS amended_rows"),
    )


def find_header_mismatches(files: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each session's latest document header and the columns that differ from ``headers``."""
    doc_headers = parse_headers(
        get_latest_documents(read_documents(files, DOCUMENT_HEADER))
    )
    shared_cols = [
        name
        for name in doc_headers.drop("subsession_id").columns
        if name in headers.columns
    ]
    session_headers = deduplicate_headers(headers, *shared_cols).select(
        "subsession_id", F.struct(*shared_cols).alias("listing")
    )
    mismatch_exprs = [
        F.when(~F.col(name).eqNullSafe(F.col("listing")[name]), name)
        for name in shared_cols
    ]
    is_listed = F.col("listing").isNotNull()
    return doc_headers.join(session_headers, "subsession_id", "left").select(
        "subsession_id",
        "file_id",
        is_listed.alias("listed"),
        F.when(is_listed, F.concat_ws(",", *mismatch_exprs)).alias("differing_columns"),
        *shared_cols,
    )


def profile_season_fields(docs: DataFrame) -> DataFrame:
    """Run ``profile_fields`` on season documents at both the season and week levels."""

    def profile_level(
        level: str, df: DataFrame, expected_schema: StructType
    ) -> DataFrame:
        profile = profile_fields(df, "fields", "fetched_at", expected_schema)
        return profile.select(F.lit(level).alias("level"), "*")

    docs = ensure_min_partitions(docs)
    seasons = with_parsed_json(docs, "body", VARIANT_MAP, "fields")
    schedules = with_parsed_json(
        docs, "body", record(schedules=array_of(VARIANT_MAP)), "season"
    )
    weeks = schedules.selectExpr("fetched_at", "explode(season.schedules) AS fields")
    season_profile, week_profile = run_concurrently(
        docs.sparkSession,
        lambda: profile_level("season", seasons, SEASON_DOCUMENT),
        lambda: profile_level("week", weeks, WEEK_DOCUMENT),
    )
    return season_profile.union(week_profile)


def preview_result_batches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report how each pending batch would change the history, without loading it.

    Rows are counted as null-key, duplicate, new or amended. A spike in amendments usually means
    the service changed a field's format, so a load would store a new version of every result.
    """
    return compute_batch_impact(
        *read_inputs(spark, inputs, "result_history", "result_batches")
    )


def reconcile_documents_with_headers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report whether each landed session has a header and whether it matches the document.

    Results of sessions without a header are excluded from all reports. The output includes the
    document's time, category, season and track, which are enough to create the missing header.
    """
    return find_header_mismatches(
        *read_inputs(spark, inputs, "result_files", "session_headers")
    )


def season_drift_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare the fields of fetched seasons and their weeks with the declared schemas.

    The catalog job drops undeclared fields and nulls mistyped ones, so drift is only visible here.
    """
    return profile_season_fields(read_input(spark, inputs, "season_docs"))
