"""Validate and split landed result files, and flatten their three levels of nesting.

A valid file is a JSON array with one document per session. Each document contains sub-sessions,
each sub-session contains entries, and each team entry contains its drivers. Every job parses only
the fields it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from gridledger.functions.clock import iso_instant
from gridledger.operators.conform import conform_to_schema
from gridledger.operators.drift import profile_fields
from gridledger.operators.latest import latest_by_key
from gridledger.operators.lookup import KeyFilter
from gridledger.operators.nested import unnest
from gridledger.operators.parsing import parse_validated_json, with_parsed_json
from gridledger.plans.views import nest_result_columns
from gridledger.schemas.results import (
    DOCUMENT_ENTRY,
    DOCUMENT_HEADER,
    ENTRY,
    FLAT_RESULT,
    SIMSESSION,
    TEAM_MEMBER,
)
from gridledger.schemas.types import (
    VARIANT_MAP,
    BIGINT,
    STRING,
    TIMESTAMP,
    array_of,
    only,
    record,
)
from gridledger.sources.feeds import RESULT_PATH_PATTERN, stream_landed_files
from gridledger.sources.inputs import (
    Inputs,
    input_location,
    read_input,
    ensure_min_partitions,
)
from gridledger.sources.scratch import cached, stage
from gridledger.sources.tables import MicroBatch
from gridledger.sources.warehouse import Warehouse
from gridledger.streaming.runner import drain

DOCUMENT_KEY = record(subsession_id=BIGINT)
DOCUMENT_PLACE = record(file_id=BIGINT, doc_index=BIGINT)
_SESSION_FILE = record(file_id=BIGINT, landed_at=TIMESTAMP, subsession_id=BIGINT)


def build_document_schema(
    entry_schema: DataType, simsession_schema: StructType = SIMSESSION
) -> StructType:
    """Build a read schema from the document key and the given entry and sub-session schemas."""
    return record(
        DOCUMENT_KEY,
        session_results=array_of(
            record(simsession_schema, results=array_of(entry_schema))
        ),
    )


def is_scanned() -> Column:
    """Return a predicate matching ``.json`` files directly in the landing folder."""
    return F.col("path").rlike(RESULT_PATH_PATTERN)


def parse_files(files: DataFrame, document: DataType) -> DataFrame:
    """Add each file's ``status`` and parsed ``documents`` (null unless the file is ok or empty)."""
    scanned = ensure_min_partitions(files).withColumn(
        "_text", F.when(is_scanned(), F.col("body"))
    )
    documents_expr = (
        "CASE WHEN NOT exists(_parsed, document -> document IS NULL) THEN _parsed END"
    )
    status = F.when(~is_scanned(), "skipped").otherwise(
        F.expr(
            "CASE WHEN documents IS NULL THEN 'malformed'"
            " WHEN size(documents) = 0 THEN 'empty' ELSE 'ok' END"
        )
    )
    return (
        with_parsed_json(scanned, "_text", array_of(document), "_parsed")
        .withColumn("documents", F.expr(documents_expr))
        .withColumn("status", status)
        .drop("_text", "_parsed")
    )


def explode_documents(parsed_files: DataFrame) -> DataFrame:
    """Explode ``parse_files`` output into one row per document, with its source metadata."""
    return unnest(
        parsed_files.select("file_id", "landed_at", "documents"),
        "documents",
        "doc_index",
    )


def read_documents(files: DataFrame, document: StructType) -> DataFrame:
    """Parse the files and return one row per document in each valid file."""
    return explode_documents(parse_files(files.where(is_scanned()), document))


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the most recently landed document for each session."""
    keyed_documents = documents.where("subsession_id IS NOT NULL")
    return latest_by_key(
        keyed_documents, ["subsession_id"], ["landed_at", "file_id", "doc_index"]
    )


def read_raw_documents(files: DataFrame) -> DataFrame:
    """Like ``read_documents``, but read only the session id and the raw JSON ``document``."""
    valid_files = parse_files(files.where(is_scanned()), DOCUMENT_KEY).where(
        "status = 'ok'"
    )
    raw_documents_expr = """zip_with(
        documents, from_json(body, 'array<string>'),
        (typed, document) -> struct(typed.subsession_id, document))"""
    return explode_documents(
        valid_files.withColumn("documents", F.expr(raw_documents_expr))
    )


def get_latest_session_files(
    warehouse: Warehouse, files: DataFrame, sessions: KeyFilter
) -> DataFrame:
    """Filter ``files`` to those containing the latest document for any of the ``sessions``.

    The warehouse keeps an index of the sessions in each file, so only new files need parsing.
    """
    index = warehouse.index("session_files", _SESSION_FILE, "subsession_id")
    new_files = files = files.where(is_scanned())
    if index.exists():
        unindexed_ids = files.select("file_id").join(
            index.read(), "file_id", "left_anti"
        )
        new_files = KeyFilter(unindexed_ids, ["file_id"]).apply(files)
    session_id_expr = (
        "explode_outer(array_distinct(documents.subsession_id)) AS subsession_id"
    )
    index.add(
        parse_files(new_files, DOCUMENT_KEY).selectExpr(
            "file_id", "landed_at", session_id_expr
        )
    )
    latest_files = latest_by_key(
        sessions.apply(index.read()), ["subsession_id"], ["landed_at", "file_id"]
    )
    return KeyFilter(latest_files, ["file_id"]).apply(files)


def parse_headers(documents: DataFrame) -> DataFrame:
    """Flatten the ``track`` struct and parse ``start_time`` and ``end_time`` as timestamps."""
    timestamps = {name: iso_instant(F.col(name)) for name in ("start_time", "end_time")}
    return documents.select("*", "track.*").drop("track").withColumns(timestamps)


def explode_entries(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode documents into one row per entry, with its sub-session and document fields.

    ``keep_empty`` adds an ``entry_index`` and keeps null or empty arrays as rows with a null index.
    """
    simsessions = unnest(documents, "session_results", keep_empty=keep_empty)
    return unnest(
        simsessions, "results", "entry_index" if keep_empty else None, keep_empty
    )


def flatten_files_and_entries(parsed_files: DataFrame) -> DataFrame:
    """Flatten ``parse_files`` output into one row per file plus one row per entry.

    ``path``, ``body``, ``status`` and the documents' ``session_ids`` are populated only on file
    rows. ``entry_index`` is populated only on entry rows.
    """
    file_array = F.expr(
        "array(struct(path, body, status, documents.subsession_id AS session_ids)) file"
    )
    padded_documents = F.expr(
        "concat(array(NULL), coalesce(documents, array())) document"
    )
    exploded = explode_documents(
        parsed_files.withColumn("documents", F.arrays_zip(file_array, padded_documents))
    )
    rows = explode_entries(
        exploded.select("file_id", "landed_at", "file.*", "document.*"), keep_empty=True
    )
    return rows.where("status IS NOT NULL OR entry_index IS NOT NULL")


def flat_results(files: DataFrame) -> DataFrame:
    """Return a typed row per session, sub-session and entrant, keeping duplicates and nulls."""
    return conform_to_schema(
        explode_entries(read_documents(files, build_document_schema(DOCUMENT_ENTRY))),
        FLAT_RESULT,
    )


def triage(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each file's validation status and quarantine malformed files with their raw text."""
    file_statuses = stage(
        parse_files(files, DOCUMENT_KEY).selectExpr(
            "file_id",
            "substring_index(path, '/', -1) AS file_name",
            "status",
            "bigint(array_size(documents)) AS documents",
            "bigint(array_size(filter(documents, document -> document.subsession_id IS NULL)))"
            " AS keyless_documents",
            "path",
            "CASE WHEN status = 'malformed' THEN body END AS body",
        )
    )
    malformed = file_statuses.where("status = 'malformed'").select(
        "file_id", "path", "body"
    )
    warehouse.quarantine("malformed_files").publish(malformed)
    return file_statuses.drop("path", "body")


def split_documents(warehouse: Warehouse, landing_path: str) -> DataFrame:
    """Split pending documents into two JSON datasets: nested results and flat headers.

    Both preserve undeclared fields. Re-serializing untyped fields can change number formatting,
    so each header also stores the ``declared`` fields as parsed from the original text.
    Returns one row per document processed so far, by joining the two stored datasets.
    """
    results_table = warehouse.landing(
        "nested_results",
        record(DOCUMENT_PLACE, DOCUMENT_KEY, session_results=array_of(STRING)),
    )
    headers_table = warehouse.landing(
        "result_headers", record(DOCUMENT_PLACE, declared=DOCUMENT_HEADER)
    )

    def split_batch(files: DataFrame, batch: MicroBatch) -> None:
        valid_files = parse_files(files.where(is_scanned()), VARIANT_MAP).where(
            "status = 'ok'"
        )
        typed_headers = parse_validated_json("body", array_of(DOCUMENT_HEADER)).alias(
            "declared"
        )
        zipped = F.arrays_zip(F.col("documents").alias("fields"), typed_headers).alias(
            "forms"
        )
        documents = unnest(
            valid_files.select("file_id", zipped), "forms", "doc_index"
        ).selectExpr(
            "file_id",
            "doc_index",
            "declared.subsession_id",
            "declared",
            "fields['session_results'] AS session_results",
            "map_filter(fields, (name, value) -> name <> 'session_results') AS header",
        )
        with cached(documents):
            results_table.append_once(documents.drop("header", "declared"), batch)
            headers_table.append_once(documents.drop("session_results"), batch)

    files = stream_landed_files(warehouse.spark, landing_path)
    drain(files, warehouse.progress("split_documents"), split_batch)

    join_keys = DOCUMENT_PLACE.names
    simsession_counts = results_table.read().selectExpr(
        *join_keys, "bigint(array_size(session_results)) AS simsessions"
    )
    return parse_headers(headers_table.read().select(*join_keys, "declared.*")).join(
        simsession_counts, join_keys
    )


def index_simsessions(files: DataFrame) -> DataFrame:
    """Return each document's sub-sessions with their entry counts, including empty sub-sessions."""
    documents = read_documents(files, build_document_schema(record(team_id=BIGINT)))
    return unnest(documents, "session_results", "simsession_index").selectExpr(
        "file_id",
        "doc_index",
        "simsession_index",
        "subsession_id",
        *SIMSESSION.names,
        "bigint(array_size(results)) AS entries",
        "bigint(array_size(array_compact(results.team_id))) AS team_entries",
    )


def extract_team_members(files: DataFrame) -> DataFrame:
    """Extract per-driver results from the team entries in each session's latest document."""
    team_schema = record(
        team_id=BIGINT,
        display_name=STRING,
        finish_position=BIGINT,
        driver_results=array_of(TEAM_MEMBER),
    )
    simsession_schema = only(SIMSESSION, "simsession_number", "simsession_type")
    documents = get_latest_documents(
        read_documents(files, build_document_schema(team_schema, simsession_schema))
    )
    teams = explode_entries(documents).selectExpr(
        "subsession_id",
        *simsession_schema.names,
        "team_id",
        "display_name AS team_name",
        "finish_position",
        "driver_results",
        "aggregate(array_compact(driver_results.laps_complete), 0L, (sum, laps) -> sum + laps)"
        " AS team_laps",
    )
    members = unnest(teams, "driver_results")
    return members.withColumn(
        "lap_share", F.try_divide("laps_complete", "team_laps")
    ).drop("team_laps")


def profile_entry_fields(files: DataFrame) -> DataFrame:
    """Profile each entry field: non-null, null and missing counts, and observed JSON types."""
    documents = read_documents(files, build_document_schema(VARIANT_MAP, record()))
    entries = unnest(documents, "session_results").selectExpr(
        "landed_at", "explode(results) entry"
    )
    return profile_fields(entries, "entry", "landed_at", ENTRY)


def triage_result_files(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Classify each landed file as ok, empty, malformed or skipped by the path filter.

    A valid file is one complete JSON array of objects; field type mismatches do not invalidate it.
    """
    return triage(read_input(spark, inputs, "result_files"), Warehouse(spark))


def split_result_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each landed document and return its header and sub-session count.

    One row per file and document index, including duplicates and documents without a session id.
    """
    return split_documents(Warehouse(spark), input_location(data_dir, "result_files"))


def flatten_result_files(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flatten the landed results, write them to Parquet and read them back.

    No cleaning is applied yet: duplicates and null ids are kept. Each row records its source file.
    """
    rows = flat_results(read_input(spark, inputs, "result_files"))
    return nest_result_columns(Warehouse(spark).table("flat_results").publish(rows))


def simsession_index(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the sub-sessions in the landed files, including empty ones that flattening drops.

    Entry and team entry counts are 0 for an empty array and null for a missing one.
    """
    return index_simsessions(read_input(spark, inputs, "result_files"))


def team_driver_results(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the drivers of each landed team entry, with their share of the team's laps.

    Only each session's latest document is used, so redelivered sessions are not double-counted.
    """
    return extract_team_members(read_input(spark, inputs, "result_files"))


def schema_drift_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report schema drift in the landed entries: new fields, missing fields and type changes.

    One row per field name, with its observed JSON types and the time it first landed.
    """
    return profile_entry_fields(read_input(spark, inputs, "result_files"))
