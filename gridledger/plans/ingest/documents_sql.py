"""DuckDB SQL equivalents of the queries in ``documents``."""

from gridledger.plans.views_sql import (
    unnest_json_sql,
    field,
    fields,
    nested_columns_sql,
)
from gridledger.schemas.results import (
    DIVISION,
    DOCUMENT_HEADER,
    ENTRY,
    FLAT_RESULT,
    RESULT_GROUPS,
    SIMSESSION,
    TEAM_MEMBER,
)
from gridledger.schemas.types import STRING, TIMESTAMP, record, drop_fields

FILES = r"""(
    SELECT * EXCLUDE (items),
        CASE WHEN len(list_filter(items, lambda d: json_type(d) = 'OBJECT')) = len(items)
        THEN items END AS docs
    FROM (
        SELECT *, regexp_full_match(path, 'results/[^/]+\.json') AS scanned,
            CASE WHEN scanned AND json_valid(body) THEN
                CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
            END AS items
        FROM result_files))"""

DOCUMENTS = f"""(
    SELECT *, {field("doc", "subsession_id")} AS subsession_id
    FROM (
        SELECT file_id, landed_at, unnest(docs) AS doc,
            generate_subscripts(docs, 1) - 1 AS doc_index
        FROM {FILES}))"""

LATEST_DOCUMENTS = f"""(
    FROM {DOCUMENTS} WHERE subsession_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY subsession_id ORDER BY landed_at DESC, file_id DESC, doc_index DESC) = 1)"""


def _simsessions_sql(documents: str) -> str:
    unnest_expr = unnest_json_sql("doc", "session_results", "simsession")
    return f"(SELECT * EXCLUDE (doc), {unnest_expr} FROM {documents})"


def entries_sql(documents: str) -> str:
    """Build SQL that unnests documents into one row per ``entry``, with its sub-session fields."""
    return f"""(
        SELECT * EXCLUDE (simsession), {unnest_json_sql("simsession", "results", "entry")}
        FROM (SELECT *, {fields("simsession", SIMSESSION)} FROM {_simsessions_sql(documents)}))"""


def flat_results_sql(documents: str) -> str:
    """Build SQL that extracts the typed fields of every entry in the documents."""
    return f"""(
        SELECT * EXCLUDE (entry), {fields("entry", record(ENTRY, DIVISION))}
        FROM {entries_sql(documents)})"""


FLAT_RESULTS = flat_results_sql(DOCUMENTS)

TRIAGE_RESULT_FILES = f"""
SELECT file_id, regexp_extract(path, '[^/]*$') AS file_name,
    CASE WHEN NOT scanned THEN 'skipped' WHEN docs IS NULL THEN 'malformed'
        WHEN len(docs) = 0 THEN 'empty' ELSE 'ok' END AS status,
    len(docs) AS documents,
    len(list_filter(docs, lambda d: {field("d", "subsession_id")} IS NULL)) AS keyless_documents
FROM {FILES}"""

TYPED_HEADER = record(
    drop_fields(DOCUMENT_HEADER, "track"), start_time=TIMESTAMP, end_time=TIMESTAMP
)

SPLIT_RESULT_DOCUMENTS = f"""
SELECT file_id, doc_index, {fields("doc", TYPED_HEADER)},
    {field("doc", "track.track_id")} AS track_id,
    {field("doc", "track.track_name", STRING)} AS track_name,
    CASE WHEN json_type(doc, '$.session_results') = 'ARRAY'
        THEN json_array_length(doc, '$.session_results')::BIGINT END AS simsessions
FROM {DOCUMENTS}"""

FLATTEN_RESULT_FILES = (
    f"SELECT {nested_columns_sql(FLAT_RESULT.names, RESULT_GROUPS)} FROM {FLAT_RESULTS}"
)

SIMSESSION_INDEX = f"""
SELECT file_id, doc_index, simsession_index, subsession_id, {fields("simsession", SIMSESSION)},
    len(results) AS entries,
    len(list_filter(results, lambda e: {field("e", "team_id")} IS NOT NULL)) AS team_entries
FROM (
    SELECT *, CASE WHEN json_type(simsession, '$.results') = 'ARRAY'
        THEN json_extract(simsession, '$.results[*]') END AS results
    FROM {_simsessions_sql(DOCUMENTS)})"""

TEAM_DRIVER_RESULTS = f"""
SELECT * EXCLUDE (simsession_index, entry_index),
    laps_complete / nullif(sum(laps_complete) OVER (
        PARTITION BY subsession_id, simsession_index, entry_index), 0) AS lap_share
FROM (
    SELECT subsession_id, simsession_number, simsession_type, simsession_index, entry_index,
        {field("entry", "team_id")} AS team_id,
        {field("entry", "display_name", STRING)} AS team_name,
        {field("entry", "finish_position")} AS finish_position,
        {fields("member", TEAM_MEMBER)}
    FROM (
        SELECT *, {unnest_json_sql("entry", "driver_results", "member")}
        FROM {entries_sql(LATEST_DOCUMENTS)}))"""


def field_profile_sql(entries: str, declared_fields: list[str]) -> str:
    """Build SQL that profiles each object-typed ``entry`` against ``declared_fields``."""
    return f"""
WITH entries AS (FROM {entries} WHERE json_type(entry) = 'OBJECT'),
found AS (
    SELECT landed_at, key AS field_name,
        CASE type WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS kind
    FROM entries, json_each(entry)),
declared AS (SELECT unnest({declared_fields}) AS field_name, true AS is_declared)
SELECT field_name, count(is_declared) > 0 AS declared, count(kind) AS filled,
    count(landed_at) - count(kind) AS nulls,
    (SELECT count(*) FROM entries) - count(landed_at) AS absent,
    coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_types,
    min(landed_at) AS first_seen
FROM found FULL JOIN declared USING (field_name)
GROUP BY ALL"""


SCHEMA_DRIFT_REPORT = field_profile_sql(entries_sql(DOCUMENTS), ENTRY.names)
