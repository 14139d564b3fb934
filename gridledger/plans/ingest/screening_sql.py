"""DuckDB SQL equivalents of the queries in ``screening``."""

from gridledger.plans.ingest.documents_sql import (
    LATEST_DOCUMENTS,
    TYPED_HEADER,
    field_profile_sql,
)
from gridledger.plans.ingest.loading_sql import STAGED_BATCHES, unseen
from gridledger.plans.views_sql import (
    HEADERS,
    KEY,
    field,
    fields,
    names,
    null_safe_equals_sql,
)
from gridledger.schemas.results import RESULT_KEY
from gridledger.schemas.seasons import WEEK_DOCUMENT, SEASON_DOCUMENT
from gridledger.schemas.types import drop_fields

PREVIEW_RESULT_BATCHES = f"""
WITH appended AS (
    SELECT loaddate AS batch_at,
        loaddate = min(loaddate) OVER (PARTITION BY {KEY})
            AND NOT EXISTS (FROM result_history k WHERE {null_safe_equals_sql("a", "k", RESULT_KEY)}) AS is_new
    FROM {unseen(STAGED_BATCHES)} a),
added AS (
    SELECT batch_at, count(*) AS versions, count(*) FILTER (is_new) AS debuts
    FROM appended GROUP BY ALL),
delivered AS (
    SELECT batch_at, count(*) AS delivered_rows, count(*) - count(subsession_id) AS keyless_rows
    FROM result_batches GROUP BY ALL)
SELECT delivered.*, delivered_rows - keyless_rows - coalesce(versions, 0) AS repeated_rows,
    coalesce(debuts, 0) AS new_rows, coalesce(versions - debuts, 0) AS amended_rows
FROM delivered LEFT JOIN added USING (batch_at)"""

_COMPARED_COLUMNS = [*drop_fields(TYPED_HEADER, "subsession_id").names, "track_id"]
_MISMATCH_EXPRS = ", ".join(
    f"if(d.{name} IS DISTINCT FROM h.{name}, '{name}', NULL)"
    for name in _COMPARED_COLUMNS
)

RECONCILE_DOCUMENTS_WITH_HEADERS = f"""
SELECT d.subsession_id, file_id, h.subsession_id IS NOT NULL AS listed,
    if(listed, concat_ws(',', {_MISMATCH_EXPRS}), NULL) AS differing_columns, {names(_COMPARED_COLUMNS, "d.")}
FROM (
    SELECT file_id, {fields("doc", TYPED_HEADER)}, {field("doc", "track.track_id")} AS track_id
    FROM {LATEST_DOCUMENTS}) d
LEFT JOIN {HEADERS} h ON d.subsession_id = h.subsession_id"""

_SEASONS = """(
    SELECT fetched_at AS landed_at, CASE WHEN json_valid(body) THEN body::JSON END AS entry
    FROM season_docs)"""
_WEEKS = f"""(
    SELECT landed_at, unnest(json_extract(entry, '$.schedules[*]')) AS entry FROM {_SEASONS})"""

SEASON_DRIFT_REPORT = f"""
SELECT 'season' AS level, * FROM ({field_profile_sql(_SEASONS, SEASON_DOCUMENT.names)})
UNION ALL
SELECT 'week', * FROM ({field_profile_sql(_WEEKS, WEEK_DOCUMENT.names)})"""
