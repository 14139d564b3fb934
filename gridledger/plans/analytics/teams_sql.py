"""DuckDB SQL equivalents of the queries in ``teams``."""

from gridledger.plans.ingest.documents_sql import (
    DOCUMENTS,
    LATEST_DOCUMENTS,
    entries_sql,
)
from gridledger.plans.views_sql import unnest_json_sql, field, fields
from gridledger.schemas.results import ENTRY
from gridledger.schemas.types import BIGINT, array_of, only, record

_TEAM = record(
    only(ENTRY, "display_name", "finish_position", "laps_complete", "incidents"),
    team_id=BIGINT,
    driver_results=array_of(record(cust_id=BIGINT)),
)

TEAM_RECORDS = f"""
SELECT team_id,
    last(display_name ORDER BY subsession_id, display_name) FILTER (display_name IS NOT NULL)
        AS team_name,
    count(*) AS starts, count(*) FILTER (finish_position = 0) AS wins,
    count(*) FILTER (finish_position BETWEEN 0 AND 2) AS podiums,
    coalesce(sum(laps_complete), 0)::BIGINT AS laps,
    coalesce(sum(incidents), 0)::BIGINT AS incidents,
    len(list_distinct(list_transform(
        flatten(list(driver_results)), lambda d: nullif(d.cust_id, 0)))) AS drivers
FROM (
    SELECT subsession_id, {fields("entry", _TEAM)} FROM {entries_sql(LATEST_DOCUMENTS)}
    WHERE simsession_type = 6 AND simsession_number = 0)
WHERE team_id IS NOT NULL GROUP BY team_id"""

TEAMMATE_NETWORKS = f"""
WITH RECURSIVE members AS MATERIALIZED (
    SELECT file_id, doc_index, simsession_index, entry_index, {field("member", "cust_id")} AS id
    FROM (SELECT *, {unnest_json_sql("entry", "driver_results", "member")} FROM {entries_sql(DOCUMENTS)})
    WHERE id <> 0),
links AS MATERIALIZED (
    SELECT DISTINCT a.id AS cust_id, b.id AS mate
    FROM members a JOIN members b USING (file_id, doc_index, simsession_index, entry_index)),
reach AS (
    FROM links
    UNION
    SELECT reach.cust_id, links.mate FROM reach JOIN links ON links.cust_id = reach.mate)
SELECT cust_id, network_id, count(*) OVER (PARTITION BY network_id) AS network_size, teammates
FROM (SELECT cust_id, min(mate) AS network_id FROM reach GROUP BY ALL)
JOIN (SELECT cust_id, count(*) - 1 AS teammates FROM links GROUP BY ALL) USING (cust_id)"""
