"""DuckDB reference SQL for the queries in ``audits``."""

from gridledger.plans.ingest.details_sql import LATEST_CHARTS
from gridledger.plans.views_sql import (
    CURRENT_RESULTS,
    HEADERS,
    KEY,
    utc_hour_sql,
    utc_month_sql,
)
from gridledger.schemas.results import RESULT_KEY, RESULT_SNAPSHOT
from gridledger.schemas.types import INT, SMALLINT, drop_fields

SESSION_DETAIL_COVERAGE = f"""
SELECT *, least(result_rows, lap_entries, log_events) > 0 AS complete FROM (
    SELECT subsession_id, event_type,
        (SELECT count(*) FROM result_history WHERE subsession_id = h.subsession_id) AS result_rows,
        (SELECT count(*) FROM lap_charts WHERE subsession_id = h.subsession_id) AS charts,
        coalesce(len(laps), 0) AS lap_entries,
        (SELECT count(DISTINCT e) FROM event_logs e WHERE subsession_id = h.subsession_id)
            AS log_events
    FROM {HEADERS} h LEFT JOIN {LATEST_CHARTS} USING (subsession_id))"""

_OUT_OF_RANGE_CHECKS = {
    INT: "{0} NOT BETWEEN -2147483648 AND 2147483647",
    SMALLINT: "{0}::BIGINT NOT BETWEEN 0 AND 255",
}
_COLUMN_COUNTS = ", ".join(
    f"""struct_pack(
        column_name := '{column.name}', checked := count(*),
        nulls := count(*) - count("{column.name}"),
        out_of_range := count(*) FILTER (
            {_OUT_OF_RANGE_CHECKS.get(column.dataType, "false").format(f'"{column.name}"')}))"""
    for column in drop_fields(RESULT_SNAPSHOT, *RESULT_KEY)
)

CONFORM_VIOLATIONS = (
    f"SELECT unnest([{_COLUMN_COUNTS}], recursive := true) FROM result_history"
)

LOAD_CONFLICTS = f"""
SELECT {KEY}, loaddate, sum(repeats)::BIGINT AS copies, count(*) AS variants,
    variants > 1 AND loaddate = max(loaddate) OVER (PARTITION BY {KEY}) AS affects_snapshot
FROM (SELECT *, count(*) AS repeats FROM result_history GROUP BY ALL)
GROUP BY {KEY}, loaddate
QUALIFY copies > 1"""

INCOMPLETE_CLASSIFICATIONS = f"""
SELECT subsession_id, len(places) AS classified,
    list_max(places) + 1 - list_unique(places)::BIGINT AS skipped_positions,
    len(places) - list_unique(places)::BIGINT AS shared_positions
FROM (
    SELECT subsession_id, list(finish_position) FILTER (finish_position >= 0) AS places
    FROM {CURRENT_RESULTS} WHERE simsession_type = 6 AND simsession_number = 0
    GROUP BY ALL HAVING NOT bool_or(cust_id = 0))
WHERE list_sort(places) <> range(len(places))"""

BACKFILL_GAPS = f"""
WITH hours AS (
    SELECT {utc_hour_sql("end_time")} AS hour_start, count(*) AS listed,
        count(*) FILTER (subsession_id NOT IN (SELECT subsession_id FROM result_history)) AS missing
    FROM {HEADERS} GROUP BY ALL HAVING missing > 0)
SELECT min(hour_start) AS gap_start, max(hour_start) + INTERVAL 1 HOUR AS gap_end,
    count(*) AS hours, sum(missing)::BIGINT AS missing_sessions,
    sum(listed)::BIGINT AS listed_sessions
FROM (SELECT *, hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS gap FROM hours)
GROUP BY gap"""

LOAD_LATENCY = f"""
SELECT end_month, sessions, published_late, loaded,
    delays[ceil(0.5 * loaded)::BIGINT] AS p50_seconds,
    delays[ceil(0.95 * loaded)::BIGINT] AS p95_seconds, delays[loaded] AS max_seconds
FROM (
    SELECT {utc_month_sql("end_time")} AS end_month, count(*) AS sessions,
        count(*) FILTER (published_at > {utc_hour_sql("end_time")} + INTERVAL 1 HOUR) AS published_late,
        count(first_load) AS loaded,
        list_sort(list(floor((epoch_us(first_load) - epoch_us(end_time)) / 1e6)::BIGINT)) AS delays
    FROM {HEADERS} LEFT JOIN (
        SELECT subsession_id, min(loaddate) AS first_load FROM result_history GROUP BY ALL
    ) USING (subsession_id)
    GROUP BY ALL)"""

REFERENTIAL_INTEGRITY = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{key}' AS child_column, count(*) AS child_rows,
        count(*) - count({key}) AS null_rows, count({key}) FILTER (orphan) AS orphan_rows,
        count(DISTINCT {key}) FILTER (orphan) AS orphan_keys
    FROM (
        SELECT {key}, NOT EXISTS (FROM {parent} p WHERE p.{key} = c.{key}) AS orphan
        FROM {child} c)"""
    for child, key, parent in [
        ("result_history", "subsession_id", "session_headers"),
        ("result_batches", "subsession_id", "session_headers"),
        ("lap_charts", "subsession_id", "session_headers"),
        ("event_logs", "subsession_id", "session_headers"),
        ("result_history", "car_id", "car_fetches"),
        ("result_batches", "car_id", "car_fetches"),
        ("session_headers", "track_id", "track_fetches"),
    ]
)
