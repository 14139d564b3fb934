"""DuckDB reference SQL for the queries in ``laps``."""

from gridledger.plans.ingest.details_sql import LAPS
from gridledger.plans.views_sql import RACE_RESULTS

_CLEAN_LAP_FILTER = (
    "FILTER (lap_number >= 2 AND lap_time > 0 AND coalesce(len(lap_events), 0) = 0)"
)

LAP_RACE_SUMMARY = f"""
WITH laps AS {LAPS}
SELECT subsession_id, group_id, count(*) {_CLEAN_LAP_FILTER} AS clean_laps,
    median(lap_time) {_CLEAN_LAP_FILTER} AS median_lap, stddev_samp(lap_time) {_CLEAN_LAP_FILTER} AS lap_stddev,
    coalesce(sum(was - lap_position) FILTER (was > lap_position), 0)::BIGINT AS places_gained,
    coalesce(sum(lap_position - was) FILTER (was < lap_position), 0)::BIGINT AS places_lost,
    count(*) FILTER (lap_number >= 1 AND lap_position = 1) AS laps_led
FROM laps NATURAL LEFT JOIN (
    SELECT subsession_id, group_id, lap_number + 1 AS lap_number, lap_position AS was FROM laps)
GROUP BY ALL"""

PIT_STINTS = f"""
SELECT subsession_id, group_id, stint_no, min(lap_number) AS first_lap,
    max(lap_number) AS last_lap, count(*) AS laps, bool_or(pitted) AS ended_in_pit,
    avg(lap_time) {_CLEAN_LAP_FILTER} AS avg_clean_lap,
    (arg_max(lap_time, lap_number) {_CLEAN_LAP_FILTER} - arg_min(lap_time, lap_number) {_CLEAN_LAP_FILTER})
        / nullif(max(lap_number) {_CLEAN_LAP_FILTER} - min(lap_number) {_CLEAN_LAP_FILTER}, 0) AS fall_off
FROM (
    SELECT *, coalesce(list_contains(lap_events, 'pitted'), false) AS pitted,
        1 - pitted::INTEGER + count(*) FILTER (pitted)
            OVER (PARTITION BY subsession_id, group_id ORDER BY lap_number) AS stint_no
    FROM {LAPS} WHERE lap_number >= 1)
GROUP BY ALL"""

RECONCILE_LAPS_WITH_RESULTS = f"""
WITH official AS (
    SELECT subsession_id, cust_id, laps_complete AS result_laps,
        CASE WHEN best_lap_time > 0 THEN best_lap_time END AS result_best
    FROM {RACE_RESULTS}),
charted AS (
    SELECT subsession_id, group_id AS cust_id, max(lap_number) AS chart_laps,
        min(lap_time) FILTER (lap_time > 0) AS chart_best
    FROM {LAPS} WHERE group_id > 0 GROUP BY subsession_id, group_id)
SELECT subsession_id, cust_id,
    CASE WHEN official.cust_id IS NULL THEN 'no_result' WHEN charted.cust_id IS NULL THEN 'no_laps'
        WHEN result_laps IS DISTINCT FROM chart_laps THEN 'lap_count'
        WHEN result_best IS DISTINCT FROM chart_best THEN 'best_lap' END AS problem,
    result_laps, chart_laps, result_best, chart_best
FROM official FULL JOIN charted USING (subsession_id, cust_id)
WHERE problem IS NOT NULL AND subsession_id IN (
    SELECT subsession_id FROM official INTERSECT SELECT subsession_id FROM charted)"""

EVENTS_BY_LAP = f"""
SELECT e.subsession_id, event_seq, event_code, e.group_id, e.session_time, lap_number, lap_position
FROM event_logs e LEFT JOIN {LAPS} l
    ON l.subsession_id = e.subsession_id AND l.group_id = e.group_id
    AND l.lap_number >= 1 AND l.session_time >= e.session_time
WHERE simsession_number = 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY e.subsession_id, event_seq ORDER BY l.session_time, lap_number)"""
