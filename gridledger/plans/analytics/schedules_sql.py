"""DuckDB SQL equivalents of the queries in ``schedules``."""

from gridledger.plans.ingest.seasons_sql import (
    SEASON_DOCS,
    WEEKS,
    deduplicated_weeks_sql,
)
from gridledger.plans.views_sql import HEADERS, RACES, field, cast_json_sql
from gridledger.schemas.types import TIMESTAMP

SCHEDULE_CHANGES = f"""
WITH docs AS (
    SELECT doc_id, season_id, fetched_at,
        lag(doc_id) OVER (PARTITION BY season_id ORDER BY fetched_at, doc_id) AS doc_before
    FROM {SEASON_DOCS} QUALIFY doc_before IS NOT NULL),
weeks AS (
    SELECT doc_id, race_week_num, {field("week", "track.track_id")} AS track_id,
        {field("week", "race_lap_limit")} AS lap_limit
    FROM {deduplicated_weeks_sql(SEASON_DOCS)}),
earlier AS (
    SELECT weeks.* REPLACE (docs.doc_id AS doc_id)
    FROM docs JOIN weeks ON weeks.doc_id = doc_before)
SELECT doc_id, race_week_num, season_id, fetched_at,
    CASE WHEN o.doc_id IS NULL THEN 'added' WHEN n.doc_id IS NULL THEN 'removed'
        WHEN o.track_id IS DISTINCT FROM n.track_id OR o.lap_limit IS DISTINCT FROM n.lap_limit
        THEN 'changed' END AS change_type,
    o.track_id AS old_track_id, n.track_id AS new_track_id,
    o.lap_limit AS old_lap_limit, n.lap_limit AS new_lap_limit
FROM weeks n FULL JOIN earlier o USING (doc_id, race_week_num) JOIN docs USING (doc_id)
WHERE change_type IS NOT NULL"""

SCHEDULE_FULFILMENT = f"""
WITH weeks AS (
    SELECT season_id, race_week_num, list_distinct(list_transform(
        json_extract(week, '$.race_time_descriptors[*].session_times[*]'),
        lambda slot: {cast_json_sql("slot", TIMESTAMP)})) AS planned
    FROM {WEEKS})
SELECT season_id, race_week_num, len(planned) AS slots,
    count(DISTINCT start_time) FILTER (list_contains(planned, start_time)) AS slots_run,
    count(subsession_id) AS races,
    count(subsession_id) FILTER (NOT list_contains(planned, start_time)) AS off_schedule_races,
    coalesce(sum(num_drivers), 0)::BIGINT AS entrants
FROM weeks LEFT JOIN (FROM {HEADERS} WHERE event_type = 5) USING (season_id, race_week_num)
GROUP BY ALL"""

WEATHER_INCIDENT_RATES = f"""
SELECT license_category_id,
    CASE WHEN chance >= 50 THEN 'wet' WHEN chance > 0 THEN 'mixed' WHEN chance <= 0 THEN 'dry'
        ELSE 'unknown' END AS outlook,
    count(DISTINCT subsession_id) AS races, count(*) AS starts,
    count(*) FILTER (reason_out_id <> 0) AS retirements,
    sum(incidents) FILTER (laps_complete > 0)
        / sum(laps_complete) FILTER (laps_complete > 0 AND incidents IS NOT NULL)
        AS incidents_per_lap
FROM {RACES} LEFT JOIN (
    SELECT season_id, race_week_num,
        {field("week", "weather.weather_summary.precip_chance")} AS chance
    FROM {WEEKS}
) USING (season_id, race_week_num)
GROUP BY ALL"""

SEASON_WEEKLY_TURNOUT = f"""
WITH starts AS (
    SELECT season_id, race_week_num, cust_id,
        list(race_week_num) OVER (PARTITION BY season_id, cust_id) AS weeks
    FROM {RACES} WHERE season_id IS NOT NULL AND race_week_num IS NOT NULL)
SELECT season_id, race_week_num, count(*) AS starts, count(DISTINCT cust_id) AS drivers,
    count(DISTINCT cust_id) FILTER (race_week_num = list_min(weeks)) AS new_drivers,
    count(DISTINCT cust_id) FILTER (list_contains(weeks, race_week_num - 1)) AS returning_drivers
FROM starts GROUP BY ALL"""
