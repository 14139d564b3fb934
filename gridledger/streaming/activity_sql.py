"""DuckDB batch queries equivalent to the final output of the ``activity`` streaming jobs."""

from gridledger.plans.views_sql import (
    ATTENDANCE,
    HEADERS,
    IS_DRIVER_MAIN_RACE,
    utc_hour_sql,
)

STREAM_HOURLY_ACTIVITY = f"""
SELECT hour_start, license_category_id, count(*) AS sessions,
    count(*) FILTER (event_type = 5) AS races,
    count(*) FILTER (published_at > hour_start + INTERVAL 1 HOUR) AS late_sessions,
    coalesce(sum(num_drivers), 0)::BIGINT AS entrants
FROM (SELECT *, {utc_hour_sql("end_time")} AS hour_start FROM {HEADERS})
GROUP BY ALL"""

STREAM_LIVE_RATINGS = f"""
SELECT cust_id, license_category_id, newi_rating AS rating, subsession_id, end_time,
    count(DISTINCT subsession_id) OVER career AS races
FROM result_history JOIN {HEADERS} USING (subsession_id)
WHERE {IS_DRIVER_MAIN_RACE} AND license_category_id IS NOT NULL AND newi_rating <> -1
WINDOW career AS (PARTITION BY cust_id, license_category_id)
QUALIFY 1 = row_number() OVER (
    career ORDER BY end_time DESC, subsession_id DESC, loaddate DESC, newi_rating DESC)"""

STREAM_MATCH_RESULTS_TO_SESSIONS = f"""
SELECT h.subsession_id, published_at, count(batch_at) AS result_rows,
    count(DISTINCT batch_at) AS deliveries, min(batch_at) AS first_batch_at,
    count(batch_at) = 0 AS overdue
FROM {HEADERS} h LEFT JOIN result_batches b
    ON b.subsession_id = h.subsession_id
    AND batch_at BETWEEN published_at AND published_at + INTERVAL 24 HOURS
GROUP BY ALL"""

STREAM_DRIVER_SITTINGS = f"""
SELECT cust_id, min(start_time) AS sitting_start, max(end_time) AS sitting_end,
    count(*) AS sessions, count(*) FILTER (event_type = 5) AS races
FROM (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY cust_id ORDER BY start_time) sitting
    FROM (
        SELECT *, start_time - INTERVAL 2 HOURS
            > lag(start_time) OVER (PARTITION BY cust_id ORDER BY start_time) AS after_break
        FROM {ATTENDANCE}))
GROUP BY cust_id, sitting"""
