"""DuckDB SQL equivalents of the queries in ``fetching``."""

from gridledger.plans.ingest.details_sql import LATEST_CHARTS
from gridledger.plans.ingest.documents_sql import LATEST_DOCUMENTS, flat_results_sql
from gridledger.plans.ingest.loading_sql import RUN_TIME, staged_results_sql, unseen
from gridledger.plans.views_sql import HEADERS, utc_hour_sql

_PERIOD = "strftime(end_time AT TIME ZONE 'UTC', '%Y-%m-%d_%H-00-00') AS period"

LAND_SESSION_FETCHES = f"""
SELECT {_PERIOD}, count(*) AS sessions, count(doc_index) AS results,
    coalesce(sum(len(laps)), 0)::BIGINT AS laps, coalesce(sum(logged), 0)::BIGINT AS log_events
FROM {HEADERS}
LEFT JOIN {LATEST_DOCUMENTS} USING (subsession_id)
LEFT JOIN {LATEST_CHARTS} USING (subsession_id)
LEFT JOIN (
    SELECT subsession_id, count(*) AS logged FROM (SELECT DISTINCT * FROM event_logs) GROUP BY ALL
) USING (subsession_id)
GROUP BY ALL"""

BACKFILL_HOURLY_PERIODS = f"""
WITH periods AS (
    SELECT TIMESTAMPTZ '2024-12-01 00:00:00+00' + to_hours(range) AS period_start,
        period_start + INTERVAL 1 HOUR AS period_end, 31 * 24 - range AS run_order
    FROM range(31 * 24))
SELECT periods.*, count(subsession_id) AS sessions, count(doc_index) AS results,
    count(*) FILTER (published_at > period_end) AS late_sessions
FROM periods
LEFT JOIN (FROM {HEADERS} LEFT JOIN {LATEST_DOCUMENTS} USING (subsession_id))
    ON {utc_hour_sql("end_time")} = period_start
GROUP BY ALL"""

FETCH_AND_LOAD_RESULTS = f"""
SELECT period, sessions, results, coalesce(appended_rows, 0) AS appended_rows
FROM ({LAND_SESSION_FETCHES})
LEFT JOIN (
    SELECT {_PERIOD}, count(*) AS appended_rows
    FROM {unseen(staged_results_sql(flat_results_sql(LATEST_DOCUMENTS), RUN_TIME))}
    JOIN {HEADERS} USING (subsession_id)
    GROUP BY ALL
) USING (period)"""
