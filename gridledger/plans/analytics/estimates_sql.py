"""DuckDB reference SQL for the exact values that the queries in ``estimates`` approximate."""

from gridledger.plans.analytics.ratings_sql import SEASON_RATINGS
from gridledger.plans.ingest.details_sql import LAPS
from gridledger.plans.views_sql import ATTENDANCE, HEADERS, utc_month_sql

EXACT_ACTIVE_DRIVERS = f"""
SELECT {utc_month_sql("start_time")} AS month_start, license_category_id,
    count(DISTINCT cust_id) AS drivers
FROM {ATTENDANCE} WHERE license_category_id IS NOT NULL
GROUP BY CUBE (month_start, license_category_id)"""

EXACT_CATEGORY_OVERLAP = f"""
WITH audiences AS (
    SELECT license_category_id AS category, list(DISTINCT cust_id) AS drivers
    FROM {ATTENDANCE} GROUP BY ALL)
SELECT a.category AS category_a, b.category AS category_b,
    len(list_distinct(a.drivers || b.drivers)) AS either_drivers,
    len(a.drivers) + len(b.drivers) - either_drivers AS shared_drivers
FROM audiences a JOIN audiences b ON a.category < b.category"""

SORTED_SEASON_RATINGS = f"""
SELECT license_category, season_year, season_quarter,
    list(newi_rating ORDER BY newi_rating) AS sorted
FROM {SEASON_RATINGS} GROUP BY ALL"""

SORTED_LAP_TIMES = f"""
SELECT track_id, list(lap_time ORDER BY lap_time) AS sorted
FROM {LAPS} JOIN {HEADERS} USING (subsession_id)
WHERE lap_number >= 1 AND lap_time > 0 AND track_id IS NOT NULL GROUP BY ALL"""
