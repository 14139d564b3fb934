"""DuckDB reference SQL for the queries in ``drivers``."""

from gridledger.plans.views_sql import (
    ATTENDANCE,
    CURRENT_RESULTS,
    HEADERS,
    RACE_RESULTS,
    RACES,
    utc_month_sql,
)
from gridledger.schemas.results import DRIVER_ATTRIBUTES, RATING_COLUMNS

_ORDER_BY = """ORDER BY end_time NULLS FIRST, subsession_id, simsession_number NULLS FIRST,
    simsession_type NULLS FIRST"""
_ATTRIBUTES = ", ".join(
    f"last({name} {_ORDER_BY}) FILTER ({name} IS NOT NULL) AS {name}"
    for name in DRIVER_ATTRIBUTES
)
_RATINGS = ", ".join(
    f"""coalesce(last(newi_rating {_ORDER_BY})
        FILTER (newi_rating <> -1 AND license_category_id = {category_id}), 1350) AS {name}"""
    for category_id, name in RATING_COLUMNS.items()
)

DRIVER_PROFILES = f"""
SELECT cust_id, {_ATTRIBUTES}, {_RATINGS}, count(DISTINCT subsession_id) AS sessions,
    min(end_time) AS first_seen, max(end_time) AS last_seen
FROM {CURRENT_RESULTS} LEFT JOIN {HEADERS} USING (subsession_id)
WHERE cust_id <> 0 GROUP BY cust_id"""

DRIVER_CAREER_STATS = f"""
SELECT cust_id, license_category_id, count(*) AS starts,
    count(*) FILTER (finish_position = 0) AS wins,
    count(*) FILTER (finish_position IN (0, 1, 2)) AS podiums,
    count(*) FILTER (reason_out_id <> 0) AS retirements,
    coalesce(sum(laps_complete), 0)::BIGINT AS laps,
    coalesce(sum(laps_lead), 0)::BIGINT AS laps_led,
    coalesce(sum(incidents), 0)::BIGINT AS incidents,
    avg(finish_position + 1) FILTER (finish_position >= 0) AS avg_finish,
    max(streak) AS longest_clean_streak
FROM (
    SELECT *, race_no - coalesce(
        max(race_no) FILTER (incidents IS DISTINCT FROM 0)
            OVER (PARTITION BY cust_id, license_category_id ORDER BY race_no), 0) AS streak
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cust_id, license_category_id ORDER BY start_time, subsession_id) AS race_no
        FROM {RACES}))
GROUP BY cust_id, license_category_id"""

DRIVER_IDENTITY_PERIODS = f"""
WITH marked AS (
    SELECT *, row_number() OVER career = 1
        OR display_name IS DISTINCT FROM lag(display_name) OVER career
        OR club_name IS DISTINCT FROM lag(club_name) OVER career AS opens
    FROM {RACES} WINDOW career AS (PARTITION BY cust_id ORDER BY start_time, subsession_id)),
numbered AS (
    SELECT *, count(*) FILTER (opens)
        OVER (PARTITION BY cust_id ORDER BY start_time, subsession_id) AS period_no
    FROM marked)
SELECT *, lead(valid_from) OVER (PARTITION BY cust_id ORDER BY period_no) AS valid_to
FROM (
    SELECT cust_id, period_no, display_name, club_name, count(*) AS races,
        min(start_time) AS valid_from
    FROM numbered GROUP BY ALL)"""

DRIVER_RETENTION_COHORTS = f"""
WITH active AS (SELECT DISTINCT cust_id, {utc_month_sql("start_time")} AS active_in FROM {ATTENDANCE}),
cohorts AS (
    SELECT cust_id, min(active_in) AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM active GROUP BY cust_id)
SELECT cohort_month, date_diff('month', cohort_month, active_in) AS months_since,
    count(*) AS active_drivers, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (cust_id)
GROUP BY cohort_month, months_since, cohort_size"""

CLUB_COUNTRY_TOTALS = f"""
SELECT CASE grouping(country_code, club_name) WHEN 0 THEN 'club' WHEN 1 THEN 'country' ELSE 'all'
    END AS grain,
    country_code, club_name, count(DISTINCT cust_id) AS drivers, count(*) AS starts,
    count(*) FILTER (finish_position = 0) AS wins, avg(incidents) AS incidents_per_start
FROM {RACE_RESULTS} GROUP BY ROLLUP (country_code, club_name)"""

DRIVER_LICENSE_PERIODS = f"""
WITH marked AS (
    SELECT *, new_license_level IS DISTINCT FROM lag(new_license_level) OVER (
        PARTITION BY cust_id, license_category_id ORDER BY end_time, subsession_id) AS opens
    FROM {RACES} WHERE license_category_id IS NOT NULL AND new_license_level IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY cust_id, license_category_id ORDER BY end_time, subsession_id) AS period_no
    FROM marked)
SELECT cust_id, license_category_id, period_no, new_license_level AS license_level,
    count(*) AS races, min(end_time) AS valid_from,
    lead(valid_from) OVER (PARTITION BY cust_id, license_category_id ORDER BY period_no) AS valid_to
FROM numbered GROUP BY cust_id, license_category_id, period_no, new_license_level"""
