"""DuckDB SQL equivalents of the queries in ``ratings``."""

from gridledger.plans.views_sql import RACES, utc_month_sql

_SEASON = "license_category, season_year, season_quarter"
_HAS_SEASON_KEY = (
    "license_category IS NOT NULL AND season_year + season_quarter IS NOT NULL"
)
_RATED_RACES = (
    f"(FROM {RACES} WHERE newi_rating <> -1 AND license_category_id IS NOT NULL)"
)

SEASON_RATINGS = f"""(
    SELECT {_SEASON}, cust_id, last(newi_rating ORDER BY start_time, subsession_id) AS newi_rating
    FROM {RACES} WHERE newi_rating <> -1 AND {_HAS_SEASON_KEY} GROUP BY ALL)"""

_BANDS = (
    f"(SELECT *, (floor(newi_rating / 50) * 50)::BIGINT AS band FROM {SEASON_RATINGS})"
)

SEASON_LEADERBOARD = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (season ORDER BY newi_rating DESC, cust_id) AS row_num,
        count(*) OVER season AS field_size,
        cume_dist() OVER (season ORDER BY newi_rating) AS percentile
    FROM {SEASON_RATINGS} WINDOW season AS (PARTITION BY {_SEASON}))
SELECT r.*, r.newi_rating - b.newi_rating AS rating_change, b.row_num - r.row_num AS places_gained
FROM ranked r
LEFT JOIN (SELECT * REPLACE (season_year + 1 AS season_year) FROM ranked) b
    USING ({_SEASON}, cust_id)"""

RATING_HISTOGRAM = f"""
SELECT *, drivers / sum(drivers) OVER season AS share,
    sum(drivers) OVER (season ORDER BY irating_group) / sum(drivers) OVER season AS cumulative_share
FROM (SELECT {_SEASON}, band AS irating_group, count(*) AS drivers FROM {_BANDS} GROUP BY ALL)
WINDOW season AS (PARTITION BY {_SEASON})"""

RATING_BAND_MIGRATION = f"""
WITH bands AS {_BANDS}
FROM (
    SELECT {_SEASON}, b.band AS from_band, a.band AS to_band, count(*) AS drivers
    FROM bands a
    FULL JOIN (SELECT * REPLACE (season_year + 1 AS season_year) FROM bands) b
        USING ({_SEASON}, cust_id)
    GROUP BY ALL)
SEMI JOIN bands USING ({_SEASON})"""

TOP_RATING_GAINERS = f"""
SELECT {_SEASON}, row_number() OVER (PARTITION BY {_SEASON} ORDER BY gain DESC, cust_id) AS place,
    cust_id, races, gain
FROM (
    SELECT {_SEASON}, cust_id, count(*) AS races, sum(newi_rating - oldi_rating)::BIGINT AS gain
    FROM {RACES} WHERE oldi_rating <> -1 AND newi_rating <> -1 AND {_HAS_SEASON_KEY} GROUP BY ALL)
QUALIFY place <= 10"""

DRIVER_RATING_TIMELINE = f"""
SELECT cust_id, license_category_id, row_number() OVER career AS race_no, subsession_id,
    start_time, newi_rating, max(newi_rating) OVER career AS peak_rating,
    avg(newi_rating) OVER (career ROWS 9 PRECEDING) AS avg_last_10,
    nullif(oldi_rating, -1) - lag(newi_rating) OVER career AS unexplained_change
FROM {_RATED_RACES}
WINDOW career AS (PARTITION BY cust_id, license_category_id ORDER BY start_time, subsession_id)"""

MONTH_END_RATINGS = f"""
WITH races AS (SELECT *, {utc_month_sql("start_time")} AS raced_in FROM {_RATED_RACES})
SELECT cust_id, license_category_id, month_start,
    last(newi_rating ORDER BY start_time, subsession_id) AS rating,
    max(start_time) AS last_race_at, count(*) FILTER (raced_in = month_start) AS races
FROM races JOIN (SELECT DISTINCT raced_in AS month_start FROM races) ON raced_in <= month_start
GROUP BY ALL"""
