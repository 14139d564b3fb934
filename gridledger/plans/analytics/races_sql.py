"""DuckDB SQL equivalents of the queries in ``races``."""

from gridledger.plans.ingest.seasons_sql import LATEST_SEASON_DOCS
from gridledger.plans.views_sql import RACE_RESULTS, RACES, field

SEASON_STANDINGS = f"""
WITH weeks AS (
    SELECT season_id, cust_id, race_week_num, max(coalesce(champ_points, 0)) AS score
    FROM {RACES} WHERE official_session AND season_id IS NOT NULL AND race_week_num IS NOT NULL
    GROUP BY ALL),
rules AS (
    SELECT season_id, {field("doc", "max_weeks")} - {field("doc", "drops")} AS allowed
    FROM {LATEST_SEASON_DOCS}),
totals AS (
    SELECT season_id, cust_id, len(scores) AS weeks_raced,
        greatest(least(weeks_raced, allowed), 0) AS weeks_counted,
        coalesce(list_sum(scores[1:weeks_counted]), 0)::BIGINT AS points
    FROM (
        SELECT season_id, cust_id, list(score ORDER BY score DESC) AS scores
        FROM weeks GROUP BY ALL)
    LEFT JOIN rules USING (season_id))
SELECT *, rank() OVER (PARTITION BY season_id ORDER BY points DESC) AS standing FROM totals"""

RACE_FIELD_STRENGTH = f"""
SELECT subsession_id, session_id, drivers, len(ratings) AS rated_drivers,
    floor(list_avg(ratings))::BIGINT AS field_strength,
    CASE WHEN session_id IS NOT NULL THEN row_number() OVER (
        PARTITION BY session_id ORDER BY field_strength DESC, subsession_id) END AS split_no,
    winner_id,
    CASE WHEN winner_rating <> -1 THEN len([r FOR r IN ratings IF r > winner_rating])
    END AS stronger_rivals
FROM (
    SELECT subsession_id, session_id, count(*) AS drivers,
        list(oldi_rating) FILTER (oldi_rating <> -1) AS ratings,
        min(cust_id) FILTER (finish_position = 0) AS winner_id,
        first(oldi_rating ORDER BY cust_id) FILTER (finish_position = 0) AS winner_rating
    FROM {RACES} GROUP BY ALL)
WHERE rated_drivers > 0"""

HEAD_TO_HEAD = f"""
WITH finishers AS (FROM {RACE_RESULTS} WHERE finish_position >= 0)
SELECT a.cust_id AS cust_id_a, b.cust_id AS cust_id_b, count(*) AS meetings,
    count(*) FILTER (a.finish_position < b.finish_position) AS a_ahead,
    count(*) FILTER (a.finish_position > b.finish_position) AS b_ahead,
    max(subsession_id) AS last_subsession_id
FROM finishers a JOIN finishers b USING (subsession_id)
WHERE a.cust_id < b.cust_id GROUP BY ALL HAVING meetings >= 2"""

TRACK_RECORD_PROGRESSION = f"""
WITH records AS (
    FROM {RACES} WHERE track_id IS NOT NULL AND car_id IS NOT NULL AND best_lap_time > 0
    QUALIFY coalesce(best_lap_time < min(best_lap_time) OVER (
        PARTITION BY track_id, car_id ORDER BY start_time, best_lap_time, subsession_id, cust_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT track_id, car_id, row_number() OVER falling AS record_no, subsession_id, cust_id,
    best_lap_time, start_time AS set_at,
    lag(best_lap_time) OVER falling - best_lap_time AS improvement,
    lead(start_time) OVER falling AS broken_at
FROM records WINDOW falling AS (PARTITION BY track_id, car_id ORDER BY best_lap_time DESC)"""

CAR_CLASS_BALANCE = f"""
SELECT season_year, season_quarter, car_class_id, car_id, count(*) AS starts,
    starts / sum(starts) OVER (PARTITION BY season_year, season_quarter, car_class_id)
        AS start_share,
    count(*) FILTER (finish_position_in_class = 0) AS class_wins, avg(ratio) AS avg_pace_ratio
FROM (
    SELECT *, CASE WHEN best_lap_time > 0 THEN best_lap_time END AS lap,
        lap / min(lap) OVER (PARTITION BY subsession_id, car_class_id) AS ratio
    FROM {RACES}
    WHERE season_year + season_quarter IS NOT NULL AND car_class_id + car_id IS NOT NULL)
GROUP BY season_year, season_quarter, car_class_id, car_id"""
