"""DuckDB SQL equivalents of the queries in ``strength``, with one CTE per iteration."""

from gridledger.plans.views_sql import RACE_RESULTS, RACES

_STRENGTH_STEPS = ", ".join(f"""step{step + 1} AS MATERIALIZED (
        SELECT cust_id, count(*) AS duels, count(*) FILTER (won) AS wins,
            (count(*) FILTER (won) + 1)
                / (2 / (own.strength + 1) + sum(1 / (own.strength + other.strength))) AS strength
        FROM duel JOIN step{step} own USING (cust_id)
        JOIN (SELECT cust_id AS opponent, strength FROM step{step}) other USING (opponent)
        GROUP BY cust_id, own.strength)""" for step in range(10))

PAIRWISE_DRIVER_STRENGTH = f"""
WITH finishers AS (FROM {RACE_RESULTS} WHERE finish_position >= 0),
duel AS MATERIALIZED (
    SELECT a.cust_id, b.cust_id AS opponent, a.finish_position < b.finish_position AS won
    FROM finishers a JOIN finishers b USING (subsession_id)
    WHERE a.finish_position <> b.finish_position),
step0 AS (SELECT DISTINCT cust_id, 1::DOUBLE AS strength FROM duel),
{_STRENGTH_STEPS}
FROM step10"""

_PACE_STEPS = ", ".join(f"""step{step + 1} AS MATERIALIZED (
        SELECT cust_id, count(*) AS races, sum(y - combination) / (count(*) + 1) AS effect
        FROM (
            SELECT cust_id, y, avg(y - effect) OVER (PARTITION BY track_id, car_id) AS combination
            FROM timed JOIN step{step} USING (cust_id))
        GROUP BY cust_id)""" for step in range(10))

DRIVER_PACE_FACTORS = f"""
WITH timed AS MATERIALIZED (
    SELECT cust_id, track_id, car_id, ln(best_lap_time) AS y
    FROM {RACES} WHERE track_id IS NOT NULL AND car_id IS NOT NULL AND best_lap_time > 0),
step0 AS (SELECT DISTINCT cust_id, 0::DOUBLE AS effect FROM timed),
{_PACE_STEPS}
SELECT cust_id, races, exp(effect) AS pace_factor FROM step10"""
