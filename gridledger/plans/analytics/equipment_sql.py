"""DuckDB reference SQL for the queries in ``equipment``."""

from gridledger.plans.views_sql import RACES


def _deduplicate_snapshots_sql(table: str, key: str, *value_columns: str) -> str:
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in value_columns)
    return f"""(
        SELECT {key}, fetched_at, {", ".join(value_columns)} FROM {table}
        QUALIFY row_number() OVER (PARTITION BY {key}, fetched_at ORDER BY {order_by}) = 1)"""


CAR_SPEC_PERIODS = f"""
SELECT car_id, min(fetched_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY car_id ORDER BY valid_from) AS valid_to,
    hp, car_weight, price, retired, count(*) AS fetches
FROM (
    SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY fetched_at) - row_number() OVER (
        PARTITION BY car_id, hp, car_weight, price, retired ORDER BY fetched_at) AS run
    FROM {_deduplicate_snapshots_sql("car_fetches", "car_id", "hp", "car_weight", "price", "retired")})
GROUP BY car_id, hp, car_weight, price, retired, run"""

RACES_WITH_CATALOG_AS_OF = f"""
SELECT subsession_id, cust_id, r.car_id, r.track_id, start_time, hp, car_weight, track_name,
    corners_per_lap,
    CASE WHEN laps_complete > 0 AND corners_per_lap > 0
        THEN incidents / laps_complete / corners_per_lap END AS incidents_per_corner
FROM {RACES} r
ASOF LEFT JOIN {_deduplicate_snapshots_sql("car_fetches", "car_id", "hp", "car_weight")} c
    ON r.car_id = c.car_id AND start_time >= c.fetched_at
ASOF LEFT JOIN {_deduplicate_snapshots_sql("track_fetches", "track_id", "track_name", "corners_per_lap")} t
    ON r.track_id = t.track_id AND start_time >= t.fetched_at"""

CATALOG_PRESENCE = """
WITH sightings AS (
    SELECT 'cars' AS catalog_name, car_id AS item_id, fetched_at FROM car_fetches
    UNION SELECT 'tracks', track_id, fetched_at FROM track_fetches),
items AS (
    SELECT catalog_name, item_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
        count(*) AS fetches
    FROM sightings WHERE item_id IS NOT NULL GROUP BY ALL)
SELECT items.*,
    count(*) FILTER (fetched_at BETWEEN first_seen AND last_seen) - fetches AS missed_fetches,
    last_seen = max(fetched_at) AS still_listed
FROM items JOIN (SELECT DISTINCT catalog_name, fetched_at FROM sightings) USING (catalog_name)
GROUP BY catalog_name, item_id, first_seen, last_seen, fetches"""
