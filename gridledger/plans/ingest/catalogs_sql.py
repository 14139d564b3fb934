"""DuckDB SQL equivalents of the queries in ``catalogs``."""

from gridledger.plans.ingest.seasons_sql import SEASON_DOCS, listed_weeks_sql
from gridledger.plans.views_sql import fields, nested_columns_sql, names, parse_date_sql
from gridledger.schemas.catalogs import CAR, TRACK, TRACK_GROUPS
from gridledger.schemas.seasons import SEASON, SEASON_FIELD_GROUPS, WEEK

_STAGED = {
    "cars": f"(SELECT {names(CAR.names)}, fetched_at FROM car_fetches)",
    "tracks": f"""(
        SELECT {names(TRACK.names)}, fetched_at FROM (
            SELECT * REPLACE ({parse_date_sql("opens")} AS opens, {parse_date_sql("closes")} AS closes)
            FROM track_fetches))""",
    "seasons": f"(SELECT {fields('doc', SEASON)}, fetched_at FROM {SEASON_DOCS})",
    "schedules": f"(SELECT {fields('week', WEEK)}, fetched_at FROM {listed_weeks_sql(SEASON_DOCS)})",
}


def _history_sql(catalog: str) -> str:
    select_list = "* EXCLUDE (fetched_at), min(fetched_at) AS loaddate"
    return f"(SELECT {select_list} FROM {_STAGED[catalog]} GROUP BY ALL)"


VERSION_CARS = f"FROM {_history_sql('cars')}"

VERSION_TRACKS = f"""
SELECT * RENAME (track_map_layers AS start_finish_layer) FROM (
    SELECT {nested_columns_sql(TRACK.names, TRACK_GROUPS)}, loaddate FROM (
        SELECT * REPLACE (track_map_layers."start-finish" AS track_map_layers)
        FROM {_history_sql("tracks")}))"""

VERSION_SEASONS = f"""
SELECT {nested_columns_sql(SEASON.names, SEASON_FIELD_GROUPS)}, loaddate FROM {_history_sql("seasons")}"""

# The schedule key can be any stable number, so it is omitted and its properties tested separately.
SCHEDULE_VERSIONS_WITHOUT_KEY = f"FROM {_history_sql('schedules')}"

_DAILY_ROWS = " UNION ALL ".join(
    f"""SELECT '{catalog}' AS catalog_name, fetched_at, false AS appended FROM {staged}
    UNION ALL SELECT '{catalog}', loaddate, true FROM {_history_sql(catalog)}"""
    for catalog, staged in _STAGED.items()
)

REFRESH_CATALOGS = f"""
SELECT *,
    (sum(appended_rows) OVER (PARTITION BY catalog_name ORDER BY run_date))::BIGINT AS history_rows
FROM (
    SELECT catalog_name, (fetched_at AT TIME ZONE 'UTC')::DATE AS run_date,
        count(*) FILTER (NOT appended) AS staged_rows, count(*) FILTER (appended) AS appended_rows
    FROM ({_DAILY_ROWS}) GROUP BY ALL)"""

LOAD_CALENDAR_BY_SUFFIX = f"""
SELECT catalog_name, season_id, count(*) AS versions,
       min(loaddate) AS first_loaddate, max(loaddate) AS last_loaddate
FROM (
    SELECT 'seasons' AS catalog_name, season_id, loaddate FROM ({VERSION_SEASONS})
    UNION ALL
    SELECT 'schedules', season_id, loaddate FROM ({SCHEDULE_VERSIONS_WITHOUT_KEY})
)
GROUP BY ALL
"""
