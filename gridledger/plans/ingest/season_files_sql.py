"""DuckDB SQL equivalent of the query in ``season_files``."""

from gridledger.plans.ingest.seasons_sql import LATEST_SEASON_DOCS, listed_weeks_sql
from gridledger.schemas.seasons import FORECAST_ENTRY, SCHEDULE_KEY


def _filled(json_expr: str, path: str, *excluded: str) -> str:
    """Build SQL that lists a JSON object's non-null field names, except those in ``excluded``."""
    return f"""list_filter(json_keys({json_expr}, '{path}'), lambda name, place:
        json_type({json_expr}, '{path}.*')[place] <> 'NULL'
        AND NOT list_contains({list(excluded)}::VARCHAR[], name))"""


def _child_fields_sql(path: str, *excluded: str) -> str:
    return f"""{_filled("week", path, *excluded)} || ['{SCHEDULE_KEY}']
        FROM weeks WHERE json_type(week, '{path}') = 'OBJECT'"""


_ENTRY_FIELDS = ", ".join(
    f"if(e.{name} IS NULL, NULL, '{name}')" for name in FORECAST_ENTRY.names
)

_SETS = {
    "series_season": f"{_filled('doc', '$', 'schedules')} FROM docs",
    "schedules": f"list_append({_filled('week', '$', 'weather')}, '{SCHEDULE_KEY}') FROM weeks",
    "weather": _child_fields_sql(
        "$.weather", "weather_summary", "forecast_options", "weather_url"
    ),
    "weather_summary": _child_fields_sql("$.weather.weather_summary"),
    "weather_forecast_options": _child_fields_sql("$.weather.forecast_options"),
    "weather_forecast_overtime": f"""[{_ENTRY_FIELDS}, '{SCHEDULE_KEY}'] FROM (
        SELECT season_id, unnest(entries) AS e
        FROM weeks JOIN weather_forecasts USING (weather_url))""",
}

_RECORDS = " UNION ALL ".join(
    f"SELECT season_id, '{suffix}', {sql}" for suffix, sql in _SETS.items()
)

LOAD_SEASONS_BY_SUFFIX = f"""
WITH docs AS MATERIALIZED {LATEST_SEASON_DOCS},
weeks AS MATERIALIZED {listed_weeks_sql("docs")},
landed (season_id, suffix, filled) AS ({_RECORDS})
SELECT season_id, suffix, count(filled) AS records,
    coalesce(array_to_string(list_sort(list_distinct(flatten(list(filled)))), ','), '') AS fields,
    if(suffix IN ('series_season', 'schedules'), records, 0) AS staged_rows
FROM (SELECT season_id, unnest({list(_SETS)}) AS suffix FROM docs)
LEFT JOIN landed USING (season_id, suffix)
GROUP BY season_id, suffix"""
