"""DuckDB reference SQL for the queries in ``seasons``."""

from gridledger.plans.views_sql import unnest_json_sql, field
from gridledger.schemas.types import STRING

SEASON_DOCS = f"""(
    FROM (
        SELECT doc_id, fetched_at, doc, {field("doc", "season_id")} AS season_id
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM season_docs))
    WHERE season_id IS NOT NULL)"""

LATEST_SEASON_DOCS = f"""(
    FROM {SEASON_DOCS} QUALIFY row_number() OVER (
        PARTITION BY season_id ORDER BY fetched_at DESC, doc_id DESC) = 1)"""


def listed_weeks_sql(docs: str) -> str:
    """Build a subquery that unnests each document's schedules into a ``week`` column."""
    return f"""(
        SELECT *, {field("week", "race_week_num")} AS race_week_num,
            {field("week", "weather.weather_url", STRING)} AS weather_url
        FROM (SELECT * EXCLUDE (doc), {unnest_json_sql("doc", "schedules", "week")} FROM {docs}))"""


def deduplicated_weeks_sql(docs: str) -> str:
    """Build a subquery that keeps the first occurrence of each week number per document."""
    return f"""(
        FROM {listed_weeks_sql(docs)} WHERE race_week_num IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY doc_id, race_week_num ORDER BY week_index) = 1)"""


WEEKS = deduplicated_weeks_sql(LATEST_SEASON_DOCS)

DECOMPOSE_SEASONS = f"""
SELECT doc_id, d.season_id, count(week_index) AS schedules,
    count(*) FILTER (json_type(week, '$.weather') = 'OBJECT') AS weathers,
    count(*) FILTER (json_type(week, '$.weather.weather_summary') = 'OBJECT') AS summaries,
    count(*) FILTER (json_type(week, '$.weather.forecast_options') = 'OBJECT') AS forecast_options,
    coalesce(sum(len(entries)), 0)::BIGINT AS forecast_entries
FROM {SEASON_DOCS} d
LEFT JOIN {listed_weeks_sql(SEASON_DOCS)} USING (doc_id)
LEFT JOIN weather_forecasts USING (weather_url)
GROUP BY ALL"""

REJOIN_SCHEDULE_WEATHER = f"""
SELECT season_id, race_week_num,
    {field("week", "track.track_id")} AS track_id,
    {field("week", "weather.temp_value")} AS temp_value,
    {field("week", "weather.weather_summary.precip_chance")} AS precip_chance,
    {field("week", "weather.forecast_options.forecast_type")} AS forecast_type,
    coalesce(len(entries), 0) AS forecast_entries,
    list_min([e.air_temp FOR e IN entries IF e.affects_session]) AS min_air_temp,
    list_max([e.air_temp FOR e IN entries IF e.affects_session]) AS max_air_temp,
    list_sum([e.precip_amount FOR e IN entries IF e.affects_session]) AS total_precip
FROM {WEEKS} LEFT JOIN weather_forecasts USING (weather_url)"""

LOAD_FORECAST_TIMELINE = f"""
SELECT season_id, race_week_num, entry_index, entry.*
FROM (
    SELECT season_id, race_week_num, unnest(entries) AS entry,
        generate_subscripts(entries, 1) - 1 AS entry_index
    FROM {WEEKS} JOIN weather_forecasts USING (weather_url))"""
