"""Parse season documents and normalize them into six related datasets.

Each document describes one season and its scheduled weeks. A week has optional weather, which in
turn has an optional summary, forecast options and URL of a forecast time series.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridledger.functions.keys import surrogate_key
from gridledger.operators.latest import latest_by_key
from gridledger.operators.nested import extract, deduplicate_array_by_key, unnest
from gridledger.operators.parsing import with_parsed_json
from gridledger.operators.quality import count_keys_by_side
from gridledger.schemas.seasons import (
    WEATHER_DOCUMENT,
    WEEK_DOCUMENT,
    FORECAST,
    FORECAST_ENTRY,
    FORECAST_OPTIONS,
    SCHEDULE_KEY,
    SEASON,
    SEASON_DOCUMENT,
    WEATHER,
    WEATHER_SUMMARY,
)
from gridledger.schemas.types import (
    BIGINT,
    STRING,
    TIMESTAMP,
    array_of,
    record,
    drop_fields,
)
from gridledger.session import run_concurrently
from gridledger.sources.inputs import (
    Inputs,
    create_empty_df,
    read_inputs,
    ensure_min_partitions,
)
from gridledger.sources.scratch import cached, release_staged_tables, stage
from gridledger.sources.warehouse import Warehouse

_FETCH_SCHEMA = record(doc_id=BIGINT, fetched_at=TIMESTAMP)
_WEEK_LINK_SCHEMA = record(doc_id=BIGINT, week_index=BIGINT, **{SCHEDULE_KEY: BIGINT})

SEASON_SETS = {
    "seasons": record(_FETCH_SCHEMA, SEASON),
    "schedules": record(
        _FETCH_SCHEMA, _WEEK_LINK_SCHEMA, drop_fields(WEEK_DOCUMENT, "weather")
    ),
    "weathers": record(_WEEK_LINK_SCHEMA, WEATHER),
    "summaries": record(_WEEK_LINK_SCHEMA, WEATHER_SUMMARY),
    "forecast_options": record(_WEEK_LINK_SCHEMA, FORECAST_OPTIONS),
    "forecast_entries": record(
        _WEEK_LINK_SCHEMA, record(entry_index=BIGINT), FORECAST_ENTRY
    ),
}


def _parse_documents(docs: DataFrame, fields: StructType) -> DataFrame:
    schema = record(record(season_id=BIGINT), fields)
    return with_parsed_json(ensure_min_partitions(docs), "body", schema, "season")


def _filter_valid_seasons(parsed: DataFrame) -> DataFrame:
    return parsed.where("season.season_id IS NOT NULL").select(
        *_FETCH_SCHEMA.names, "season.*"
    )


def _quarantine_invalid_seasons(warehouse: Warehouse, parsed: DataFrame) -> None:
    rejected = parsed.where("season.season_id IS NULL").selectExpr(
        *_FETCH_SCHEMA.names,
        "nvl2(season, 'no season_id', 'unreadable document') AS reason",
        "body",
    )
    warehouse.quarantine_by("season_docs", ["doc_id"]).upsert(rejected)


def upsert_latest_documents(warehouse: Warehouse, docs: DataFrame) -> DataFrame:
    """Upsert ``docs``, keeping the latest fetch per season, and return the updated table.

    Documents that are malformed or have no season id are quarantined with their raw body.
    """
    table = warehouse.table("season_documents")
    parsed = stage(_parse_documents(docs, record()))
    try:
        _quarantine_invalid_seasons(warehouse, parsed)
        valid_docs = parsed.select(
            "season.season_id", *_FETCH_SCHEMA.names, "body"
        ).dropna(subset="season_id")
        if table.exists():
            valid_docs = valid_docs.unionByName(table.read())
        return table.publish(
            latest_by_key(valid_docs, ["season_id"], ["fetched_at", "doc_id"])
        )
    finally:
        release_staged_tables(parsed)


def read_seasons(docs: DataFrame, fields: StructType) -> DataFrame:
    """Return fetch metadata, season id and ``fields`` for each JSON object with a season id."""
    return _filter_valid_seasons(_parse_documents(docs, fields))


def read_latest_seasons(docs: DataFrame, fields: StructType) -> DataFrame:
    """Return the ``read_seasons`` row for the latest fetch of each season."""
    return latest_by_key(
        read_seasons(docs, fields), ["season_id"], ["fetched_at", "doc_id"]
    )


def build_weeks_schema(fields: StructType) -> StructType:
    """Build the schema for parsing the week number and ``fields`` of each scheduled week."""
    return record(schedules=array_of(record(record(race_week_num=BIGINT), fields)))


def get_current_weeks(docs: DataFrame, fields: StructType) -> DataFrame:
    """Return one row per week of each season's latest fetch, keeping the first of duplicates."""
    seasons = read_latest_seasons(docs, build_weeks_schema(fields)).select(
        "season_id", "schedules"
    )
    return unnest(
        deduplicate_array_by_key(seasons, "schedules", "race_week_num"), "schedules"
    )


def with_schedule_key(weeks: DataFrame) -> DataFrame:
    """Add the surrogate key that joins each week to its child records."""
    return weeks.withColumn(SCHEDULE_KEY, surrogate_key("season_id", "race_week_num"))


def forecast_entries(
    weeks: DataFrame, forecasts: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Join weeks to forecasts on the weather URL and return one row per entry with ``key_cols``."""
    # Force a sort-merge join: forecasts compress so well that Spark could mistake hundreds of
    # megabytes for a table small enough to broadcast.
    joined = weeks.select(*key_cols, "weather.weather_url").join(
        forecasts.hint("merge"), "weather_url"
    )
    return unnest(joined.drop("weather_url"), "entries", "entry_index")


def split_weeks(
    weeks: DataFrame, forecasts: DataFrame, key_cols: Sequence[str]
) -> dict[str, DataFrame]:
    """Split weeks into a schedules dataset and four weather datasets linked by ``key_cols``."""
    return {
        "schedules": weeks.drop("weather"),
        "weathers": extract(weeks, "weather", key_cols).select(
            *key_cols, *WEATHER.names
        ),
        "summaries": extract(weeks, "weather.weather_summary", key_cols),
        "forecast_options": extract(weeks, "weather.forecast_options", key_cols),
        "forecast_entries": forecast_entries(weeks, forecasts, key_cols),
    }


def land_season_sets(
    warehouse: Warehouse,
    docs: DataFrame,
    forecasts: DataFrame | None = None,
    names: Sequence[str] = tuple(SEASON_SETS),
) -> dict[str, DataFrame]:
    """Normalize season documents, land the named datasets as JSON and return them as read back.

    Documents that are malformed or have no season id are quarantined with their raw body.
    """
    needs_weeks = set(names) != {"seasons"}
    parsed = _parse_documents(docs, SEASON_DOCUMENT if needs_weeks else SEASON)
    parsed = parsed.withColumn("body", F.expr("nvl2(season.season_id, NULL, body)"))

    seasons = _filter_valid_seasons(parsed)
    datasets = {"seasons": seasons.drop("schedules")}
    if needs_weeks:
        weeks = unnest(
            seasons.select(*_FETCH_SCHEMA.names, "schedules"), "schedules", "week_index"
        )
        forecasts = (
            create_empty_df(warehouse.spark, FORECAST)
            if forecasts is None
            else forecasts
        )
        datasets |= split_weeks(
            with_schedule_key(weeks), forecasts, _WEEK_LINK_SCHEMA.names
        )

    def land_dataset(name: str) -> DataFrame:
        return warehouse.landing(f"seasons/{name}", SEASON_SETS[name]).append(
            datasets[name]
        )

    with cached(parsed):
        _quarantine_invalid_seasons(warehouse, parsed)
        landed = run_concurrently(
            warehouse.spark, *(partial(land_dataset, name) for name in names)
        )
    return dict(zip(names, landed, strict=True))


def join_weather_sets(datasets: dict[str, DataFrame]) -> DataFrame:
    """Left-join the ``split_weeks`` datasets into one weather summary row per schedule."""
    session_filter = "FILTER (WHERE affects_session)"
    entries_by_schedule = datasets["forecast_entries"].groupBy(SCHEDULE_KEY)
    child_dfs = [
        datasets["weathers"].select(SCHEDULE_KEY, "temp_value"),
        datasets["summaries"].select(SCHEDULE_KEY, "precip_chance"),
        datasets["forecast_options"].select(SCHEDULE_KEY, "forecast_type"),
        entries_by_schedule.agg(
            F.count("*").alias("forecast_entries"),
            F.expr(f"min(air_temp) {session_filter} AS min_air_temp"),
            F.expr(f"max(air_temp) {session_filter} AS max_air_temp"),
            F.expr(f"sum(precip_amount) {session_filter} AS total_precip"),
        ),
    ]
    weeks = datasets["schedules"].select(
        SCHEDULE_KEY, "season_id", "race_week_num", "track.track_id"
    )
    for child_df in child_dfs:
        weeks = weeks.join(child_df, SCHEDULE_KEY, "left")
    return weeks.drop(SCHEDULE_KEY).fillna(0, ["forecast_entries"])


def publish_forecasts(
    warehouse: Warehouse, docs: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Publish the flattened forecast entries for every week of the current schedule."""
    weeks = get_current_weeks(docs, record(weather=record(weather_url=STRING)))
    timeline = forecast_entries(weeks, forecasts, ["season_id", "race_week_num"])
    return warehouse.table("forecasts").publish(timeline)


def decompose_seasons(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the records per season document in each of the five child datasets.

    Every fetch of a season is normalized, and the counts come from reading back the landed JSON.
    """
    docs, forecasts = read_inputs(spark, inputs, "season_docs", "weather_forecasts")
    datasets = land_season_sets(Warehouse(spark), docs, forecasts)
    seasons = datasets.pop("seasons").select("doc_id", "season_id")
    counts = count_keys_by_side(datasets, "doc_id")
    return seasons.join(counts, "doc_id", "left").fillna(0, list(datasets))


def rejoin_schedule_weather(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Normalize the current schedule's weather and rejoin it on the schedule key.

    Returns one row per season and week. Air temperature and precipitation aggregates include only
    forecast entries that affect the session.
    """
    docs, forecasts = read_inputs(spark, inputs, "season_docs", "weather_forecasts")
    weeks = get_current_weeks(
        docs, record(track=record(track_id=BIGINT), weather=WEATHER_DOCUMENT)
    )
    return join_weather_sets(
        split_weeks(stage(with_schedule_key(weeks)), forecasts, [SCHEDULE_KEY])
    )


def load_forecast_timeline(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish and return one row per scheduled week and forecast entry.

    Weeks come from each season's latest fetch. A shared forecast is repeated for each week.
    """
    docs, forecasts = read_inputs(spark, inputs, "season_docs", "weather_forecasts")
    return publish_forecasts(Warehouse(spark), docs, forecasts)
