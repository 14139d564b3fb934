"""Write each season as six JSON files named ``SEASON_ID-SUFFIX.json``, and load them by suffix.

Unlike the typed datasets in ``seasons``, these files preserve all source fields, so fields added
to the schema later can still be loaded. Numeric values are preserved, but their formatting is not.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.operators.conform import conform_to_schema
from gridledger.operators.nested import unnest
from gridledger.operators.parsing import with_parsed_json
from gridledger.plans.ingest.catalogs import SCHEDULES, SEASONS
from gridledger.plans.ingest.seasons import (
    forecast_entries,
    upsert_latest_documents,
    build_weeks_schema,
    with_schedule_key,
)
from gridledger.schemas.seasons import SCHEDULE_KEY
from gridledger.schemas.types import VARIANT_MAP, BIGINT, STRING, VARIANT, record
from gridledger.session import run_concurrently
from gridledger.sources.inputs import Inputs, read_inputs, ensure_min_partitions
from gridledger.sources.named_files import FileSet, read_by_suffix
from gridledger.sources.scratch import cached
from gridledger.sources.warehouse import Warehouse

# Datasets extracted from each week: suffix -> (JSON path of the object, fields to exclude).
_WEEK_PARTS = {
    "schedules": ("$", ["weather"]),
    "weather": ("$.weather", ["weather_summary", "forecast_options", "weather_url"]),
    "weather_summary": ("$.weather.weather_summary", []),
    "weather_forecast_options": ("$.weather.forecast_options", []),
}
SUFFIXES = ("series_season", *_WEEK_PARTS, "weather_forecast_overtime")

# Datasets with a typed staging table, mapped to the catalog that defines its schema.
STAGED_CATALOGS = {"series_season": SEASONS, "schedules": SCHEDULES}


def get_season_file_set(warehouse: Warehouse) -> FileSet:
    """Return the file set for the warehouse's season landing folder."""
    return FileSet(warehouse.spark, warehouse.landing_folder("season_files"))


def _object_fields_sql(variant_expr: str, path: str, excluded: list[str]) -> str:
    """Build SQL for a map of the fields at ``path`` minus ``excluded``; null if not an object."""
    fields = (
        f"try_variant_get({variant_expr}, '{path}', '{VARIANT_MAP.simpleString()}')"
    )
    return f"map_filter({fields}, (name, value) -> name NOT IN ({', '.join(map(repr, excluded))}))"


def _week_record_sql(suffix: str) -> str:
    """Build SQL for a week's JSON record in a dataset. Every week yields a ``schedules`` record."""
    path, excluded = _WEEK_PARTS[suffix]
    key_map = f"map('{SCHEDULE_KEY}', CAST({SCHEDULE_KEY} AS variant))"
    record_map = f"map_concat({key_map}, {_object_fields_sql('week', path, [SCHEDULE_KEY, *excluded])})"
    return (
        f"to_json(coalesce({record_map}, {key_map}))"
        if suffix == "schedules"
        else f"to_json({record_map})"
    )


def _explode_weeks(seasons: DataFrame) -> DataFrame:
    """Return one row per week with its season (``owner``), index, key, weather URL and ``parts``."""
    weeks_schema = build_weeks_schema(
        record(season_id=BIGINT, weather=record(weather_url=STRING))
    )
    zipped_weeks_sql = """zip_with(
        declared.schedules, try_variant_get(season, '$.schedules', 'array<variant>'),
        (typed, week) -> struct(typed.season_id, typed.race_week_num, typed.weather, week))"""
    season_weeks = with_parsed_json(
        seasons, "body", weeks_schema, "declared"
    ).selectExpr("season_id AS owner", f"{zipped_weeks_sql} AS weeks")
    parts_sql = ", ".join(
        f"'{suffix}', {_week_record_sql(suffix)}" for suffix in _WEEK_PARTS
    )
    return with_schedule_key(unnest(season_weeks, "weeks", "week_index")).selectExpr(
        "owner", "week_index", SCHEDULE_KEY, "weather", f"map({parts_sql}) AS parts"
    )


def _to_file_rows(
    df: DataFrame, suffix: str, record_sql: str, sort_key_sql: str = "0L"
) -> DataFrame:
    """Build ``write_named_files`` input from SQL expressions for suffix, record and sort key."""
    file_name_sql = f"concat(owner, '-', {suffix}, '.json') AS file_name"
    return df.selectExpr(
        file_name_sql, f"array({sort_key_sql}) AS place", f"{record_sql} AS record"
    )


def land_season_files(
    warehouse: Warehouse, docs: DataFrame, forecasts: DataFrame
) -> str:
    """Write six files for the latest fetch of every season seen so far, and return their folder.

    Empty datasets are written as empty arrays. All files are replaced together.
    """
    latest_docs = ensure_min_partitions(upsert_latest_documents(warehouse, docs))
    seasons = with_parsed_json(latest_docs, "body", VARIANT, "season")
    season_records = seasons.withColumnRenamed("season_id", "owner")
    expected_files = latest_docs.select(
        F.col("season_id").alias("owner"),
        F.explode(F.lit(list(SUFFIXES))).alias("suffix"),
    )
    with cached(_explode_weeks(seasons)) as weeks:
        week_records = weeks.selectExpr(
            "owner", "week_index", "explode(parts) AS (suffix, text)"
        )
        entries = forecast_entries(
            weeks, forecasts, ["owner", "week_index", SCHEDULE_KEY]
        )
        entry_struct = F.struct(
            entries.drop("owner", "week_index", "entry_index").columns
        )
        entries = entries.withColumn("text", F.to_json(entry_struct))
        datasets = [
            _to_file_rows(expected_files, "suffix", "string(NULL)"),
            _to_file_rows(
                season_records,
                "'series_season'",
                f"to_json({_object_fields_sql('season', '$', ['schedules'])})",
            ),
            _to_file_rows(
                week_records.dropna(subset="text"), "suffix", "text", "week_index"
            ),
            _to_file_rows(
                entries,
                "'weather_forecast_overtime'",
                "text",
                "week_index, entry_index",
            ),
        ]
        return get_season_file_set(warehouse).land(reduce(DataFrame.union, datasets))


def stage_by_suffix(
    warehouse: Warehouse, folder: str, suffix: str, table: str
) -> DataFrame:
    """Overwrite ``table`` with typed records from ``*-SUFFIX.json`` and return the stored rows.

    Each record becomes one row with its source file name. Undeclared fields are not loaded.
    """
    if suffix not in STAGED_CATALOGS:
        raise ValueError(f"{suffix} is not one of: {', '.join(STAGED_CATALOGS)}")
    catalog = STAGED_CATALOGS[suffix]
    files = read_by_suffix(
        warehouse.spark, folder, suffix, catalog.with_dates_as_text()
    )
    typed_df = conform_to_schema(
        unnest(files, "records"), record(catalog.schema, file_name=STRING)
    )
    return warehouse.table(table).publish(typed_df)


def describe_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return each matching file's record count and the fields that are non-null in any record."""
    non_null_keys = "map_keys(map_filter(one, (name, it) -> it IS NOT NULL AND NOT is_variant_null(it)))"
    field_names = f"array_distinct(flatten(transform(array_compact(records), one -> {non_null_keys})))"
    return read_by_suffix(spark, folder, suffix, VARIANT_MAP).selectExpr(
        "file_name",
        r"try_cast(regexp_substr(file_name, r'^-?\d+') AS bigint) AS season_id",
        f"'{suffix}' AS suffix",
        "bigint(size(records)) AS records",
        f"array_join(sort_array({field_names}), ',') AS fields",
    )


def land_and_stage(
    warehouse: Warehouse, docs: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Land season files, overwrite ``staged_seasons`` and ``staged_schedules``, return file stats."""
    folder = land_season_files(warehouse, docs, forecasts)
    load_tasks = (
        partial(stage_by_suffix, warehouse, folder, suffix, f"staged_{catalog.name}")
        for suffix, catalog in STAGED_CATALOGS.items()
    )
    source_files = (
        df.select("file_name") for df in run_concurrently(warehouse.spark, *load_tasks)
    )
    staged_counts = reduce(DataFrame.union, source_files).groupBy("file_name").count()
    file_stats = reduce(
        DataFrame.union, (describe_files(warehouse.spark, folder, s) for s in SUFFIXES)
    )
    return file_stats.join(staged_counts.hint("merge"), "file_name", "left").selectExpr(
        "season_id", "suffix", "records", "fields", "coalesce(count, 0) AS staged_rows"
    )


def load_seasons_by_suffix(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Land and read back season files, reporting record counts, non-null fields and staged rows.

    Each season's six files contain its latest parseable fetch, including undeclared fields.
    """
    docs, forecasts = read_inputs(spark, inputs, "season_docs", "weather_forecasts")
    return land_and_stage(Warehouse(spark), docs, forecasts)
