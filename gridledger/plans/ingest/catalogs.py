"""Version the four catalogs fetched as daily full snapshots: cars, tracks, seasons, schedules.

Each catalog is landed as JSON and conformed to its declared schema, then new versions are appended.
A row's load date is the timestamp of the earliest fetch containing it, so multi-day backfills and
late-arriving fetches produce the same history as loading each day in order.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridledger.functions.clock import as_instant, utc_date
from gridledger.operators.conform import conform_to_schema
from gridledger.operators.joins import join_null_safe
from gridledger.operators.lookup import KeyFilter
from gridledger.operators.nested import nest_columns, unnest
from gridledger.plans.ingest.seasons import (
    land_season_sets,
    read_seasons,
    with_schedule_key,
)
from gridledger.schemas.catalogs import CAR, TRACK, TRACK_GROUPS
from gridledger.schemas.seasons import (
    SCHEDULE,
    SCHEDULE_KEY,
    SEASON,
    SEASON_FIELD_GROUPS,
)
from gridledger.schemas.types import BIGINT, DATE, STRING, TIMESTAMP, array_of, record
from gridledger.session import run_concurrently
from gridledger.sources.formats import read_files, write_json
from gridledger.sources.incremental import HistoryTable, KeyedTable
from gridledger.sources.inputs import Inputs, read_input, read_inputs
from gridledger.sources.scratch import cached
from gridledger.sources.warehouse import Warehouse

_RUN_KEY = ["catalog_name", "run_date"]
_FETCH_KEY = ["catalog_name", "fetched_at"]
_FETCH_LOG_SCHEMA = record(
    catalog_name=STRING, fetched_at=TIMESTAMP, digest=BIGINT, staged_rows=BIGINT
)


@dataclass(frozen=True)
class Catalog:
    """A versioned catalog, defined by its name, tracked columns and entity key."""

    name: str
    schema: StructType
    entity: str

    def history(self, warehouse: Warehouse) -> HistoryTable:
        """Return the catalog's history table."""
        return warehouse.history(
            self.name, record(self.schema, loaddate=TIMESTAMP), self.entity
        )

    def land(self, warehouse: Warehouse, fetches: DataFrame) -> DataFrame:
        """Land fetched rows as JSON and read back the declared columns."""
        landing_schema = record(self.with_dates_as_text(), fetched_at=TIMESTAMP)
        return warehouse.landing(self.name, landing_schema).append(fetches)

    def load(self, warehouse: Warehouse, landed: DataFrame) -> DataFrame:
        """Append new versions from the landed rows and return the full history."""
        rows = landed.withColumnRenamed("fetched_at", "loaddate")
        staged = conform_to_schema(rows, record(self.schema, loaddate=TIMESTAMP))
        history = self.history(warehouse)
        max_loaddate = history.read().agg(F.max("loaddate")).scalar()
        has_late_rows = (
            history.exists()
            and not staged.where(F.col("loaddate") < max_loaddate).isEmpty()
        )
        history.extend(staged)
        if has_late_rows:
            history.backdate(staged)
        return history.read()

    def load_files(
        self,
        warehouse: Warehouse,
        pattern: str,
        fetched_at: str | datetime | None = None,
    ) -> DataFrame:
        """Load files matching a glob such as ``*-schedules.json`` into the history table.

        If ``fetched_at`` is omitted, each record must include its own fetch timestamp.
        """
        schema = self.with_dates_as_text()
        if fetched_at is None:
            rows = read_files(
                warehouse.spark, record(schema, fetched_at=TIMESTAMP), pattern
            )
        else:
            rows = read_files(warehouse.spark, schema, pattern)
            rows = rows.withColumn("fetched_at", F.lit(as_instant(fetched_at)))
        if SCHEDULE_KEY in rows.columns:
            rows = with_schedule_key(rows)
        return self.load(warehouse, rows)

    def with_dates_as_text(self) -> StructType:
        """Return the read schema, with dates as strings so invalid dates do not break parsing."""
        date_columns = [field.name for field in self.schema if field.dataType == DATE]
        return record(self.schema, **dict.fromkeys(date_columns, STRING))


CARS = Catalog("cars", CAR, "car_id")
TRACKS = Catalog("tracks", TRACK, "track_id")
SEASONS = Catalog("seasons", SEASON, "season_id")
SCHEDULES = Catalog("schedules", SCHEDULE, "season_id")
CATALOGS = {catalog.name: catalog for catalog in (CARS, TRACKS, SEASONS, SCHEDULES)}


def _union_catalogs(tables: dict[str, DataFrame], *columns: str) -> DataFrame:
    """Union the given columns across catalogs, tagging each row with its ``catalog_name``."""
    tagged_dfs = (
        df.selectExpr(f"'{name}' catalog_name", *columns) for name, df in tables.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def _compute_digests(fetches: DataFrame) -> DataFrame:
    """Compute a ``digest`` of all rows per ``fetched_at`` for change detection."""
    hash_sum = F.sum(F.xxhash64("*").cast("decimal(38, 0)"))
    return fetches.groupBy("fetched_at").agg(F.xxhash64(hash_sum).alias("digest"))


def _get_pending_fetches(
    fetches: DataFrame, fetch_log: KeyedTable, catalog: Catalog
) -> DataFrame:
    """Return fetches that are new or have changed since they were logged, regardless of age."""
    if not fetch_log.exists():
        return fetches
    logged = fetch_log.read().where(F.col("catalog_name") == catalog.name)
    changed = join_null_safe(
        _compute_digests(fetches), logged, ["fetched_at", "digest"], "left_anti"
    )
    return KeyFilter(changed, ["fetched_at"]).apply(fetches)


def update_catalogs(
    warehouse: Warehouse, cars: DataFrame, tracks: DataFrame, season_docs: DataFrame
) -> DataFrame:
    """Load pending fetches into the four history tables and return the daily report to date.

    Cars and tracks load first, then seasons, then schedules. Fetches are logged only after all
    four catalogs have loaded, so retrying an interrupted run repeats work but adds no duplicates.
    """
    fetch_log = warehouse.keyed_table("catalog_fetches", _FETCH_KEY, _FETCH_LOG_SCHEMA)
    cars, tracks = _get_pending_fetches(cars, fetch_log, CARS), _get_pending_fetches(
        tracks, fetch_log, TRACKS
    )
    pending_docs = _get_pending_fetches(season_docs, fetch_log, SEASONS)

    def land_and_load(catalog: Catalog, fetches: DataFrame) -> DataFrame:
        rows = catalog.land(warehouse, fetches)
        catalog.load(warehouse, rows)
        return rows

    landed_cars, landed_tracks, landed = run_concurrently(
        warehouse.spark,
        lambda: land_and_load(CARS, cars),
        lambda: land_and_load(TRACKS, tracks),
        lambda: land_season_sets(
            warehouse, pending_docs, names=[SEASONS.name, SCHEDULES.name]
        ),
    )
    SEASONS.load(warehouse, landed[SEASONS.name])
    SCHEDULES.load(warehouse, landed[SCHEDULES.name])
    landed |= {CARS.name: landed_cars, TRACKS.name: landed_tracks}
    staged = _union_catalogs(landed, "fetched_at", "1 AS n")
    processed = {CARS.name: cars, TRACKS.name: tracks, SEASONS.name: pending_docs}
    fetch_log.upsert(
        _union_catalogs(
            {name: _compute_digests(df) for name, df in processed.items()}, "*"
        )
        .unionByName(staged, allowMissingColumns=True)
        .groupBy(_FETCH_KEY)
        .agg(F.max("digest").alias("digest"), F.count("n").alias("staged_rows"))
    )
    return _build_daily_report(warehouse, fetch_log.read())


def _build_daily_report(warehouse: Warehouse, fetch_log: DataFrame) -> DataFrame:
    histories = {
        name: catalog.history(warehouse).read() for name, catalog in CATALOGS.items()
    }
    appended = _union_catalogs(histories, "loaddate AS fetched_at", "1 AS n")
    running_total = (
        "sum(appended_rows) OVER (PARTITION BY catalog_name ORDER BY run_date)"
    )
    return (
        fetch_log.unionByName(appended, allowMissingColumns=True)
        .withColumn("run_date", utc_date("fetched_at"))
        .groupBy(_RUN_KEY)
        .agg(
            F.sum("staged_rows").alias("staged_rows"),
            F.count("n").alias("appended_rows"),
        )
        .withColumn("history_rows", F.expr(running_total))
        .where("staged_rows > 0")
    )


def export_calendar(season_docs: DataFrame, folder: str, prefix: str) -> None:
    """Write season documents to ``PREFIX-seasons.jsonl`` and ``PREFIX-schedules.jsonl``.

    Exports can share a ``folder``, from which another warehouse loads each catalog by file suffix.
    """
    week_schema = SCHEDULES.with_dates_as_text()
    season_schema = record(
        SEASONS.with_dates_as_text(), schedules=array_of(week_schema)
    )
    with cached(read_seasons(season_docs, season_schema)) as seasons:
        weeks = unnest(seasons.select("fetched_at", "schedules"), "schedules").drop(
            SCHEDULE_KEY
        )
        write_json(seasons.drop("schedules"), f"{folder}/{prefix}-{SEASONS.name}.jsonl")
        write_json(weeks, f"{folder}/{prefix}-{SCHEDULES.name}.jsonl")


def _version_season_set(
    spark: SparkSession, inputs: Inputs, catalog: Catalog
) -> DataFrame:
    warehouse = Warehouse(spark)
    season_docs = read_input(spark, inputs, "season_docs")
    landed = land_season_sets(warehouse, season_docs, names=[catalog.name])
    return catalog.load(warehouse, landed[catalog.name])


def version_cars(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the distinct versions of each car, with the time each was first fetched.

    Versions are compared on all 51 declared columns. Array order matters, and a null array
    differs from an empty one.
    """
    warehouse = Warehouse(spark)
    return CARS.load(
        warehouse, CARS.land(warehouse, read_input(spark, inputs, "car_fetches"))
    )


def version_tracks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the distinct versions of each track, exposing only the start-finish map layer.

    Versions are compared on all 69 declared columns, after invalid opening and closing dates
    are set to null.
    """
    warehouse = Warehouse(spark)
    fetches = read_input(spark, inputs, "track_fetches")
    versions = (
        TRACKS.load(warehouse, TRACKS.land(warehouse, fetches))
        .withColumn("track_map_layers", F.col("track_map_layers")["start-finish"])
        .withColumnRenamed("track_map_layers", "start_finish_layer")
    )
    return nest_columns(versions, TRACK_GROUPS)


def version_seasons(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the distinct versions of each season, ignoring changes to its schedule.

    Malformed documents and those without a season id are quarantined.
    """
    return nest_columns(
        _version_season_set(spark, inputs, SEASONS), SEASON_FIELD_GROUPS
    )


def version_schedules(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the distinct versions of each scheduled week, with a deterministic surrogate key.

    The key depends only on the season and the week number. Weather changes are not tracked.
    """
    return _version_season_set(spark, inputs, SCHEDULES)


def refresh_catalogs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Refresh all catalogs and return daily counts of staged and appended rows.

    One row per catalog and UTC day, including the history table's row count at the end of that day.
    """
    fetches = read_inputs(spark, inputs, "car_fetches", "track_fetches", "season_docs")
    return update_catalogs(Warehouse(spark), *fetches)


def load_calendar_by_suffix(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the calendar from files and count the season and schedule versions per season.

    Seasons and schedules are exported to one folder, and each catalog selects its files by suffix.
    """
    warehouse = Warehouse(spark)
    folder = warehouse.landing_folder("calendar")
    export_calendar(read_input(spark, inputs, "season_docs"), folder, "all")
    histories = {
        catalog.name: catalog.load_files(warehouse, f"{folder}/*-{catalog.name}.jsonl")
        for catalog in (SEASONS, SCHEDULES)
    }
    versions = _union_catalogs(histories, "season_id", "loaddate")
    return versions.groupBy("catalog_name", "season_id").agg(
        F.count("*").alias("versions"),
        F.min("loaddate").alias("first_loaddate"),
        F.max("loaddate").alias("last_loaddate"),
    )
