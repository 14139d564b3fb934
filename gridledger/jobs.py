"""Scheduled warehouse jobs. Each is safe to rerun after an interruption."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from gridledger.plans.ingest import (
    catalogs,
    details,
    documents,
    fetching,
    loading,
    season_files,
    seasons,
)
from gridledger.plans.warehouse import reporting, versions
from gridledger.sources.feeds import (
    read_landed_files,
    stream_input,
    stream_landed_files,
)
from gridledger.sources.inputs import read_input
from gridledger.sources.warehouse import Warehouse
from gridledger.streaming import activity, results


@dataclass(frozen=True)
class Jobs:
    """Job entry points for a warehouse and a data directory that simulates the racing service.

    Timestamps are ISO 8601 strings with a UTC offset and default to the current time if omitted.
    Every public method is also exposed as a CLI command.
    """

    warehouse: Warehouse
    data_dir: str

    def adopt_history(self, location: str) -> None:
        """Initialise the result history from existing Parquet files without copying them."""
        history = self.warehouse.result_history()
        if history.exists():
            raise FileExistsError(f"{self.warehouse.root} already has a result history")
        history.start_from(location)

    def hourly(self, now: str | None = None, hours: int = 1) -> DataFrame:
        """Fetch the latest complete hours, load their results and republish reporting tables."""
        return results.run_hourly_cycle(
            self.warehouse, self.data_dir, _or_now(now), hours
        )

    def fetch(self, start: str | None = None, end: str | None = None) -> DataFrame:
        """Land sessions that ended in a time window, with their results, laps and event logs."""
        service_dfs = map(self._input, fetching.SERVICE_INPUTS)
        return fetching.fetch_sessions(self.warehouse, *service_dfs, start, end)

    def backfill(self, start: str, end: str, run_time: str | None = None) -> DataFrame:
        """Backfill the incomplete hours in a time range, newest first, and load their results."""
        files = self._input("result_files")
        periods = fetching.backfill(self.warehouse, self._headers(), files, start, end)
        fetching.load_fetched_documents(
            self.warehouse, fetching.BACKFILL, _or_now(run_time)
        )
        return periods

    def repair(self, run_time: str | None = None) -> DataFrame:
        """Load results only for sessions that have a header but are missing from the history."""
        headers = self._headers()
        files = self._input("result_files")
        return loading.load_missing_sessions(
            self.warehouse, headers, files, _or_now(run_time)
        )

    def triage(self, landing: str) -> DataFrame:
        """Report how a load would classify each file in a landing directory."""
        return documents.triage(
            read_landed_files(self.warehouse.spark, landing), self.warehouse
        )

    def split(self, landing: str) -> DataFrame:
        """Split pending documents in a landing directory into nested results and flat headers."""
        return documents.split_documents(self.warehouse, landing)

    def ingest(self, landing: str, run_time: str | None = None) -> DataFrame:
        """Ingest pending files from a landing directory into the result history."""
        return loading.ingest_files(self.warehouse, landing, _or_now(run_time))

    def ingest_with_receipts(
        self, landing: str, run_time: str | None = None
    ) -> DataFrame:
        """Ingest pending files and report staged and appended row counts per file."""
        return loading.ingest_with_receipts(self.warehouse, landing, _or_now(run_time))

    def refresh(self, landing: str, run_time: str | None = None) -> DataFrame:
        """Ingest any pending files and republish the reporting tables."""
        headers = self._headers()
        return reporting.refresh_results(
            self.warehouse, landing, headers, _or_now(run_time)
        )

    def follow_files(self, landing: str, files_per_batch: int = 10_000) -> DataFrame:
        """Stream pending files oldest first, using landing time as load time, and republish."""
        file_stream = stream_landed_files(
            self.warehouse.spark, landing, files_per_batch
        )
        return results.load_hourly(self.warehouse, file_stream, self._headers())

    def follow_batches(self) -> DataFrame:
        """Stream pending flat batches into the result history and the current results table."""
        return results.follow_batches(self.warehouse, self._feed("result_batches"))

    def update_current(self) -> DataFrame:
        """Incrementally update current results with sessions loaded since the last run."""
        return versions.update_current_table(self.warehouse).read()

    def follow_activity(self) -> None:
        """Run the streaming updates for hourly counts, deliveries, live ratings and sittings."""
        header_stream = self._feed("session_headers")
        activity.follow_hourly_activity(self.warehouse, header_stream)
        activity.follow_deliveries(
            self.warehouse, header_stream, self._feed("result_batches")
        )
        result_stream = activity.result_feed(self.warehouse, header_stream)
        activity.follow_ratings(self.warehouse, result_stream, self._headers())
        activity.follow_sittings(self.warehouse, result_stream, self._headers())

    def catalogs(self) -> DataFrame:
        """Load pending days into the versioned car, track, season and schedule catalogs."""
        catalog_dfs = map(self._input, ("car_fetches", "track_fetches", "season_docs"))
        return catalogs.update_catalogs(self.warehouse, *catalog_dfs)

    def load_catalog(
        self, name: str, pattern: str, fetched_at: str | None = None
    ) -> DataFrame:
        """Load versions of cars, tracks, seasons or schedules from files matching a glob."""
        return catalogs.CATALOGS[name].load_files(
            self.warehouse, pattern, _or_now(fetched_at)
        )

    def land_seasons(self) -> DataFrame:
        """Land each season as six files, preserving all fields, and stage seasons and schedules."""
        calendar_dfs = map(self._input, ("season_docs", "weather_forecasts"))
        return season_files.land_and_stage(self.warehouse, *calendar_dfs)

    def stage_suffix(self, folder: str, suffix: str, table: str) -> DataFrame:
        """Overwrite a typed table with the series_season or schedules files in a directory."""
        return season_files.stage_by_suffix(self.warehouse, folder, suffix, table)

    def details(self) -> None:
        """Republish the lap, race event and weather forecast tables."""
        details.publish_laps(self.warehouse, self._input("lap_charts"))
        details.publish_events(self.warehouse, self._input("event_logs"))
        calendar_dfs = map(self._input, ("season_docs", "weather_forecasts"))
        seasons.publish_forecasts(self.warehouse, *calendar_dfs)

    def drivers(self) -> DataFrame:
        """Rebuild the driver dimension and report the results of its data quality checks."""
        history = self.warehouse.result_history().read()
        return reporting.rebuild_and_check_drivers(
            self.warehouse, history, self._headers()
        )

    def compact(self) -> DataFrame:
        """Compact the result history into one sorted directory, dropping exact duplicates."""
        return versions.compact_results(self.warehouse)

    def roll_back(self, table: str) -> None:
        """Roll back a published table by swapping it with its retained previous version."""
        self.warehouse.table(table).roll_back()

    def unused(self) -> list[str]:
        """List dropped table versions and superseded fetches, safe to delete while no job runs."""
        stores = [
            *self.warehouse.stored_tables().values(),
            fetching.PeriodLanding(self.warehouse, fetching.FETCHES),
            fetching.PeriodLanding(self.warehouse, fetching.BACKFILL),
        ]
        return [location for store in stores for location in store.unused_locations()]

    def expired(self, grace_seconds: int = 86_400) -> list[str]:
        """List old table versions past the grace period, safe to delete even while jobs run."""
        tables = self.warehouse.stored_tables().values()
        grace = timedelta(seconds=grace_seconds)
        return [
            location for table in tables for location in table.expired_locations(grace)
        ]

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL statement against the current version of the warehouse tables."""
        self.warehouse.register_views()
        return self.warehouse.spark.sql(statement)

    def _input(self, name: str) -> DataFrame:
        return read_input(self.warehouse.spark, self.data_dir, name)

    def _feed(self, name: str) -> DataFrame:
        return stream_input(self.warehouse.spark, self.data_dir, name)

    def _headers(self) -> DataFrame:
        return self._input("session_headers")


def _or_now(ts: str | None) -> str | datetime:
    return ts or datetime.now(UTC)
