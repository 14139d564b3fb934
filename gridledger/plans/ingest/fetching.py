"""Hourly fetches from the racing service into the landing zone, and backfills of hour ranges.

Sessions are assigned to an hourly period by end time. The input tables simulate the service, so a
single Spark job can fetch any number of hours.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.clock import (
    as_instant,
    ceil_to_hour,
    floor_to_hour,
    hour_start,
)
from gridledger.functions.racing import is_published_late
from gridledger.operators.lookup import KeyFilter
from gridledger.operators.parsing import with_parsed_json
from gridledger.operators.periods import filter_time_range, hour_periods, with_period
from gridledger.operators.quality import count_keys_by_side
from gridledger.plans.ingest.details import explode_latest_charts
from gridledger.plans.ingest.documents import (
    build_document_schema,
    explode_entries,
    get_latest_documents,
    get_latest_session_files,
    read_raw_documents,
)
from gridledger.plans.ingest.loading import (
    TRIAL_RUN_TIME,
    stage_results,
    create_scratch_warehouse,
)
from gridledger.plans.views import with_headers
from gridledger.schemas.results import DOCUMENT_ENTRY
from gridledger.schemas.sessions import LAP, LOG_EVENT, SESSION_HEADER
from gridledger.schemas.types import BIGINT, STRING, TIMESTAMP, record
from gridledger.session import run_concurrently
from gridledger.sources.folders import Folder
from gridledger.sources.formats import read_json, write_json
from gridledger.sources.inputs import Inputs, create_empty_df, read_inputs
from gridledger.sources.scratch import cached, stage
from gridledger.sources.warehouse import Warehouse

# Input tables that simulate the service, in ``fetch_sessions`` argument order.
SERVICE_INPUTS = ("session_headers", "result_files", "lap_charts", "event_logs")

# Landing schema per record kind. Result documents are stored as text to preserve all source fields.
RECORD_KINDS = {
    "sessions": record(SESSION_HEADER, period=STRING),
    "results": record(subsession_id=BIGINT, document=STRING, period=STRING),
    "laps": record(record(subsession_id=BIGINT), LAP, period=STRING),
    "log_events": record(LOG_EVENT, period=STRING),
}
_LEDGER_SCHEMA = record(period=STRING, period_start=TIMESTAMP, fetch_id=STRING)

# Landing zone names. Backfills use a separate zone because their periods can start at any minute.
FETCHES = "fetches"
BACKFILL = "backfill"

# Backfills commit two weeks of hourly periods at a time, which limits the work lost on failure.
PERIODS_PER_COMMIT = 14 * 24


class PeriodLanding:
    """Landing zone of JSON records by fetch and kind, with a ledger of each period's latest fetch.

    Only records from that fetch are visible. Refetching a period therefore replaces all its record
    kinds atomically, and records from an incomplete fetch are never counted or loaded.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._spark = warehouse.spark
        self._fetches = Folder(warehouse.spark, warehouse.landing_folder(name))
        self._ledger = warehouse.keyed_table(
            f"{name}_periods", ["period"], _LEDGER_SCHEMA
        )
        self._loaded = warehouse.keyed_table(
            f"{name}_loaded", ["period"], _LEDGER_SCHEMA
        )

    def finished_periods(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the ledger rows for periods that start within the time range."""
        return filter_time_range(self._ledger.read(), "period_start", start, end)

    def land(
        self, periods: DataFrame, records: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write the records, upsert the periods into the ledger, then read the records back."""
        fetch_id = self._fetches.claim("fetch")
        write_tasks = [
            partial(
                write_json,
                df.select(RECORD_KINDS[kind].names),
                self._folder(kind, fetch_id),
            )
            for kind, df in records.items()
        ]
        run_concurrently(self._spark, *write_tasks)
        self._ledger.upsert(
            periods.withColumn("fetch_id", F.lit(fetch_id)).select(_LEDGER_SCHEMA.names)
        )
        return {kind: self._fetched(kind, [fetch_id]) for kind in records}

    def read(
        self,
        kinds: Sequence[str],
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> dict[str, DataFrame]:
        """Read the current records for a time range, without listing files of other fetches."""
        return self._records(kinds, self.finished_periods(start, end))

    @contextmanager
    def unloaded_results(self) -> Iterator[DataFrame]:
        """Yield the current results not yet loaded, and mark them as loaded on successful exit."""
        pending = self._ledger.read().join(
            self._loaded.read(), ["period", "fetch_id"], "left_anti"
        )
        yield self._records(["results"], pending)["results"]
        self._loaded.upsert(pending.select(_LEDGER_SCHEMA.names))

    def drop_superseded(self) -> None:
        """Delete fetches created by this run that the ledger no longer references."""
        if len(self._fetches.names()) > 1:
            for fetch_id in self._superseded():
                self._fetches.remove_if_own(fetch_id)

    def unused_locations(self) -> list[str]:
        """Return the paths of superseded and abandoned fetches for the storage owner to expire."""
        return list(map(self._fetches.child, self._superseded()))

    def _superseded(self) -> list[str]:
        return sorted(
            set(self._fetches.names()) - set(_collect_fetch_ids(self._ledger.read()))
        )

    def _records(
        self, kinds: Sequence[str], periods: DataFrame
    ) -> dict[str, DataFrame]:
        fetch_ids = _collect_fetch_ids(periods)
        return {
            kind: self._fetched(kind, fetch_ids).join(
                periods, ["period", "fetch_id"], "left_semi"
            )
            for kind in kinds
        }

    def _folder(self, kind: str, fetch_id: str) -> str:
        return f"{self._fetches.child(fetch_id)}/{kind}"

    def _fetched(self, kind: str, fetch_ids: Sequence[str]) -> DataFrame:
        if not fetch_ids:
            return create_empty_df(
                self._spark, record(RECORD_KINDS[kind], fetch_id=STRING)
            )
        folders = [self._folder(kind, fetch_id) for fetch_id in fetch_ids]
        fetch_id = F.expr("split_part(_metadata.file_path, '/', -3)")
        return read_json(self._spark, RECORD_KINDS[kind], *folders).withColumn(
            "fetch_id", fetch_id
        )


def _collect_fetch_ids(periods: DataFrame) -> list[str]:
    """Collect the distinct fetch IDs from ledger rows. There is at most one per hour."""
    return [row.fetch_id for row in periods.select("fetch_id").distinct().collect()]


def fetch_sessions(
    warehouse: Warehouse,
    headers: DataFrame,
    files: DataFrame,
    charts: DataFrame,
    logs: DataFrame,
    start: str | datetime | None = None,
    end: str | datetime | None = None,
) -> DataFrame:
    """Land the header, latest document, laps and log of each session ending in the time range.

    The range is expanded to whole hours. A missing record kind does not block the others. Returns
    the landed record counts per period and kind.
    """
    start = start and floor_to_hour(as_instant(start))
    end = end and ceil_to_hour(as_instant(end))
    landing = PeriodLanding(warehouse, FETCHES)
    headers_in_range = filter_time_range(headers, "end_time", start, end).distinct()
    sessions = stage(with_period(headers_in_range, "end_time"))
    if start or end:
        session_filter = KeyFilter(sessions, ["subsession_id"])
        documents = read_raw_documents(
            get_latest_session_files(warehouse, files, session_filter)
        )
        documents, charts, logs = map(session_filter.apply, (documents, charts, logs))
    else:
        documents = read_raw_documents(files)

    details = {
        "results": get_latest_documents(documents),
        "laps": explode_latest_charts(charts),
        "log_events": logs.distinct(),
    }
    session_periods = sessions.select("subsession_id", "period")
    records = {
        kind: df.join(session_periods, "subsession_id") for kind, df in details.items()
    }
    # Overwrite previously landed periods even if the service now returns no sessions for them.
    periods = sessions.select(
        "period", hour_start("end_time").alias("period_start")
    ).union(landing.finished_periods(start, end).drop("fetch_id"))
    landed = landing.land(periods.distinct(), {"sessions": sessions, **records})
    landing.drop_superseded()
    return count_keys_by_side(landed, "period")


def backfill(
    warehouse: Warehouse,
    headers: DataFrame,
    files: DataFrame,
    start: str | datetime,
    end: str | datetime,
    periods_per_commit: int = PERIODS_PER_COMMIT,
) -> DataFrame:
    """Land the headers and results of each whole hour from ``start`` to ``end``, newest first.

    Reruns skip completed hours. Returns one row per hour in the range, with counts of all sessions,
    sessions with results, and late-arriving sessions that the hourly fetch would have missed.
    """
    start, end = as_instant(start), as_instant(end)
    landing = PeriodLanding(warehouse, BACKFILL)
    periods = hour_periods(warehouse.spark, start, end)
    pending = periods.join(
        landing.finished_periods(), "period", "left_anti"
    ).withColumn("turn", F.expr(f"(run_order - 1) div {periods_per_commit}"))
    batch_ids = sorted(row.turn for row in pending.select("turn").distinct().collect())
    if batch_ids:
        headers_in_range = filter_time_range(headers, "end_time", start, end).distinct()
        period_batches = pending.select("period", "turn")
        sessions = stage(
            with_period(headers_in_range, "end_time", start).join(
                period_batches, "period"
            ),
            ["turn"],
        )
        session_periods = sessions.select("subsession_id", "period", "turn")
        session_filter = KeyFilter(sessions, ["subsession_id"])
        documents = read_raw_documents(
            get_latest_session_files(warehouse, files, session_filter)
        )
        results = stage(
            get_latest_documents(documents.join(session_periods, "subsession_id")),
            ["turn"],
        )
        for batch_id in batch_ids:
            in_batch = F.col("turn") == batch_id
            records = {
                "sessions": sessions.where(in_batch),
                "results": results.where(in_batch),
            }
            landing.land(pending.where(in_batch), records)

    landed = landing.read(["sessions", "results"], start, end)
    landed["late_sessions"] = landed["sessions"].where(is_published_late(start))
    report = periods.join(count_keys_by_side(landed, "period"), "period", "left")
    return report.drop("period").fillna(0, list(landed))


def load_fetched_documents(
    warehouse: Warehouse, landing_name: str, run_time: str | datetime
) -> DataFrame:
    """Load a landing zone's new documents into the history table and return the appended rows.

    If a period was fetched more than once since the last load, only its latest fetch is loaded.
    """
    with PeriodLanding(warehouse, landing_name).unloaded_results() as results:
        parsed = with_parsed_json(
            results, "document", build_document_schema(DOCUMENT_ENTRY), "parsed"
        )
        entries = explode_entries(parsed.select("parsed.*"))
        with cached(stage_results(entries, F.lit(as_instant(run_time)))) as staged:
            return warehouse.result_history().extend(staged)


def land_session_fetches(
    spark: SparkSession,
    inputs: Inputs,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Land sessions, results, laps and log events, and return their counts per hour.

    Hours with no session headers are omitted. Details of sessions without a header are not landed.
    """
    service_inputs = read_inputs(spark, inputs, *SERVICE_INPUTS)
    return fetch_sessions(Warehouse(spark), *service_inputs, start, end)


def backfill_hourly_periods(
    spark: SparkSession,
    inputs: Inputs,
    start: str = "2024-12-01 00:00:00+00:00",
    end: str = "2025-01-01 00:00:00+00:00",
) -> DataFrame:
    """Run a backfill and return the landed record counts per hour, including empty hours.

    ``run_order`` 1 is the most recent hour. A session is late if published after its hour ended.
    """
    headers, files = read_inputs(spark, inputs, "session_headers", "result_files")
    return backfill(Warehouse(spark), headers, files, start, end)


def fetch_and_load_results(
    spark: SparkSession, data_dir: str, run_time: str = TRIAL_RUN_TIME
) -> DataFrame:
    """Fetch and load results, returning hourly counts of sessions, documents and appended rows.

    Runs the hourly pipeline for all hours at once: lands each session, then loads the landed data.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    headers, *details = read_inputs(spark, data_dir, *SERVICE_INPUTS)
    fetched_counts = fetch_sessions(warehouse, headers, *details).select(
        "period", "sessions", "results"
    )
    appended = with_headers(
        load_fetched_documents(warehouse, FETCHES, run_time), headers, "end_time"
    )
    appended_counts = count_keys_by_side(
        {"appended_rows": with_period(appended, "end_time")}, "period"
    )
    return fetched_counts.join(appended_counts, "period", "left").fillna(
        0, ["appended_rows"]
    )
