"""Session and driver tables maintained from streams with duplicates, amendments and late data.

Each job aggregates by a key that includes the session, which avoids hot keys and unbounded values.
Ratings and sittings are merged incrementally, so a batch never rescans a driver's full history.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.clock import hour_start, add_duration
from gridledger.functions.racing import (
    is_main_race,
    is_driver,
    is_published_late,
    is_race_event,
    is_rated,
)
from gridledger.operators.lookup import KeyFilter
from gridledger.operators.sequences import sessionize_spans
from gridledger.plans.views import CAREER_KEY, with_headers
from gridledger.schemas.results import RESULT_HISTORY, RESULT_KEY
from gridledger.schemas.types import only
from gridledger.sources.feeds import stream_parquet
from gridledger.sources.incremental import REMOVED, KeyedTable
from gridledger.sources.inputs import Inputs, read_input, read_inputs
from gridledger.sources.tables import MicroBatch, Table
from gridledger.sources.warehouse import Warehouse
from gridledger.streaming.replay import replay_feeds
from gridledger.streaming.runner import (
    merge_feed_into_table,
    drain,
    maintain_aggregate_table,
)

RESULT_DEADLINE = timedelta(hours=24)
MAX_SITTING_GAP = timedelta(hours=2)

_ATTENDANCE_KEYS = ("subsession_id", "cust_id")


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def _with_batch_headers(
    rows: DataFrame, headers: DataFrame, *columns: str
) -> DataFrame:
    """Apply ``with_headers`` to a batch, reading only the headers of the sessions it contains."""
    return with_headers(
        rows, KeyFilter(rows, ["subsession_id"]).apply(headers), *columns
    )


def result_feed(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Stream the warehouse's results for ratings and sittings, whichever job loaded them.

    A result is emitted when its load is committed, and again when its session appears in
    ``listings``, because it only counts once listed. Both downstream tables tolerate duplicates.
    """
    spark = warehouse.spark
    history = warehouse.result_history()
    schema = only(RESULT_HISTORY, *RESULT_KEY, "newi_rating", "loaddate")
    folder = warehouse.landing_folder("result_feed")
    checkpoint = Table(spark, warehouse.progress("relayed_loads"))
    last_load = history.last_append()
    offset = checkpoint.live().delivered.get(last_load.stream)

    def append_to_feed(results: DataFrame) -> None:
        results.select(schema.names).write.parquet(folder, "append")

    def append_listed_results(sessions: DataFrame, _: MicroBatch) -> None:
        if offset is not None:
            append_to_feed(KeyFilter(sessions, ["subsession_id"]).apply(history.read()))

    drain(listings, warehouse.progress("relayed_listings"), append_listed_results)
    if offset != last_load.number:
        append_to_feed(
            history.read() if offset is None else history.appended_after(offset)
        )
        checkpoint.note(last_load)
    return stream_parquet(spark, schema, folder)


def follow_hourly_activity(warehouse: Warehouse, headers: DataFrame) -> DataFrame:
    """Count sessions, races, late listings and entrants per hour and category from a stream."""
    group_cols = ["hour_start", "license_category_id"]
    listings = headers.select(
        hour_start("end_time").alias("hour_start"),
        "license_category_id",
        "subsession_id",
        is_race_event().alias("is_race"),
        is_published_late().alias("is_late"),
        "num_drivers",
    )

    def build_report(state_df: DataFrame) -> DataFrame:
        return state_df.groupBy(group_cols).agg(
            F.count("*").alias("sessions"),
            F.count_if("is_race").alias("races"),
            F.count_if("is_late").alias("late_sessions"),
            F.expr("coalesce(sum(num_drivers), 0) AS entrants"),
        )

    return maintain_aggregate_table(
        warehouse, "hourly_activity", listings, group_cols, _deduplicate, build_report
    )


def follow_ratings(
    warehouse: Warehouse, results: DataFrame, headers: DataFrame
) -> DataFrame:
    """Maintain each driver's current rating per category.

    The rating comes from the latest version of the latest race, regardless of arrival order.
    """
    races = results.where(is_main_race() & is_driver() & is_rated())
    categorised_headers = headers.where("license_category_id IS NOT NULL")
    order_cols = ("end_time", "subsession_id", "loaddate", "rating")

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        latest_version = F.expr("max((loaddate, newi_rating AS rating)) AS version")
        latest = (
            batch_df.groupBy(*_ATTENDANCE_KEYS)
            .agg(latest_version)
            .select(*_ATTENDANCE_KEYS, "version.*")
        )
        return _with_batch_headers(
            latest, categorised_headers, "license_category_id", "end_time"
        )

    def merge_batch(table: KeyedTable, batch_df: DataFrame) -> DataFrame:
        candidates = batch_df.selectExpr(
            *CAREER_KEY, *order_cols, "bigint(is_new) AS races"
        )
        if table.exists():
            candidates = candidates.unionByName(
                table.read(KeyFilter(batch_df, CAREER_KEY))
            )
        return (
            candidates.groupBy(*CAREER_KEY)
            .agg(
                F.max(F.struct(*order_cols)).alias("latest"),
                F.sum("races").alias("races"),
            )
            .select(*CAREER_KEY, "latest.*", "races")
        )

    ratings = merge_feed_into_table(
        warehouse,
        "live_ratings",
        races,
        CAREER_KEY,
        _ATTENDANCE_KEYS,
        prepare_batch,
        merge_batch,
    )
    return ratings.select(*CAREER_KEY, "rating", "subsession_id", "end_time", "races")


def follow_deliveries(
    warehouse: Warehouse,
    headers: DataFrame,
    batches: DataFrame,
    deadline: timedelta = RESULT_DEADLINE,
) -> DataFrame:
    """Join a stream of listed sessions to a stream of results delivered within the deadline.

    Either stream may run ahead of the other. A session is marked overdue until it has a match.
    """
    events = headers.select("subsession_id", "published_at").unionByName(
        batches.where("subsession_id IS NOT NULL").select("subsession_id", "batch_at"),
        allowMissingColumns=True,
    )
    event_counts = events.withColumn("count", F.lit(1))

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(events.columns).agg(F.sum("count").alias("count"))

    def build_report(state_df: DataFrame) -> DataFrame:
        listings = state_df.where("published_at IS NOT NULL").select(
            "subsession_id", "published_at"
        )
        deliveries = state_df.selectExpr(
            "subsession_id AS delivered_id", "batch_at", "count"
        )
        due_at = add_duration("published_at", deadline)
        is_on_time = F.col("batch_at").between(F.col("published_at"), due_at)
        return (
            listings.join(
                deliveries, F.expr("subsession_id = delivered_id") & is_on_time, "left"
            )
            .groupBy("subsession_id", "published_at")
            .agg(
                F.expr("coalesce(sum(count), 0) AS result_rows"),
                F.count("batch_at").alias("deliveries"),
                F.min("batch_at").alias("first_batch_at"),
                F.expr("count(batch_at) = 0 AS overdue"),
            )
        )

    return maintain_aggregate_table(
        warehouse,
        "session_deliveries",
        event_counts,
        ["subsession_id"],
        sum_counts,
        build_report,
    )


def follow_sittings(
    warehouse: Warehouse,
    results: DataFrame,
    headers: DataFrame,
    longest_break: timedelta = MAX_SITTING_GAP,
) -> DataFrame:
    """Sessionize each driver's activity into sittings, which late data may extend or merge.

    A batch recomputes only the stored sittings within ``longest_break`` of each driver's range of
    new start times.
    """
    attendance = results.where(is_driver()).select(*_ATTENDANCE_KEYS)
    key = ("sitting_start", "cust_id")
    agg_exprs = [
        *(F.max(name).alias(name) for name in ("last_start", "sitting_end")),
        *(F.sum(name).alias(name) for name in ("sessions", "races")),
    ]

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        return _with_batch_headers(
            batch_df.distinct(), headers, "start_time", "end_time", "event_type"
        )

    def find_adjacent_sittings(table: KeyedTable, new_sessions: DataFrame) -> DataFrame:
        bounds = new_sessions.groupBy("cust_id").agg(
            add_duration(F.min("start_time"), -longest_break).alias("since"),
            add_duration(F.max("start_time"), longest_break).alias("until"),
        )
        (min_micros,) = bounds.agg(F.unix_micros(F.min("since"))).first()
        recent = table.read().where(
            F.col("last_start") >= F.timestamp_micros(F.lit(min_micros))
        )
        return recent.join(bounds, "cust_id").where(
            "last_start >= since AND sitting_start <= until"
        )

    def merge_batch(table: KeyedTable, batch_df: DataFrame) -> DataFrame:
        new_sessions = batch_df.where("is_new")
        spans = new_sessions.select(
            "cust_id",
            *(
                F.col("start_time").alias(name)
                for name in ("sitting_start", "last_start")
            ),
            F.col("end_time").alias("sitting_end"),
            F.lit(1).alias("sessions"),
            F.when(is_race_event(), 1).otherwise(0).alias("races"),
        )
        if table.exists():
            spans = spans.union(
                find_adjacent_sittings(table, new_sessions).select(spans.columns)
            )
        spans_by_start = spans.groupBy(*key).agg(*agg_exprs)
        sessionized = sessionize_spans(
            spans_by_start, ["cust_id"], key[0], "last_start", longest_break, "chain"
        )
        merged = sessionized.groupBy(
            "cust_id", F.col("chain").alias("sitting_start")
        ).agg(*agg_exprs)
        tombstones = sessionized.where("chain < sitting_start").select(
            *key, F.lit(True).alias(REMOVED)
        )
        return merged.unionByName(tombstones, allowMissingColumns=True)

    sittings = merge_feed_into_table(
        warehouse,
        "sittings",
        attendance,
        key,
        _ATTENDANCE_KEYS,
        prepare_batch,
        merge_batch,
    )
    return sittings.drop("last_start")


def stream_hourly_activity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Replay all sessions in publication order and return the hourly counts.

    Duplicate listings count once, and a late listing updates the hour in which its session ended.
    """
    warehouse = Warehouse(spark)
    for (headers,) in replay_feeds(
        (read_input(spark, inputs, "session_headers"), "published_at")
    ):
        counts = follow_hourly_activity(warehouse, headers)
    return counts


def stream_live_ratings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Replay the history in load order and return each driver's rating per category.

    An older race that arrives late never replaces a rating; an amendment to the latest race does.
    """
    history, headers = read_inputs(spark, inputs, "result_history", "session_headers")
    warehouse = Warehouse(spark)
    for (results,) in replay_feeds(
        (history.select(*RESULT_KEY, "newi_rating", "loaddate"), "loaddate")
    ):
        ratings = follow_ratings(warehouse, results, headers)
    return ratings


def stream_match_results_to_sessions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Replay both feeds and report whether each listed session received results within 24 hours.

    Both bounds are inclusive: results count at the listing time and exactly 24 hours later.
    """
    headers, batches = read_inputs(spark, inputs, "session_headers", "result_batches")
    warehouse = Warehouse(spark)
    for streams in replay_feeds(
        (headers.select("subsession_id", "published_at"), "published_at"),
        (batches.select("subsession_id", "batch_at"), "batch_at"),
    ):
        deliveries = follow_deliveries(warehouse, *streams)
    return deliveries


def stream_driver_sittings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Replay the history in load order and return each driver's sittings.

    A new sitting begins when consecutive sessions start more than two hours apart.
    """
    history, headers = read_inputs(spark, inputs, "result_history", "session_headers")
    warehouse = Warehouse(spark)
    for (results,) in replay_feeds(
        (history.select("subsession_id", "cust_id", "loaddate"), "loaddate")
    ):
        sittings = follow_sittings(warehouse, results, headers)
    return sittings
