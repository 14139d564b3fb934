"""Process all available input from a stream and incrementally maintain tables from it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.operators.lookup import KeyFilter
from gridledger.session import tuned_for_wide_rows
from gridledger.sources.feeds import Feed, LandingFolderSource
from gridledger.sources.incremental import KeyedTable
from gridledger.sources.inputs import create_empty_df
from gridledger.sources.scratch import release_staged_tables, stage
from gridledger.sources.tables import MicroBatch
from gridledger.sources.warehouse import Warehouse


def drain(
    stream: Feed, checkpoint: str, handler: Callable[[DataFrame, MicroBatch], None]
) -> None:
    """Pass all currently available input to ``handler``, one micro-batch at a time.

    A micro-batch is committed only after ``handler`` returns. If interrupted, it is replayed with
    the same ``MicroBatch`` identifier. Files that arrive during a run are left for the next one.
    """
    if isinstance(stream, LandingFolderSource):
        with tuned_for_wide_rows(stream.spark):
            stream.drain(checkpoint, handler)
    else:
        with tuned_for_wide_rows(stream.sparkSession):
            _drain_stream(stream, checkpoint, handler)


def _drain_stream(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, MicroBatch], None]
) -> None:
    sc = stream.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            batch_df, MicroBatch(sc.getLocalProperty("sql.streaming.queryId"), batch_id)
        )

    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_aggregate_table(
    warehouse: Warehouse,
    name: str,
    feed: DataFrame,
    group_cols: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    build_report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally maintain table ``name`` as ``build_report(aggregate(feed))`` and return it.

    Late rows must not be dropped, so no watermark could evict state and the executors' state stores
    would grow without bound. State is kept in a Parquet table instead. Each micro-batch appends to
    it, reads back only the ``group_cols`` keys present in the batch, and upserts the output rows
    for those keys. Replaying a micro-batch is idempotent.
    """
    state_table = warehouse.summary(name, group_cols, aggregate)
    table = warehouse.keyed_table(name, group_cols)

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        table.upsert(build_report(state_table.absorb(batch_df, micro_batch)))

    drain(feed, warehouse.progress(name), process_batch)
    if table.exists():
        return table.read()
    return build_report(aggregate(create_empty_df(warehouse.spark, feed.schema)))


def merge_feed_into_table(
    warehouse: Warehouse,
    name: str,
    feed: DataFrame,
    key: Sequence[str],
    dedup_cols: Sequence[str],
    prepare_batch: Callable[[DataFrame], DataFrame],
    merge_batch: Callable[[KeyedTable, DataFrame], DataFrame],
) -> DataFrame:
    """Merge a feed into table ``name`` without reprocessing earlier input, and return the table.

    ``prepare_batch`` reduces a micro-batch to one row per ``dedup_cols`` key. An index of the keys
    seen so far, sorted by the first of those columns, sets each row's ``is_new`` flag so that
    duplicates are never counted twice. ``merge_batch`` takes the table and the flagged rows, and
    returns the rows to upsert. Replaying a micro-batch is idempotent.
    """
    table = warehouse.keyed_table(name, key)
    dedup_index = warehouse.index(name, feed.select(*dedup_cols).schema, dedup_cols[0])

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        seen_keys = dedup_index.read().withColumn("is_new", F.lit(False))
        if dedup_index.exists():
            seen_keys = KeyFilter(batch_df, dedup_cols[:1]).apply(seen_keys)
        staged_df = stage(
            prepare_batch(batch_df)
            .join(seen_keys, list(dedup_cols), "left")
            .fillna({"is_new": True})
        )
        if not table.has_taken(micro_batch):
            table.upsert(merge_batch(table, staged_df), micro_batch)
        dedup_index.add(staged_df.where("is_new").select(*dedup_cols))
        release_staged_tables(staged_df)

    drain(feed, warehouse.progress(name), process_batch)
    if not table.exists():
        process_batch(
            create_empty_df(warehouse.spark, feed.schema), MicroBatch("nothing yet", 0)
        )
    return table.read()
