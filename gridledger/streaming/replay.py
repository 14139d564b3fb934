"""Replay stored tables as streaming sources to backfill or test a streaming job."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.clock import EPOCH
from gridledger.operators.periods import filter_time_range
from gridledger.sources.feeds import stream_parquet
from gridledger.sources.scratch import new_scratch_location

# A row group of JSON text can be a hundred times larger in memory than on disk.
ROW_GROUP_BYTES = 8 * 2**20


def replay_feeds(
    *feeds: tuple[DataFrame, str], num_batches: int = 2
) -> Iterator[list[DataFrame]]:
    """Write tables to streaming source folders in timestamp order.

    Each feed is a DataFrame and the name of its non-null timestamp column. The overall time range
    is split into equal intervals. After each interval is written to all folders, their streams
    are yielded for the caller to process, simulating one run of a scheduled job.
    """
    spark = feeds[0][0].sparkSession
    timestamp_dfs = [
        df.select(F.unix_micros(time_col).alias("at")) for df, time_col in feeds
    ]
    min_ts, max_ts = (
        reduce(DataFrame.union, timestamp_dfs).agg(F.min("at"), F.max("at")).first()
    )
    steps = range(1, num_batches) if min_ts != max_ts else ()
    boundaries = [
        EPOCH + timedelta(microseconds=min_ts + (max_ts - min_ts) * n // num_batches)
        for n in steps
    ]
    folders = [new_scratch_location(spark, "feed") for _ in feeds]
    for start, end in pairwise([None, *boundaries, None]):
        streams = []
        for (df, time_col), folder in zip(feeds, folders, strict=True):
            batch_df = filter_time_range(df, time_col, start, end)
            batch_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
                folder, "append"
            )
            streams.append(stream_parquet(spark, df.schema, folder))
        yield streams
