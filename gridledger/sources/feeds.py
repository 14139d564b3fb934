"""Streaming file sources that ingest directories incrementally, consuming each file once."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gridledger.operators.lookup import KeyFilter
from gridledger.schemas.results import LANDED_FILE
from gridledger.schemas.types import BIGINT, TIMESTAMP, record
from gridledger.sources.folders import Folder
from gridledger.sources.incremental import LookupTable
from gridledger.sources.inputs import INPUT_SCHEMAS, input_location, read_parquet
from gridledger.sources.scratch import release_staged_tables, stage
from gridledger.sources.tables import MicroBatch

# Only ``.json`` files at the top level of the landing directory are loaded.
RESULT_PATH_PATTERN = r"^results/[^/]+\.json\z"

# Default batch size for loading a backlog of individual files.
FILES_PER_BATCH = 10_000

_MANIFEST_SCHEMA = record(landed_at=TIMESTAMP, file_id=BIGINT, batch=BIGINT)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession,
    schema: StructType,
    location: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, oldest files first."""
    # File streams require a directory or glob. A single-name glob matches a directory or a file.
    parent, sep, name = str(location).rstrip("/").rpartition("/")
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{parent}{sep}{{{name}}}")
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the named warehouse input as a stream with its declared schema."""
    location = input_location(data_dir, name)
    return stream_parquet(spark, INPUT_SCHEMAS[name], location, files_per_batch)


def _is_bundled(landing_dir: str) -> bool:
    return str(landing_dir).rstrip("/").endswith(".parquet")


def _to_landed_files(files_df: DataFrame, landing_dir: str) -> DataFrame:
    """Convert ``binaryFile`` rows to ``LANDED_FILE`` rows, with paths rooted at ``results``."""
    root = Folder(files_df.sparkSession, landing_dir).qualified()
    return files_df.select(
        F.xxhash64("path", "modificationTime", "length").alias("file_id"),
        F.concat(F.lit("results"), F.substr("path", F.lit(len(root) + 1))).alias(
            "path"
        ),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").cast("string").alias("body"),
    )


def read_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a landing directory recursively, returning one row per file with its text.

    A landing directory normally contains individual JSON files. If its name ends in ``.parquet``,
    the files are bundled as rows of file ID, path, landing time and text, which avoids storing
    millions of small files.
    """
    if _is_bundled(landing_dir):
        return read_parquet(spark, LANDED_FILE, str(landing_dir))
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return _to_landed_files(reader.load(str(landing_dir)), landing_dir)


@dataclass(frozen=True)
class LandingFolderSource:
    """An incremental source for a landing directory whose files may be overwritten.

    Spark's file stream tracks only paths, so it misses corrected or updated files. This source
    identifies files by path, modification time and size, and tracks consumed files in a manifest.
    """

    spark: SparkSession
    landing: str
    files_per_batch: int

    def drain(
        self, checkpoint_dir: str, handler: Callable[[DataFrame, MicroBatch], None]
    ) -> None:
        """Pass pending files to ``handler``, oldest first, without reading other files' contents.

        Each batch is written to the manifest first, so an interrupted batch is replayed on restart.
        """
        if not Folder(self.spark, self.landing).exists():
            return
        files_df = read_landed_files(self.spark, self.landing).where(
            F.col("path").rlike(RESULT_PATH_PATTERN)
        )
        file_key = ["landed_at", "file_id"]
        manifest = LookupTable(
            self.spark, f"{checkpoint_dir}/manifest", _MANIFEST_SCHEMA, "batch"
        )
        offsets = dict(manifest.live().delivered)
        last_committed = offsets.pop("finished", -1)
        stream_id, last_started = (
            offsets.popitem() if offsets else (uuid.uuid4().hex, -1)
        )

        def process_batch(entries_df: DataFrame, batch_id: int) -> None:
            handler(
                KeyFilter(entries_df, file_key).apply(files_df),
                MicroBatch(stream_id, batch_id),
            )
            manifest.note(MicroBatch("finished", batch_id))

        if last_started > last_committed:
            process_batch(
                manifest.read().where(F.col("batch") == last_started), last_started
            )
        pending_df = stage(
            files_df.select(file_key).join(manifest.read(), file_key, "left_anti")
        )
        for batch_id in range(
            last_started + 1,
            last_started + 1 - (-pending_df.count() // self.files_per_batch),
        ):
            processed_df = manifest.read().where(F.col("batch") > last_started)
            remaining_df = pending_df.join(processed_df, file_key, "left_anti").orderBy(
                file_key
            )
            batch_df = remaining_df.limit(self.files_per_batch).selectExpr(
                "*", f"{batch_id}L AS batch"
            )
            process_batch(
                manifest.add(batch_df, MicroBatch(stream_id, batch_id)), batch_id
            )
        release_staged_tables(pending_df)


# Source types accepted by ``gridledger.streaming.runner.drain``.
Feed = DataFrame | LandingFolderSource


def stream_landed_files(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> Feed:
    """Return an incremental source for a landing directory; see ``read_landed_files``."""
    if _is_bundled(landing_dir):
        return stream_parquet(spark, LANDED_FILE, landing_dir, files_per_batch)
    return LandingFolderSource(
        spark, str(landing_dir), files_per_batch or FILES_PER_BATCH
    )
