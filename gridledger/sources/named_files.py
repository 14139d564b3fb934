"""Read and write JSON files with explicit names, such as ``4410-schedules.json``.

Spark's writers generate their own file names, so executors write these through Arrow file systems:
local and mounted directories, HDFS, S3 and GCS. Executors also list and read them, because Spark's
built-in readers keep every file's status in the query plan, and there can be millions of files.
"""

from __future__ import annotations

import os
import re
import uuid
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from gridledger.operators.parsing import with_parsed_json
from gridledger.schemas.types import array_of
from gridledger.sources.folders import Folder
from gridledger.sources.tables import Table

_ARROW_SCHEMES = ("file:", "hdfs:", "s3:", "gs:")

# Thresholds at which a listing or reading task flushes its current batch.
NAMES_PER_BATCH = 10_000
BYTES_PER_BATCH = 4 * 2**20


def _to_arrow_uri(folder: Folder) -> str:
    return quote(re.sub(r"^s3[an]:", "s3:", folder.qualified()), safe=":/@")


def write_named_files(records_df: DataFrame, location: str, ending: str = "]") -> None:
    """Write one JSON array of ``record`` values per ``file_name``, ordered by ``place``.

    Null records are skipped, so a file with only null records contains an empty array. Records are
    streamed through the task that writes their file. Each write is atomic and overwrites any file
    of the same name, so task retries are safe.
    """
    folder = Folder(records_df.sparkSession, location)
    folder.create()
    uri = _to_arrow_uri(folder)

    # Nested so that it is serialized with the task and executors do not need this package.
    def write_partition(batches):
        fs, root = FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for name, file_rows in groupby(rows, itemgetter("file_name")):
            temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, buffer_size=1 << 16) as out:
                out.write(b"[")
                for i, text in enumerate(
                    filter(None, map(itemgetter("record"), file_rows))
                ):
                    out.write((f",\n{text}" if i else text).encode())
                out.write(ending.encode())
            fs.move(temp_path, f"{root}/{name}")
        yield from ()

    is_valid = F.col("file_name").rlike(r"^[^._/][^/]*\z")
    name = F.when(is_valid, F.col("file_name")).otherwise(
        F.raise_error("not a plain file name")
    )
    sorted_df = records_df.repartition("file_name").sortWithinPartitions(
        "file_name", "place"
    )
    write_df = sorted_df.select(name.alias("file_name"), "record").mapInArrow(
        write_partition, "nothing int"
    )
    write_df.write.format("noop").mode("append").save()


def _read_text_files(spark: SparkSession, location: str, ending: str) -> DataFrame:
    """Read files with the suffix ``ending`` as rows of ``file_name`` and text ``value``.

    Hidden and empty files are skipped, and only file names are shuffled. Falls back to Spark's
    reader for globs and file systems that Arrow does not support.
    """
    folder = Folder(spark, location)
    uri = _to_arrow_uri(folder)
    if not (uri.startswith(_ARROW_SCHEMES) and folder.is_directory()):
        text_df = spark.read.text(
            folder.location, wholetext=True, pathGlobFilter=f"*{ending}"
        )
        return text_df.select("_metadata.file_name", "value")

    def list_file_names(_):
        fs, root = FileSystem.from_uri(uri)
        if fs.type_name == "local":
            names = (entry.name for entry in os.scandir(root) if entry.is_file())
        else:
            names = (
                info.base_name
                for info in fs.get_file_info(FileSelector(root))
                if info.is_file
            )
        matching_names = (
            name for name in names if name.endswith(ending) and name[0] not in "._"
        )
        for batch in batched(matching_names, NAMES_PER_BATCH):
            yield pa.record_batch({"file_name": list(batch)})

    def read_partition(batches):
        fs, root = FileSystem.from_uri(uri)
        rows, batch_bytes = [], 0
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            with fs.open_input_file(f"{root}/{name}") as source:
                if content := source.read():
                    rows.append({"file_name": name, "content": content})
            batch_bytes += len(content)
            if batch_bytes >= BYTES_PER_BATCH or len(rows) >= NAMES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_file_names, "file_name string")
        .repartition(spark.sparkContext.defaultParallelism, "file_name")
        .mapInArrow(read_partition, "file_name string, content binary")
        .selectExpr("file_name", "string(content) AS value")
    )


def read_by_suffix(
    spark: SparkSession, folder: str, suffix: str, kind: DataType
) -> DataFrame:
    """Read each ``*-SUFFIX.json`` file as ``file_name`` and a ``records`` array of type ``kind``.

    Each file contains an object or an array of objects. Malformed files fail the job, and type
    mismatches become null. The directory is listed once, avoiding a glob's per-match lookups.
    """
    files_df = _read_text_files(spark, folder, f"-{suffix}.json")
    array_expr = r"if(value RLIKE r'^\s*\{', concat('[', value, ']'), value) AS text"
    json_df = files_df.selectExpr("file_name", array_expr)
    return with_parsed_json(json_df, "text", array_of(kind), "records").selectExpr(
        "file_name",
        "coalesce(records, raise_error(file_name || ' is malformed')) AS records",
    )


class FileSet(Table):
    """A directory of named files, replaced atomically so readers see a consistent snapshot."""

    def land(self, records_df: DataFrame) -> str:
        """Write and commit a new version using ``write_named_files``, and return its directory."""
        self.swap(self.build(records_df))
        return self.folder()

    def folder(self) -> str:
        """Return the directory of the current version."""
        if not self.exists():
            raise LookupError(f"nothing has been landed at {self._data.location}")
        return self._data.child(self.live().folders[0])

    def _write(self, df: DataFrame, location: str) -> None:
        write_named_files(df, location)
