"""Helpers for running vectorized code in Spark tasks, chunking rows to bound memory usage."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import gridledger
from gridledger.llm.arrays import sizes_to_offsets
from gridledger.sources.folders import Folder
from gridledger.sources.inputs import input_location, ensure_min_partitions
from gridledger.sources.scratch import new_scratch_location, stage

# A chunk ends with the row that reaches either limit. A text is never split across chunks.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 2048

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Sequence[np.ndarray | pa.Array | list]

_shipped_applications: set[str] = set()


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, partitioned to use all cores even if it is a single small file."""
    return ensure_min_partitions(
        spark.read.parquet(input_location(data_dir, table_name))
    )


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Stage ``df`` in shared storage and have Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stage(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid collisions with an operator's own columns."""
    return documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it need not be installed there."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_applications:
        return
    package_dir = Path(gridledger.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_scratch_location(spark, "library"))
    folder.create_file("gridledger-tasks.zip", archive.getvalue())
    sc.addPyFile(f"{folder.qualified()}/gridledger-tasks.zip")
    _shipped_applications.add(sc.applicationId)


def _iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = min(
            int(np.searchsorted(offsets, offsets[start] + size)), start + CHUNK_ROWS
        )
        yield slice(start, end)
        start = end


def iter_chunks(
    batches: Iterable[pa.RecordBatch], sized_by: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into chunks of about ``size`` bytes of a string or binary column."""
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in _iter_chunk_slices(batch[sized_by], size)
    )


def _to_arrow_array(
    column: np.ndarray | pa.Array | list, kind: pa.DataType
) -> pa.Array:
    return column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)


def map_stream(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in ``schema`` order."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                list(map(_to_arrow_array, columns, arrow_schema.types)),
                schema=arrow_schema,
            )

    return df.mapInArrow(run, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of rows. It must return columns in ``schema`` order."""
    return map_stream(
        df, lambda batches: map(func, iter_chunks(batches, sized_by, size)), schema
    )


def map_text_column(
    func: Callable,
    kind: str,
    text_col: Column | str,
    *other_cols: Column,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of the given columns as an Arrow UDF with return type ``kind``."""
    ship_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(kind))

    def run(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk_slice] for column in columns))
            for chunk_slice in _iter_chunk_slices(columns[0], size)
        ]
        return pa.chunked_array(
            [_to_arrow_array(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    text_col = F.col(text_col) if isinstance(text_col, str) else text_col
    return F.arrow_udf(run, kind)(text_col.cast("string"), *other_cols)
