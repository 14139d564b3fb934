"""JSON Lines I/O and a file reader that infers the format from the extension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's default format truncates timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Maps each file extension to its Spark data source format.
FORMATS_BY_EXTENSION = {
    "json": "json",
    "jsonl": "json",
    "ndjson": "json",
    "parquet": "parquet",
}


def write_json(rows: DataFrame, location: str) -> None:
    """Write ``rows`` to a new directory as JSON Lines, so the files are splittable."""
    rows.write.options(**_TIMESTAMP_OPTIONS).json(location)


def read_json(
    spark: SparkSession,
    schema: StructType,
    *locations: str,
    base_path: str | None = None,
) -> DataFrame:
    """Read JSON Lines directories, matching fields to ``schema`` by name.

    Undeclared fields are dropped; missing fields and type mismatches become null. Partition columns
    are populated from ``column=value`` directories under ``base_path``.
    """
    reader = spark.read.schema(schema).option("timeZone", "UTC")
    return (reader.option("basePath", base_path) if base_path else reader).json(
        list(locations)
    )


def read_files(
    spark: SparkSession,
    schema: StructType | None,
    pattern: str,
    skip_malformed: bool = False,
) -> DataFrame:
    """The files that match a glob such as ``seasons/*-schedules.json``, bound to ``schema``.

    A ``.json`` file is one object or one array of objects on any number of lines; ``.jsonl`` and
    ``.ndjson`` files hold one object per line. Malformed JSON fails the job unless it is to be
    skipped. Without a schema one is inferred, which costs a pass over the files.
    """
    extension = str(pattern).rpartition(".")[2]
    if extension not in FORMATS_BY_EXTENSION:
        raise ValueError(
            f"{pattern} does not end in one of: {', '.join(FORMATS_BY_EXTENSION)}"
        )
    return spark.read.load(
        str(pattern),
        FORMATS_BY_EXTENSION[extension],
        schema,
        multiLine=extension == "json",
        mode="DROPMALFORMED" if skip_malformed else "FAILFAST",
        timeZone="UTC",
    )
