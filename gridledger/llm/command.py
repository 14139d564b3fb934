"""CLI that runs a query on a data directory and writes its result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridledger.session import build_session

Query = Callable[[SparkSession, str], DataFrame]


def store(
    queries: Mapping[str, Query],
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
) -> None:
    """Run the selected query and write its result as Parquet.

    If ``queries`` has only one entry, the CLI takes no query name argument.
    """
    parser = ArgumentParser(description="Prepare a text corpus on Spark.")
    if len(queries) > 1:
        parser.add_argument("query", choices=list(queries))
    else:
        parser.set_defaults(query=next(iter(queries)))
    parser.add_argument(
        "data", help="the folder of documents, pages or embeddings as NAME.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args(argv)
    result = queries[args.query](spark or build_session(args.master), args.data)
    result.write.parquet(args.output)
