"""CLI with one command per public ``Jobs`` method and one ``query`` subcommand per query."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridledger.jobs import Jobs
from gridledger.queries import all_queries, needs_data_folder
from gridledger.session import build_session
from gridledger.sources.warehouse import Warehouse


def _add_command(
    add_parser: Callable, name: str, function: Callable, bound: int
) -> None:
    """Register a subcommand built from a function's signature and docstring.

    The first ``bound`` parameters are supplied by the caller and are not exposed as CLI arguments.
    """
    description = inspect.getdoc(function)
    subparser = add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parameters = list(inspect.signature(function).parameters.values())[bound:]
    for parameter in parameters:
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name)
        else:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=int if isinstance(parameter.default, int) else str,
                default=parameter.default,
                help=None if parameter.default is None else "default: %(default)s",
            )
    subparser.set_defaults(
        function=function, passed=[parameter.name for parameter in parameters]
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser for all job and query commands."""
    parser = ArgumentParser(
        "gridledger", description="A sim-racing results warehouse on Spark."
    )
    parser.add_argument(
        "--data", default=".", help="the folder of input tables (default: here)"
    )
    parser.add_argument(
        "--warehouse", help="the folder in which jobs keep their tables"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--publish-as", metavar="TABLE", help="store the result in the warehouse"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in vars(Jobs).items():
        if inspect.isfunction(job) and not name.startswith("_"):
            _add_command(subparsers.add_parser, name.replace("_", "-"), job, bound=1)

    query_parser = subparsers.add_parser("query", help="Run one of the queries.")
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in sorted(all_queries().items()):
        _add_command(query_subparsers.add_parser, name, query, bound=2)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    is_job = args.command != "query"
    if (is_job or args.publish_as) and not args.warehouse:
        parser.error("--warehouse is required to store anything")

    spark = spark or build_session(args.master)
    warehouse = Warehouse(spark, args.warehouse)
    kwargs = {name: getattr(args, name) for name in args.passed}
    if is_job:
        result = args.function(Jobs(warehouse, args.data), **kwargs)
    elif args.warehouse and not needs_data_folder(args.function):
        result = args.function(spark, warehouse.inputs(args.data), **kwargs)
    else:
        result = args.function(spark, args.data, **kwargs)

    if isinstance(result, DataFrame):
        if args.publish_as:
            result = warehouse.table(args.publish_as).publish(result)
        result.show(args.show, truncate=60)
    elif result:
        print(*result, sep="\n")
