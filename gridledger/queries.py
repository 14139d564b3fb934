"""Discover the library's queries by name for the CLI and other tools."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from gridledger import plans, streaming

Query = Callable[..., DataFrame]


def _is_query(name: str, function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return (
        leading_params in (["spark", "inputs"], ["spark", "data_dir"])
        and function.__annotations__.get("return") == "DataFrame"
        and not name.startswith(("_", "read_"))
    )


def all_queries() -> dict[str, Query]:
    """Find all public functions that take a SparkSession and inputs and return a DataFrame."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(name, function)
    }


def needs_data_folder(query: Query) -> bool:
    """Return whether a query loads files and therefore cannot accept DataFrames as inputs."""
    return "data_dir" in inspect.signature(query).parameters
