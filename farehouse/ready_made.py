"""Discover predefined queries, which take a session and a data directory and return a DataFrame."""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "streaming",
    "graph",
    "models",
    "audits",
    "analytics",
    "sources",
    "operators",
    "functions",
)


def discover_queries() -> dict[str, Query]:
    """Return the queries from every package's ``queries`` module, keyed by name."""
    queries = {}
    for package in _PACKAGES:
        queries |= get_module_queries(
            importlib.import_module(f"farehouse.{package}.queries")
        )
    return queries


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, excluding imported ones."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
