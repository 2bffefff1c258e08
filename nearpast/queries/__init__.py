"""Predefined queries over a directory that holds the topics of a fleet of gateways.

Each takes a SparkSession and that directory, and returns a DataFrame. Queries that write output
use a new directory under `spark.checkpoint.dir`. Next to a query, a constant ending in `_SQL`
holds a simple DuckDB reference implementation, which the tests compare its result against.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover all query functions in this package, and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            hints = function.__annotations__
            if (
                not name.startswith("_")
                and "data_dir" in hints
                and hints["return"] == "DataFrame"
            ):
                queries[name] = function
    return queries
