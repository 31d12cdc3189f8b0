"""Named queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that wrap a full job run it against a fresh temporary store and return the job's output.
The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "listings",
    "catalog",
    "baskets",
    "feeds",
    "cards",
    "models",
    "streams",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: query
        for module in (
            import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
