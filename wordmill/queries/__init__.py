"""Predefined queries over a library folder, each a function ``(spark, folder) -> DataFrame``.

Queries write output files to a scratch directory; call the underlying job to choose the path.
``<NAME>_SQL`` is the equivalent DuckDB SQL for a query; the tests compare their results.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

MODULES = (
    "steps",
    "reports",
    "stored_counts",
    "rules",
    "documents",
    "vocabulary",
    "contexts",
    "streams",
    "estimates",
    "models",
)


class Query(NamedTuple):
    """A query function and its equivalent SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module_name in MODULES:
        module = importlib.import_module(f"{__name__}.{module_name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = Query(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return queries
