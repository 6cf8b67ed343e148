"""Registry of queries by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from mixledger.queries import (
    estimates,
    ingest,
    learning,
    loads,
    network,
    quality,
    reports,
    runs,
    taste,
    trends,
)

_QUERY_MODULES = (
    reports,
    ingest,
    loads,
    runs,
    quality,
    trends,
    taste,
    network,
    estimates,
    learning,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
