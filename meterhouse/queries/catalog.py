"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from meterhouse.queries import (
    cleaning,
    features,
    ingestion,
    insights,
    marts,
    models,
    reports,
    streams,
    upkeep,
    warehouse,
)

_QUERY_MODULES = (
    ingestion,
    cleaning,
    warehouse,
    marts,
    reports,
    upkeep,
    insights,
    features,
    models,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def describe_query(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]
