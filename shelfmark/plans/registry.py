"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans import (
    derived,
    estimates,
    indicators,
    models,
    networks,
    quality,
    schema,
    storage,
    streams,
    studies,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_query_registry() -> dict[str, Query]:
    etl_queries = discover_queries(derived, schema, quality, storage, updates, streams)
    return etl_queries | discover_queries(
        indicators, networks, studies, estimates, models
    )


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
