"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parcelspark.queries import (
    areas,
    feeds,
    geocoding,
    models,
    proximity,
    reporting,
    streams,
    warehouse,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        warehouse,
        feeds,
        areas,
        reporting,
        proximity,
        geocoding,
        models,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
