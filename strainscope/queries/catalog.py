"""Registry of predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strainscope.queries import (
    archives,
    clustering,
    estimates,
    kits,
    logs,
    matrices,
    models,
    runs,
    streams,
    targets,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    runs,
    logs,
    archives,
    matrices,
    models,
    clustering,
    targets,
    kits,
    estimates,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
