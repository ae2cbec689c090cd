"""Predefined queries. Each takes a Spark session and a data directory, and returns a DataFrame.

Queries that overwrite a table write it to the warehouse set by the session option
`spark.ledgerloom.warehouse`, or to a new scratch warehouse if it is unset. Business parameters, such as
`spark.ledgerloom.actuals_through`, also come from the session config; see `Settings`.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = "layers files bronze silver finance sales customers quality maintenance streams models".split()


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in topic order."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
