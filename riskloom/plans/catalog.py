"""Named query discovery."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import (
    customers,
    ledger,
    monitoring,
    preparation,
    profiling,
    registry,
    scoring,
    streams,
    training,
)

QUERY_MODULES = (
    ledger,
    customers,
    profiling,
    preparation,
    training,
    scoring,
    registry,
    monitoring,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
