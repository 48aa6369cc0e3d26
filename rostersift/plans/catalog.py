"""Catalog of named queries, for lookup at runtime."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rostersift.plans import (
    attempts,
    crawls,
    exports,
    inbox,
    ledger,
    models,
    pages,
    streams,
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (inbox, exports, pages, crawls, ledger, attempts, streams, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
