"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwright.plans import (
    catalog,
    curation,
    imports,
    legacy,
    live,
    providers,
    stocktake,
    works,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each query package, keyed by name."""
    return {
        name: function
        for package in (
            legacy,
            providers,
            works,
            imports,
            catalog,
            stocktake,
            curation,
            live,
        )
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
