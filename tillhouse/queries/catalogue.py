"""Look up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    dimensions,
    ingest,
    ledger,
    predictions,
    quality,
    reports,
    star,
    streams,
    sync,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    sync,
    ingest,
    quality,
    ledger,
    dimensions,
    star,
    reports,
    streams,
    predictions,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
