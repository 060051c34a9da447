"""Catalogue of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from heliotrip.queries import (
    cleaning,
    cohorts,
    compliance,
    events,
    fleet,
    ingest,
    learning,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            ingest,
            quality,
            cleaning,
            events,
            compliance,
            cohorts,
            fleet,
            learning,
            streams,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
