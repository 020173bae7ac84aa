"""Registry of entry points by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedbackmart.queries import (
    cleaning,
    feed,
    model,
    raw,
    reports,
    streams,
    text,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (feed, raw, cleaning, warehouse, reports, text, model, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and "data_dir" in inspect.signature(function).parameters
}


def writes_tables(name: str) -> bool:
    """Return whether the named query is a job that takes an ``out_dir``."""
    return "out_dir" in inspect.signature(QUERIES[name]).parameters


def equivalent_sql(name: str) -> str | None:
    """Return the SQL equivalent of the named query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
