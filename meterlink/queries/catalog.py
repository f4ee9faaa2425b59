"""Catalog of predefined queries, keyed by name, for the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterlink.queries import (
    capacity,
    customers,
    files,
    loads,
    matching,
    merges,
    predictions,
    quality,
    runs,
    streams,
)

_QUERY_MODULES = (
    runs,
    files,
    merges,
    loads,
    matching,
    customers,
    quality,
    capacity,
    predictions,
    streams,
)

# Register every public function defined in a query module.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
