"""Registry of named queries: public functions that take `(spark, data_dir)` and return a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "lake.queries",
    "lake.row_queries",
    "relational.queries",
    "ingest.queries",
    "lookups.queries",
    "quality.queries",
    "analytics.queries",
    "monitoring.queries",
    "streaming.queries",
)


def discover_queries() -> dict[str, Query]:
    """Return the query functions keyed by name, in module order."""
    modules = [import_module(f"ledgerloom.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function, eval_str=True)
    has_query_params = list(signature.parameters) == ["spark", "data_dir"]
    return (
        has_query_params
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )
