"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quantloom.plans import (
    backtests,
    exploration,
    features,
    frictions,
    ingestion,
    performance,
    quality,
    signals,
    streams,
    sweeps,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    quality,
    exploration,
    features,
    signals,
    backtests,
    performance,
    sweeps,
    validation,
    frictions,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
