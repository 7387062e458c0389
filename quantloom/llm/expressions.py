"""Helpers for building Spark SQL array expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, sequence, split, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for every array element."""
    return transform(array(value), lambda x: body(x))[0]


def numbers(first: Column, last: Column) -> Column:
    """Return the integers from ``first`` to ``last`` inclusive. Unlike ``sequence``, it is empty if ``last < first``."""
    return when(first <= last, sequence(first, last)).otherwise(array())


def long_array(values: Iterable[int]) -> Column:
    """Build a constant ``array<long>`` from one or more values, sent as one string to avoid a JVM call per literal."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")
