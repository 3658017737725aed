"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.plans import (
    customers,
    demand,
    estimates,
    history,
    quality,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (demand, customers, warehouse, history, quality, streams, estimates)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
