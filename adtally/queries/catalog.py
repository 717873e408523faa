"""Catalog of named queries, used by the CLI and tests."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from adtally.queries import (
    attribution,
    kpis,
    loading,
    models,
    quality,
    rankings,
    statistics,
    streams,
    trends,
    warehouse,
)

_MODULES = (
    loading,
    quality,
    kpis,
    trends,
    rankings,
    statistics,
    warehouse,
    attribution,
    streams,
    models,
)


class NamedQuery(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def discover_queries() -> dict[str, NamedQuery]:
    """Return all public query functions by name, each with its docstring and reference SQL, if any."""
    return {
        name: NamedQuery(
            value, value.__doc__, getattr(module, f"{name.upper()}_SQL", None)
        )
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
