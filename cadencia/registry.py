"""Registry for looking up built-in queries by name."""

import importlib
import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    "cadencia.plans.ingest.queries",
    "cadencia.plans.exploration.queries",
    "cadencia.plans.content.queries",
    "cadencia.plans.audience.queries",
    "cadencia.plans.dashboard.queries",
    "cadencia.plans.monitoring.queries",
    "cadencia.plans.recommender.queries",
    "cadencia.plans.models.queries",
    "cadencia.streaming.queries",
)


def discover_queries() -> dict[str, Query]:
    """Return all public query functions by name. Each takes a session and a data directory."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(importlib.import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
