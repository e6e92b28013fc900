"""Named queries: each takes (spark, data_dir) and returns a DataFrame.

``query_functions`` lists them as ``module.name``; ``register_views`` makes
them available to SQL as temporary views named after the query.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

PLAN_MODULES = ["stream_queries", "table_queries", "health_queries", "report_queries"]


def query_functions() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every named query, keyed ``module.function``."""
    found = {}
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"salesflow.plans.{mod_name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                found[f"{mod_name}.{name}"] = fn
    return found


def register_views(spark: SparkSession, data_dir: str, names: Iterable[str]) -> list[str]:
    """Register the named queries (plain names, e.g. ``top_products``) as
    temporary views over the tables in ``data_dir``; returns the view names.

    Views are lazy: nothing runs until a SQL statement reads them."""
    by_name = {key.split(".", 1)[1]: fn for key, fn in query_functions().items()}
    registered = []
    for name in names:
        by_name[name](spark, data_dir).createOrReplaceTempView(name)
        registered.append(name)
    return registered
