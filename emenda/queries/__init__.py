"""Predefined queries that run the operators, jobs and streams on a folder of workforce tables.

Every public function in an area module takes ``(spark, folder)`` and returns a DataFrame. The input folder is never
modified: a query that runs a job uses its own scratch warehouse. Each ``<area>_sql`` module defines the expected
results for its area in plain DuckDB SQL, which the tests compare the queries against.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = ("objects", "upstream", "actions", "edits", "links", "projects", "payroll")


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from all area modules, keyed by name."""
    modules = [import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
