"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from clicktide.plans import (
    activity,
    archives,
    audience,
    basics,
    behaviour,
    formats,
    messages,
    session_jobs,
    sessions,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    session_jobs,
    sessions,
    audience,
    behaviour,
    messages,
    activity,
    streams,
    archives,
    basics,
    formats,
)


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def _get_docstring_summary(obj: ModuleType | Query) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in _discover_queries(module).items()
    }


def describe_queries() -> str:
    """List each query's name and docstring summary, grouped by module."""
    lines = []
    for module in QUERY_MODULES:
        lines += ["", _get_docstring_summary(module)]
        lines += [
            f"  {name}: {_get_docstring_summary(query)}"
            for name, query in _discover_queries(module).items()
        ]
    return "\n".join(lines).strip()
