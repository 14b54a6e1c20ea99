"""Catalog of predefined queries. Each takes a session and a folder of raw tables, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "jobs",
    "reports",
    "audits",
    "analytics",
    "streaming",
    "models",
)


def queries() -> dict[str, Query]:
    """Return the public ``(spark, folder)`` functions defined in each package's ``queries`` module, keyed by name."""
    queries_by_name = {}
    for package in PACKAGES:
        module = import_module(f"gridspark.{package}.queries")
        for name, member in vars(module).items():
            is_candidate = (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            )
            if is_candidate and list(inspect.signature(member).parameters) == [
                "spark",
                "folder",
            ]:
                queries_by_name[name] = member
    return queries_by_name
