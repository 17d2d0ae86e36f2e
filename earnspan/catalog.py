"""Catalog of named queries: the public functions in each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "revenue",
    "plans",
    "quality",
    "profiling",
    "customers",
    "subscriptions",
    "audit",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by function name. Each takes a SparkSession and a data directory."""
    modules = [import_module(f"earnspan.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
