"""Registry of all queries that run on a folder of accounting data, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "sources",
    "silver",
    "gold",
    "reports",
    "plans",
    "audits",
    "analytics",
    "models",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module. Each takes a SparkSession and an input folder."""
    modules = [import_module(f"tillbook.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
