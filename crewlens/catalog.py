"""Query registry: the public `(spark, data_dir)` functions in the `queries` modules, by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "sources",
    "warehouse",
    "plans",
    "surveys",
    "quality",
    "exploration",
    "dashboard",
    "changes",
    "streaming",
    "models",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = [import_module(f"crewlens.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
