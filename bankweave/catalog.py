"""Query discovery. A query is a documented public function with the signature ``(spark, data_dir)``."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from bankweave import learning, plans, recipes, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    modules = (
        import_module(module.name)
        for package in (plans, streaming, learning, recipes)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    has_query_signature = list(inspect.signature(function).parameters) == [
        "spark",
        "data_dir",
    ]
    return (
        has_query_signature
        and bool(function.__doc__)
        and not function.__name__.startswith("_")
    )
