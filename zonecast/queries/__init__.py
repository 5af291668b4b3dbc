"""Predefined queries over a directory of tables: functions of ``(spark, data_dir)`` that return a DataFrame.

Each query runs a plan or job with the default dates. Queries that write use a fresh workspace in the
checkpoint directory, so the tables in ``data_dir`` are never modified. Each module's ``*_sql`` counterpart
holds the DuckDB reference SQL that the tests compare the queries against.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function, eval_str=True).return_annotation is DataFrame
    }
