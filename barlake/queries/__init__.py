"""Predefined queries. Each takes a session and a directory of input tables, and returns a DataFrame.

Queries that run a job create a new lake under ``spark.checkpoint.dir`` and return the job's stored output.
Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query provides a simple DuckDB
reference implementation, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    functions = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return {
        name: query
        for name, query in functions
        if "data_dir" in inspect.signature(query).parameters
    }
