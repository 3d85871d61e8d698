"""Registry of queries by name, used by the CLI and the tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillmark import queries


class Query(NamedTuple):
    """A query function, the first line of its docstring, and its reference SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def discover_queries() -> dict[str, Query]:
    """Find this package's public functions whose first parameters are `spark` and `data_dir`."""
    registry = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                sql = getattr(module, f"{name.upper()}_SQL", None)
                registry[name] = Query(
                    function, inspect.getdoc(function).splitlines()[0], sql
                )
    return registry
