"""Discover queries runnable by name: public functions that take a SparkSession and a data directory."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = ("plans", "reports", "quality", "incremental", "streaming", "models", "trace")


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        signature.return_annotation is DataFrame
        and len(required_params) == 2
        and required_params[0] == "spark"
        and required_params[1].endswith("_dir")
    )


def discover_queries(area: str) -> dict[str, Callable[..., DataFrame]]:
    package = import_module(f"ticketlake.{area}")
    module_infos = pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    return {
        name: function
        for module in (import_module(module_info.name) for module_info in module_infos)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_query(function)
    }


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query for area in AREAS for name, query in discover_queries(area).items()
    }
