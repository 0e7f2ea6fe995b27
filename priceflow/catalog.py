"""Discover the library's queries and tables for lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from priceflow.tables import STORED_TABLES, Table

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = "jobs plans pages intake conversion remarks views quality analytics learning streaming".split()


def _import_modules() -> list[ModuleType]:
    packages = (import_module(f"priceflow.{name}") for name in _PACKAGES)
    return [
        import_module(f"{package.__name__}.{module.name}")
        for package in packages
        for module in pkgutil.iter_modules(package.__path__)
    ]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the `queries` modules. Each takes a session and a data directory it only reads."""
    return {
        name: member
        for module in _import_modules()
        if module.__name__.endswith(".queries")
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_tables() -> dict[str, Table]:
    """Return the store's tables, plus the log and output tables declared by jobs and streams."""
    members = (
        member for module in _import_modules() for member in vars(module).values()
    )
    return STORED_TABLES | {
        member.name: member for member in members if isinstance(member, Table)
    }
