"""Discovery and introspection of the built-in queries."""

import inspect
from collections.abc import Callable
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "models",
    "plans",
    "quality",
    "feed",
    "analytics",
    "streaming",
    "sketches",
    "learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `(spark, source_dir, ...)` functions of each `queries` module, by name."""
    return {
        name: member
        for package in QUERY_PACKAGES
        for name, member in vars(import_module(f"tenuremart.{package}.queries")).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source_dir"]
    }


def get_default_dates(query: Callable[..., DataFrame]) -> dict[str, date]:
    """Return the default value of each `date` parameter of a query."""
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default for param in parameters if param.annotation is date
    }


def summary(query: Callable[..., DataFrame]) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
