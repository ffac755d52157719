"""Registry of named jobs that run on a directory of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans",
    "sources",
    "star",
    "vault",
    "quality",
    "history",
    "revenue",
    "streaming",
    "estimates",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every ``queries`` module by name. Each takes a session and a data directory."""
    modules = [import_module(f"runrate.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
