"""Registry of named queries that run over a directory of tables."""

import inspect
from collections.abc import Callable
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

Reader = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "camtally.plans.ranking",
    "camtally.plans.locations",
    "camtally.plans.quality",
    "camtally.plans.capacity",
    "camtally.plans.detector",
    "camtally.archive",
    "camtally.streaming",
)


class Query(NamedTuple):
    """A query function and the package that defines it."""

    run: Reader
    package: str

    @property
    def sql(self) -> str | None:
        """The equivalent DuckDB SQL, or ``None`` if there is none. Never loaded by the CLI."""
        return getattr(
            import_module(f"{self.package}.sql"), self.run.__name__.upper(), None
        )


def discover_queries() -> dict[str, Query]:
    """Collect the public functions defined in each package's ``queries`` module, keyed by name."""
    queries = {}
    for package in _PACKAGES:
        module = import_module(f"{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = Query(function, package)
    return queries
