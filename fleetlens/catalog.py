"""Catalog of named queries that run on a data directory with no additional arguments."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from fleetlens.extracts import queries as extracts
from fleetlens.models import queries as models
from fleetlens.plans import queries as plans
from fleetlens.quality import queries as quality
from fleetlens.updates import queries as updates

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = (plans, quality, extracts, updates, models)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `module`, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
