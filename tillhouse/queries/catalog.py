"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.queries import (
    analysis,
    bronze,
    dashboard,
    drills,
    gold,
    medallion,
    monitoring,
    profiling,
    quality,
    silver,
    streams,
)

_MODULES = (
    bronze,
    silver,
    gold,
    medallion,
    drills,
    streams,
    profiling,
    quality,
    dashboard,
    analysis,
    monitoring,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
