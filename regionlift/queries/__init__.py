"""Built-in queries. Each takes a SparkSession and an input data directory and returns a DataFrame.

Queries with a `warehouse` parameter can read sessions from the warehouse instead of the raw export.
Where `period` defaults to None, the query covers all history; passing a period limits the scan to those dates.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from regionlift.queries import campaigns, jobs, markets, quality, sessions, traffic


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (sessions, jobs, markets, traffic, campaigns, quality)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
