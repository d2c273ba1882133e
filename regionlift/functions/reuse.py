"""Memoisation of shared Column expressions.

Each Column operation is a call into the JVM. Rebuilding the common expressions for every query and
micro-batch would cost about a second each time.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark.sql.utils import get_active_spark_context

Expressions = TypeVar("Expressions")


def built_once(build: Callable[..., Expressions]) -> Callable[..., Expressions]:
    """Cache the results of `build`, keyed by SparkContext because a Column cannot outlive its JVM."""
    cached_build = lru_cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> Expressions:
        return cached_build(get_active_spark_context(), *args)

    return wrapper
