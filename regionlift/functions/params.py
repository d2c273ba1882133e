"""Lookups in an event's array of key-value parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event parameter keys used to build sessions.
SESSION_ID_KEY = "ga_session_id"
ENGAGED_KEY = "session_engaged"


def param(key: str, field: str) -> Column:
    """Return the value `field` of the first entry with `key`, or null if the array or key is missing.

    Indexing by position instead of using a higher-order function keeps the lookup in codegen and lets the
    Parquet scan prune unused value fields.
    """
    position = F.array_position(F.col("event_params.key"), key).cast("int")
    return F.get(F.col(f"event_params.value.{field}"), position - 1)


def param_is_repeated(key: str) -> Column:
    """Check whether `key` appears more than once in the event's parameters."""
    keys = F.col("event_params.key")
    first = F.array_position(keys, key)
    last_from_end = F.array_position(F.reverse(keys), key)
    return (first > 0) & (first + last_from_end <= F.size(keys))
