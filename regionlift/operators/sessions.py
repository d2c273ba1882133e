"""Sessionization: group events by day, visitor and session number.

Every session aggregate is a max, min or sum, so partial sessions can be merged in any order and
grouping. This lets Spark partially aggregate high-volume bot traffic before the single shuffle, and
lets the streaming job merge late events into stored sessions with the same aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlift.functions.numbers import total
from regionlift.functions.reuse import built_once
from regionlift.operators.events import (
    NOT_SET,
    event_digest,
    is_event_named,
    is_purchase,
    purchase_amount,
)

SESSION_KEY = ("dt", "session_id")
LOCATION = ("country", "region", "city")
SESSION_FIGURES = ("engaged", "is_new_user", "transactions", "revenue")
TOUCH = ("src", "med", "gclid")


def filter_session_events(events: DataFrame) -> DataFrame:
    """Filter to events that have a session number and add their `session_id`.

    A null visitor id produces a null `session_id`; these events count as one session per day.
    """
    return events.filter("sid IS NOT NULL").selectExpr(
        "*", "concat(user_pseudo_id, '-', sid) AS session_id"
    )


def null_if_not_set(name: str) -> Column:
    """Replace the `NOT_SET` placeholder in a location column with null."""
    return F.when(F.col(name) != NOT_SET, F.col(name))


def is_touch() -> Column:
    return F.coalesce(*TOUCH).isNotNull()


def roll_up(events: DataFrame, *extras: Column) -> DataFrame:
    """Aggregate events to one row per day and session. `extras` are additional aggregate expressions."""
    return merge_pieces(events.withColumns(_event_session_columns()), *extras)


@built_once
def _event_session_columns() -> dict[str, Column]:
    return {
        "engaged": F.col("engaged").eqNullSafe("1").cast("int"),
        "is_new_user": is_event_named("first_visit").cast("int"),
        "transactions": is_purchase().cast("long"),
        "revenue": purchase_amount(),
        "n_events": F.lit(1),
        "digest": event_digest(),
        "touched_at": F.col("event_timestamp"),
    }


def merge_pieces(pieces: DataFrame, *extras: Column) -> DataFrame:
    """Merge partial sessions that have the same session key.

    Country, region and city each take their maximum known value. The first touch is the earliest row with
    any traffic source field; null timestamps sort first, and ties are broken by the field values.
    """
    aggregated = pieces.groupBy(*_session_id_parts(), "dt").agg(
        *_session_aggregates(), *extras
    )
    visitor_expr = "if(sid < 0, left(_stem, length(_stem) - 1), _stem)"
    value_columns = [
        name
        for name in aggregated.columns
        if name not in ("_digits", "_stem", "dt", "touch")
    ]
    # Events without a session number form one group per day. Filtering them out before the aggregation
    # would make Spark search each event's parameters a second time.
    return aggregated.filter("sid IS NOT NULL").selectExpr(
        "dt",
        f"concat({visitor_expr}, '-', sid) AS session_id",
        f"{visitor_expr} AS user_pseudo_id",
        *value_columns,
        "touch.*",
    )


@built_once
def _session_id_parts() -> tuple[Column, Column]:
    """Return a two-column grouping key equivalent to `session_id` but much cheaper to compute and sort.

    The sign of `sid` moves to the string part, because visitor `a` with -1 and visitor `a-` with 1 have the same id.
    """
    visitor = F.col("user_pseudo_id")
    sid = F.col("sid")
    digits = (
        F.when(visitor.isNull() & sid.isNotNull(), 0).when(sid > 0, -sid).otherwise(sid)
    )
    stem = F.when(sid >= 0, visitor).when(sid < 0, F.concat(visitor, F.lit("-")))
    return digits.alias("_digits"), stem.alias("_stem")


@built_once
def _session_aggregates() -> tuple[Column, ...]:
    return (
        F.max("sid").alias("sid"),
        *(
            F.coalesce(F.max(null_if_not_set(name)), F.lit(NOT_SET)).alias(name)
            for name in LOCATION
        ),
        F.max("engaged").alias("engaged"),
        F.max("is_new_user").alias("is_new_user"),
        F.sum("transactions").alias("transactions"),
        total("revenue").alias("revenue"),
        F.sum("n_events").alias("n_events"),
        F.sum("digest").alias("digest"),
        F.min(F.when(is_touch(), F.struct("touched_at", *TOUCH))).alias("touch"),
    )


def first_touches(events: DataFrame) -> DataFrame:
    """Return each session's first-touch source, medium and ad click id, and the count of events with any of them."""
    return roll_up(events, F.count_if(is_touch()).alias("touches")).select(
        *SESSION_KEY, *TOUCH, "touches"
    )


def filter_known_visitors(sessions: DataFrame) -> DataFrame:
    """Filter to sessions with a non-null visitor id."""
    return sessions.filter("user_pseudo_id IS NOT NULL")
