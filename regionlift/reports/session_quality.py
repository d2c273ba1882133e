"""Data quality reports on sessionization: sessions split at midnight and conflicting locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlift.functions.numbers import format_output
from regionlift.operators.events import NOT_SET
from regionlift.operators.measures import aggregate_measure
from regionlift.operators.sessions import (
    LOCATION,
    SESSION_KEY,
    filter_known_visitors,
    filter_session_events,
    null_if_not_set,
)
from regionlift.operators.territories import with_territory

_VALUE_COUNTS = {"n_countries": "country", "n_regions": "region", "n_cities": "city"}


def midnight_splits(sessions: DataFrame) -> DataFrame:
    """Return multi-day sessions, with their sales after the first day and the revenue attributed to other channels."""
    # A session id has at most one row per day.
    session_window = Window.partitionBy("session_id").orderBy("dt")
    session_days = filter_known_visitors(sessions).withColumns(
        {
            "first_date": F.first("dt").over(session_window),
            "first_channel": F.first("channel").over(session_window),
        }
    )
    is_later_day = F.col("dt") > F.col("first_date")
    session_totals = session_days.groupBy(
        "session_id", "first_date", "first_channel"
    ).agg(
        F.count("*").alias("pieces"),
        F.max("dt").alias("last_date"),
        F.max_by("channel", "dt").alias("last_channel"),
        aggregate_measure("transactions", is_later_day).alias("later_transactions"),
        aggregate_measure("revenue", is_later_day).alias("later_revenue"),
        aggregate_measure("revenue", F.col("channel") != F.col("first_channel")).alias(
            "moved_revenue"
        ),
    )
    return format_output(
        session_totals.filter(F.col("pieces") > 1),
        "session_id",
        "pieces",
        "first_date",
        "last_date",
        "first_channel",
        "last_channel",
        "later_transactions",
        "later_revenue",
        "moved_revenue",
    )


def location_conflicts(events: DataFrame, territory_map: DataFrame) -> DataFrame:
    """Return sessions with conflicting locations, flagging whether any single event matches the assigned location."""
    session_locations = (
        filter_session_events(events)
        .select(*SESSION_KEY, *(null_if_not_set(name).alias(name) for name in LOCATION))
        .distinct()
    )
    # Nearly all sessions have a single location, so filter those out before the expensive distinct counts.
    # After deduplication, even a bot session has at most one row per location.
    location_count = F.count("*").over(Window.partitionBy("session_id", "dt"))
    multi_location = session_locations.withColumn("places", location_count).filter(
        F.col("places") > 1
    )
    sessions = multi_location.groupBy("session_id", "dt").agg(
        *(
            F.count_distinct(column).cast("int").alias(name)
            for name, column in _VALUE_COUNTS.items()
        ),
        *(F.max(name).alias(name) for name in LOCATION),
        F.max(F.struct(*LOCATION)).alias("last_in_order"),
    )
    # An event with the maximum of all three columns would also be the maximum struct, so only that one is checked.
    conflicts = sessions.filter(F.greatest(*_VALUE_COUNTS) > 1).withColumn(
        "seen_together", F.col("last_in_order") == F.struct(*LOCATION)
    )
    labelled = with_territory(conflicts.fillna(NOT_SET, list(LOCATION)), territory_map)
    return labelled.select(
        *SESSION_KEY, *_VALUE_COUNTS, *LOCATION, "tv_region", "seen_together"
    )
