"""Session conversion funnel, from item view to purchase."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlift.functions.numbers import safe_divide
from regionlift.operators.events import is_event_named
from regionlift.operators.flights import with_on_air
from regionlift.operators.sessions import (
    SESSION_KEY,
    filter_known_visitors,
    filter_session_events,
    roll_up,
)
from regionlift.operators.territories import with_territory

STEPS = ("view_item", "add_to_cart", "begin_checkout", "purchase")


def by_territory(
    events: DataFrame,
    territory_map: DataFrame,
    flights: DataFrame,
    steps: Sequence[str] = STEPS,
) -> DataFrame:
    """Count the sessions that reach each funnel step in order, per territory and on-air status.

    Requires at least two `steps`. Step 0 counts every session of a known visitor. Equal timestamps
    count as in order, and events with a null timestamp never do.
    """
    time_cols = [f"at_{number}" for number in range(1, len(steps) + 1)]
    counts = F.array(F.count("*"), *map(F.count, time_cols)).alias("counts")
    daily = (
        _step_times(events, territory_map, steps, time_cols)
        .groupBy(F.col("dt").alias("date"), "tv_region")
        .agg(counts)
    )
    step_counts = with_on_air(daily, flights).select(
        "*", F.posexplode("counts").alias("step", "sessions")
    )
    totals = step_counts.groupBy("tv_region", "on_air", "step").agg(
        F.sum("sessions").alias("sessions")
    )
    previous_step_sessions = F.lag("sessions").over(
        Window.partitionBy("tv_region", "on_air").orderBy("step")
    )
    return totals.withColumn(
        "step_rate", safe_divide("sessions", previous_step_sessions)
    )


def _step_times(
    events: DataFrame,
    territory_map: DataFrame,
    steps: Sequence[str],
    time_cols: Sequence[str],
) -> DataFrame:
    """Return a timestamp per session for each step reached, and null from the first missed step onwards.

    Greedily matching the earliest eligible event never rules out a later step, so a minimum is enough and
    the session's events need not be collected. The first and last steps are computed in the session rollup.
    """
    event_ts = F.col("event_timestamp")
    first_step_ts = F.min(F.when(is_event_named(steps[0]), event_ts))
    last_step_ts = F.max(F.when(is_event_named(steps[-1]), event_ts))
    session_rollup = filter_known_visitors(
        roll_up(
            events, first_step_ts.alias(time_cols[0]), last_step_ts.alias(time_cols[-1])
        )
    )
    sessions = with_territory(session_rollup, territory_map).select(
        *SESSION_KEY, "tv_region", time_cols[0], time_cols[-1]
    )
    for step, previous_col, step_col in zip(steps[1:-1], time_cols, time_cols[1:]):
        step_events = (
            filter_known_visitors(
                filter_session_events(events.filter(is_event_named(step)))
            )
            .select(*SESSION_KEY, event_ts)
            .distinct()
        )
        earliest_ts = F.min(F.when(event_ts >= F.col(previous_col), event_ts)).alias(
            step_col
        )
        sessions = (
            sessions.join(step_events, list(SESSION_KEY), "left")
            .groupBy(*sessions.columns)
            .agg(earliest_ts)
        )
    return sessions.withColumn(
        time_cols[-1],
        F.when(F.col(time_cols[-1]) >= F.col(time_cols[-2]), F.col(time_cols[-1])),
    )
