"""Visitor-level metrics, which are non-additive and cannot be summed from the daily marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlift.functions.dates import truncate_date
from regionlift.functions.numbers import safe_divide, total
from regionlift.operators.calendar import fill_calendar, span
from regionlift.operators.marts import build_labelled_sessions
from regionlift.operators.measures import ALL, summarise
from regionlift.operators.sessions import filter_known_visitors
from regionlift.runtime import materialize, scratch, stage

# Maximum number of visitors to broadcast, as 8-byte hashes.
BROADCAST_VISITORS = 2_000_000


def count_quarterly_visitors(sessions: DataFrame) -> DataFrame:
    """Count distinct visitors per quarter, territory and channel, alongside the channel mart's summed daily users."""
    dimensions = ["tv_region", "channel"]
    # A visitor has at most one row per channel-mart row here. Partitioning by visitor lets all four
    # groupings count distinct users without the extra shuffle that grouping sets would need.
    visitor_days = summarise(
        sessions, ["dt", *dimensions, "user_pseudo_id"], ["sessions"]
    ).repartition("user_pseudo_id")
    for dimension in dimensions:
        visitor_days = visitor_days.withColumn(
            dimension, F.explode(F.array(dimension, F.lit(ALL)))
        )
    quarterly = visitor_days.groupBy(
        truncate_date("quarter", "dt").alias("quarter"), *dimensions
    ).agg(
        F.sum("sessions").alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count("user_pseudo_id").alias("summed_daily_users"),
    )
    return quarterly.withColumn("overcount", safe_divide("summed_daily_users", "users"))


def count_rolling_visitors(
    sessions: DataFrame, window_lengths: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct visitors per territory and date over trailing windows of `window_lengths` days.

    Each visit emits +1 on its date and -1 when it leaves the window or the visitor returns, whichever
    comes first. The count is the running sum of these deltas, which avoids duplicating each visit
    for every day of a window.
    """
    visits = sessions.select("tv_region", "user_pseudo_id", "dt").distinct()
    # A visitor has at most one row per day here, so even a bot's window partition is small.
    next_visit_date = F.lead("dt").over(
        Window.partitionBy("tv_region", "user_pseudo_id").orderBy("dt")
    )
    count_cols = {length: f"users_{length}d" for length in window_lengths}
    weight = F.col("user_pseudo_id").isNotNull().cast("int")

    def build_delta(day: Column, changes: dict[int, Column]) -> Column:
        return F.struct(
            day.alias("date"),
            *(
                changes.get(length, F.lit(0)).alias(count_cols[length])
                for length in window_lengths
            ),
        )

    increment = build_delta(F.col("dt"), dict.fromkeys(window_lengths, weight))
    decrements = [
        build_delta(F.least(F.date_add("dt", length), "following"), {length: -weight})
        for length in window_lengths
    ]
    deltas = visits.withColumn("following", next_visit_date).select(
        "tv_region", "dt", F.inline(F.array(increment, *decrements))
    )
    daily_deltas = materialize(
        deltas.groupBy("tv_region", "date").agg(
            F.max("dt").alias("visited_on"),
            *(F.sum(name).alias(name) for name in count_cols.values()),
        )
    )
    territories = daily_deltas.select("tv_region").distinct()
    gap_filled = fill_calendar(
        daily_deltas,
        territories,
        span(daily_deltas, "visited_on"),
        list(count_cols.values()),
    )
    running_window = Window.partitionBy("tv_region").orderBy("date")
    return gap_filled.withColumns(
        {name: F.sum(name).over(running_window) for name in count_cols.values()}
    )


def find_heavy_visitors(
    events: DataFrame, min_daily_events: int = 50, share_threshold: float = 0.01
) -> DataFrame:
    """Return visitors with at least `min_daily_events` events on one day or more than `share_threshold` of all events."""
    per_visitor = (
        events.groupBy("user_pseudo_id", "dt")
        .count()
        .groupBy("user_pseudo_id")
        .agg(
            F.sum("count").alias("n_events"),
            F.count("*").alias("active_days"),
            F.max("count").alias("peak_day_events"),
        )
    )
    # Events with a null visitor id form their own group, so the total needs no second scan of the export.
    with scratch(events.sparkSession, "visitor-activity") as stage_temp:
        activity = stage_temp(per_visitor)
        event_share = safe_divide(
            "n_events", F.lit(activity.agg(total("n_events")).first()[0])
        ).alias("event_share")
        known_visitors = filter_known_visitors(activity).select(
            "user_pseudo_id", "n_events", event_share, "active_days", "peak_day_events"
        )
        is_heavy = (F.col("peak_day_events") >= min_daily_events) | (
            F.col("event_share") > share_threshold
        )
        return stage(known_visitors.filter(is_heavy), "heavy-visitors")


def profile_heavy_visitors(
    events: DataFrame,
    territory_map: DataFrame,
    broadcast_limit: int = BROADCAST_VISITORS,
) -> DataFrame:
    """Enrich the result of `find_heavy_visitors` with each visitor's sessions, transactions and main territory.

    With at most `broadcast_limit` heavy visitors, a broadcast semi join filters events during the scan.
    Otherwise all events are aggregated first, so that raw events are never shuffled by visitor.
    """
    heavy_visitors = find_heavy_visitors(events)
    if heavy_visitors.count() <= broadcast_limit:
        visitor_hash = F.xxhash64("user_pseudo_id")
        hashes = F.broadcast(heavy_visitors.select(visitor_hash.alias("suspect")))
        events = events.join(hashes, visitor_hash == F.col("suspect"), "left_semi")

    measure_names = ["sessions", "transactions"]
    per_territory = summarise(
        build_labelled_sessions(events, territory_map),
        ["user_pseudo_id", "tv_region"],
        measure_names,
    )
    profiles = per_territory.groupBy("user_pseudo_id").agg(
        *(total(name).alias(name) for name in measure_names),
        F.min_by("tv_region", F.struct(-F.col("sessions"), "tv_region")).alias(
            "main_tv_region"
        ),
    )
    return heavy_visitors.join(profiles, "user_pseudo_id", "left").fillna(
        0, measure_names
    )
