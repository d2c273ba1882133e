"""Traffic segments used in TV planning: daypart, device, and new or returning visitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlift.operators.events import NOT_SET
from regionlift.operators.sessions import filter_known_visitors, roll_up
from regionlift.operators.territories import with_territory

HOME_TIME_ZONE = "Europe/London"
# The dayparts in which airtime is sold, keyed by local start hour.
DAYPARTS = {
    0: "night",
    6: "breakfast",
    9: "daytime",
    17: "early peak",
    20: "late peak",
    23: "night",
}


def daily_segment_sessions(
    events: DataFrame, territory_map: DataFrame, time_zone: str = HOME_TIME_ZONE
) -> DataFrame:
    """Count sessions by date, territory, `dimension` and `segment`. Each session counts once per dimension."""
    sessions = roll_up(
        events,
        F.min("event_timestamp").alias("started_at"),
        F.max("device").alias("device"),
    )
    segments = {
        "daypart": _daypart("started_at", time_zone),
        "device": F.col("device"),
        "visitor": F.when(F.col("is_new_user") == 1, "new").otherwise("returning"),
    }
    segment_cols = (
        F.coalesce(segment, F.lit(NOT_SET)).alias(dimension)
        for dimension, segment in segments.items()
    )
    counts = (
        with_territory(filter_known_visitors(sessions), territory_map)
        .groupBy("dt", "tv_region", *segment_cols)
        .count()
    )
    return (
        counts.unpivot(
            ["dt", "tv_region", "count"], list(segments), "dimension", "segment"
        )
        .groupBy(F.col("dt").alias("date"), "tv_region", "dimension", "segment")
        .agg(F.sum("count").alias("sessions"))
    )


def _daypart(micros_col: str, time_zone: str) -> Column:
    utc_timestamp = F.expr(
        f"timestampadd(MICROSECOND, {micros_col}, TIMESTAMP_NTZ '1970-01-01')"
    )
    hour = F.hour(F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_timestamp))
    return F.coalesce(
        *(
            F.when(hour >= start_hour, name)
            for start_hour, name in reversed(DAYPARTS.items())
        )
    )
