"""Queries for each pipeline stage, from the nested export to the two marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regionlift.dataset import Dataset
from regionlift.functions.dates import Period
from regionlift.functions.numbers import format_output
from regionlift.operators.events import SESSION_INPUT_COLUMNS
from regionlift.operators.marts import CHANNEL_MART, LOCATION_MART
from regionlift.operators.sessions import (
    LOCATION,
    SESSION_FIGURES,
    SESSION_KEY,
    first_touches,
    roll_up,
)
from regionlift.operators.territories import with_territory_and_point


def event_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened events with only the columns needed for sessionisation."""
    return Dataset(spark, data_dir).events().select(*SESSION_INPUT_COLUMNS)


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events to one row per day and session, with location, engagement, first-visit flag and purchases."""
    sessions = roll_up(Dataset(spark, data_dir).events())
    return format_output(
        sessions,
        *SESSION_KEY,
        "user_pseudo_id",
        *LOCATION,
        *SESSION_FIGURES,
        "n_events",
    )


def first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's first-touch traffic source, medium and ad click ID."""
    return first_touches(Dataset(spark, data_dir).events())


def territory_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session to its TV territory and coordinates, retaining unmapped and international traffic."""
    data = Dataset(spark, data_dir)
    enriched_sessions = with_territory_and_point(
        roll_up(data.events()), data.territory_map()
    )
    return enriched_sessions.select(*SESSION_KEY, *LOCATION, "tv_region", "lat", "lng")


def channel_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's marketing channel."""
    return (
        Dataset(spark, data_dir)
        .sessions(territories=False)
        .select(*SESSION_KEY, "channel")
    )


def geo_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Return the location mart: metrics by day, country, region, city and territory."""
    return Dataset(spark, data_dir, warehouse, period).mart(LOCATION_MART)


def geo_channel_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Return the channel mart: metrics by day, territory and marketing channel."""
    return Dataset(spark, data_dir, warehouse, period).mart(CHANNEL_MART)
