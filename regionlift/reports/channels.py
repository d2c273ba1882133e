"""Traffic source reports: channel mix, TV halo effect and source/medium tag audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionlift.functions.dates import Period, truncate_date, get_week_start
from regionlift.functions.numbers import format_output, safe_divide
from regionlift.operators.calendar import fill_calendar, span
from regionlift.operators.channels import HALO_CHANNELS, with_rulebook_channel
from regionlift.operators.measures import aggregate_traffic_measure, summarise
from regionlift.operators.shares import with_group_totals, with_shares
from regionlift.operators.territories import filter_home_country
from regionlift.runtime import materialize


def weekly_mix(
    sessions: DataFrame, metrics: Sequence[str] = ("sessions", "revenue")
) -> DataFrame:
    """Return each channel's metrics and share of the total, per week and territory."""
    weekly = summarise(
        sessions,
        [truncate_date("week", "dt").alias("week"), "tv_region", "channel"],
        metrics,
    )
    return format_output(
        with_shares(weekly, Window.partitionBy("week", "tv_region"), metrics)
    )


def weekly_halo_index(
    sessions: DataFrame, baseline: Period, report_period: Period | None = None
) -> DataFrame:
    """Weekly Direct and Organic Search sessions per home territory, where 100 is an average baseline week.

    The weeks are those of `shown`, or else all from the first through the last with a home session.
    """
    in_halo = F.col("channel").isin(*HALO_CHANNELS)
    in_period = F.lit(True) if report_period is None else report_period.holds("dt")
    weekly = materialize(
        filter_home_country(sessions)
        .groupBy("tv_region", truncate_date("week", "dt").alias("week"))
        .agg(
            aggregate_traffic_measure(sessions, "sessions", in_halo & in_period).alias(
                "halo_sessions"
            ),
            aggregate_traffic_measure(
                sessions, "sessions", in_halo & baseline.holds("dt")
            ).alias("in_baseline"),
        )
    )
    baseline_means = weekly.groupBy("tv_region").agg(
        (F.sum("in_baseline") / (baseline.days / 7)).alias("baseline_mean")
    )
    weeks = (
        span(weekly, "week")
        if report_period is None
        else Period(get_week_start(report_period.start), report_period.end)
    )
    return fill_calendar(
        weekly, baseline_means, weeks, ["halo_sessions"], "week", 7
    ).select(
        "tv_region",
        "week",
        "halo_sessions",
        "baseline_mean",
        (100 * safe_divide("halo_sessions", "baseline_mean")).alias("halo_index"),
    )


def tag_audit(sessions: DataFrame) -> DataFrame:
    """List each channel's raw source and medium tags with their share of the channel's sessions."""
    group_cols = [
        "src",
        "med",
        F.col("gclid").isNotNull().alias("has_gclid"),
        "channel",
    ]
    metrics = ["sessions", "transactions", "revenue"]
    per_tag = materialize(summarise(sessions, group_cols, metrics))
    with_totals = with_group_totals(per_tag, ["channel"], {"in_channel": "sessions"})
    share = safe_divide("sessions", "in_channel").alias("channel_share")
    return format_output(
        with_totals, "src", "med", "has_gclid", "channel", *metrics, share
    )


def reclassification(sessions: DataFrame, rulebook: DataFrame) -> DataFrame:
    """Summarise how custom channel rules would reclassify the sessions of each standard channel."""
    reclassified = with_rulebook_channel(
        sessions, rulebook, ["channel", "user_pseudo_id", "transactions", "revenue"]
    )
    return format_output(
        summarise(
            reclassified,
            ["channel", "new_channel"],
            ["sessions", "users", "transactions", "revenue"],
        )
    )
