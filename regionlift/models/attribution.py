"""Markov chain attribution: credit purchases to channels according to their removal effects."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from regionlift.operators.channels import CHANNELS
from regionlift.operators.ordering import with_global_position
from regionlift.operators.sessions import filter_known_visitors

_RESULT_SCHEMA = pa.schema(
    {
        "channel": pa.string(),
        "paths": pa.int64(),
        "last_touch_buys": pa.int64(),
        "removal_effect": pa.float64(),
        "credited_buys": pa.float64(),
    }
)


def removal_effects(
    sessions: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Compute the share of purchases lost by removing each channel, and attribute purchases proportionally.

    A path is a visitor's sequence of sessions ending in a purchase or their last session. Transitions across all
    paths define a Markov chain whose states are the channels, so only one row per channel is collected.
    """
    counts = _count_transitions(sessions, channels).collect()
    total_purchases = sum(row.buys for row in counts)
    effects = (
        _compute_removal_effects(counts).tolist()
        if total_purchases
        else [None] * len(counts)
    )
    rows = [
        (
            row.channel,
            row.paths,
            row.buys,
            effect,
            total_purchases * effect / sum(effects) if total_purchases else None,
        )
        for row, effect in zip(counts, effects)
    ]
    result = pa.Table.from_pylist(
        [dict(zip(_RESULT_SCHEMA.names, row)) for row in rows], _RESULT_SCHEMA
    )
    return sessions.sparkSession.createDataFrame(result)


def _count_transitions(sessions: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Count each channel's sessions, purchases, paths, and inbound transitions from the start and each channel."""
    visitor_id = F.col("user_pseudo_id")
    has_purchase = (F.col("transactions") > 0).cast("int").alias("bought")
    visits = filter_known_visitors(sessions).select(
        visitor_id, "dt", "sid", "channel", has_purchase
    )
    ordered = with_global_position(
        visits,
        ["user_pseudo_id", "dt", "sid"],
        sums=["bought"],
        lags=["user_pseudo_id", "channel", "bought"],
    )
    is_same_path = (F.col("previous_user_pseudo_id") == visitor_id) & (
        F.col("previous_bought") == 0
    )
    transitions = ordered.withColumn(
        "origin", F.when(is_same_path, F.col("previous_channel"))
    )
    prior_purchases = F.col("bought_so_far") - F.col("bought")
    inbound_counts = [
        expr
        for channel in channels
        for expr in (F.lit(channel), F.count_if(F.col("origin") == channel))
    ]
    return transitions.groupBy("channel").agg(
        F.count("*").alias("visits"),
        F.sum("bought").alias("buys"),
        F.count_distinct(visitor_id, prior_purchases).alias("paths"),
        F.count_if(F.col("origin").isNull()).alias("starts"),
        F.create_map(*inbound_counts).alias("arrivals"),
    )


def _compute_removal_effects(counts: Sequence[Row]) -> np.ndarray:
    """Compute removal effects in closed form: removing a channel loses exactly the converting paths through it."""
    visits = np.array([row.visits for row in counts], dtype=float)
    starts = np.array([row.starts for row in counts], dtype=float)
    transition_matrix = (
        np.array(
            [
                [target.arrivals[origin.channel] for target in counts]
                for origin in counts
            ]
        )
        / visits[:, None]
    )

    expected_visits = np.linalg.inv(np.eye(len(counts)) - transition_matrix)
    conversion_probs = expected_visits @ (
        np.array([row.buys for row in counts]) / visits
    )
    paths_through_channel = starts @ expected_visits / expected_visits.diagonal()
    return np.clip(
        paths_through_channel * conversion_probs / (starts @ conversion_probs), 0, 1
    )
