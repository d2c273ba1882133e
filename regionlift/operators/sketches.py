"""Visitor summaries: theta sketches that, unlike daily user counts, support union and intersection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlift.functions.dates import Period, buckets
from regionlift.functions.numbers import total
from regionlift.operators.flights import (
    CONTROL,
    TEST,
    build_arm_phases,
    join_to_phases,
    in_arm,
)
from regionlift.operators.marts import Mart
from regionlift.operators.measures import ALL

# A sketch retains up to 2^14 hashes (128 KB). It is exact up to that many visitors and has a standard
# error of 0.8% above that.
LOG_SKETCH_SIZE = 14


class SketchMart(Mart):
    """A mart that stores a `visitors` theta sketch alongside each row's exact measures."""

    @property
    def schema(self) -> str:
        return f"{super().schema}, visitors binary"

    def aggregates(self) -> list[Column]:
        # Sketches ignore empty strings, so hash the ids to integers first.
        visitor_hash = F.when(
            F.col("user_pseudo_id").isNotNull(), F.xxhash64("user_pseudo_id")
        )
        return [
            *super().aggregates(),
            F.theta_sketch_agg(visitor_hash, LOG_SKETCH_SIZE).alias("visitors"),
        ]


VISITOR_SUMMARIES = SketchMart(
    "visitor_summaries", ("tv_region",), ("sessions",), ("tv_region",), bookkeeping=()
)


def estimate_visitors_in_period(summaries: DataFrame, period: Period) -> DataFrame:
    """Return session counts and estimated distinct visitors for `period`, per territory and overall."""
    return _merge_summaries(summaries.filter(period.holds("date")), [])


def estimate_visitors_by_grain(
    summaries: DataFrame, grains: Sequence[str] = ("week", "month", "quarter")
) -> DataFrame:
    """Return session counts and estimated distinct visitors for each time bucket, per territory and overall."""
    return _merge_summaries(
        summaries.select("*", buckets("date", grains)), ["grain", "bucket"]
    )


def estimate_flight_reach(summaries: DataFrame, flights: DataFrame) -> DataFrame:
    """Return each valid flight's sessions and estimated visitors per arm, and the visitor overlap between arms."""
    flight_summaries = join_to_phases(build_arm_phases(flights, before=0), summaries)
    arm_totals = flight_summaries.groupBy("flight_id").agg(
        *(
            total(F.when(in_arm(arm), F.col("sessions"))).alias(f"{arm}_sessions")
            for arm in (TEST, CONTROL)
        ),
        *(
            _union_sketches(F.when(in_arm(arm), F.col("visitors"))).alias(arm)
            for arm in (TEST, CONTROL)
        ),
    )
    test_users = _estimate_distinct(F.col(TEST))
    control_users = _estimate_distinct(F.col(CONTROL))
    return arm_totals.select(
        "flight_id",
        "test_sessions",
        "control_sessions",
        test_users.alias("test_users"),
        control_users.alias("control_users"),
        F.least(
            _estimate_distinct(F.theta_intersection(TEST, CONTROL)),
            test_users,
            control_users,
        ).alias("shared_users"),
    )


def _merge_summaries(summaries: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    exploded = summaries.withColumn(
        "tv_region", F.explode(F.array("tv_region", F.lit(ALL)))
    )
    return exploded.groupBy(*group_keys, "tv_region").agg(
        total("sessions").alias("sessions"),
        _estimate_distinct(_union_sketches(F.col("visitors"))).alias("approx_users"),
    )


def _union_sketches(sketch: Column) -> Column:
    return F.theta_union_agg(sketch, LOG_SKETCH_SIZE)


def _estimate_distinct(sketch: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0))
