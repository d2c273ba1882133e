"""Airtime spend and return on spend per flight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlift.functions.numbers import (
    AMOUNT_TYPE,
    format_output,
    safe_divide,
    rounded_total,
    total,
)
from regionlift.operators.flights import (
    BASELINE,
    CONTROL,
    FLIGHT,
    TEST,
    in_arm,
    valid_flights,
)
from regionlift.operators.measures import ALL, sum_additive_measure
from regionlift.reports.campaigns import arm_traffic

_FIGURES = ("sessions", "revenue")
_KEY = ["flight_id", "tv_region"]


def return_on_spend(
    daily: DataFrame, flights: DataFrame, invoice_lines: DataFrame
) -> DataFrame:
    """Return spend, incremental volume and their ratio per valid flight, by test territory and for the whole arm.

    Each territory is compared with the whole control arm. The ratios are null unless spend is positive.
    """
    joined = _incremental_totals(daily, flights).join(
        _aggregate_spend(flights, invoice_lines), _KEY, "left"
    )
    positive_spend = F.when(F.col("spend") > 0, F.col("spend"))
    return format_output(
        joined.fillna(0, ["spend", "impacts", "unmatched_spend"]),
        *_KEY,
        "spend",
        "impacts",
        F.when(F.col("tv_region") == ALL, F.col("unmatched_spend")).alias(
            "unmatched_spend"
        ),
        *(f"incremental_{name}" for name in _FIGURES),
        *(
            safe_divide(f"incremental_{name}", positive_spend).alias(
                f"{name}_per_pound"
            )
            for name in _FIGURES
        ),
    )


def _incremental_totals(daily: DataFrame, flights: DataFrame) -> DataFrame:
    traffic = arm_traffic(daily, flights).join(
        valid_flights(flights).select("flight_id", "test_arm"), "flight_id"
    )
    target_regions = F.array_append(
        F.when(in_arm(TEST), F.array("tv_region")).otherwise(F.col("test_arm")), ALL
    )

    def compute_incremental(name: str) -> Column:
        def sum_cell(arm: str, phase: str) -> Column:
            return sum_additive_measure(name, in_arm(arm, phase)).cast("double")

        expected = safe_divide(
            sum_cell(TEST, BASELINE) * sum_cell(CONTROL, FLIGHT),
            sum_cell(CONTROL, BASELINE),
        )
        return (sum_cell(TEST, FLIGHT) - expected).alias(f"incremental_{name}")

    return (
        traffic.withColumn("tv_region", F.explode(target_regions))
        .groupBy(*_KEY)
        .agg(*map(compute_incremental, _FIGURES))
    )


def _aggregate_spend(flights: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Sum invoice lines within their flight's test territories and dates, reporting the rest as `unmatched_spend`."""
    in_flight_period = F.col("date").between(F.col("start_date"), F.col("end_date"))
    match_condition = (
        F.array_contains("test_arm", F.col("tv_region")) & in_flight_period
    ).eqNullSafe(True)
    lines = invoice_lines.join(valid_flights(flights), "flight_id").withColumn(
        "counted", match_condition
    )
    is_matched = F.col("counted")
    amount = F.col("spend").cast(AMOUNT_TYPE)
    target_regions = F.array_compact(
        F.array(F.when(is_matched, F.col("tv_region")), F.lit(ALL))
    )
    return (
        lines.withColumn("tv_region", F.explode(target_regions))
        .groupBy(*_KEY)
        .agg(
            rounded_total(F.when(is_matched, amount)).alias("spend"),
            total(F.when(is_matched, F.col("impacts"))).alias("impacts"),
            rounded_total(F.when(~is_matched, amount)).alias("unmatched_spend"),
        )
    )
