"""Synthetic controls: a weighted combination of control territories that matches the test arm before a flight."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlift.operators.flights import (
    BASELINE,
    CONTROL,
    TEST,
    build_arm_phases,
    join_to_phases,
)
from regionlift.operators.measures import sum_additive_measure

# Pickle this module by value, so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESULT_SCHEMA = """
    flight_id bigint, tv_region string, weight double, control_flight bigint, test_flight bigint,
    squared_error double, incremental double
"""
_TOLERANCE = 1e-10


def fit_control_weights(daily: DataFrame, flights: DataFrame) -> DataFrame:
    """Return each flight's control territory weights and its incremental sessions over the synthetic control.

    Flights are fitted in parallel. Regardless of traffic volume, each fit uses one row per territory and
    baseline day, plus one row per territory for the whole flight.
    """
    baseline_days = F.when(
        F.col("phase") == BASELINE,
        F.sequence(F.lit(1), F.datediff("start_date", "first_day")),
    )
    periods = build_arm_phases(flights).withColumn(
        "days_ahead", F.explode(baseline_days.otherwise(F.lit([0])))
    )
    baseline_date = F.when(
        F.col("days_ahead") > 0, F.date_sub("start_date", "days_ahead")
    )
    periods = periods.withColumns(
        {bound: F.coalesce(baseline_date, bound) for bound in ("first_day", "last_day")}
    )
    grouped = join_to_phases(periods, daily).groupBy(
        "flight_id", "arm", "tv_region", "days_ahead"
    )
    return (
        grouped.agg(sum_additive_measure("sessions").alias("sessions"))
        .groupBy("flight_id")
        .applyInPandas(_fit_flight, _RESULT_SCHEMA)
    )


def _fit_flight(rows: pd.DataFrame) -> pd.DataFrame:
    controls = rows[rows["arm"] == CONTROL].pivot(
        index="days_ahead", columns="tv_region", values="sessions"
    )
    test = rows[rows["arm"] == TEST].groupby("days_ahead")["sessions"].sum()
    control_flight = controls.loc[0].to_numpy()
    test_flight = test.loc[0]
    matrix = controls.drop(0).to_numpy(float)
    target = test.drop(0).to_numpy(float)

    weights = nonnegative_least_squares(matrix, target)
    return pd.DataFrame(
        {
            "flight_id": rows["flight_id"].iloc[0],
            "tv_region": controls.columns,
            "weight": weights,
            "control_flight": control_flight,
            "test_flight": test_flight,
            "squared_error": np.square(target - matrix @ weights).sum(),
            "incremental": test_flight - weights @ control_flight,
        }
    )


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the weights >= 0 that minimise `||matrix @ weights - target||` using the Lawson-Hanson method.

    Columns are added one at a time while any can reduce the error, so an all-zero column keeps weight 0.
    """
    column_norms = np.maximum(np.linalg.norm(matrix, axis=0), _TOLERANCE)
    weights = np.zeros(matrix.shape[1])
    error = np.linalg.norm(target)
    while True:
        neg_gradient = np.where(
            weights > 0, 0, matrix.T @ (target - matrix @ weights) / column_norms
        )
        if neg_gradient.max() <= _TOLERANCE * error:
            return weights
        passive_set = weights > 0
        passive_set[neg_gradient.argmax()] = True
        new_weights = _solve_passive_set(passive_set, matrix, target, weights)
        new_error = np.linalg.norm(target - matrix @ new_weights)
        if new_error >= error:
            return weights
        weights, error = new_weights, new_error


def _solve_passive_set(
    passive_set: np.ndarray, matrix: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Step towards the unconstrained solution on the passive set, dropping columns whose weight reaches 0."""
    while True:
        solution = np.zeros_like(weights)
        solution[passive_set] = np.linalg.lstsq(
            matrix[:, passive_set], target, rcond=None
        )[0]
        negative_indices = np.flatnonzero(solution < 0)
        if negative_indices.size == 0:
            return solution
        step_sizes = weights[negative_indices] / (
            weights[negative_indices] - solution[negative_indices]
        )
        weights = np.maximum(weights + step_sizes.min() * (solution - weights), 0)
        weights[negative_indices[step_sizes.argmin()]] = 0
        passive_set = weights > 0
