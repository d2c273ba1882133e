"""Tests for campaign uplift and significance reports on synthetic traffic with a known uplift."""

from datetime import date

import pytest

from regionlift.functions.dates import Period
from regionlift.operators.flights import (
    get_on_air_territories,
    get_required_period,
    with_on_air,
)
from regionlift.reports import campaigns, significance
from tests.builders import (
    ASHFORD,
    BURFORD,
    DAILY_SESSIONS_SCHEMA,
    BASE_DATE,
    offset_date,
    make_event,
    make_df,
    make_sessions,
    collect_sorted_tuples,
)

HISTORY_PERIOD = Period(offset_date(-70), offset_date(20))


@pytest.fixture
def flights(spark):
    """Return a one-week flight with test territory A and control territories B and C."""
    return make_df(
        spark,
        "flights",
        [(1, "June", BASE_DATE, offset_date(6), ["A", "A", None], ["B", "C"])],
    )


@pytest.fixture
def daily(spark):
    """Return daily sessions that double market-wide from `BASE_DATE`; A gains a further 50% on air and 20% the week after."""

    def get_session_count(offset, territory):
        lift = {0: 1.5, 1: 1.2}.get(offset // 7, 1) if territory == "A" else 1
        return round(
            {"A": 10, "B": 30, "C": 20}[territory] * (2 if offset >= 0 else 1) * lift
        )

    rows = [
        (offset_date(offset), territory, get_session_count(offset, territory))
        for offset in range(-70, 21)
        for territory in "ABC"
    ]
    return make_df(spark, DAILY_SESSIONS_SCHEMA, rows)


def test_uplift_controls_for_market_wide_trend(daily, flights):
    uplift_df = campaigns.uplift(daily, flights, ["sessions"])
    assert collect_sorted_tuples(uplift_df) == [
        (1, "sessions", 280, 1400, 210, 700, 140, 70, 0.5)
    ]


def test_uplift_rejects_non_additive_measure(daily, flights):
    with pytest.raises(ValueError, match="add up"):
        campaigns.uplift(daily, flights, ["users"])


def test_carryover_declines_and_flags_incomplete_windows(daily, flights):
    rows = (
        campaigns.carryover(daily, flights, HISTORY_PERIOD, ["sessions"])
        .orderBy("days_after")
        .collect()
    )
    assert [(row.incremental, row.uplift, row.complete) for row in rows] == [
        (28, pytest.approx(0.2), True),
        (28, pytest.approx(0.1), True),
        (28, pytest.approx(0.1), False),
    ]


def test_placebo_ranks_true_effect_highest_and_counts_ties_in_p_value(
    spark, daily, flights
):
    no_effect_flight_df = make_df(
        spark,
        "flights",
        [(2, None, offset_date(-20), offset_date(-10), ["A"], ["B", "C"])],
    )
    placebo_df = significance.placebo_test(daily, flights.union(no_effect_flight_df))
    assert collect_sorted_tuples(placebo_df) == [
        (1, 0.5, 3, 1, 1 / 3),
        (2, 0.0, 3, 3, 1.0),
    ]


def test_backtest_uses_only_pre_flight_weeks_within_history(daily, flights):
    assert collect_sorted_tuples(
        significance.backtest(daily, flights, HISTORY_PERIOD)
    ) == [(1, 6, 0.0, 0.0, 0.0)]


def test_single_visitor_uplift_is_not_significant_and_is_zero_when_excluded(
    spark, flights
):
    rows = [
        make_event(day=day, user=f"{location[2]} {i}", place=location)
        for day in (offset_date(-1), BASE_DATE)
        for location in (ASHFORD, BURFORD)
        for i in range(10)
    ]
    sessions_df = make_sessions(
        spark, rows + [make_event(user="robot", sid=i) for i in range(30)]
    )

    (interval,) = significance.uplift_interval(sessions_df, flights).collect()
    assert (interval.users, interval.uplift) == (21, 3.0)
    assert interval.uplift_low < 0

    bots_df = make_df(spark, "user_pseudo_id string", [("robot",)])
    comparison_df = significance.uplift_excluding_visitors(
        sessions_df, flights, bots_df
    )
    assert collect_sorted_tuples(comparison_df, "traffic", "uplift") == [
        ("all", 3.0),
        ("ordinary", 0.0),
    ]


def test_open_ended_flight_processes_only_dates_with_traffic(spark, daily):
    open_ended_df = make_df(
        spark, "flights", [(1, None, BASE_DATE, date.max, ["A"], ["B", "C"])]
    )
    bounded_df = make_df(
        spark, "flights", [(1, None, BASE_DATE, HISTORY_PERIOD.end, ["A"], ["B", "C"])]
    )
    assert campaigns.arm_traffic(daily, open_ended_df, after=28).count() == 3 * (
        28 + 21 + 1
    )
    uplift_results = [
        collect_sorted_tuples(campaigns.uplift(daily, flight_df, ["sessions"]))
        for flight_df in (open_ended_df, bounded_df)
    ]
    assert uplift_results[0] == uplift_results[1]
    assert with_on_air(daily, open_ended_df).filter("on_air").count() == 21
    assert collect_sorted_tuples(get_on_air_territories(open_ended_df, 28)) == [
        (1, "A")
    ]
    assert get_required_period(open_ended_df, 28) == Period(offset_date(-28), date.max)
