"""Test reports on small synthetic event sets against hand-calculated values."""

from datetime import date

from regionlift.functions.dates import Period
from regionlift.operators.events import flatten
from regionlift.operators.segments import daily_segment_sessions
from regionlift.reports import campaigns, channels, funnel, spend, territories, trends
from tests.builders import (
    BURFORD,
    DALE,
    BASE_DATE,
    make_city_map,
    offset_date,
    make_event,
    export,
    make_df,
    make_sessions,
    collect_sorted_tuples,
)

MONDAY = offset_date(-1)


def visits(count, **fields):
    return [make_event(sid=sid, **fields) for sid in range(count)]


def make_one_day_flight(spark, day=BASE_DATE):
    return make_df(spark, "flights", [(1, None, day, day, ["A"], ["B"])])


def test_year_on_year_offsets_days_and_weeks_by_52_weeks_and_months_by_12_months(spark):
    rows = [
        *visits(3),
        *visits(2, day=offset_date(-364)),
        *visits(4, day=offset_date(-365)),
    ]
    result_df = trends.year_on_year(make_sessions(spark, rows)).filter(
        "bucket > '2025-01-01'"
    )
    assert collect_sorted_tuples(
        result_df,
        "grain",
        "sessions",
        "prior_bucket",
        "prior_sessions",
        "sessions_growth",
    ) == [
        ("day", 3, date(2024, 6, 11), 2, 0.5),
        ("month", 3, date(2024, 6, 1), 6, -0.5),
        ("week", 3, date(2024, 6, 10), 6, -0.5),
    ]


def test_partial_week_compares_same_number_of_days_and_counts_distinct_users(spark):
    current_rows = [
        make_event(),
        make_event(day=offset_date(1)),
        make_event(day=offset_date(1), user="bo"),
    ]
    prior_rows = [
        make_event(day=offset_date(-364)),
        make_event(day=offset_date(-362), user="outside"),
    ]
    period = Period(BASE_DATE, offset_date(1))
    result_df = trends.compared_series(
        make_sessions(spark, current_rows + prior_rows),
        period,
        period.year_ago(),
        "users",
    )
    assert collect_sorted_tuples(result_df.filter("grain = 'week'")) == [
        ("week", MONDAY, "A", 2, 1, 1.0)
    ]


def test_rates_by_nation_use_totals_and_include_empty_buckets(spark):
    rows = [
        make_event("purchase"),
        *visits(3, user="bo", place=BURFORD),
        make_event(day=offset_date(-1), place=DALE),
    ]
    period = Period(BASE_DATE, offset_date(1))
    report_args = (
        {"previous": period.previous()},
        ["nation"],
        ["day"],
        ["conversion_rate"],
    )
    result_df = trends.compare_metrics_by_dimension(
        make_sessions(spark, rows), period, *report_args
    )
    assert collect_sorted_tuples(
        result_df, "label", "bucket", "value", "prior_value"
    ) == [
        ("North", BASE_DATE, 0.25, None),
        ("North", offset_date(1), None, None),
        ("South", BASE_DATE, None, None),
        ("South", offset_date(1), None, 0.0),
    ]


def test_halo_index_compares_direct_and_organic_sessions_to_baseline_weekly_average(
    spark,
):
    organic = ("google", "organic", None)
    paid = ("google", "cpc", None)
    rows = [
        *visits(4, day=offset_date(-14)),
        *visits(2),
        make_event(user="bo", touch=organic),
        make_event(user="cy", touch=paid),
    ]
    result_df = channels.weekly_halo_index(
        make_sessions(spark, rows), Period(offset_date(-15), offset_date(-2))
    )
    assert [row[2:] for row in sorted(collect_sorted_tuples(result_df))] == [
        (4, 2.0, 200.0),
        (0, 2.0, 0.0),
        (3, 2.0, 150.0),
    ]


def test_household_index_is_higher_for_smaller_territory_with_equal_traffic(spark):
    rows = [
        *visits(2),
        *visits(2, user="bo", place=BURFORD),
        *visits(9, user="cy", place=DALE),
    ]
    households_df = make_df(
        spark, "tv_households", [("A", 1000), ("B", 4000), ("Unknown", 7)]
    )
    result_df = territories.household_index(
        make_sessions(spark, rows), make_city_map(spark), households_df
    )
    index_df = result_df.filter("metric = 'sessions'").selectExpr(
        "tv_region", "per_1k", "round(household_index, 9)"
    )
    assert collect_sorted_tuples(index_df) == [("A", 2.0, 250.0), ("B", 0.5, 62.5)]


def test_dayparts_use_local_time_across_dst_transition(spark):
    standard_date = date(2025, 3, 29)
    dst_date = date(2025, 3, 30)
    half_past_four = 4 * 3600 + 1800
    rows = [
        *visits(2, day=standard_date, at=half_past_four + 3600),
        *visits(
            4, day=standard_date, at=half_past_four + 3600, user="bo", place=BURFORD
        ),
        *visits(7, day=standard_date, at=half_past_four, user="cy"),
        *visits(3, day=dst_date, at=half_past_four),
        *visits(4, day=dst_date, at=half_past_four, user="bo", place=BURFORD),
    ]
    daily_df = daily_segment_sessions(
        flatten(export(spark, rows)), make_city_map(spark)
    )
    result_df = campaigns.uplift_by_segment(
        daily_df, make_one_day_flight(spark, dst_date)
    ).filter("dimension = 'daypart'")
    expected = [("daytime", 7, 0, None), ("early peak", 2, 3, 0.5)]
    assert (
        collect_sorted_tuples(
            result_df, "segment", "test_base", "test_flight", "uplift"
        )
        == expected
    )


def test_funnel_requires_steps_in_order(spark):
    step_times_by_user = {
        "at once": [0, 0, 0, 0],
        "cart first": [5, 1, 6, 7],
        "bought early": [0, 1, 3, 2],
        "untimed": [None] * 4,
    }
    rows = [
        make_event(step, user=user, at=event_time)
        for user, step_times in step_times_by_user.items()
        for step, event_time in zip(funnel.STEPS, step_times)
    ]
    result_df = funnel.by_territory(
        flatten(export(spark, rows * 2)),
        make_city_map(spark),
        make_one_day_flight(spark),
    )
    expected = [(0, 4, None), (1, 3, 0.75), (2, 2, 2 / 3), (3, 2, 1.0), (4, 1, 0.5)]
    assert collect_sorted_tuples(result_df) == [("A", True, *step) for step in expected]


def test_return_on_spend_counts_only_invoice_lines_matching_flight_territories_and_dates(
    spark,
):
    traffic_rows = [
        (offset_date(-1), "A", 10, 20),
        (offset_date(-1), "B", 10, 20),
        (BASE_DATE, "A", 30, 90),
        (BASE_DATE, "B", 20, 40),
    ]
    daily_df = make_df(
        spark,
        "date date, tv_region string, sessions bigint, revenue bigint",
        traffic_rows,
    )
    matched_lines = [
        (1, "A", BASE_DATE, 6.0, 100),
        (1, "A", BASE_DATE, -1.0, None),
        (1, "A", BASE_DATE, None, 1),
    ]
    unmatched_lines = [
        (1, "B", BASE_DATE, 2.0, 5),
        (1, "A", None, 0.005, 5),
        (1, "a", BASE_DATE, 1.0, 5),
        (None, "A", BASE_DATE, 50.0, 5),
    ]
    spend_df = make_df(
        spark,
        "flight_spend",
        [
            (line_id, *line)
            for line_id, line in enumerate(matched_lines + unmatched_lines)
        ],
    )
    assert collect_sorted_tuples(
        spend.return_on_spend(daily_df, make_one_day_flight(spark), spend_df)
    ) == [
        (1, "(all)", 5.0, 101, 3.01, 10.0, 50.0, 2.0, 10.0),
        (1, "A", 5.0, 101, None, 10.0, 50.0, 2.0, 10.0),
    ]
