"""Compare sketch-based estimates with exact counts."""

import pytest
from pyspark.sql import functions as F

from regionlift.operators.sketches import VISITOR_SUMMARIES, estimate_flight_reach
from regionlift.queries import campaigns, jobs, markets
from tests.builders import BASE_DATE, offset_date, make_df
from tests.comparing import fetch_sql_rows


def test_approx_period_users_is_exact_at_low_cardinality(spark, data_dir):
    exact_sql = """
        SELECT grain, date_trunc(grain, dt)::DATE, scope, count(session_id), count(DISTINCT user_pseudo_id)
        FROM (SELECT *, unnest([tv_region, '(all)']) AS scope FROM labelled),
            (VALUES ('week'), ('month'), ('quarter')) grains(grain)
        GROUP BY ALL
    """
    estimates = jobs.approx_period_users(spark, data_dir).collect()
    assert sorted(map(tuple, estimates)) == sorted(
        tuple(row.values()) for row in fetch_sql_rows(exact_sql, data_dir)
    )


def test_approx_flight_reach_is_exact_at_low_cardinality(spark, data_dir):
    exact_sql = """
        SELECT flight_id, sum(test), sum(control), count(*) FILTER (test > 0), count(*) FILTER (control > 0),
            count(*) FILTER (test > 0 AND control > 0)
        FROM (
            SELECT flight_id, user_pseudo_id,
                count(session_id) FILTER (arm = 'test') AS test, count(session_id) FILTER (arm = 'control') AS control
            FROM members m LEFT JOIN labelled l ON l.tv_region = m.tv_region AND dt BETWEEN start_date AND end_date
            GROUP BY ALL
        )
        GROUP BY flight_id
    """
    estimates = campaigns.approx_flight_reach(spark, data_dir).collect()
    assert sorted(map(tuple, estimates)) == sorted(
        tuple(row.values()) for row in fetch_sql_rows(exact_sql, data_dir)
    )


def test_visitor_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    def make_visits(start_id, end_id, day, territory):
        visitor_id = F.col("id").cast("string")
        columns = {
            "dt": F.lit(day),
            "tv_region": F.lit(territory),
            "session_id": visitor_id,
            "user_pseudo_id": visitor_id,
        }
        return spark.range(start_id, end_id).withColumns(columns)

    test_arm_df = make_visits(0, 200_000, BASE_DATE, "A").union(
        make_visits(100_000, 300_000, offset_date(1), "A")
    )
    sketches_df = VISITOR_SUMMARIES.build(
        test_arm_df.union(make_visits(240_000, 400_000, BASE_DATE, "B"))
    )
    assert sketches_df.agg(F.max(F.length("visitors"))).first()[0] < 300_000

    (reach,) = estimate_flight_reach(
        sketches_df,
        make_df(spark, "flights", [(1, None, BASE_DATE, offset_date(1), ["A"], ["B"])]),
    ).collect()
    assert (reach.test_sessions, reach.control_sessions) == (400_000, 160_000)
    assert (reach.test_users, reach.control_users) == pytest.approx(
        (300_000, 160_000), rel=0.03
    )
    assert reach.shared_users == pytest.approx(60_000, abs=0.01 * 400_000)


def test_order_value_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    orders_sql = """
        SELECT tv_region, scope, list(purchase_revenue) AS amounts
        FROM (SELECT dt, session_id, tv_region, unnest([channel, '(all)']) AS scope FROM labelled) l
        JOIN flat_events e ON e.dt = l.dt AND e.session_id IS NOT DISTINCT FROM l.session_id
        WHERE is_purchase AND sid IS NOT NULL AND purchase_revenue IS NOT NULL
        GROUP BY ALL
    """
    amounts_by_group = {
        (row["tv_region"], row["scope"]): row["amounts"]
        for row in fetch_sql_rows(orders_sql, data_dir)
    }
    estimates = markets.approx_order_value_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(amounts)) for key, amounts in amounts_by_group.items()
    )
    for row in estimates:
        amounts = amounts_by_group[row[:2]]
        for quantile, value in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert value in amounts
            assert (
                sum(amount < value for amount in amounts) / len(amounts)
                <= quantile + 0.001
            )
            assert (
                sum(amount <= value for amount in amounts) / len(amounts)
                >= quantile - 0.001
            )
