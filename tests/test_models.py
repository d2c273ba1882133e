"""Validate fitted models against brute-force reference implementations and held-out data."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from regionlift.functions.dates import Period
from regionlift.models.attribution import removal_effects
from regionlift.models.decay import fit_decay
from regionlift.models.forecast import weekly_forecast
from regionlift.models.propensity import PropensityModel
from regionlift.models.synthetic_control import nonnegative_least_squares
from regionlift.models.territory_suggestions import suggest_territories
from regionlift.queries import campaigns, quality, traffic
from tests.builders import (
    ASHFORD,
    BURFORD,
    CITY_MAP,
    DAILY_SESSIONS_SCHEMA,
    BASE_DATE,
    HOME_COUNTRY,
    make_city_map,
    offset_date,
    make_event,
    make_df,
    make_sessions,
    collect_sorted_tuples,
    write_tables,
)
from tests.comparing import fetch_sql_rows

FEATURES_SCHEMA = """
    channel string, tv_region string, is_new_user int, device string, page_views bigint, item_views bigint, bought int
"""


def daily_sessions(data_dir):
    return Counter(
        {
            (row["tv_region"], row["dt"]): row["sessions"]
            for row in fetch_sql_rows("FROM daily_sessions", data_dir)
        }
    )


def compute_reference_nnls_error(matrix, target):
    """Return the minimum squared error with non-negative weights by searching all column subsets."""
    errors = [target @ target]
    for size in range(1, matrix.shape[1] + 1):
        for columns in itertools.combinations(range(matrix.shape[1]), size):
            weights = np.linalg.lstsq(matrix[:, columns], target, rcond=None)[0]
            if weights.min() >= 0:
                errors.append(np.square(target - matrix[:, columns] @ weights).sum())
    return min(errors)


def compute_conversion_probability(paths, removed_channel=None):
    transitions = Counter(
        transition for path in paths for transition in itertools.pairwise(path)
    )
    outgoing_counts = Counter(source for source, _ in transitions.elements())
    probs = {"Buy": 1.0}
    for _ in range(5000):
        next_probs = defaultdict(float, Buy=1.0)
        for (source, target), count in transitions.items():
            next_probs[source] += (
                0
                if target == removed_channel
                else probs.get(target, 0) * count / outgoing_counts[source]
            )
        probs = next_probs
    return probs["Start"]


def test_removal_effects_match_reference_markov_chain(spark, data_dir):
    sessions = fetch_sql_rows("FROM labelled WHERE session_id IS NOT NULL", data_dir)
    sessions.sort(
        key=lambda session: (session["user_pseudo_id"], session["dt"], session["sid"])
    )
    paths = []
    for _, user_sessions in itertools.groupby(
        sessions, lambda session: session["user_pseudo_id"]
    ):
        channels = []
        for session in user_sessions:
            channels.append(session["channel"])
            if session["transactions"]:
                paths.append(["Start", *channels, "Buy"])
                channels = []
        if channels:
            paths.append(["Start", *channels, "Leave"])

    baseline_prob = compute_conversion_probability(paths)
    converting_paths = [path for path in paths if path[-1] == "Buy"]
    effects = {
        channel: 1 - compute_conversion_probability(paths, channel) / baseline_prob
        for channel in {session["channel"] for session in sessions}
    }
    assert {
        row.channel: row[1:]
        for row in traffic.channel_removal_effects(spark, data_dir).collect()
    } == {
        channel: (
            sum(channel in path for path in paths),
            sum(path[-2] == channel for path in converting_paths),
            pytest.approx(effect),
            pytest.approx(len(converting_paths) * effect / sum(effects.values())),
        )
        for channel, effect in effects.items()
    }


def test_removal_effects_are_null_without_purchases(spark):
    assert collect_sorted_tuples(
        removal_effects(make_sessions(spark, [make_event(), make_event(sid=2)]))
    ) == [("Direct", 1, 0, None, None)]


def test_decay_fit_matches_regression_with_explicit_fixed_effects(spark, data_dir):
    sessions, airings = daily_sessions(data_dir), fetch_sql_rows(
        "FROM airings", data_dir
    )
    territories = [row["tv_region"] for row in fetch_sql_rows("FROM mapped", data_dir)]
    days = Period(
        *fetch_sql_rows("SELECT min(dt), max(dt) FROM flat_events", data_dir)[
            0
        ].values()
    ).dates()
    on_air = {
        (row["tv_region"], day)
        for row in airings
        for day in Period(row["start_date"], row["end_date"]).dates()
    }

    def iter_exposures(decay):
        for territory in territories:
            exposure = 0
            for day in days:
                exposure = 1 if (territory, day) in on_air else decay * exposure
                yield exposure

    y = np.log1p([sessions[key] for key in itertools.product(territories, days)])
    territory_dummies = np.repeat(np.eye(len(territories)), len(days), axis=0)
    day_dummies = np.tile(np.eye(len(days))[:, 1:], (len(territories), 1))
    fits = campaigns.carryover_decay_fit(spark, data_dir).collect()
    assert sorted(fit.decay_percent for fit in fits) == list(range(0, 100, 10))
    for fit in fits:
        design = np.column_stack(
            [
                list(iter_exposures(fit.decay_percent / 100)),
                territory_dummies,
                day_dummies,
            ]
        )
        coefficients = np.linalg.solve(design.T @ design, design.T @ y)
        assert (fit.effect, fit.squared_error) == pytest.approx(
            (coefficients[0], np.square(y - design @ coefficients).sum())
        )
        assert fit.best == (
            fit.squared_error == min(other.squared_error for other in fits)
        )


def test_decay_effect_is_null_when_flight_airs_in_all_territories(spark):
    daily_df = make_df(
        spark, DAILY_SESSIONS_SCHEMA, [(BASE_DATE, "A", 3), (offset_date(2), "B", 9)]
    )
    flights_df = make_df(
        spark,
        "flights",
        [(1, None, offset_date(1), offset_date(2), ["A", "B"], ["Non-UK"])],
    )
    fits_df = fit_decay(
        daily_df,
        make_city_map(spark),
        flights_df,
        Period(BASE_DATE, offset_date(6)),
        [0, 30],
    )
    assert collect_sorted_tuples(fits_df, "decay_percent", "effect", "best") == [
        (0, None, True),
        (30, None, False),
    ]


def test_synthetic_control_minimizes_squared_error(spark, data_dir):
    sessions = daily_sessions(data_dir)
    fitted_rows = campaigns.synthetic_control(spark, data_dir).collect()
    flights = fetch_sql_rows("FROM valid_flights", data_dir)
    assert len(fitted_rows) == sum(len(flight["control_arm"]) for flight in flights)

    def build_session_matrix(territories, period):
        return np.array(
            [
                [sessions[territory, day] for territory in territories]
                for day in period.dates()
            ],
            dtype=float,
        )

    for flight in flights:
        rows = [row for row in fitted_rows if row.flight_id == flight["flight_id"]]
        controls = [row.tv_region for row in rows]
        weights = np.array([row.weight for row in rows])
        flight_period = Period(flight["start_date"], flight["end_date"])
        baseline = Period(
            flight_period.start - timedelta(days=28),
            flight_period.start - timedelta(days=1),
        )
        matrix = build_session_matrix(controls, baseline)
        target = build_session_matrix(flight["test_arm"], baseline).sum(axis=1)
        incremental = (
            build_session_matrix(flight["test_arm"], flight_period).sum()
            - build_session_matrix(controls, flight_period).sum(axis=0) @ weights
        )

        assert sorted(controls) == sorted(flight["control_arm"])
        assert weights.min() >= 0 and not weights[matrix.sum(axis=0) == 0].any()
        assert np.square(target - matrix @ weights).sum() == pytest.approx(
            compute_reference_nnls_error(matrix, target), abs=1e-6
        )
        for row in rows:
            assert row.squared_error == pytest.approx(
                np.square(target - matrix @ weights).sum(), abs=1e-6
            )
            assert row.incremental == pytest.approx(incremental, abs=1e-6)


def test_nnls_handles_collinear_and_zero_columns():
    rng = np.random.default_rng(1)
    for _ in range(100):
        columns = rng.poisson(
            rng.choice([0.2, 3, 1e7]), (rng.integers(2, 12), 4)
        ).astype(float)
        matrix = np.column_stack(
            [columns[:, :3], 2 * columns[:, 0], np.zeros(len(columns))]
        )
        target = columns[:, 3] + rng.choice([0, 1]) * columns[:, 1]
        weights = nonnegative_least_squares(matrix, target)
        assert weights.min() >= 0 and weights[-1] == 0
        assert (
            np.square(target - matrix @ weights).sum()
            <= compute_reference_nnls_error(matrix, target) * (1 + 1e-6) + 1e-6
        )


def test_territory_suggestions_match_brute_force_label_propagation(spark, data_dir):
    visitors = defaultdict(set)
    for row in fetch_sql_rows(
        "SELECT DISTINCT region, city, user_pseudo_id FROM placed", data_dir
    ):
        visitors[row["region"], row["city"]] |= {row["user_pseudo_id"]} - {None}
    labels = {
        (row["region"], row["city"]): row["tv_region"]
        for row in fetch_sql_rows("FROM city_map", data_dir)
    }
    expected = dict.fromkeys(visitors.keys() - labels.keys(), (None,) * 4)
    for iteration in itertools.count(1):
        previous_labels = dict(labels)
        for location in expected.keys() - previous_labels.keys():
            support_by_label = Counter()
            for other_location, label in previous_labels.items():
                support_by_label[label] += len(
                    visitors[location] & visitors[other_location]
                )
            if support_by_label.total():
                labels[location], support = min(
                    support_by_label.items(), key=lambda item: (-item[1], item[0])
                )
                expected[location] = (
                    labels[location],
                    iteration,
                    support,
                    support / support_by_label.total(),
                )
        if labels == previous_labels:
            break
    assert {
        row[:2]: row[2:]
        for row in quality.territory_suggestions(spark, data_dir).collect()
    } == expected


def test_label_propagates_along_long_chain_of_locations(spark):
    chain = [
        ASHFORD,
        *((HOME_COUNTRY, "North", f"Hop {hop:02}") for hop in range(1, 13)),
    ]
    rows = [
        make_event(user=f"v{hop}", sid=endpoint, place=chain[hop + endpoint])
        for hop in range(12)
        for endpoint in (0, 1)
    ]
    rows += [
        make_event(user=None, place=(HOME_COUNTRY, "North", "Alone")),
        make_event(day=offset_date(1), user=None),
    ]
    suggestions_df = suggest_territories(
        make_sessions(spark, rows), make_city_map(spark)
    )
    assert collect_sorted_tuples(
        suggestions_df, "city", "suggested_tv_region", "round_no"
    ) == [
        ("Alone", None, None),
        *((f"Hop {hop:02}", "A", hop) for hop in range(1, 13)),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_forecast_outperforms_trailing_mean_on_held_out_weeks(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sessions = daily_sessions(data_dir)
    forecasts = traffic.territory_forecast(spark, data_dir).collect()
    baseline_dates = Period(date(2025, 3, 10), date(2025, 5, 4)).dates()
    assert (
        len({row[:2] for row in forecasts})
        == len(forecasts)
        == 4 * len(fetch_sql_rows("FROM mapped", data_dir))
    )
    for row in forecasts:
        assert row.forecast >= 0
        assert row.actual == sum(
            sessions[row.tv_region, row.week + timedelta(days=day)] for day in range(7)
        )
        assert (
            row.naive == sum(sessions[row.tv_region, day] for day in baseline_dates) / 8
        )
    assert sum(abs(row.forecast - row.actual) for row in forecasts) < sum(
        abs(row.naive - row.actual) for row in forecasts
    )


def test_forecast_learns_flight_uplift_without_target_leakage(spark):
    history = [
        (offset_date(-days_ago), "A", 1500 if 15 <= days_ago <= 28 else 1000)
        for days_ago in range(1, 200)
    ]
    history += [(offset_date(-days_ago), "B", 2000) for days_ago in range(1, 200)]
    flights = [
        (1, None, offset_date(-28), offset_date(-15), ["A"], ["B"]),
        (2, None, offset_date(7), offset_date(13), ["A"], ["B"]),
    ]

    def run_forecast(rows):
        daily_df = make_df(spark, DAILY_SESSIONS_SCHEMA, rows)
        flights_df = make_df(spark, "flights", flights)
        forecast_df = weekly_forecast(
            daily_df, make_city_map(spark), flights_df, BASE_DATE, weeks=2
        )
        return [
            row.forecast for row in forecast_df.orderBy("tv_region", "week").collect()
        ]

    predictions = run_forecast(history)
    assert predictions == pytest.approx([7000, 10500, 14000, 14000], rel=0.01)
    assert run_forecast([*history, (BASE_DATE, "A", 10**6)]) == predictions


def test_propensity_scores_are_calibrated_and_rank_held_out_buyers(
    spark, large_sample_dir
):
    scored_pdf = (
        traffic.purchase_propensity(spark, large_sample_dir).toArrow().to_pandas()
    )
    held_out_sql = "SELECT dt, session_id, transactions > 0 FROM labelled WHERE dt >= '2025-04-01' AND session_id NOT NULL"
    expected = sorted(
        tuple(row.values()) for row in fetch_sql_rows(held_out_sql, large_sample_dir)
    )
    assert (
        sorted(zip(scored_pdf.dt, scored_pdf.session_id, scored_pdf.bought == 1))
        == expected
    )

    num_positives = scored_pdf.bought.sum()
    num_negatives = (1 - scored_pdf.bought).sum()
    roc_auc = (
        scored_pdf.score.rank()[scored_pdf.bought == 1].sum()
        - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)
    assert scored_pdf.score.between(0, 1).all()
    assert scored_pdf.score.mean() == pytest.approx(scored_pdf.bought.mean(), rel=0.15)
    assert roc_auc > 0.68


def test_propensity_handles_unseen_categories_and_training_data_without_buyers(spark):
    high_intent = ("Email", "A", 0, None, 2, 3)
    low_intent = ("Email", "A", 0, None, 2, 0)
    training_rows = [(*high_intent, int(i < 200)) for i in range(400)] + [
        (*low_intent, 0)
    ] * 400
    test_df = make_df(
        spark,
        FEATURES_SCHEMA,
        [(*high_intent, 0), (*low_intent, 0), ("New", "Z", 1, "watch", 64, 1, 0)],
    )

    def fit_and_score(rows):
        scored_df = PropensityModel.fit(make_df(spark, FEATURES_SCHEMA, rows)).score(
            test_df
        )
        return [row.score for row in scored_df.orderBy("item_views").collect()]

    low_intent_score, unseen_score, high_intent_score = fit_and_score(training_rows)
    assert 0 < low_intent_score < unseen_score < high_intent_score < 0.5
    assert high_intent_score == pytest.approx(0.5, abs=0.03)
    assert all(0 < score < 0.01 for score in fit_and_score(training_rows[400:]))


def test_propensity_learns_rare_predictive_category_at_high_cardinality(spark):
    common_rows = [
        ("Email", "A", 0, f"phone {n % 1500}", 1, 1, int(n % 31 == 0))
        for n in range(45_000)
    ]
    rare_row = ("Email", "A", 0, "kiosk", 1, 1, 1)
    model = PropensityModel.fit(
        make_df(spark, FEATURES_SCHEMA, [*common_rows, *[rare_row] * 25])
    )
    scores = dict(
        model.score(make_df(spark, FEATURES_SCHEMA, [rare_row, common_rows[1]]))
        .select("device", "score")
        .collect()
    )
    assert scores["kiosk"] > 5 * scores["phone 1"]


def test_predicted_orders_rise_when_flight_increases_intent_at_constant_traffic(
    spark, tmp_path
):
    rng, rows = random.Random(1), []
    for location, day in itertools.product(
        (ASHFORD, BURFORD), (offset_date(-1), BASE_DATE)
    ):
        for i in range(1000):
            event_kwargs = {"day": day, "user": f"{location[2]} {i}", "place": location}
            is_high_intent = i < (
                600 if (location, day) == (ASHFORD, BASE_DATE) else 300
            )
            rows.append(
                make_event(
                    "view_item" if is_high_intent else "session_start", **event_kwargs
                )
            )
            if is_high_intent and rng.random() < 0.5:
                rows.append(make_event("purchase", **event_kwargs))
    data_dir = write_tables(
        tmp_path,
        web_events=rows,
        city_territories=[(i, *mapping) for i, mapping in enumerate(CITY_MAP)],
        flights=[
            (flight_id, None, BASE_DATE, BASE_DATE, ["A"], control)
            for flight_id, control in enumerate([["B"], ["Nowhere"], []])
        ],
    )
    with_control, without_control = (
        campaigns.campaign_predicted_orders(spark, data_dir)
        .orderBy("flight_id")
        .collect()
    )
    assert sum(with_control[1:5]) == pytest.approx(
        sum(row["event_name"] == "purchase" for row in rows), rel=1e-3
    )
    assert with_control.uplift == pytest.approx(1, abs=0.1)
    assert (without_control.test_flight, without_control.uplift) == (
        pytest.approx(with_control.test_flight),
        None,
    )
