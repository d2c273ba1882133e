"""Test sessionization, labelling and mart aggregation of exported events against hand-calculated values."""

from decimal import Decimal

from regionlift.operators.channels import CHANNELS, ChannelRule, with_channel
from regionlift.operators.events import NOT_SET, flatten
from regionlift.operators.marts import CHANNEL_MART, LOCATION_MART
from regionlift.operators.sessions import merge_pieces, roll_up
from regionlift.operators.territories import apply_edits, build_map
from tests import awkward_tables
from tests.builders import (
    BURFORD,
    BASE_DATE,
    HOME_COUNTRY,
    make_city_map,
    offset_date,
    make_event_param,
    make_event,
    export,
    make_df,
    make_sessions,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows

TOUCHES_SCHEMA = "src string, med string, gclid string, wanted string"


def test_flatten_reads_first_matching_param_and_returns_null_when_missing(spark):
    params_by_case = {
        "no list": None,
        "empty": [],
        "null entries": [
            None,
            make_event_param(None, int_value=3),
            make_event_param("ga_session_id", int_value=2),
        ],
        "wrong field": [
            make_event_param("ga_session_id", string_value="1"),
            make_event_param("session_engaged", int_value=1),
        ],
        "twice": [
            make_event_param("ga_session_id", int_value=4),
            make_event_param("ga_session_id", int_value=5),
        ],
        "first is null": [
            make_event_param("ga_session_id"),
            make_event_param("ga_session_id", int_value=5),
        ],
        "text wins": [
            make_event_param("session_engaged", string_value="0", int_value=1)
        ],
    }
    flattened_df = flatten(
        export(
            spark,
            [
                make_event(name, event_params=params)
                for name, params in params_by_case.items()
            ],
        )
    )
    assert {
        row.event_name: (row.sid, row.engaged) for row in flattened_df.collect()
    } == {
        "no list": (None, None),
        "empty": (None, None),
        "null entries": (2, None),
        "wrong field": (None, "1"),
        "twice": (4, None),
        "first is null": (None, None),
        "text wins": (None, "0"),
    }


def test_first_touch_takes_all_fields_from_earliest_tagged_event(spark):
    rows = [
        make_event(user="untagged first", at=0, touch=(None, None, None)),
        make_event(user="untagged first", at=1, touch=("b", None, None)),
        make_event(user="untagged first", at=2, touch=("a", "cpc", "click")),
        make_event(user="tie", touch=("b", "x", None)),
        make_event(user="tie", touch=("b", None, "z")),
        make_event(user="no time", at=0, touch=("a", None, None)),
        make_event(user="no time", at=None, touch=("z", None, None)),
        make_event(user="never"),
    ]
    assert collect_sorted_tuples(
        make_sessions(spark, rows), "user_pseudo_id", "src", "med", "gclid"
    ) == [
        ("never", None, None, None),
        ("no time", "z", None, None),
        ("tie", "b", None, "z"),
        ("untagged first", "b", None, None),
    ]


def test_session_splits_at_midnight_with_separate_attribution(spark):
    rows = [
        make_event(touch=("google", "organic", None)),
        make_event("purchase", day=offset_date(1), amount=5),
    ]
    assert collect_sorted_tuples(
        make_sessions(spark, rows), "dt", "session_id", "channel", "revenue"
    ) == [
        (BASE_DATE, "ann-1", "Organic Search", 0),
        (offset_date(1), "ann-1", "Direct", 5),
    ]


def test_events_are_grouped_by_concatenated_session_id(spark):
    min_int64 = -(2**63)
    id_pairs = [
        ("a", -1),
        ("a-", 1),
        ("a", 1),
        ("a-", -1),
        ("", 0),
        ("", min_int64),
        (None, 0),
        (None, -7),
    ]
    rows = [
        make_event(user=user, sid=sid)
        for user, sid in [*id_pairs, ("a", None), (None, None)]
    ]
    assert set(
        collect_sorted_tuples(
            make_sessions(spark, rows), "session_id", "user_pseudo_id", "n_events"
        )
    ) == {
        ("a--1", "a-", 2),
        ("a-1", "a", 1),
        ("a---1", "a-", 1),
        ("-0", "", 1),
        (f"-{min_int64}", "", 1),
        (None, None, 2),
    }


def test_territory_lookup_requires_exact_location_match_in_home_country(spark):
    locations_by_user = {
        "mapped": [BURFORD],
        "partly known": [(NOT_SET, "North", None), (HOME_COUNTRY, NOT_SET, "Ashford")],
        "other case": [(HOME_COUNTRY, "North", "ashford")],
        "other region": [(HOME_COUNTRY, "South", "Ashford")],
        "moving": [
            (HOME_COUNTRY, "North", "Burford"),
            (HOME_COUNTRY, "South", "Ashford"),
        ],
        "namesake abroad": [("Elsewhere", "North", "Ashford")],
        "nowhere": [None],
    }
    sessions_df = make_sessions(
        spark,
        [
            make_event(user=user, place=location)
            for user, locations in locations_by_user.items()
            for location in locations
        ],
    )
    assert {
        row.user_pseudo_id: (row.region, row.city, row.tv_region)
        for row in sessions_df.collect()
    } == {
        "mapped": ("North", "Burford", "B"),
        "partly known": ("North", "Ashford", "A"),
        "other case": ("North", "ashford", "UK - Other"),
        "other region": ("South", "Ashford", "UK - Other"),
        "moving": ("South", "Burford", "UK - Other"),
        "namesake abroad": ("North", "Ashford", "Non-UK"),
        "nowhere": (NOT_SET, NOT_SET, "Non-UK"),
    }


def test_first_matching_channel_rule_takes_precedence(spark):
    cases = [
        ("newsletter", "email", "", "Paid Search"),
        ("www.Bing.com", "PPC", None, "Paid Search"),
        ("google", "paid", None, "Other"),
        ("metacritic", "cpc", None, "Paid Social"),
        ("IG", "paid-social", None, "Paid Social"),
        ("big", "paid-social", None, "Other"),
        ("ig\n", "paid", None, "Other"),
        ("facebook", "cpm", None, "Display"),
        ("x", "display\n", None, "Other"),
        ("youtube", "organic", None, "Organic Search"),
        ("reddit.com", "referral", None, "Organic Social"),
        (None, "sm", None, "Organic Social"),
        ("hotmail", "affiliate", None, "Email"),
        ("x", "affiliates", None, "Affiliates"),
        ("tXco", "referral", None, "Referral"),
        (None, None, None, "Direct"),
        ("(direct)", "cpc", None, "Direct"),
        ("(Direct)", None, None, "Other"),
        ("", None, None, "Other"),
    ]
    assert {case[-1] for case in cases} == set(CHANNELS)
    assert (
        with_channel(make_df(spark, TOUCHES_SCHEMA, cases))
        .filter("channel IS DISTINCT FROM wanted")
        .collect()
        == []
    )


def test_custom_channel_rules_replace_defaults(spark):
    cases = [
        ("Poster 7", "QR", None, "Outdoor"),
        ("google", "organic", None, "Other"),
        (None, "qr", None, "Direct"),
    ]
    labelled_df = with_channel(
        make_df(spark, TOUCHES_SCHEMA, cases),
        [ChannelRule("Outdoor", ("qr",), source_words=("poster",))],
    )
    assert labelled_df.filter("channel IS DISTINCT FROM wanted").collect() == []


def test_marts_aggregate_sessions_users_and_exact_revenue(spark):
    rows = [
        make_event("first_visit", engaged="1"),
        make_event("first_visit", sid=2, engaged=" 1"),
        *[make_event("purchase", user="bo", amount=0.1)] * 10,
        make_event("purchase", user="bo", amount=0.005),
        make_event("purchase", user="bo", order="no amount"),
        make_event("refund", user="bo", amount=50),
        make_event("purchase", sid=None, amount=70),
        make_event("purchase", user=None, sid=1, place=BURFORD, amount=-2.005),
        make_event("purchase", user=None, sid=2, place=BURFORD, amount=1),
    ]
    sessions_df = make_sessions(spark, rows)
    assert collect_sorted_tuples(
        sessions_df.filter("user_pseudo_id = 'bo'"), "revenue"
    ) == [(Decimal("1.005"),)]
    assert collect_sorted_tuples(LOCATION_MART.build(sessions_df)) == [
        (BASE_DATE, HOME_COUNTRY, "North", "Ashford", "A", 3, 2, 2, 1, 12, 1.01),
        (BASE_DATE, HOME_COUNTRY, "North", "Burford", "B", 0, 0, 0, 0, 2, -1.01),
    ]
    assert collect_sorted_tuples(CHANNEL_MART.build(sessions_df)) == [
        (BASE_DATE, "A", "Direct", 3, 2, 1, 12, 1.01),
        (BASE_DATE, "B", "Direct", 0, 0, 0, 2, -1.01),
    ]


def test_merged_partial_sessions_match_full_aggregation(spark):
    rows = awkward_tables.build()["web_events"]
    first_df, second_df, expected_df = (
        roll_up(flatten(export(spark, subset)))
        for subset in (rows[::2], rows[1::2], rows)
    )
    assert_same_rows(merge_pieces(second_df.unionByName(first_df)), expected_df)


def test_build_map_deduplicates_locations_keeping_earliest_row(spark):
    rows = [
        (3, "North", "Ashford", "B", 2.0, 2.0),
        (1, "North", '"Ash"ford', "A", 1.0, 1.0),
        (2, "South", "Ashford", "C", 3.0, 3.0),
        (4, "South", "King's End ", "C", 3.0, 3.0),
    ]
    assert collect_sorted_tuples(
        build_map(make_df(spark, "city_territories", rows)), "tv_region", "lat", "city"
    ) == [
        ("A", 1.0, "Ashford"),
        ("C", 3.0, "King's End "),
        ("C", 3.0, "Ashford"),
    ]


def test_latest_edit_adds_replaces_or_removes_location(spark):
    edits = [
        (2, "North", '"Ashford"', None, None, None),
        (1, "North", "Ashford", "C", 0.0, 0.0),
        (3, "North", "Burford", None, None, None),
        (4, "North", "Burford", "D", None, None),
        (5, "South", "Dale", "A", 50.0, 1.0),
        (6, "South", "Unlisted", None, None, None),
    ]
    assert collect_sorted_tuples(
        apply_edits(make_city_map(spark), make_df(spark, "map_edits", edits))
    ) == [
        ("North", "Burford", "D", None, None),
        ("South", "Dale", "A", 50.0, 1.0),
    ]
