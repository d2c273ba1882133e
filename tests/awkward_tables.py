"""Input tables in which nearly every row is an edge case. All data, including malformed text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta

from tests.builders import HOME_COUNTRY, make_event_param, make_event, moment

_DAYS = [
    date(2024, 3, 30),
    date(2024, 4, 1),
    date(2024, 4, 2),
    date(2024, 6, 24),
    date(2024, 6, 30),
    date(2024, 12, 30),
    date(2024, 12, 31),
    date(2025, 3, 31),
    date(2025, 4, 1),
    date(2025, 5, 4),
    date(2025, 5, 5),
    date(2025, 5, 20),
    date(2025, 6, 1),
    date(2025, 6, 2),
    date(2025, 6, 23),
    date(2025, 6, 25),
    date(2025, 6, 26),
    date(2025, 6, 27),
    date(2025, 6, 29),
    date(2025, 6, 30),
]
_PLACES = [
    (HOME_COUNTRY, "North", "Ashford"),
    (HOME_COUNTRY, "South", "Ashford"),
    (HOME_COUNTRY, "North", "Burford"),
    (HOME_COUNTRY, "North", "Twin"),
    (HOME_COUNTRY, "South", "Dale"),
    (HOME_COUNTRY, "South", "Eastby"),
    (HOME_COUNTRY, "North", " ashford "),
    (HOME_COUNTRY, "North", ""),
    (HOME_COUNTRY, "South", 'Bay, "Old" Town'),
    (HOME_COUNTRY, "North", "Évrenford"),
    (HOME_COUNTRY, "North", "\U0001f3f0"),
    (HOME_COUNTRY, "North", "Ｚ"),
    (HOME_COUNTRY, "(not set)", "(not set)"),
    (HOME_COUNTRY, None, "Dale"),
    (HOME_COUNTRY, "North", None),
    ("Elsewhere", "North", "Ashford"),
    ("(not set)", "North", "Ashford"),
    ("", "", ""),
    (None, None, None),
    None,
]
_TOUCHES = [
    None,
    None,
    None,
    (None, None, None),
    ("google", "cpc", None),
    ("Google", "organic", None),
    (None, None, ""),
    ("ig", "PAID", None),
    ("ig\n", "paid", None),
    ("x", "display\n", None),
    ("x", "cpm", None),
    ("", None, None),
    ("reddit.com", "referral", None),
    ("tXco", "referral", None),
    ("(direct)", "(none)", None),
    ("(Direct)", None, None),
    ("CAFÉ", "qr", None),
    (None, "email", None),
    ("line\nmail", None, None),
    ("partner", "affiliates", None),
]
_PARAMS = [
    None,
    [],
    [
        None,
        make_event_param(None, int_value=3),
        make_event_param("ga_session_id", int_value=2),
    ],
    [make_event_param("ga_session_id", string_value="1")],
    [make_event_param("ga_session_id"), make_event_param("ga_session_id", int_value=1)],
    [
        make_event_param("ga_session_id", int_value=-4),
        make_event_param("ga_session_id", int_value=1),
        make_event_param("session_engaged", int_value=1),
    ],
    [
        make_event_param("session_engaged", string_value="0", int_value=1),
        make_event_param("ga_session_id", int_value=10),
    ],
    [
        make_event_param("session_engaged"),
        make_event_param("session_engaged", string_value="1"),
        make_event_param("ga_session_id", int_value=9),
    ],
    [
        make_event_param("weight", float_value=0.5, double_value=1.5),
        make_event_param("note", string_value="\U0001f3f0" * 3),
    ],
]
_NAMES = [
    "page_view",
    "page_view",
    "view_item",
    "first_visit",
    "session_start",
    "purchase",
    "purchase",
    "Purchase",
]
_AMOUNTS = [
    None,
    0.0,
    0.1,
    1.005,
    -1.005,
    0.004999,
    19.99,
    -19.99,
    250.0,
    4_000_000_000.125,
]


def build(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    events = [
        row
        for _ in range(260)
        for row in _generate_visit_events(rng, rng.choice(_DAYS))
    ]
    events += [
        make_event(day=date(2025, 6, 1), user="robot", sid=5, at=second)
        for second in range(60)
    ]
    events += [
        make_event(day=date(2025, 6, 2), user="lurker", sid=None, at=second)
        for second in range(50)
    ]
    events += [make_event(day=date(2025, 7, 2), sid=None)]
    duplicates = rng.sample(events, 30)
    redelivered = rng.sample(events, 30)
    events += duplicates + [
        {**row, "landed_at": moment(date(2025, 7, 20))} for row in redelivered
    ]
    for day in (date(2025, 6, 28), date(2025, 6, 30)):
        intraday_events = [
            row for _ in range(8) for row in _generate_visit_events(rng, day)
        ]
        events += [
            {**row, "table_suffix": f"intraday_{row['event_date']}"}
            for row in intraday_events
        ]

    restated_dates = {
        1: date(2024, 6, 24),
        2: date(2025, 6, 26),
        3: date(2025, 6, 26),
        4: date(2025, 6, 27),
        6: date(2025, 6, 28),
    }
    notice_dates = {**restated_dates, 5: date(2025, 6, 27), 7: date(2025, 1, 1)}
    return {
        "web_events": events,
        "restated_events": [
            {"notice_id": notice_id, **row}
            for notice_id, day in {**restated_dates, 99: date(2025, 6, 29)}.items()
            for _ in range(6)
            for row in _generate_visit_events(rng, day)
        ],
        "restatement_notices": [
            (notice_id, f"{day:%Y%m%d}", moment(day), None)
            for notice_id, day in notice_dates.items()
        ],
        "export_lines": [
            (line_number, f"part-{line_number % 2}.json", line)
            for line_number, line in enumerate(_build_extract_lines())
        ],
        "flight_files": [
            (file_id, moment(date(2025, 5, 1 + file_id // 2)), body)
            for file_id, body in enumerate(_build_flight_file_bodies())
        ],
        **_build_reference_tables(),
    }


def _generate_visit_events(rng: random.Random, day: date) -> list[dict]:
    user_id = rng.choice(
        ["ann", "bo", "cy", "dee", "eve", "flo", "robot", "robot", "", None]
    )
    session_id = rng.choice([1, 2, 9, 10])
    location = rng.choice(_PLACES[:6] if rng.random() < 0.5 else _PLACES)
    rows = []
    for _ in range(rng.randint(1, 3)):
        row = make_event(
            rng.choice(_NAMES),
            day,
            user_id,
            session_id,
            at=rng.choice([None, 0, 0, 5, 43_300]),
            place=location if rng.random() < 0.85 else rng.choice(_PLACES),
            touch=rng.choice(_TOUCHES),
            amount=rng.choice(_AMOUNTS),
            order=rng.choice(
                [None, "", "(not set)", "A", "a", f"T{rng.randrange(40)}"]
            ),
            engaged=rng.choice([None, "0", "1", " 1"]),
            device=rng.choice([None, {"category": None}, {"category": "desktop"}]),
            landed_at=moment(
                day + timedelta(days=rng.choice([-1, 0, 1, 1, 1, 4, 4, 30])),
                rng.choice([8, 9]),
            ),
        )
        rows.append(
            row if rng.random() < 0.85 else {**row, "event_params": rng.choice(_PARAMS)}
        )
    return rows


def _build_extract_lines() -> list[str | None]:
    base_event = {
        "event_date": "20250620",
        "event_timestamp": "1750400000000000",
        "event_name": "purchase",
        "event_params": [
            {"key": "ga_session_id", "value": {"int_value": "7"}},
            {"key": "ga_session_id"},
        ],
        "user_pseudo_id": "ann",
        "geo": {"city": 'Bay "Old" É'},
        "ecommerce": {"purchase_revenue": 12.345678},
        "collected_traffic_source": {"manual_source": " a\n"},
        "unknown": [1, {"x": None}],
    }
    dates = ["20240229", "20250229", "2025-06-20", "2025062", "", None]
    overrides = [
        {"event_timestamp": "soon"},
        {"geo": "nowhere"},
        {"event_params": []},
        {"ecommerce": None},
    ]
    overrides += [{"event_date": event_date} for event_date in dates]
    lines = [
        json.dumps({**base_event, **override}) for override in [{}, {}, *overrides]
    ]
    malformed_lines = [
        lines[0][:-1],
        lines[0] + " trailing",
        lines[0] * 2,
        f"[{lines[0]}]",
        "{}",
        "null",
        "text",
        "",
        None,
    ]
    return lines + malformed_lines


def _build_flight_file_bodies() -> list[str | None]:
    def make_flight(flight_id: int | None, name: str, **overrides: object) -> dict:
        defaults = {
            "start": "2025-05-01",
            "end": "2025-05-09",
            "test": ["A"],
            "control": ["B"],
        }
        return {"id": flight_id, "name": name, **defaults, **overrides}

    files = [
        [
            make_flight(1, "older"),
            make_flight(50, "first", test=["A", None, "A"], colour="red"),
        ],
        [
            make_flight(1, "same time, higher file"),
            make_flight(51, "earlier place"),
            make_flight(51, "later place"),
        ],
        [
            make_flight(1, "newest but invalid", end="2025-02-30"),
            make_flight(None, "no id"),
            make_flight(52, "overlap", test=["B"]),
        ],
        [
            {"id": 53},
            make_flight(8, "repairs a stored flight"),
            make_flight(54, None, control=[None]),
        ],
        [],
    ]
    bodies = [json.dumps(flights) for flights in files]
    return [
        *bodies,
        bodies[0][:-1],
        json.dumps(make_flight(55, "not in an array")),
        "",
        None,
    ]


def _build_reference_tables() -> dict[str, list]:
    cities = [
        ("North", '"Ashford"', "A", 51.0, 0.0),
        ("North", "Ashford", "B", 52.0, 0.0),
        ("North", "Ashford", "A", 51.0, 0.0),
        ("South", "Ashford", "B", 51.07, 0.0),
        ("North", "Burford", "C", 51.14, 0.0),
        ("North", "Twin", "A", 51.0, 0.0),
        ("South", "Dale", "D", 52.0, 0.0),
        ("South", "Eastby", "C", 0.0, 179.99),
        ("South", "Westby", "E", 0.0, -179.99),
        ("North", "Pole", "E", 89.99, 10.0),
        ("North", "Pole Too", "E", 89.99, -170.0),
    ]
    flights = [
        (date(2025, 6, 1), date(2025, 6, 26), ["A", "A", None], ["B", "C"]),
        (
            date(2025, 6, 23),
            date(2025, 7, 30),
            ["B", "A", "Nowhere"],
            ["C", "D", "a", "UK - Other"],
        ),
        (date(2025, 6, 23), date(2025, 6, 23), ["A"], ["Non-UK"]),
        (date(2025, 4, 1), date(2025, 5, 20), ["C", "D"], ["A", "B", "E"]),
        (date(2030, 1, 1), date(2030, 1, 7), ["A"], ["B"]),
        (date(2025, 6, 1), date(2025, 6, 2), ["E"], ["Nowhere"]),
        (date(2025, 6, 9), date(2025, 6, 1), ["A"], ["B"]),
        (None, date(2025, 6, 1), ["A"], ["B"]),
        (date(2025, 6, 1), date(2025, 6, 9), None, ["B"]),
        (date(2025, 6, 1), date(2025, 6, 9), ["A"], [None]),
        (date(2025, 6, 1), date(2025, 6, 9), ["A", "B"], ["B", "Nowhere"]),
    ]
    map_edits = [
        ("North", '"Burford"', "D", 51.14, 0.0),
        ("North", "Burford", "F", None, None),
        ("South", "Dale", None, None, None),
        ("North", "Évrenford", "A", 50.0, 0.0),
        ("North", "Unlisted", None, None, None),
        ("North", "Twin", "A", 1.0, 1.0),
    ]
    channel_rules = [
        ("Never", [], None, False),
        ("Never", [None], None, False),
        ("Clicks", None, None, True),
        ("Offline", ["QR"], ["café", None], False),
        ("Paid", ["cpc", "paid", "CPC"], None, False),
        ("Dotted", None, ["t.co"], False),
        ("Paid", ["cpm"], [""], False),
        ("Shadowed", ["cpc"], ["google"], False),
        ("Untagged", [""], None, False),
    ]
    stores = [
        ("Twin A", 51.2, 0.0),
        ("Twin A", 51.2, 0.0),
        (None, 0.0, -179.9),
        ("Far", -40.0, 60.0),
        ("Nowhere", None, 0.0),
        ("Off the globe", 91.0, 0.0),
        ("Edge", 52.359, 0.0),
    ]
    return {
        "city_territories": _number_and_reverse(cities),
        "map_edits": _number_and_reverse(map_edits),
        "tv_households": [
            ("A", 1000),
            ("B", 0),
            ("C", 2500),
            ("E", 40),
            ("Nowhere", 7),
            ("a", None),
        ],
        "stores": _number_and_reverse(stores),
        "flights": _number_and_reverse([(None, *flight) for flight in flights]),
        "channel_rulebook": _number_and_reverse(channel_rules),
    }


def _number_and_reverse(rows: list[tuple]) -> list[tuple]:
    """Prepend a 1-based ID to each row, then reverse the list so that code cannot rely on row order."""
    return [(row_id, *row) for row_id, row in enumerate(rows, start=1)][::-1]
