"""Tests for linking, ordering, validating and serialising tool calls. All chat turns here are synthetic."""

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from regionlift.llm.json_schema import find_violations
from regionlift.llm.tables import SCHEMAS
from regionlift.llm.tool_calls import link_tool_calls
from tests.llm.corpora import (
    assert_no_python_udfs,
    table,
    values,
    with_clashing_columns,
)

ORDER_SCHEMA = {
    "type": "object",
    "required": ["items"],
    "additionalProperties": False,
    "properties": {
        "note": {"type": ["string", "null"], "maxLength": 3},
        "speed": {"enum": ["fast", 2, None]},
        "kind": {"const": "order"},
        "items": {
            "type": "array",
            "minItems": 1,
            "items": {
                "required": ["n"],
                "properties": {"n": {"type": "integer", "minimum": 1, "maximum": 9}},
            },
        },
    },
}
TOOLS = [
    ("order", json.dumps(ORDER_SCHEMA)),
    ("any", None),
    ("any", None),
    (None, "{}"),
]
GRAPH_SEEDS = range(100, 160)


def make_tool_call(call_id, name="any", **arguments):
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, 'arguments': arguments})}</tool_call>"


def result(call_id, content="ok"):
    return f"<tool_response>{json.dumps({'id': call_id, 'content': content})}</tool_response>"


def random_dependency_graph(seed):
    rng = random.Random(seed)
    return {node: [dep for dep in "abcdef" if rng.random() < 0.15] for node in "abcdef"}


def make_calls_from_graph(graph):
    return "".join(
        make_tool_call(node, uses=[f"${{{dep}}}" for dep in deps])
        for node, deps in graph.items()
    )


CONVERSATIONS = {
    1: [
        ("user", 'Say "é"'),
        (
            "assistant",
            "Wait.\n"
            + make_tool_call("b", "order", items="${a}")
            + make_tool_call("a", z=1.50, a={"y": [], "x": None}),
        ),
        ("tool", result("b", {"k": 1, "a": 2}) + result("a")),
    ],
    2: [
        (
            "assistant",
            make_tool_call("a", "nope")
            + make_tool_call("a")
            + make_tool_call("b", "order")
            + make_tool_call("c", x="${zz}")
            + '<tool_call>{"id',
        ),
        (
            "tool",
            result("a")
            + result("a")
            + result("b")
            + result("x")
            + "<tool_response>[]</tool_response>",
        ),
    ],
    3: [
        (
            "assistant",
            r'<tool_call>{"id":7,"name":"any","arguments":"{\"b\":1,\"a\":1,\"a\":2}"}</tool_call>',
        )
    ],
    4: [
        (
            "assistant",
            make_tool_call(f"c{i}", after=f"${{c{i - 1}}}" * (i > 0), pad="x" * 300),
        )
        for i in range(600)
    ],
    5: [
        (
            "assistant",
            make_tool_call("long", text="x" * 200_000)
            + '<tool_call>{"id":"j","name":"any"} junk</tool_call>',
        )
    ],
    **{
        seed: [("assistant", make_calls_from_graph(random_dependency_graph(seed)))]
        for seed in GRAPH_SEEDS
    },
}
EDGE_CASE_TURNS = [
    (None, 1, "tool", result("a")),
    (None, 0, "assistant", make_tool_call("a")),
    (6, 1, "user", None),
    (6, 1, "user", None),
    (6, None, None, make_tool_call("a")),
    (6, 2, "tool", ""),
]


@pytest.fixture(scope="module")
def linked(spark):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in CONVERSATIONS.items()
        for i, turn in enumerate(turns)
    ]
    turns_df = with_clashing_columns(
        table(spark, rows + EDGE_CASE_TURNS, SCHEMAS["conversations"]),
        "kind",
        "place",
        "json",
    )
    steps_by_conversation = defaultdict(list)
    for row in (
        link_tool_calls(turns_df, table(spark, TOOLS, "name string, parameters string"))
        .orderBy("step")
        .collect()
    ):
        assert row.step == len(steps_by_conversation[row.conv_id])
        steps_by_conversation[row.conv_id].append(row)
    return steps_by_conversation


def test_orders_calls_after_dependencies_and_results_after_calls(linked):
    assert [row.json for row in linked[1]] == [
        '{"content":"Say \\"é\\"","role":"user"}',
        '{"content":"Wait.","role":"assistant"}',
        '{"role":"assistant","tool_call":{"arguments":{"a":{"x":null,"y":[]},"z":1.5},"id":"a","name":"any"}}',
        '{"content":"ok","role":"tool","tool_call_id":"a"}',
        '{"role":"assistant","tool_call":{"arguments":{"items":"${a}"},"id":"b","name":"order"}}',
        '{"content":{"a":2,"k":1},"role":"tool","tool_call_id":"b"}',
    ]
    assert [row.tool for row in linked[1]] == [
        None,
        None,
        "any",
        "any",
        "order",
        "order",
    ]
    assert not any(row.problems for row in linked[1])


def test_reports_all_validation_errors_without_dropping_rows(linked):
    assert [(row.kind, row.call_id, row.problems) for row in linked[2]] == [
        ("call", "a", ["unknown_tool"]),
        ("result", "a", []),
        ("call", "a", ["repeated_id"]),
        ("call", "b", ["$.items: required"]),
        ("result", "b", []),
        ("call", "c", ["no_result", "unknown_dependency"]),
        ("call", None, ["malformed"]),
        ("result", "a", ["repeated_id"]),
        ("result", "x", ["no_call"]),
        ("result", None, ["malformed"]),
    ]


def test_ordering_and_cycle_detection_match_reference_topological_sort(linked):
    for seed in GRAPH_SEEDS:
        graph, resolved = random_dependency_graph(seed), set()
        for _ in graph:
            resolved |= {node for node, deps in graph.items() if resolved >= set(deps)}
        steps = {row.call_id: row.step for row in linked[seed]}
        assert {
            row.call_id
            for row in linked[seed]
            if "cyclic_dependency" not in row.problems
        } == resolved
        assert all(steps[dep] < steps[node] for node in resolved for dep in graph[node])


def test_preserves_order_of_long_sorted_dependency_chain(linked):
    assert [row.call_id for row in linked[4]] == [f"c{i}" for i in range(600)]


def test_all_json_is_canonical(linked):
    assert json.loads(linked[3][0].json)["tool_call"] == {
        "arguments": {"a": 2, "b": 1},
        "id": "7",
        "name": "any",
    }
    for row in (row for rows in linked.values() for row in rows):
        assert row.json == json.dumps(
            json.loads(row.json),
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
        )


def test_handles_edge_case_turns(linked):
    assert [(row.kind, row.problems) for row in linked[None]] == [
        ("call", []),
        ("result", []),
    ]
    assert [row.problems for row in linked[5]] == [["no_result"], ["malformed"]]
    contents = [(row.turn, json.loads(row.json)["content"]) for row in linked[6]]
    assert contents == [(None, make_tool_call("a")), (1, ""), (1, ""), (2, "")]


def test_empty_tables(spark):
    tools_df = table(spark, [], "name string, parameters string")
    assert (
        link_tool_calls(table(spark, [], SCHEMAS["conversations"]), tools_df).collect()
        == []
    )


def test_validates_schema_at_every_nesting_level(spark):
    cases = {
        '{"items":[{"n":2.0}],"note":null,"speed":null,"kind":"order"}': [],
        '{"items":[{"n":0},{},{"n":1.5},{"n":"1"},{"n":10}]}': [
            "$.items[0].n: minimum",
            "$.items[1].n: required",
            "$.items[2].n: type",
            "$.items[3].n: type",
            "$.items[4].n: maximum",
        ],
        '{"items":[],"note":"long","speed":"2"}': [
            "$.items: minItems",
            "$.note: maxLength",
            "$.speed: enum",
        ],
        '{"items":null,"kind":1,"x":{}}': [
            "$.items: type",
            "$.kind: const",
            "$.x: unexpected",
        ],
        "[1]": ["$: type"],
        None: [],
    }
    docs_df = table(spark, list(enumerate(cases)), "doc_id long, text string")
    violations = find_violations(
        F.parse_json("text"), F.parse_json(F.lit(json.dumps(ORDER_SCHEMA)))
    )
    assert_no_python_udfs(docs_df.select(violations))
    assert values(docs_df, violations) == list(cases.values())
