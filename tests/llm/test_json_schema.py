"""Test the JSON Schema validator against a recursive reference implementation on synthetic schemas and values."""

import json
import random

from pyspark.sql import functions as F

from regionlift.llm.json_schema import find_violations
from tests.llm.corpora import table, values

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "integer",
    type(None): "null",
}
KEYWORD_VALIDATORS = {
    "type": lambda value, json_type: JSON_TYPES[type(value)] == json_type,
    "const": lambda value, constant: value == constant,
    "exclusiveMinimum": lambda value, bound: not isinstance(value, int)
    or value > bound,
    "exclusiveMaximum": lambda value, bound: not isinstance(value, int)
    or value < bound,
    "multipleOf": lambda value, divisor: not isinstance(value, int)
    or value % divisor == 0,
    "minProperties": lambda value, bound: not isinstance(value, dict)
    or len(value) >= bound,
    "maxProperties": lambda value, bound: not isinstance(value, dict)
    or len(value) <= bound,
    "uniqueItems": lambda value, _: not isinstance(value, list)
    or all(value.count(item) == 1 for item in value),
}


def get_reference_errors(value, schema, definitions, path="$"):
    if isinstance(schema, bool):
        return set() if schema else {f"{path}: unexpected"}
    errors = {
        f"{path}: {keyword}"
        for keyword, validator in KEYWORD_VALIDATORS.items()
        if keyword in schema and not validator(value, schema[keyword])
    }

    def is_valid(subschema):
        return not get_reference_errors(value, subschema, definitions, path)

    combinators = {
        "anyOf": lambda subschemas: any(map(is_valid, subschemas)),
        "oneOf": lambda subschemas: sum(map(is_valid, subschemas)) == 1,
        "not": lambda subschema: not is_valid(subschema),
    }
    if "if" in schema:
        combinators["then" if is_valid(schema["if"]) else "else"] = is_valid
    errors |= {
        f"{path}: {keyword}"
        for keyword, validator in combinators.items()
        if keyword in schema and not validator(schema[keyword])
    }
    nested_checks = [(value, subschema, path) for subschema in schema.get("allOf", [])]
    if "$ref" in schema:
        nested_checks.append(
            (value, definitions[schema["$ref"].removeprefix("#/$defs/")], path)
        )
    if isinstance(value, list):
        item_schemas = schema.get("prefixItems", []) + [
            schema.get("items", True)
        ] * len(value)
        nested_checks += [
            (item, item_schemas[i], f"{path}[{i}]") for i, item in enumerate(value)
        ]
    if isinstance(value, dict):
        nested_checks += [
            (item, schema.get("additionalProperties", True), f"{path}.{key}")
            for key, item in value.items()
        ]
    return errors.union(
        *(
            get_reference_errors(item, subschema, definitions, item_path)
            for item, subschema, item_path in nested_checks
        )
    )


def random_value(rng, depth):
    if not depth or rng.random() < 0.3:
        return rng.choice([None, "a", 0, 1, 2, 3])
    items = [random_value(rng, depth - 1) for _ in range(rng.randint(0, 3))]
    return rng.choice([items, dict(zip("abc", items))])


def random_schema(rng, depth, definition_names):
    if rng.random() < 0.08:
        return rng.random() < 0.5
    constraints = {keyword: rng.randint(1, 2) for keyword in KEYWORD_VALIDATORS}
    constraints |= {"type": rng.choice(list(JSON_TYPES.values())), "uniqueItems": True}
    schema = dict(rng.sample(list(constraints.items()), rng.randint(0, 2)))
    if definition_names and rng.random() < 0.2:
        schema["$ref"] = f"#/$defs/{rng.choice(definition_names)}"
    multi_schema_keywords = ["allOf", "anyOf", "oneOf", "prefixItems"]
    single_schema_keywords = ["items", "additionalProperties", "not", "if"]
    keywords = rng.sample(multi_schema_keywords + single_schema_keywords, min(depth, 2))
    if "if" in keywords:
        keywords += rng.sample(["then", "else"], rng.randint(1, 2))
    for keyword in keywords:
        subschemas = [
            random_schema(rng, depth - 1, definition_names)
            for _ in range(rng.randint(1, 3))
        ]
        schema[keyword] = (
            subschemas if keyword in multi_schema_keywords else subschemas[0]
        )
    return schema


def run_validation(spark, cases, **kwargs):
    rows = [
        (i, json.dumps(value), json.dumps(schema))
        for i, (value, schema) in enumerate(cases)
    ]
    violations = find_violations(F.parse_json("text"), F.parse_json("schema"), **kwargs)
    return values(
        table(spark, rows, "doc_id long, text string, schema string"), violations
    )


def test_matches_reference_validator_on_random_schemas(spark):
    rng, cases, expected = random.Random(2), [], []
    for _ in range(2000):
        definitions = {name: random_schema(rng, 1, "") for name in "xy"}
        value = random_value(rng, 3)
        schema = {"allOf": [random_schema(rng, 3, "xy")], "$defs": definitions}
        cases.append((value, schema))
        expected.append(sorted(get_reference_errors(value, schema, definitions)))
    assert 200 < expected.count([]) < 1300
    assert run_validation(spark, cases) == expected


def test_handles_recursive_circular_and_malformed_schemas(spark):
    linked_list_schema = {
        "required": ["next"],
        "properties": {"next": {"anyOf": [{"type": "null"}, {"$ref": "#"}]}},
    }
    cases = [
        ({"next": {"next": {"next": None}}}, linked_list_schema, []),
        ({"next": {"next": {}}}, linked_list_schema, ["$.next: anyOf"]),
        (1, {"allOf": [{"$ref": "#"}, {"$ref": "#"}], "type": "string"}, ["$: type"]),
        (
            1,
            {"$ref": "#/definitions/a~1b", "definitions": {"a/b": {"const": 2}}},
            ["$: const"],
        ),
        (
            1,
            {
                "$ref": "#/nowhere",
                "anyOf": [],
                "allOf": 3,
                "multipleOf": 0,
                "exclusiveMinimum": True,
            },
            [],
        ),
        (
            {"x1": "a"},
            {
                "$ref": "other.json",
                "patternProperties": {"(": {}},
                "additionalProperties": False,
            },
            [],
        ),
        ([0.07, 0.075], {"items": {"multipleOf": 0.01}}, ["$[1]: multipleOf"]),
        (
            [None] * 5000 + [1],
            {"items": {"anyOf": [{"type": "string"}, {"type": "null"}]}},
            ["$[5000]: anyOf"],
        ),
    ]
    assert run_validation(spark, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]


def test_unsupported_keywords_and_exempt_values_cause_no_false_violations(spark):
    one_of_schema = {"oneOf": [{"type": "integer"}, {"minimum": 2}]}
    not_schema = {"not": {"items": {"type": "integer"}}}
    cases = [
        (1, one_of_schema, []),
        (3, one_of_schema, ["$: oneOf"]),
        ("?", one_of_schema, []),
        ([1], not_schema, ["$: not"]),
        ([1, "?"], not_schema, []),
        (["? and more"], {"items": {"type": "integer"}}, ["$[0]: type"]),
        ("a", {"oneOf": [{"pattern": "^a"}, {"pattern": "^b"}]}, []),
        (
            1,
            {"oneOf": [{"type": "string", "pattern": "^a"}, {"type": "null"}]},
            ["$: oneOf"],
        ),
        (1, {"if": {"$ref": "other.json"}, "then": False}, []),
        (1, {"then": False, "else": False}, []),
    ]
    assert run_validation(spark, [case[:2] for case in cases], exempt=r'"\?"') == [
        case[2] for case in cases
    ]
