"""JSON Schema validation as a Column expression, with the schema supplied as a column.

Supports the boolean schemas true and false, and these keywords:

- any value: type, enum, const, allOf, anyOf, oneOf, not, if, then, else, and $ref within the same schema
- numbers: minimum, maximum, exclusiveMinimum, exclusiveMaximum, multipleOf
- strings: minLength, maxLength
- arrays: items, prefixItems, minItems, maxItems, uniqueItems
- objects: required, properties, additionalProperties, minProperties, maxProperties

Other keywords are ignored, including pattern, since a regex that Java cannot compile would fail the job. A value may
then match a subschema it should fail, so schemas with such keywords never report matching too many subschemas.

Values are traversed breadth-first, to any depth. Each violation is recorded with the trail of combinator branches
that led to it. After the traversal, each combinator is evaluated by counting its failed branches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionlift.llm.expressions import let

# Maps the first character of a JSON value to its type. Any other character starts a number.
_TYPES_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_MEMBERS = "map<string, variant>"
_ELEMENTS = "array<variant>"
# One step per enclosing combinator: the `fewest` and `most` branches allowed to fail, and the branch taken (`option`).
_TRACE_SCHEMA = (
    "array<struct<fault string, choice bigint, fewest int, most int, option int>>"
)
# Branches are numbered from 1. Marker branch 0 always fails, so a combinator is evaluated even if no real branch fails.
_MARKER, _BEYOND_ALL_OPTIONS = 0, 2**31 - 1
# Keywords and references that constrain a value but are not enforced here.
_UNSUPPORTED_KEYWORDS_PATTERN = (
    r'"(pattern|format|\$dynamicRef)":"|"\$ref":"(?!#"|#/(\$defs|definitions)/)'
    r'|"(patternProperties|propertyNames|contains|additionalItems|dependen\w+|unevaluated\w+)":'
)


def _make_node(path: Column, value: Column, schema: Column, trail: Column) -> Column:
    """Pair a value with its schema in a traversal node. `seen` tracks the schemas already visited for this value."""
    fields = {
        "path": path,
        "value": value,
        "json": F.to_json(value),
        "schema": schema,
        "trail": trail,
    }
    return F.struct(
        *(field.alias(name) for name, field in fields.items()),
        F.array().cast("array<bigint>").alias("seen"),
    )


def _get_keyword(node: Column, name: str, data_type: str = "variant") -> Column:
    return F.try_variant_get(node["schema"], f"$.{name}", data_type)


def _get_numeric_keyword(node: Column, name: str, data_type: str = "double") -> Column:
    return F.to_json(_get_keyword(node, name)).try_cast(data_type)


def _format_violation(node: Column, rule: Column | str) -> Column:
    return F.concat(node["path"], F.lit(": "), F.lit(rule))


def _concat_arrays(*arrays: Column) -> Column:
    return F.concat(*(F.coalesce(array, F.array()) for array in arrays))


def _make_trace_step(
    violation: Column,
    combinator_id: Column,
    min_failures: Column | int,
    max_failures: Column | int,
    branch: Column | int,
) -> Column:
    fields = {
        "fault": violation,
        "choice": combinator_id,
        "fewest": min_failures,
        "most": max_failures,
        "option": branch,
    }
    return F.struct(*(F.lit(field).alias(name) for name, field in fields.items()))


def _append_step(trail: Column, step: Column) -> Column:
    return F.concat(trail, F.array(step))


def _drop_last_step(trail: Column) -> Column:
    return F.slice(trail, 1, F.size(trail) - 1)


def _validate_node(node: Column) -> Column:
    """Validate a value without its children. Each violation yields a trail ending in an unsatisfiable combinator."""
    type_lookup = F.create_map(
        *(F.lit(item) for pair in _TYPES_BY_FIRST_CHAR.items() for item in pair)
    )
    json_type = F.coalesce(
        F.try_element_at(type_lookup, F.substring(node["json"], 1, 1)), F.lit("number")
    )
    number_text = F.when(json_type == "number", node["json"])
    number = number_text.try_cast("double")
    elements = node["value"].try_cast(_ELEMENTS)
    property_names = F.map_keys(node["value"].try_cast(_MEMBERS))
    allowed_types = F.coalesce(
        _get_keyword(node, "type", "array<string>"),
        F.array(_get_keyword(node, "type", "string")),
    )
    is_integer = F.coalesce(number % 1 == 0, F.lit(False))

    def to_json_strings(values: Column) -> Column:
        return F.transform(values, lambda value: F.to_json(value))

    duplicate_count = F.array_size(elements) - F.array_size(
        F.array_distinct(to_json_strings(elements))
    )
    failure_conditions = {
        "unexpected": F.to_json(node["schema"]) == "false",
        "type": ~(
            F.array_contains(allowed_types, json_type)
            | (is_integer & F.array_contains(allowed_types, "integer"))
        ),
        "enum": ~F.array_contains(
            to_json_strings(_get_keyword(node, "enum", _ELEMENTS)), node["json"]
        ),
        "const": F.to_json(_get_keyword(node, "const")) != node["json"],
        "exclusiveMinimum": _get_numeric_keyword(node, "exclusiveMinimum") >= number,
        "exclusiveMaximum": _get_numeric_keyword(node, "exclusiveMaximum") <= number,
        "multipleOf": F.try_mod(
            number_text.try_cast("decimal(38,18)"),
            _get_numeric_keyword(node, "multipleOf", "decimal(38,18)"),
        )
        != 0,
        "uniqueItems": F.when(
            _get_keyword(node, "uniqueItems", "boolean"), duplicate_count > 0
        ),
    }
    range_checks = {
        ("minimum", "maximum"): number,
        ("minLength", "maxLength"): F.when(
            json_type == "string", F.length(node["value"].try_cast("string"))
        ),
        ("minItems", "maxItems"): F.array_size(elements),
        ("minProperties", "maxProperties"): F.array_size(property_names),
    }
    for (min_keyword, max_keyword), actual in range_checks.items():
        failure_conditions |= {
            min_keyword: _get_numeric_keyword(node, min_keyword) > actual,
            max_keyword: _get_numeric_keyword(node, max_keyword) < actual,
        }

    keyword_violations = F.array(
        *(
            F.when(condition, _format_violation(node, rule))
            for rule, condition in failure_conditions.items()
        )
    )
    missing_properties = F.array_except(
        _get_keyword(node, "required", "array<string>"), property_names
    )
    required_violations = F.transform(
        missing_properties,
        lambda name: F.concat(node["path"], F.lit("."), name, F.lit(": required")),
    )
    violations = F.filter(
        _concat_arrays(keyword_violations, required_violations),
        lambda violation: violation.isNotNull(),
    )
    return F.transform(
        violations,
        lambda x: _append_step(
            node["trail"], _make_trace_step(x, F.lit(0).cast("long"), 1, 0, _MARKER)
        ),
    )


def _get_child_nodes(node: Column) -> Column:
    """Return a node for each object property or array element that has a subschema."""

    def make_property_node(entry: Column) -> Column:
        declared = F.try_element_at(
            _get_keyword(node, "properties", _MEMBERS), entry["key"]
        )
        # Skip additionalProperties when patternProperties is present, since the name might match a pattern.
        additional = F.when(
            F.isnull(_get_keyword(node, "patternProperties")),
            _get_keyword(node, "additionalProperties"),
        )
        path = F.concat_ws(".", node["path"], entry["key"])
        return _make_node(
            path, entry["value"], F.coalesce(declared, additional), node["trail"]
        )

    def make_element_node(value: Column, i: Column) -> Column:
        schema = F.coalesce(
            F.get(_get_keyword(node, "prefixItems", _ELEMENTS), i),
            _get_keyword(node, "items"),
        )
        return _make_node(
            F.format_string("%s[%d]", node["path"], i), value, schema, node["trail"]
        )

    property_nodes = F.transform(
        F.map_entries(node["value"].try_cast(_MEMBERS)), make_property_node
    )
    element_nodes = F.transform(node["value"].try_cast(_ELEMENTS), make_element_node)
    return F.filter(
        F.coalesce(property_nodes, element_nodes),
        lambda child: child["schema"].isNotNull(),
    )


def _resolve_ref(root_schema: Column, reference: Column) -> Column:
    """Resolve a local reference such as `#/$defs/name` to its subschema, or null if it cannot be resolved."""

    def resolve_segment(subschema: Column, segment: Column) -> Column:
        unescaped = F.replace(
            F.replace(segment, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        return F.try_element_at(subschema.try_cast(_MEMBERS), unescaped)

    segments = F.when(
        reference.rlike("^#(/|$)"), F.regexp_extract_all(reference, F.lit("/([^/]*)"))
    )
    return F.aggregate(segments, root_schema, resolve_segment)


def _get_combinators(node: Column) -> Column:
    """Return a node's combinators: the `rule`, its `schemas`, and the `fewest` and `most` the value may match."""
    condition = _get_keyword(node, "if")
    any_of = _get_keyword(node, "anyOf", _ELEMENTS)
    negated_condition = F.parse_json(
        F.concat(F.lit('{"not":'), F.to_json(condition), F.lit("}"))
    )
    rules = [
        ("anyOf", any_of, 1, F.size(any_of)),
        ("oneOf", _get_keyword(node, "oneOf", _ELEMENTS), 1, 1),
        ("not", F.array(_get_keyword(node, "not")), 0, 0),
        ("then", F.array(negated_condition, _get_keyword(node, "then")), 1, 2),
        ("else", F.array(condition, _get_keyword(node, "else")), 1, 2),
    ]

    def to_struct(rule: tuple) -> Column:
        return F.struct(
            *(
                F.lit(field).alias(name)
                for name, field in zip(("rule", "schemas", "fewest", "most"), rule)
            )
        )

    def is_defined(combinator: Column) -> Column:
        return (F.size(combinator["schemas"]) > 0) & F.forall(
            combinator["schemas"], lambda schema: schema.isNotNull()
        )

    return F.filter(F.array(*map(to_struct, rules)), is_defined)


def _expand_subschemas(node: Column, root_schema: Column, lenient: Column) -> Column:
    """Return a node for the same value under each combined or referenced subschema, skipping circular references.

    `lenient` means a match may be a false positive, so no combinator requires any of its branches to fail.
    """

    def with_schema(schema: Column, trail: Column) -> Column:
        seen = F.concat(F.array(F.xxhash64(F.to_json(schema))), node["seen"])
        return (
            node.withField("schema", schema)
            .withField("trail", trail)
            .withField("seen", seen)
        )

    def expand_combinator(combinator: Column) -> Column:
        schemas = combinator["schemas"]
        min_failures, max_failures = (
            F.size(schemas) - combinator[bound] for bound in ("most", "fewest")
        )
        combinator_id = F.xxhash64(node["json"], F.to_json(schemas))
        marker = _make_trace_step(
            _format_violation(node, combinator["rule"]),
            combinator_id,
            F.when(lenient, 0).otherwise(min_failures),
            max_failures,
            _MARKER,
        )

        def make_branch_nodes(step: Column) -> Column:
            branches = F.concat(F.array(F.parse_json(F.lit("false"))), schemas)
            return F.transform(
                branches,
                lambda x, i: with_schema(
                    x, _append_step(node["trail"], step.withField("option", i))
                ),
            )

        return let(marker, make_branch_nodes)

    required_schemas = _concat_arrays(
        _get_keyword(node, "allOf", _ELEMENTS),
        F.array(_resolve_ref(root_schema, _get_keyword(node, "$ref", "string"))),
    )
    required_nodes = F.transform(
        F.filter(required_schemas, lambda x: x.isNotNull()),
        lambda x: with_schema(x, node["trail"]),
    )
    expanded_nodes = _concat_arrays(
        required_nodes,
        F.flatten(F.transform(_get_combinators(node), expand_combinator)),
    )
    return F.filter(
        expanded_nodes, lambda x: ~F.array_contains(node["seen"], x["seen"][0])
    )


def _find_failed_combinators(trails: Column) -> Column:
    """Given failure trails of equal length, return one per combinator with too few or too many failed branches."""

    def filter_failed_markers(sorted_trails: Column) -> Column:
        def marks_failed_combinator(trail: Column, i: Column) -> Column:
            step = F.element_at(trail, -1)
            upper_bound = _append_step(
                _drop_last_step(trail),
                step.withField("option", F.lit(_BEYOND_ALL_OPTIONS)),
            )

            def has_at_least(num_failures: Column) -> Column:
                return F.coalesce(
                    F.get(sorted_trails, i + num_failures) < upper_bound, F.lit(False)
                )

            return (step["option"] == _MARKER) & (
                ~has_at_least(step["fewest"]) | has_at_least(step["most"] + 1)
            )

        return F.filter(sorted_trails, marks_failed_combinator)

    def deduplicate(sorted_trails: Column) -> Column:
        return F.filter(
            sorted_trails,
            lambda trail, i: ~trail.eqNullSafe(F.get(sorted_trails, i - 1)),
        )

    return let(let(F.sort_array(trails), deduplicate), filter_failed_markers)


def _resolve_failures(failed: Column) -> Column:
    """Return the final violations. Failures propagate bottom-up: a failed combinator fails its enclosing branch."""

    def propagate_failures(trails: Column, depth: Column) -> Column:
        failed_at_depth = _find_failed_combinators(
            F.filter(trails, lambda trail: F.size(trail) == depth)
        )
        return F.concat(
            F.filter(trails, lambda trail: F.size(trail) < depth),
            F.transform(failed_at_depth, _drop_last_step),
        )

    max_depth = F.greatest(
        F.array_max(F.transform(failed, lambda trail: F.size(trail))), F.lit(2)
    )
    top_level_failures = _find_failed_combinators(
        F.aggregate(F.sequence(max_depth, F.lit(2)), failed, propagate_failures)
    )
    return F.array_distinct(
        F.transform(top_level_failures, lambda trail: trail[0]["fault"])
    )


def find_violations(value: Column, schema: Column, exempt: str = "(?!)") -> Column:
    """Return a variant's violations as sorted `path: keyword` strings. A null value or schema yields an empty array.

    Values whose JSON text fully matches the regex `exempt` are accepted wherever the schema permits a value at all.
    """

    def make_state(pending: Column, failed: Column) -> Column:
        return F.struct(pending.alias("pending"), failed.alias("failed"))

    def should_validate(node: Column) -> Column:
        return ~node["json"].rlike(rf"\A(?:{exempt})\z") | (
            F.to_json(node["schema"]) == "false"
        )

    def traverse(root: Column) -> Column:
        def get_successors(node: Column) -> Column:
            lenient = node["json"].rlike(exempt) | F.to_json(root["schema"]).rlike(
                _UNSUPPORTED_KEYWORDS_PATTERN
            )
            return _concat_arrays(
                _get_child_nodes(node),
                _expand_subschemas(node, root["schema"], lenient),
            )

        def process_level(state: Column, _: Column) -> Column:
            failed = F.concat(
                state["failed"],
                F.flatten(
                    F.transform(
                        F.filter(state["pending"], should_validate), _validate_node
                    )
                ),
            )
            next_level = F.flatten(F.transform(state["pending"], get_successors))
            return F.when(
                F.size(state["pending"]) > 0, make_state(next_level, failed)
            ).otherwise(state)

        max_depth = F.regexp_count(root["json"], F.lit(r"[\[{]")) + 1
        max_expansions = (
            F.regexp_count(
                F.to_json(root["schema"]),
                F.lit(r'"(\$ref|allOf|anyOf|oneOf|not|if|then|else)":'),
            )
            + 1
        )
        initial_state = make_state(
            F.array(root), F.array().cast(f"array<{_TRACE_SCHEMA}>")
        )
        return F.aggregate(
            F.sequence(F.lit(1), max_depth * (max_expansions + 1)),
            initial_state,
            process_level,
            lambda state: state["failed"],
        )

    failed = let(
        _make_node(F.lit("$"), value, schema, F.array().cast(_TRACE_SCHEMA)), traverse
    )
    return F.coalesce(let(failed, _resolve_failures), F.array())
