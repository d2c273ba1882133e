"""Format tool-use conversations: link calls to results, then order, validate and serialise them.

An assistant turn may contain `<tool_call>{"id", "name", "arguments"}</tool_call>` blocks, and a tool turn may
contain `<tool_response>{"id", "content"}</tool_response>` blocks. A call depends on another if its arguments
reference that call's id as `${id}`. Only DataFrame functions are used, and no step requires a whole
conversation to fit in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionlift.functions import json_values
from regionlift.llm.expressions import null_to_empty
from regionlift.llm.json_schema import find_violations
from regionlift.operators.ordering import with_global_position
from regionlift.runtime import Stager, scratch, stage

MESSAGE = "message"
CALL = "call"
RESULT = "result"
_REFERENCE_PATTERN = r'\$\{([^{}"\\]++)\}'
_BLOCK_SCHEMA = "struct<id variant, name variant, arguments variant, content variant>"
_CALL_KEY_COLUMNS = ["conversation", "call_id"]


def _json_object(**fields: Column) -> Column:
    return F.struct(*(fields[name].alias(name) for name in sorted(fields)))


def _split_turns(turns: DataFrame) -> DataFrame:
    """Explode each turn into one row per block and one for its prose. An unclosed block extends to the end."""
    text, role = null_to_empty("text"), F.col("role")
    tag = F.when(role == "assistant", "tool_call").when(role == "tool", "tool_response")
    pattern = F.concat(F.lit("(?s)<"), tag, F.lit(">(.*?)(?:</"), tag, F.lit(r">|\z)"))
    prose = F.btrim(F.regexp_replace(text, pattern, ""), F.lit(" \t\r\n"))
    parts = F.concat(
        F.array(F.nullif(prose, F.lit(""))), F.regexp_extract_all(text, pattern)
    )
    has_blocks = text.contains(F.concat(F.lit("<"), tag, F.lit(">")))
    exploded = turns.select(
        # Wrap the id to get a null-safe join key: structs compare equal even when their fields are null.
        F.struct("conv_id").alias("conversation"),
        "turn",
        "role",
        F.xxhash64("role", "text").alias("tiebreak"),
        F.posexplode(F.when(has_blocks, parts).otherwise(F.array(text))).alias(
            "slot", "body"
        ),
    )
    kind = (
        F.when(F.col("slot") == 0, MESSAGE)
        .when(role == "assistant", CALL)
        .otherwise(RESULT)
    )
    return exploded.dropna(subset="body").withColumn("kind", kind)


def _parse_items(turns: DataFrame) -> DataFrame:
    """Parse turns into messages, calls and results, each with canonical `json` and a unique position (`place`)."""
    kind, body = F.col("kind"), F.col("body")
    block = F.when(
        kind != MESSAGE,
        json_values.extract_single_value(
            json_values.parse_wrapped_json(body), body, _BLOCK_SCHEMA
        ),
    )
    parsed = _split_turns(turns).withColumn("block", block)

    text_id, name, arguments_text = (
        json_values.text_value(F.col("block")[field])
        for field in ("id", "name", "arguments")
    )
    call_id = F.coalesce(
        text_id, json_values.variant_to_long(F.col("block.id")).cast("string")
    )
    decoded_arguments = json_values.extract_single_value(
        json_values.parse_wrapped_json(arguments_text), arguments_text, "variant"
    )
    arguments = F.coalesce(
        decoded_arguments, "block.arguments", F.parse_json(F.lit("{}"))
    )
    is_well_formed = call_id.isNotNull() & ((kind == RESULT) | name.isNotNull())

    def to_message_json(**fields: Column) -> Column:
        return F.to_json(
            _json_object(role=F.col("role"), **fields), {"ignoreNullFields": "false"}
        )

    return parsed.select(
        "conversation",
        F.struct(
            "turn", "tiebreak", "slot", F.monotonically_increasing_id().alias("item")
        ).alias("place"),
        "kind",
        F.when(is_well_formed, call_id).alias("call_id"),
        F.when(is_well_formed & (kind == CALL), name).alias("tool"),
        F.when(is_well_formed & (kind == CALL), F.to_json(arguments)).alias(
            "arguments"
        ),
        F.when(~is_well_formed, to_message_json(content=body))
        .when(
            kind == CALL,
            to_message_json(
                tool_call=_json_object(id=call_id, name=name, arguments=arguments)
            ),
        )
        .otherwise(
            to_message_json(tool_call_id=call_id, content=F.col("block.content"))
        )
        .alias("json"),
    )


def _flag_problem(df: DataFrame, problem: Column | str) -> DataFrame:
    return df.select("place", F.lit(problem).alias("problem"))


def _validate_arguments(
    items: DataFrame, tools: DataFrame, checkpoint: Stager
) -> DataFrame:
    schemas = checkpoint(
        tools.groupBy(F.col("name").alias("tool")).agg(
            null_to_empty(F.min("parameters")).alias("schema")
        )
    )
    calls = items.dropna(subset="tool").join(schemas, "tool", "left")
    # References are exempt from validation because they can resolve to a value of any type.
    violations = find_violations(
        F.try_parse_json("arguments"),
        F.try_parse_json("schema"),
        exempt=f'"{_REFERENCE_PATTERN}"',
    )
    return _flag_problem(
        calls,
        F.explode(
            F.when(F.isnull("schema"), F.lit(["unknown_tool"])).otherwise(violations)
        ),
    )


def _resolve_dependencies(edges: DataFrame, checkpoint: Stager) -> DataFrame:
    """Return the calls that must be deferred, given edges from a call (`place`) to its dependency (`needs`).

    `delay` holds the latest position among a call's transitive dependencies and the longest path length
    (`steps`) from there. Delays propagate along the edges to a fixed point, so calls that already follow their
    dependencies add no iterations. A call on its own dependency path is marked `cyclic`, as are its dependents.
    """

    def build_delay(cyclic: bool, after: Column, chain: Column) -> Column:
        steps = F.size(chain).alias("steps")
        return F.struct(
            F.lit(cyclic).alias("cyclic"),
            after.alias("after"),
            steps,
            chain.alias("chain"),
        )

    def propagate_delay(after: Column, chain: Column, cyclic: Column) -> Column:
        has_cycle = cyclic | F.array_contains(chain, F.col("place.item"))
        return F.when(
            has_cycle, build_delay(True, F.col("place"), F.slice(chain, 1, 0))
        ).otherwise(build_delay(False, after, chain))

    initial_delay = propagate_delay(F.col("needs"), F.array("needs.item"), F.lit(False))
    forward_refs = edges.filter(F.col("needs") >= F.col("place"))
    delays = checkpoint(
        forward_refs.groupBy("place").agg(
            F.max(initial_delay).alias("delay"), F.lit(True).alias("grew")
        )
    )
    while not (frontier := delays.filter("grew")).isEmpty():
        dependents = edges.join(
            frontier.select(F.col("place").alias("needs"), "delay"), "needs"
        )
        affected = dependents.filter(
            F.col("delay.cyclic") | (F.col("delay.after") >= F.col("place"))
        )
        chain = F.concat("delay.chain", F.array("needs.item"))
        candidates = affected.select(
            "place",
            propagate_delay(F.col("delay.after"), chain, F.col("delay.cyclic")).alias(
                "offer"
            ),
        )
        grouped = delays.unionByName(candidates, allowMissingColumns=True).groupBy(
            "place"
        )
        max_delay = F.greatest(F.max("delay"), F.max("offer"))
        delays = checkpoint(
            grouped.agg(
                max_delay.alias("delay"),
                (~max_delay.eqNullSafe(F.max("delay"))).alias("grew"),
            )
        )
    return delays.select("place", "delay")


def _build_annotations(
    items: DataFrame, tools: DataFrame, checkpoint: Stager
) -> list[DataFrame]:
    """Build item annotations keyed by `place`: an `owner` flag, a `problem`, or a `tool` and new `order`."""
    # Deduplicate by call id: the first call and the first result with an id are its owners.
    items_by_id = items.dropna(subset="call_id").groupBy(*_CALL_KEY_COLUMNS, "kind")
    owners = checkpoint(
        items_by_id.agg(
            F.min("place").alias("place"), F.min_by("tool", "place").alias("tool")
        )
    )
    calls = owners.filter(F.col("kind") == CALL).drop("kind")
    results = owners.filter(F.col("kind") == RESULT).select(
        *_CALL_KEY_COLUMNS, F.col("place").alias("answer")
    )

    referenced_ids = F.explode(
        F.array_distinct(F.regexp_extract_all("arguments", F.lit(_REFERENCE_PATTERN)))
    )
    dependencies = calls.select(*_CALL_KEY_COLUMNS, F.col("place").alias("needs"))
    edges = checkpoint(
        items.select("conversation", "place", referenced_ids.alias("call_id")).join(
            dependencies, _CALL_KEY_COLUMNS, "left"
        )
    )
    delays = _resolve_dependencies(edges, checkpoint)

    links = checkpoint(
        calls.join(delays, "place", "left").join(
            results.hint("shuffle_hash"), _CALL_KEY_COLUMNS, "full"
        )
    )
    matched = links.dropna(subset=["place", "answer"])
    orphan_results = links.filter(F.isnull("place"))
    after = F.coalesce("delay.after", "place")
    steps = F.coalesce("delay.steps", F.lit(0))
    return [
        owners.select("place", F.lit(True).alias("owner")),
        delays.select("place", _build_sort_key(after, steps, False)),
        matched.select(
            F.col("answer").alias("place"), "tool", _build_sort_key(after, steps, True)
        ),
        _flag_problem(links.filter(F.isnull("answer")), "no_result"),
        _flag_problem(orphan_results.select(F.col("answer").alias("place")), "no_call"),
        _flag_problem(edges.filter(F.isnull("needs")), "unknown_dependency"),
        _flag_problem(delays.filter("delay.cyclic"), "cyclic_dependency"),
        _validate_arguments(items, tools, checkpoint),
    ]


def _build_sort_key(after: Column, steps: Column, is_result: bool) -> Column:
    fields = (
        after.alias("after"),
        steps.alias("steps"),
        "place",
        F.lit(is_result).alias("is_answer"),
    )
    return F.struct(*fields).alias("order")


def link_tool_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Return every message, call and result in `turns` (conv_id, turn, role, text), ordered for training.

    `tools` holds each tool's `name` and the JSON Schema of its `parameters`. Each output row has `conv_id`, a
    zero-based `step`, the source `turn`, `kind`, `call_id`, `tool`, sorted `problems`, and compact `json` with
    sorted keys. Transcript order is preserved, except that a call follows its dependencies and a result
    immediately follows its call. Calls in or downstream of a cycle are not reordered.

    Invalid items are flagged, never dropped. The problem codes are malformed, repeated_id, no_result, no_call,
    unknown_tool, unknown_dependency, cyclic_dependency, and `path: keyword` for arguments that violate the schema.

    Null text is treated as empty, a null turn sorts first, and a null role yields a plain message. Rows with a
    null conv_id form one conversation. Tied turns are ordered by content hash, and duplicate rows are preserved.
    Duplicate JSON keys use the last value, and duplicate tools use the lexicographically smallest schema. A null
    or unparseable schema accepts any arguments. Other columns are ignored.
    """
    spark = turns.sparkSession
    with scratch(spark, "tool-calls") as checkpoint, json_values.repeated_keys_allowed(
        spark
    ):
        items = checkpoint(
            _parse_items(turns.select("conv_id", "turn", "role", "text"))
        )
        metadata = items.select("place", "conversation", "tool", "call_id", "kind")
        annotated = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            _build_annotations(items, tools, checkpoint),
            metadata,
        )
        aggregates = (
            F.max(name).alias(name)
            for name in ("conversation", "tool", "call_id", "kind", "order", "owner")
        )
        merged = annotated.groupBy("place").agg(
            *aggregates, F.collect_set("problem").alias("problems")
        )

        is_invalid_block = (F.col("kind") != MESSAGE) & F.isnull("owner")
        block_problem = F.when(
            is_invalid_block,
            F.when(F.isnull("call_id"), "malformed").otherwise("repeated_id"),
        )
        validated = merged.withColumns(
            {
                "order": F.coalesce(
                    "order", _build_sort_key(F.col("place"), F.lit(0), False)
                ),
                "problems": F.sort_array(
                    F.array_compact(F.array_append("problems", block_problem))
                ),
            }
        )
        numbered = checkpoint(
            with_global_position(checkpoint(validated), ["conversation", "order"])
        )
        start_positions = checkpoint(
            numbered.groupBy("conversation").agg(F.min("position").alias("start"))
        )
        result = numbered.join(start_positions, "conversation").join(
            items.select("place", "json"), "place"
        )
        step = (F.col("position") - F.col("start")).alias("step")
        columns = (
            "conversation.conv_id",
            step,
            "place.turn",
            "kind",
            "call_id",
            "tool",
            "problems",
            "json",
        )
        return stage(result.select(*columns), "linked-turns")
