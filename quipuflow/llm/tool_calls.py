"""Format tool-use conversations as canonical JSON, with every call followed by its result.

An `assistant` turn encodes each call as `<tool_call>{"id", "name", "arguments", "depends_on"}</tool_call>`, and a
`tool` turn is `{"tool_call_id", "content"}`. Results may be logged in any order. Canonical JSON has sorted keys at
every depth and no whitespace. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    forall,
    lit,
    octet_length,
    parse_json,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)

from quipuflow.llm.expressions import bind_once
from quipuflow.llm.tool_schemas import validate_arguments, parse_tools
from quipuflow.llm.workspace import Store, aggregate_for_skew_join, workspace
from quipuflow.staging import stage

# A transcript spans at most `PART_TURNS` turn numbers, and is split further if it exceeds `PART_BYTES` bytes.
PART_TURNS = 1_024
PART_BYTES = 2**24

_CALL = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_WITHOUT_NULLS = {"ignoreNullFields": "true"}
_EVENT = {
    "kind": "string",
    "content": "string",
    "call_id": "string",
    "name": "string",
    "arguments": "string",
    "depends_on": "array<string>",
    "problem": "string",
}


def _build_event(**fields: Column) -> Column:
    return struct(
        *(
            fields.get(name, lit(None)).cast(data_type).alias(name)
            for name, data_type in _EVENT.items()
        )
    )


def _to_json_string(text: Column) -> Column:
    return to_json(text.cast("variant"))


def _parse_call(raw: Column) -> Column:
    def to_event(call: Column) -> Column:
        # Arguments may be an object or a JSON-encoded string containing one.
        arguments = coalesce(
            try_variant_get(call, "$.arguments", "string"), when(call.isNotNull(), "{}")
        )
        dependencies = try_variant_get(call, "$.depends_on", "array<string>")
        return _build_event(
            kind=lit("call"),
            content=when(call.isNull(), _to_json_string(raw)),
            call_id=try_variant_get(call, "$.id", "string"),
            name=try_variant_get(call, "$.name", "string"),
            arguments=coalesce(
                to_json(try_parse_json(arguments)), _to_json_string(arguments)
            ),
            depends_on=when(
                size(dependencies) > 0,
                sort_array(array_distinct(array_compact(dependencies))),
            ),
            problem=when(call.isNull(), "bad_json"),
        )

    return bind_once(try_parse_json(raw), to_event)


def _parse_result(raw: Column) -> Column:
    def to_event(result: Column) -> Column:
        return _build_event(
            kind=lit("result"),
            content=coalesce(
                to_json(try_variant_get(result, "$.content", "variant")),
                _to_json_string(raw),
            ),
            call_id=try_variant_get(result, "$.tool_call_id", "string"),
            problem=when(result.isNull(), "bad_json"),
        )

    return bind_once(try_parse_json(raw), to_event)


def _sort_topologically(calls: Column) -> Column:
    """Sort one turn's calls topologically, emitting those with no pending dependencies each round (Kahn, 1962).

    Input order is preserved within a round. Calls in or downstream of a cycle come last and are flagged.
    """

    def build_state(ordered: Column, waiting: Column, is_stuck: Column) -> Column:
        return struct(
            ordered.alias("ordered"),
            waiting.alias("waiting"),
            is_stuck.alias("is_stuck"),
        )

    def run_round(state: Column, _: Column) -> Column:
        def emit_ready(pending_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return coalesce(
                    arrays_overlap(call["depends_on"], pending_ids), lit(False)
                )

            waiting = state["waiting"]
            ready = F.filter(waiting, lambda call: ~is_blocked(call))
            return build_state(
                concat(state["ordered"], ready),
                F.filter(waiting, is_blocked),
                forall(waiting, is_blocked),
            )

        return when(state["is_stuck"], state).otherwise(
            bind_once(state["waiting"]["call_id"], emit_ready)
        )

    def finish(state: Column) -> Column:
        cyclic = transform(
            state["waiting"],
            lambda call: call.withField("problem", lit("cyclic_dependency")),
        )
        return concat(state["ordered"], cyclic)

    return aggregate(
        calls, build_state(F.slice(calls, 1, 0), calls, lit(False)), run_round, finish
    )


def _annotate_turns(turns: DataFrame) -> DataFrame:
    """Add a `has_calls` flag and a `tie` hash that breaks ties between equal turn numbers."""
    return turns.selectExpr(
        "conv_id",
        "turn",
        "role",
        "text",
        "shiftrightunsigned(xxhash64(role, text), 1) AS tie",
        "(role = 'assistant' AND contains(text, '<tool_call>')) IS TRUE AS has_calls",
    )


def _text_messages(annotated: DataFrame) -> DataFrame:
    """Build messages from the text outside tool calls and results."""
    has_calls = col("has_calls")
    stripped_text = trim(regexp_replace("text", _CALL, ""))
    payload = struct(
        when(has_calls, stripped_text).otherwise(col("text")).alias("content"), "role"
    )
    text_turns = annotated.where(
        ~col("role").eqNullSafe("tool") & (~has_calls | stripped_text.rlike(r"\S"))
    )
    return text_turns.select(
        "conv_id",
        "turn",
        "tie",
        lit(0).alias("step"),
        lit("text").alias("kind"),
        lit(None).cast("string").alias("call_id"),
        array().cast("array<string>").alias("problems"),
        to_json(payload, _WITHOUT_NULLS).alias("message"),
    )


def _extract_tool_events(annotated: DataFrame) -> DataFrame:
    """Return one row per tool call or result, with `place` as its sort key."""
    text = col("text")
    calls = bind_once(
        transform(regexp_extract_all(text, lit(_CALL), 1), _parse_call),
        _sort_topologically,
    )
    events = posexplode(
        when(col("has_calls"), calls).otherwise(array(_parse_result(text)))
    ).alias("step", "event")
    exploded = annotated.where("has_calls OR role = 'tool'").select(
        "conv_id", "turn", "role", "tie", events
    )
    return exploded.select(
        "conv_id", struct("turn", "tie", "step").alias("place"), "role", "event.*"
    )


def _link_tool_events(events: DataFrame, store: Store) -> DataFrame:
    """Join each event to the first `call` and first result position (`answered`) for its conversation and call id.

    `needs_unknown` flags a dependency on a call that is missing or first appears in a later turn.
    """
    events = events.withColumn("link", struct("conv_id", "call_id"))
    events_with_id = events.where("call_id IS NOT NULL")
    first_events = aggregate_for_skew_join(
        events_with_id,
        "link",
        call=expr("min(struct(place, name)) FILTER (WHERE kind = 'call')"),
        answered=expr("min(place) FILTER (WHERE kind = 'result')"),
    )
    first_events = store(first_events).hint("shuffle_hash")
    dependencies = events_with_id.selectExpr(
        "link AS needed_by", "conv_id", "place", "explode(depends_on) AS call_id"
    )
    dependencies = dependencies.withColumn("link", struct("conv_id", "call_id")).join(
        first_events, "link", "left"
    )
    unmet = dependencies.where(
        "call IS NULL OR struct(call.place.turn, call.place.tie) > struct(place.turn, place.tie)"
    )
    unmet_flags = store(
        unmet.selectExpr("needed_by AS link", "true AS needs_unknown").distinct()
    )
    return events.join(first_events, "link", "left").join(unmet_flags, "link", "left")


def _validate_tool_event() -> Column:
    link_problem = expr("""CASE WHEN call_id IS NULL THEN 'missing_id'
            WHEN kind = 'call' AND place > call.place THEN 'duplicate_id'
            WHEN kind = 'call' THEN if(answered IS NULL, 'no_result', NULL)
            WHEN call IS NULL THEN 'orphan_result'
            WHEN place > answered THEN 'duplicate_result'
            WHEN place < call.place THEN 'result_before_call' END""")
    is_call = col("kind") == "call"
    problems = array_compact(
        array(
            "problem",
            link_problem,
            when(is_call & col("needs_unknown"), "unknown_dependency"),
        )
    )
    return (
        when(col("problem") == "bad_json", array("problem"))
        .when(
            is_call,
            concat(problems, validate_arguments(col("arguments"), col("schema"))),
        )
        .otherwise(problems)
    )


def _tool_messages(linked_events: DataFrame) -> DataFrame:
    """Format events in the `_text_messages` schema. A call's first result inherits the call's `place` and `name`."""
    is_first_result = expr("kind = 'result' AND place = answered AND call IS NOT NULL")
    sort_key, name = (
        when(is_first_result, col(f"call.{field}")).otherwise(col(field))
        for field in ("place", "name")
    )
    payload = struct(
        parse_json("arguments").alias("arguments"),
        "call_id",
        parse_json("content").alias("content"),
        "depends_on",
        name.alias("name"),
        "role",
    )
    return linked_events.select(
        "conv_id",
        sort_key["turn"].alias("turn"),
        sort_key["tie"].alias("tie"),
        (2 * sort_key["step"] + expr("if(kind = 'call', 1, 2)")).alias("step"),
        "kind",
        "call_id",
        _validate_tool_event().alias("problems"),
        to_json(payload, _WITHOUT_NULLS).alias("message"),
    )


def link_tool_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per text, call and result, with its `kind`, canonical `message` and validation `problems`.

    `turns` has `conv_id`, `turn`, `role` and `text`; `tools` has a `name` and a JSON schema in `parameters`. Messages
    in a conversation sort by `turn`, `tie` and `step`: calls follow their dependencies, and each result directly
    follows its call. Malformed or unmatched events keep their position and are flagged. A null role or text is
    omitted from the message, null turns sort first, and null ids form a single conversation. Duplicate rows produce
    duplicate messages, but are not flagged as duplicate calls or results.

    Only calls and results are shuffled and materialized. All other text is read lazily from `turns`.
    """
    annotated = _annotate_turns(turns)
    with workspace(turns.sparkSession) as store:
        linked_events = _link_tool_events(
            store(_extract_tool_events(annotated)), store
        ).join(store(parse_tools(tools)), "name", "left")
        return _text_messages(annotated).unionByName(
            stage(_tool_messages(linked_events))
        )


def build_transcripts(messages: DataFrame) -> DataFrame:
    """Aggregate `link_tool_calls` messages into one deduplicated JSON array per conversation, with their `problems`.

    To bound task memory, very long conversations are split into parts, ordered by `first_turn` and `piece`.
    A call and its result always stay in the same part. Null turn numbers are grouped with turn 0.
    """
    with_block = messages.withColumn(
        "block", expr(f"struct(conv_id, coalesce(turn, 0) div {PART_TURNS} AS turns)")
    )
    sizes = aggregate_for_skew_join(
        with_block, "block", pieces=ceil(F.sum(octet_length("message")) / PART_BYTES)
    )
    parts = with_block.join(stage(sizes.where("pieces > 1")), "block", "left").groupBy(
        "block",
        expr("if(pieces IS NULL, NULL, turn) AS lone_turn"),
        expr("coalesce(floor(tie / pow(2, 63) * pieces), 0) AS piece"),
    )
    entry = struct("turn", "tie", "step", "kind", "problems", "message")
    return parts.agg(sort_array(collect_set(entry)).alias("entries")).selectExpr(
        "block.conv_id",
        "array_min(entries.turn) AS first_turn",
        "piece",
        "size(entries) AS n_messages",
        "size(filter(entries, entry -> entry.kind = 'call')) AS n_calls",
        "size(flatten(entries.problems)) = 0 AS is_valid",
        "flatten(entries.problems) AS problems",
        "concat('[', array_join(entries.message, ','), ']') AS transcript",
    )
