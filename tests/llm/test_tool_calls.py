"""Tests for tool call linking and argument validation. All conversations are synthetic."""

import json

import pytest

from quipuflow.llm import tool_calls
from quipuflow.llm.tool_schemas import validate_arguments, parse_tools
from tests.llm.texts import with_conflicting_columns
from tests.support import create_dataframe, collect_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SEARCH_TOOL_SCHEMA = {
    "properties": {
        "query": {"type": "string"},
        "limit": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "mode": {"enum": ["fast", 2]},
        "tags": {"type": "array", "items": {"type": "string"}},
    },
    "required": ["query"],
    "additionalProperties": False,
}


@pytest.fixture(scope="module")
def tools(spark):
    rows = [
        ("search", json.dumps(SEARCH_TOOL_SCHEMA)),
        ("search", json.dumps(SEARCH_TOOL_SCHEMA)),
        ("any", None),
        (None, "{}"),
    ]
    return create_dataframe(spark, "name string, parameters string", rows)


def make_tool_call(
    call_id: str | None, *depends_on: str, name: str = "any", **extra_fields
) -> str:
    return f"<tool_call>{json.dumps({'name': name, 'id': call_id, 'depends_on': depends_on, **extra_fields})}</tool_call>"


def result(call_id: str, content="done") -> tuple[str, str]:
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def format_transcripts(spark, tools, rows) -> list[tuple]:
    messages_df = tool_calls.link_tool_calls(
        with_conflicting_columns(create_dataframe(spark, TURNS_SCHEMA, rows)), tools
    )
    return collect_tuples(
        tool_calls.build_transcripts(messages_df), "conv_id", "first_turn", "piece"
    )


def test_orders_calls_by_dependency_and_pairs_them_with_results(spark, tools):
    calls = (
        make_tool_call("c", "b", "a")
        + make_tool_call("b", "a", arguments='{"z": 1.50, "a": {"y": null, "x": "é"}}')
        + make_tool_call("a")
    )
    turns = [
        ("user", 'Say "hi"\n'),
        ("assistant", f"On it. {calls}"),
        result("b", {"k": [2], "j": 1}),
        result("c"),
        result("a"),
    ]
    turns += [
        ("assistant", make_tool_call("d", "c")),
        result("d"),
        (None, None),
        ("user", "x" * 200_000),
    ]
    rows = [(1, turn_index, *turn) for turn_index, turn in enumerate(turns)]

    def make_call_and_result(
        call_id: str, *depends_on: str, arguments=None, content="done"
    ) -> list[dict]:
        common_fields = {"call_id": call_id, "name": "any"}
        call_message = (
            common_fields
            | {"role": "assistant", "arguments": arguments or {}}
            | ({"depends_on": depends_on} if depends_on else {})
        )
        return [call_message, common_fields | {"role": "tool", "content": content}]

    messages = [
        {"role": "user", "content": 'Say "hi"\n'},
        {"role": "assistant", "content": "On it."},
        *make_call_and_result("a"),
        *make_call_and_result(
            "b",
            "a",
            arguments={"z": 1.5, "a": {"y": None, "x": "é"}},
            content={"k": [2], "j": 1},
        ),
        *make_call_and_result("c", "a", "b"),
        *make_call_and_result("d", "c"),
        {},
        {"role": "user", "content": "x" * 200_000},
    ]
    canonical_json = json.dumps(
        messages, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert format_transcripts(spark, tools, rows + rows[:4]) == [
        (1, 0, 0, 12, 4, True, [], canonical_json)
    ]


def test_reports_link_errors_without_dropping_messages(spark, tools):
    cases = [
        ([("assistant", make_tool_call("a"))], ["no_result"]),
        ([result("a")], ["orphan_result"]),
        ([result("a"), ("assistant", make_tool_call("a"))], ["result_before_call"]),
        (
            [("assistant", make_tool_call("a") * 2), result("a"), result("a", "again")],
            ["duplicate_id", "duplicate_result"],
        ),
        (
            [
                ("assistant", make_tool_call("a", "b") + make_tool_call("b", "a")),
                result("a"),
                result("b"),
            ],
            ["cyclic_dependency"] * 2,
        ),
        (
            [
                ("assistant", make_tool_call("a", "b")),
                result("a"),
                ("assistant", make_tool_call("b")),
                result("b"),
            ],
            ["unknown_dependency"],
        ),
        (
            [("assistant", make_tool_call(None, name="nothing"))],
            ["missing_id", "unknown_tool"],
        ),
        (
            [("assistant", make_tool_call("a", name="search")), result("a")],
            ["missing_argument:query"],
        ),
        (
            [("assistant", '<tool_call>{"id": "a'), ("tool", None), ("tool", "")],
            ["bad_json"] * 3,
        ),
        ([("user", make_tool_call("a")), ("assistant", "")], []),
    ]
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, (turns, _) in enumerate(cases)
        for turn_index, turn in enumerate(turns)
    ]
    actual = format_transcripts(
        spark,
        tools,
        [
            *rows,
            (None, None, "assistant", make_tool_call("a")),
            (None, 1, *result("a")),
        ],
    )
    assert [row[6] for row in actual] == [errors for _, errors in cases] + [[]]
    assert [row[3] for row in actual] == [1, 1, 2, 4, 4, 4, 1, 2, 3, 2, 2]


def test_splits_large_conversation_into_bounded_chunks(spark, tools, monkeypatch):
    monkeypatch.setattr(tool_calls, "PART_TURNS", 20)
    monkeypatch.setattr(tool_calls, "PART_BYTES", 1_000)
    chunks = format_transcripts(
        spark, tools, [(1, min(i, 100), "user", str(i)) for i in range(500)]
    )
    contents = [
        int(message["content"])
        for *_, transcript in chunks
        for message in json.loads(transcript)
    ]
    assert contents[:100] == list(range(100)) and sorted(contents) == list(range(500))
    assert max(chunk[3] for chunk in chunks) < 60


def test_null_turn_number_sorts_first_in_same_transcript(spark, tools):
    transcript = '[{"content":"a"},{"content":"b"}]'
    assert format_transcripts(
        spark, tools, [(1, 3, None, "b"), (1, None, None, "a")]
    ) == [(1, 3, 0, 2, 0, True, [], transcript)]


def test_empty_input_returns_no_transcripts(spark, tools):
    assert format_transcripts(spark, tools, []) == []


def problems_under(spark, schema: dict, arguments) -> list[list[str]]:
    tool_df = parse_tools(
        create_dataframe(
            spark, "name string, parameters string", [("tool", json.dumps(schema))]
        )
    )
    rows = [(i, "tool", text) for i, text in enumerate(arguments)]
    calls_df = create_dataframe(
        spark, "no int, name string, arguments string", rows
    ).join(tool_df, "name")
    return [
        row[1]
        for row in collect_tuples(
            calls_df.select(
                "no", validate_arguments(calls_df["arguments"], calls_df["schema"])
            )
        )
    ]


def test_validates_arguments_against_schema(spark):
    cases = {
        '{"query": "", "limit": 2.0, "mode": 2, "tags": ["a"]}': [],
        '{"query": "q", "limit": null}': [],
        '{"limit": 1.5, "other": 1}': [
            "missing_argument:query",
            "unexpected_argument:other",
            "wrong_type:limit",
        ],
        '{"query": 7, "limit": 10, "mode": "2"}': [
            "out_of_range:limit",
            "not_allowed:mode",
            "wrong_type:query",
        ],
        '{"query": "q", "tags": ["a", 1]}': ["wrong_type:tags"],
        "[1]": ["bad_arguments"],
    }
    assert problems_under(spark, SEARCH_TOOL_SCHEMA, cases) == list(cases.values())


def test_validates_nested_arguments_and_reports_error_paths(spark):
    stop_schema = {
        "type": "object",
        "properties": {
            "city": {"type": "string", "minLength": 2, "maxLength": 4},
            "seat": {"enum": [None, "aisle"]},
        },
        "required": ["city"],
        "additionalProperties": False,
    }
    trip_schema = {
        "properties": {
            "stops": {
                "type": "array",
                "items": stop_schema,
                "minItems": 1,
                "maxItems": 2,
            },
            "grid": {"items": {"items": {"maximum": 5}}},
            "prices": {"additionalProperties": {"type": "number"}},
        }
    }
    cases = {
        '{"stops": [{"city": "éééé", "seat": null}], "grid": [[5, "9"], 9], "prices": {"a.b": 1}, "more": [{}]}': [],
        '{"stops": []}': ["wrong_length:stops"],
        '{"stops": [{}, {}, null]}': [
            "wrong_length:stops",
            "missing_argument:stops.city",
            "wrong_type:stops",
        ],
        '{"stops": [{"city": "x", "pet": 1}]}': [
            "unexpected_argument:stops.pet",
            "wrong_length:stops.city",
        ],
        '{"stops": [{"city": "Lima", "seat": "roof"}]}': ["not_allowed:stops.seat"],
        '{"grid": [[1], [2, 6.5]], "prices": {"tea": "1"}}': [
            "wrong_type:prices.tea",
            "out_of_range:grid",
        ],
        "": ["bad_arguments"],
        None: ["bad_arguments"],
    }
    assert problems_under(spark, trip_schema, cases) == list(cases.values())


def test_validates_deeply_nested_arguments(spark):
    schema, arguments = {"type": "string"}, 1
    for _ in range(60):
        schema = {"properties": {"a": {"items": schema}}}
        arguments = {"a": [arguments]}
    assert problems_under(spark, schema, [json.dumps(arguments)]) == [
        ["wrong_type:" + ".".join("a" * 60)]
    ]
