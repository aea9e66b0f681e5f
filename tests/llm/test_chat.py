"""All chat turns in this module are synthetic test data."""

import json
from operator import itemgetter

import pytest

from spokeline.llm.chat import assemble_conversations, link_tool_calls
from spokeline.llm.tool_calls import (
    canonical_json,
    parse_tool_calls,
    parse_json_object,
    find_schema_violations,
)
from tests.support.compare import collect_records

TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "integer"}, "b": {"type": "number", "minimum": 0}},
        "required": ["a"],
        "additionalProperties": False,
    }
}
TURN_SCHEMA = "conv_id string, turn int, role string, text string, errors string"


def make_tool_call(call_id, name="add", **arguments):
    body = json.dumps({"name": name, "id": call_id, "arguments": arguments})
    return f"<tool_call>{body}</tool_call>"


def ref(call_id):
    return {"$ref": call_id}


def result(call_id, content=1):
    return "tool", json.dumps({"id": call_id, "content": content})


def assistant_turn(*calls):
    return "assistant", "".join(calls)


CONVERSATIONS = {
    "sound": [
        ("user", 'Add "é"\n'),
        assistant_turn(
            "Sure. ", make_tool_call("y", b=2.0, a=ref("x")), make_tool_call("x", a=1)
        ),
        result("y", {"z": 3, "ok": True}),
        result("x"),
    ],
    "across turns": [
        assistant_turn(make_tool_call("x", a=1)),
        assistant_turn(make_tool_call("y", a=ref("x"))),
        result("y"),
        result("x", 7),
    ],
    "cycle": [
        assistant_turn(
            make_tool_call("x", a=ref("y")), make_tool_call("y", a=ref("x"))
        ),
        result("x"),
        result("y"),
    ],
    "forward": [
        assistant_turn(make_tool_call("x", a=ref("y"))),
        result("x"),
        assistant_turn(make_tool_call("y", a=1)),
        result("y"),
    ],
    "reused id": [
        assistant_turn(make_tool_call("x", a=1), make_tool_call("x", a=2)),
        result("x"),
        assistant_turn(make_tool_call("x", a=3)),
    ],
    "early result": [result("x"), assistant_turn(make_tool_call("x", a=1))],
    "second result": [
        assistant_turn(make_tool_call("x", a=1)),
        result("x", "first"),
        result("x", "second"),
    ],
    "bad call": [
        assistant_turn(
            make_tool_call("x", b=-1), make_tool_call("y", "sub"), "<tool_call>{"
        ),
        result("x"),
        result("y"),
    ],
    None: [(None, None), ("tool", None), ("assistant", None), ("tool", "no json")],
}


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        (conv_id, turn_number, *turn, "clashes")
        for conv_id, turns in CONVERSATIONS.items()
        for turn_number, turn in enumerate(turns)
    ]
    rows += [row for row in rows if row[0] == "sound"] + [
        ("unnumbered", None, "user", "x" * 10**6, "")
    ]
    linked_df = link_tool_calls(
        spark.createDataFrame(rows[::-1], TURN_SCHEMA), TOOL_SCHEMAS
    )
    return {
        record["conv_id"]: record
        for record in collect_records(assemble_conversations(linked_df))
    }


def test_serializes_calls_and_results_as_canonical_json_in_dependency_order(records):
    assert records["sound"]["json"] == (
        '{"messages":[{"content":"Add \\"é\\"\\n","role":"user"},'
        '{"content":"Sure.","role":"assistant","tool_calls":['
        '{"arguments":{"a":1},"id":"x","name":"add"},'
        '{"arguments":{"a":{"$ref":"x"},"b":2},"id":"y","name":"add"}]},'
        '{"content":1,"role":"tool","tool_call_id":"x"},'
        '{"content":{"ok":true,"z":3},"role":"tool","tool_call_id":"y"}]}'
    )
    summary = [
        records["sound"][column]
        for column in ("n_messages", "n_calls", "n_results", "valid")
    ]
    assert summary == [4, 2, 2, True]
    assert all(
        canonical_json(json.loads(row["json"])) == row["json"]
        for row in records.values()
    )


def test_reports_validation_errors(records):
    assert {conv_id: record["errors"] for conv_id, record in records.items()} == {
        "sound": [],
        "across turns": [],
        "cycle": ["cycle x", "cycle y"],
        "forward": ["unknown_reference x"],
        "reused id": ["duplicate_id x"],
        "early result": ["unanswered x", "unlinked_result"],
        "second result": ["unlinked_result"],
        "bad call": [
            "invalid_arguments x $.a required",
            "invalid_arguments x $.b minimum",
            "malformed_call",
            "unknown_tool y",
        ],
        None: ["unknown_role", "unlinked_result"],
        "unnumbered": ["no_turn_number"],
    }


def test_result_follows_matching_call_in_same_conversation(records):
    def get_contents(name):
        return [
            message["content"]
            for message in json.loads(records[name]["json"])["messages"]
        ]

    assert get_contents("across turns") == ["", 7, "", 1]
    assert get_contents("second result")[:2] == ["", "first"]


def test_assembles_many_small_turns_into_one_record(spark):
    rows = [("long", 100 * turn, "user", f"turn {turn}", "") for turn in range(-3, 300)]
    linked_df = link_tool_calls(spark.createDataFrame(rows, TURN_SCHEMA), TOOL_SCHEMAS)
    assembled = collect_records(assemble_conversations(linked_df))
    assert len(assembled) == 1
    summary = [
        assembled[0][column] for column in ("n_messages", "part", "n_parts", "valid")
    ]
    assert summary == [303, 0, 1, True]


def test_splits_oversized_conversation_at_record_size_limit(spark):
    rows = [("long", turn, "user", f"turn {turn}", "") for turn in range(25)]
    rows += [
        ("long", 30, "user", f"one of many with the same number {n}", "")
        for n in range(40)
    ]
    linked_df = link_tool_calls(spark.createDataFrame(rows, TURN_SCHEMA), TOOL_SCHEMAS)
    assembled = collect_records(assemble_conversations(linked_df, record_bytes=1000))
    assembled.sort(key=itemgetter("part"))
    get_summary = itemgetter(
        "part", "n_parts", "first_turn", "n_messages", "errors", "valid"
    )
    assert list(map(get_summary, assembled)) == [
        (0, 4, 0, 26, [], True),
        (1, 4, 30, 15, ["continuation"], False),
        (2, 4, 30, 15, ["continuation"], False),
        (3, 4, 30, 9, ["continuation"], False),
    ]
    assert all(len(record["json"].encode()) <= 1000 for record in assembled)
    contents = [
        message["content"]
        for row in assembled
        for message in json.loads(row["json"])["messages"]
    ]
    assert contents == [row[3] for row in sorted(rows)]


def test_splits_by_byte_size_of_deduplicated_turns(spark):
    rows = [("fits", turn, "user", "é", "") for turn in (0, 1)] * 3
    rows += [
        (None, turn, "user", "é" * (99 if turn == 1 else 1), "")
        for turn in (None, *range(4))
    ]
    max_bytes = len(
        canonical_json({"messages": [{"role": "user", "content": "é"}] * 2}).encode()
    )
    linked_df = link_tool_calls(spark.createDataFrame(rows, TURN_SCHEMA), TOOL_SCHEMAS)
    assembled = collect_records(
        assemble_conversations(linked_df, record_bytes=max_bytes)
    )
    summaries = map(itemgetter("n_parts", "part", "conv_id", "n_messages"), assembled)
    assert sorted(summaries) == [
        (1, 0, "fits", 2),
        (3, 0, None, 2),
        (3, 1, None, 1),
        (3, 2, None, 2),
    ]


def test_empty_input_returns_no_records(spark):
    assert assemble_conversations(
        link_tool_calls(spark.createDataFrame([], TURN_SCHEMA), {})
    ).isEmpty()


@pytest.mark.parametrize(
    ("value", "schema", "faults"),
    [
        (True, {"type": "integer"}, ["$ type"]),
        (None, {"type": ["string", "null"]}, []),
        (True, {"enum": [1, 2]}, ["$ enum"]),
        ("abc", {"maxLength": 2}, ["$ maxLength"]),
        (
            [1, "x"],
            {"minItems": 3, "items": {"type": "number"}},
            ["$ minItems", "$[1] type"],
        ),
        ({"a": ref("x"), "c": 1}, TOOL_SCHEMAS["add"], ["$.c not allowed"]),
    ],
)
def test_validates_arguments_against_schema(value, schema, faults):
    assert list(find_schema_violations(value, schema)) == faults


@pytest.mark.parametrize(
    "value",
    ["NaN", "1e999", '"\\ud800"', "[" * 200 + "]" * 200, "[" * 10**5],
    ids=range(5),
)
def test_rejects_json_without_canonical_form(value):
    assert parse_json_object(f'{{"a": {value}}}') is None


def test_parses_arguments_encoded_as_json_string():
    text = '<tool_call>{"id": "x", "name": "add", "arguments": "{\\"a\\": 1}"}</tool_call> done'
    assert parse_tool_calls(text) == ("done", [("x", "add", {"a": 1})], 0)
