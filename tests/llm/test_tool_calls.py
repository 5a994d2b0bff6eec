"""Tests for tool-call linking and JSON Schema validation. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from quarterbook.llm.json_schema import to_canonical_json, parsed, find_violations
from quarterbook.llm.tool_calls import (
    MAX_SHORT_CONVERSATION_SIZE,
    link_tool_calls,
    build_tool_table,
)
from tests.llm.samples import table
from tests.support import largest_task_share

MESSAGES_SCHEMA = (
    "conv_id long, turn long, role string, text string,"
    " tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
BOOKING_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5},
        "nights": {"type": "integer", "minimum": 1, "maximum": 9},
        "board": {"enum": ["half", 2, None]},
        "guests": {
            "type": "array",
            "items": {
                "required": ["age"],
                "properties": {"age": {"type": ["number", "null"]}},
            },
        },
    },
}


@pytest.fixture(scope="module")
def tools(spark):
    return build_tool_table(spark, {"book": BOOKING_SCHEMA, "any": {}})


def make_tool_call(call_id: str | None, *dependency_ids: str) -> tuple:
    return (
        call_id,
        "any",
        json.dumps({"inputs": [{"$ref": ref_id} for ref_id in dependency_ids]}),
    )


def make_assistant_message(conv_id, turn, *calls: tuple) -> tuple:
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_response(conv_id, turn, call_id, text="done") -> tuple:
    return conv_id, turn, "tool", text, None, call_id


def collect_linked_events(
    spark, tools, rows: list[tuple], max_short_size=MAX_SHORT_CONVERSATION_SIZE
) -> dict[int, list]:
    """Link tool calls and return each conversation's events, ordered by position."""
    messages_df = table(spark, rows, MESSAGES_SCHEMA).selectExpr(
        "*", "0 position", "0 part", "0 json"
    )
    linked_events = link_tool_calls(messages_df, tools, max_short_size).collect()
    events_by_conv = {}
    for event in sorted(linked_events, key=lambda row: row.position):
        events_by_conv.setdefault(event.conv_id, []).append(event)
    for events in events_by_conv.values():
        assert [event.position for event in events] == list(range(1, len(events) + 1))
    return events_by_conv


def test_json_parsing_is_strict_and_output_is_canonical(spark):
    cases = {
        ' { "b" : [1.50, {"z": null, "a": "\\u00e9"}], "a": 1.0 } ': (
            '{"a":1,"b":[1.5,{"a":"é","z":null}]}'
        ),
        "null": "null",
        **dict.fromkeys(
            ["", "{} x", "{}] x", "1, 2", '{"a": 1, "a": 2}', "{'a': 1}", None]
        ),
    }
    df = table(spark, cases.items(), "text string, expected string")
    for actual, expected in df.select(
        to_canonical_json(parsed(F.col("text"))), "expected"
    ).collect():
        assert actual == expected


def test_validates_nested_arguments(spark):
    cases = [
        (
            {
                "city": "Ré",
                "nights": 2.0,
                "board": None,
                "guests": [{"age": 1.5, "x": 1}],
            },
            [],
        ),
        (
            {"city": {"$ref": "earlier"}, "guests": [{"age": None}, {"$ref": "other"}]},
            [],
        ),
        ([], ["$ has the wrong type"]),
        ({"pets": 1}, ["$.city is missing", "$.pets is not allowed"]),
        (
            {"city": 7, "nights": 1.5},
            ["$.city has the wrong type", "$.nights has the wrong type"],
        ),
        ({"city": "é", "nights": 0}, ["$.city is too short", "$.nights is too small"]),
        (
            {"city": "Lisbon", "nights": 10},
            ["$.city is too long", "$.nights is too large"],
        ),
        ({"city": "Rio", "board": "2"}, ["$.board is not among the choices"]),
        ({"city": "Rio", "nights": "3"}, ["$.nights has the wrong type"]),
        (
            {"city": "Rio", "guests": [{}, {"age": True}]},
            ["$.guests[0].age is missing", "$.guests[1].age has the wrong type"],
        ),
    ]
    df = table(spark, [(json.dumps(value),) for value, _ in cases], "text string")
    violations_df = df.select(
        find_violations(
            parsed(F.col("text")), parsed(F.lit(json.dumps(BOOKING_SCHEMA)))
        )
    )
    assert [violations for (violations,) in violations_df.collect()] == [
        violations for _, violations in cases
    ]


def assert_violations(spark, cases: list[tuple]) -> None:
    json_rows = [(json.dumps(value), json.dumps(schema)) for value, schema, _ in cases]
    df = table(spark, json_rows, "value string, schema string")
    violations_df = df.select(
        find_violations(parsed(F.col("value")), parsed(F.col("schema")))
    )
    assert [violations for (violations,) in violations_df.collect()] == [
        case[-1] for case in cases
    ]


def test_validates_boolean_schemas_and_nested_arrays(spark):
    nested_array_schema = {"items": {"items": {"items": {"minimum": 0}}}}
    cases = [
        (1, True, []),
        (1, False, ["$ is not allowed"]),
        (-1e300, {"type": "integer", "minimum": 0}, ["$ is too small"]),
        ([[[0, -1, "-1 [{"]]], nested_array_schema, ["$[0][0][1] is too small"]),
    ]
    assert_violations(spark, cases)


def test_validates_const_exclusive_bounds_and_array_constraints(spark):
    fraction_schema = {"exclusiveMinimum": 0, "exclusiveMaximum": 1}
    array_schema = {"minItems": 1, "maxItems": 2, "uniqueItems": True}
    cases = [
        (None, {"const": None}, []),
        ("1", {"const": 1}, ["$ is not the one value allowed"]),
        (0.5, fraction_schema, []),
        (0, fraction_schema, ["$ is too small"]),
        (1, fraction_schema, ["$ is too large"]),
        (0.5, {"minimum": 0, "exclusiveMinimum": True}, []),
        ("no array", array_schema, []),
        ([1, "1"], array_schema, []),
        ([], array_schema, ["$ has too few items"]),
        ([1, 2, 1.0], array_schema, ["$ has too many items", "$ repeats an item"]),
    ]
    assert_violations(spark, cases)


def test_resolves_definitions_and_union_schemas(spark):
    step_ref = {"$ref": "#/$defs/Step"}
    fields = {"n": {"type": "integer"}, "then": {"anyOf": [step_ref, {"type": "null"}]}}
    step_schema = step_ref | {
        "$defs": {"Step": {"type": "object", "required": ["n"], "properties": fields}}
    }
    one_of_schema = {
        "oneOf": [{"type": "string", "minLength": 2}, {"type": "integer", "minimum": 0}]
    }
    cyclic_schema = {"$ref": "#/definitions/it", "minimum": 0}
    cases = [
        ({"n": 1, "then": {"n": 2, "then": None}}, step_schema, []),
        (
            {"n": 1, "then": {"n": 2, "then": {}}},
            step_schema,
            ["$.then.then.n is missing"],
        ),
        ({"n": 1, "then": 2}, step_schema, ["$.then has the wrong type"]),
        ("a", one_of_schema, ["$ is too short"]),
        (-1, one_of_schema, ["$ is too small"]),
        (0.5, one_of_schema, ["$ has the wrong type"]),
        (5, {"anyOf": [{"maximum": 0}, {"minimum": 5}]}, []),
        (
            -1,
            cyclic_schema | {"definitions": {"it": cyclic_schema}},
            ["$ is too small"],
        ),
        (1, {"$ref": "#/$defs/Absent", "anyOf": []}, ["$ has an unresolved schema"]),
    ]
    assert_violations(spark, cases)


def test_resolves_ref_chains_and_reports_unresolved_refs(spark):
    chained_defs = {
        f"d{i}": {"anyOf": [{"$ref": f"#/$defs/d{i + 1}"}]} for i in range(30)
    }
    terminal_def = {"d30": {"properties": {"n": {"minimum": 0}}}}
    chained_schema = {"$ref": "#/$defs/d0", "$defs": chained_defs | terminal_def}
    recursive_schema = {
        "properties": {"n": {"type": "integer"}, "child": {"$ref": "#"}}
    }
    escaped_ref_schema = {
        "$ref": "#/parts/a~1b~0%20c+/1",
        "parts": {"a/b~ c+": [True, {"maximum": 0}]},
    }
    combined_schema = {
        "$ref": "#/$defs/a",
        "$defs": {"a": {"minimum": 2}},
        "oneOf": [{"maximum": 0}],
    }
    invalid_refs = ["other.json#/title", "#anchor", "#/title", "#/title/0"]
    cases = [
        ({"n": 1}, chained_schema, []),
        ({"n": -1}, chained_schema, ["$.n is too small"]),
        (
            {"child": {"child": {"n": "1"}}},
            recursive_schema,
            ["$.child.child.n has the wrong type"],
        ),
        (1, {"$ref": "#"}, []),
        (1, escaped_ref_schema, ["$ is too large"]),
        (1, combined_schema, ["$ is too small", "$ is too large"]),
        *(
            (1, {"$ref": ref, "title": "t"}, ["$ has an unresolved schema"])
            for ref in invalid_refs
        ),
    ]
    assert_violations(spark, cases)


@pytest.fixture(
    scope="module", params=[MAX_SHORT_CONVERSATION_SIZE, 0], ids=["short", "long"]
)
def conversations(request, spark, tools):
    booking_call = "b", "book", '{"nights": 2,  "city": {"$ref": "a\\"1"}}'
    rows = [
        (1, 0, "user", 'Book "it"\n', None, None),
        (1, 1, "assistant", "On it.", [booking_call, ('a"1', "any", "{ }")], None),
        make_tool_response(1, 2, "b", "booked"),
        make_tool_response(1, 3, 'a"1', "Rio"),
        (1, 4, "assistant", "é" * 2_000_000, [], None),
        make_assistant_message(
            2,
            0,
            make_tool_call("a"),
            make_tool_call("a"),
            make_tool_call(None),
            ("u", "unknown", "{}"),
            ("m", "any", "{"),
        ),
        make_assistant_message(
            2, 1, make_tool_call("d", "nowhere"), ("s", "book", "{}")
        ),
        *(
            make_tool_response(2, turn, call_id)
            for turn, call_id in enumerate([*"aumdsaz", None], 2)
        ),
        make_assistant_message(
            3,
            0,
            make_tool_call("x", "y"),
            make_tool_call("y", "x"),
            make_tool_call("self", "self"),
            make_tool_call("free"),
        ),
        *[(None, None, None, None, [None], None), (None, 1, "user", "", None, None)]
        * 2,
        (None, 1, "user", "tied", None, None),
    ]
    return collect_linked_events(spark, tools, rows, request.param)


def test_orders_call_after_the_result_it_depends_on(conversations):
    assert all(event.is_valid for event in conversations[1])
    assert [event.json for event in conversations[1]] == [
        '{"content":"Book \\"it\\"\\n","role":"user","type":"message"}',
        '{"content":"On it.","role":"assistant","type":"message"}',
        '{"arguments":{},"id":"a\\"1","name":"any","role":"assistant","type":"tool_call"}',
        '{"content":"Rio","id":"a\\"1","name":"any","role":"tool","type":"tool_result"}',
        '{"arguments":{"city":{"$ref":"a\\"1"},"nights":2},"id":"b","name":"book",'
        '"role":"assistant","type":"tool_call"}',
        '{"content":"booked","id":"b","name":"book","role":"tool","type":"tool_result"}',
        f'{{"content":"{"é" * 2_000_000}","role":"assistant","type":"message"}}',
    ]


def test_reports_all_errors_without_dropping_events(conversations):
    assert len(conversations[2]) == 15
    assert [
        (event.call_id, *event.problems) for event in conversations[2] if event.problems
    ] == [
        ("a", "repeated_id"),
        (None, "missing_id"),
        ("u", "unknown_tool"),
        ("m", "malformed_arguments"),
        ("d", "unknown_reference"),
        ("s", "$.city is missing"),
        ("a", "unexpected_result"),
        ("z", "unexpected_result"),
        (None, "unexpected_result"),
    ]
    cycle_errors = ["missing_result", "cyclic_reference"]
    assert [event.problems for event in conversations[3]] == [
        cycle_errors,
        cycle_errors,
        cycle_errors,
        cycle_errors[:1],
    ]


def test_handles_null_tied_and_duplicate_rows(conversations):
    assert [event.turn for event in conversations[None]] == [None, 1, 1]
    assert conversations[None][0].json == '{"type":"message"}'


def test_handles_empty_input_and_logs_without_tool_calls(spark, tools):
    assert collect_linked_events(spark, tools, []) == {}
    text_only_df = spark.sql("select 1 conv_id, 0 turn, 'user' role, 'hi' text")
    assert link_tool_calls(text_only_df, build_tool_table(spark, {})).first().is_valid


def test_sorts_shuffled_calls_topologically(spark, tools):
    rng, rows, dependencies = random.Random(0), [], {}
    for conv_id in range(60):
        call_ids = list("abcdef")
        for i, (call_id, turn) in enumerate(zip(call_ids, rng.sample(range(6), 6))):
            dependencies[conv_id, call_id] = rng.sample(
                call_ids[:i], min(i, rng.randint(0, 2))
            )
            turn = i if conv_id < 10 else turn
            rows.append(
                make_assistant_message(
                    conv_id,
                    turn,
                    make_tool_call(call_id, *dependencies[conv_id, call_id]),
                )
            )
            rows.append(make_tool_response(conv_id, rng.randrange(12), call_id))
    for conv_id, events in collect_linked_events(spark, tools, rows).items():
        assert [event.kind for event in events] == ["tool_call", "tool_result"] * 6
        assert all(event.is_valid for event in events)
        order = [event.call_id for event in events[::2]]
        assert order == [event.call_id for event in events[1::2]]
        assert all(
            set(dependencies[conv_id, call_id]) <= set(order[:i])
            for i, call_id in enumerate(order)
        )
        assert conv_id >= 10 or order == sorted(order)


def test_short_and_long_conversation_paths_produce_same_order(spark, tools):
    rng, rows = random.Random(1), []
    for conv_id in [None, *range(150)]:
        for _ in range(rng.randint(1, 6)):
            dependency_ids = rng.sample("abcde", rng.randint(0, 2))
            rows.append(
                make_assistant_message(
                    conv_id,
                    rng.randrange(4),
                    make_tool_call(rng.choice("abcd"), *dependency_ids),
                )
            )
            rows.append(
                make_tool_response(conv_id, rng.randrange(6), rng.choice("abcde"))
            )
    rows += rows[::7]
    assert collect_linked_events(
        spark, tools, rows, max_short_size=8
    ) == collect_linked_events(spark, tools, rows)


def test_long_conversation_is_distributed_across_tasks(
    spark, tools, without_broadcasts
):
    rows = [
        make_assistant_message(
            1, i, make_tool_call(str(i), *{"0", str(i - 1)} if i else ())
        )
        for i in range(3000)
    ]
    events_df = link_tool_calls(table(spark, rows, MESSAGES_SCHEMA), tools)
    assert events_df.filter("position = turn + 1").count() == len(rows)
    assert largest_task_share(events_df) < 0.6
