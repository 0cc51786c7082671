"""Tests for tool call linking and validation. All conversations and tools are synthetic."""

import json
import random

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from fitloom.llm.json_values import (
    canonical_json,
    check_schema,
    parse_strict_json,
    violations,
)
from fitloom.llm.tool_calls import MESSAGE_SCHEMA, topological_sort, link_tool_calls
from tests.llm.support import documents
from tests.support.compare import fetch

SCHEMAS = {
    "ping": {},
    "find": {
        "type": "object",
        "properties": {
            "city": {"type": "string", "minLength": 2, "pattern": "^[A-ZÖ]"},
            "days": {"type": "integer", "maximum": 7},
            "units": {"type": "array", "items": {"enum": ["c", "f"]}},
            "near": {"anyOf": [{"type": "null"}, {"type": "number"}]},
        },
        "required": ["city"],
        "additionalProperties": False,
    },
}


def call(call_id, *depends_on, name="ping", arguments=None):
    return call_id, name, arguments, list(depends_on) or None


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, None, list(calls)


def result(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, call_id, None


def collect_tool_call_links(spark, messages):
    rows = fetch(link_tool_calls(documents(spark, messages, MESSAGE_SCHEMA), SCHEMAS))
    rows_by_key = {(row["conv_id"], row["turn"]): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_results_follow_calls_in_dependency_order_as_canonical_json(spark):
    find_call = call(
        "a", name="find", arguments='{ "days": 2.0e0, "city": "\\u00d6rebro" }'
    )
    chat = [
        (1, 0, "user", "é\n" * 100_000, None, None),
        result(1, 2, "b"),
        make_tool_call_message(1, 1, call("b", "a"), find_call),
    ]
    null_id_chat = [
        make_tool_call_message(None, None, call("a")),
        result(None, 5, "a", None),
    ]
    rows = collect_tool_call_links(
        spark, [*chat, *chat, result(1, 3, "a", "sunny"), *null_id_chat]
    )
    assert rows.keys() == {(1, 0), (1, 1), (None, None)} and not any(
        row["problems"] for row in rows.values()
    )
    assert json.loads(rows[1, 0]["json"]) == [
        {"role": "user", "content": "é\n" * 100_000}
    ]
    assert rows[1, 1]["json"] == (
        '[{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{"city":"Örebro","days":2},"id":"a","name":"find"},{"arguments":{},"id":"b","name":"ping"}]},'
        '{"content":"sunny","role":"tool","tool_call_id":"a"},{"content":"ok","role":"tool","tool_call_id":"b"}]'
    )
    assert [
        (rows[key]["n_calls"], rows[key]["n_answered"])
        for key in [(1, 1), (None, None)]
    ] == [(2, 2), (1, 1)]


def test_reports_all_validation_errors_without_dropping_messages(spark):
    messages = [
        make_tool_call_message(
            1, 1, call("a", "b"), call("b", "a"), call("c", "later", "nowhere"), None
        ),
        make_tool_call_message(
            1, 2, call("later", "c"), call("later"), call("a"), call(None)
        ),
        make_tool_call_message(
            1,
            3,
            call("d", name="gone"),
            call("e", arguments='{"x":'),
            call("f", name="find"),
        ),
        *(result(1, 4, call_id) for call_id in ("a", "b", "c", "later", "d", "e")),
        result(1, 5, "a", "second answer"),
        result(1, 6, None),
        result(2, 1, "f"),
        (None,) * 6,
    ]
    assert {
        key: row["problems"]
        for key, row in collect_tool_call_links(spark, messages).items()
    } == {
        (1, 1): [
            "c: unmet dependency later",
            "c: unmet dependency nowhere",
            "a: circular dependency",
            "b: circular dependency",
        ],
        (1, 2): ["later: id used before", "a: id used before", "None: no id"],
        (1, 3): [
            "d: unknown tool",
            "e: malformed arguments",
            "f: $.city required",
            "f: no result",
        ],
        (1, 5): ["a: result without an open call"],
        (1, 6): ["None: result without an open call"],
        (2, 1): ["f: result without an open call"],
        (None, None): [],
    }


def test_long_conversation_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    calls = [
        make_tool_call_message(1, 2 * i, call(f"c{i}", *(["c0"] if i else [])))
        for i in range(600)
    ]
    messages = documents(
        spark,
        [*calls, *(result(1, 2 * i + 1, f"c{i}") for i in range(600))],
        MESSAGE_SCHEMA,
    )
    linked_df = link_tool_calls(messages, SCHEMAS)
    rows = linked_df.selectExpr(
        "n_answered", "problems", "spark_partition_id() AS task"
    ).collect()
    assert [row[:2] for row in rows] == [(1, [])] * 600 and len(
        {row.task for row in rows}
    ) > 1


def test_empty_input_returns_no_rows(spark):
    assert collect_tool_call_links(spark, []) == {}


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@for_all(st.lists(st.sets(st.integers(0, 6), max_size=2), min_size=7, max_size=7))
def test_topological_sort_picks_lowest_ready_node_first(dependencies):
    expected = []
    while ready := [
        node
        for node, deps in enumerate(dependencies)
        if node not in expected and deps <= set(expected)
    ]:
        expected.append(ready[0])
    assert topological_sort(dependencies) == (
        expected,
        sorted(set(range(7)) - set(expected)),
    )


def test_schema_violations_report_json_path_and_keyword():
    arguments = {
        "city": "x",
        "days": True,
        "units": ["c", "k"],
        "near": "here",
        "more": 1,
    }
    assert list(violations(arguments, SCHEMAS["find"])) == [
        "$.city minLength",
        "$.city pattern",
        "$.days type",
        "$.more not allowed",
        "$.near anyOf",
        "$.units[1] enum",
    ]
    assert list(
        violations({"city": "Oslo", "days": 8, "near": 1.5}, SCHEMAS["find"])
    ) == ["$.days maximum"]
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"x": {"oneOf": []}}})


@pytest.mark.parametrize(
    "text", ['{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"', "[" * 100_000], ids=range(5)
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse_strict_json(text)


def test_equal_values_serialize_to_same_canonical_json():
    equivalent_texts = [
        '{"b": [1.0, -0.0, 5e-1], "a": "\\u00e9"}',
        '{"a":"é","b":[1,0,0.5]}',
    ]
    assert {canonical_json(parse_strict_json(text)) for text in equivalent_texts} == {
        equivalent_texts[1]
    }
    large_number_texts = [
        "[1e16, 9007199254740993.0, 0e999999999]",
        "[10000000000000000,9007199254740993,0]",
    ]
    assert {canonical_json(parse_strict_json(text)) for text in large_number_texts} == {
        large_number_texts[1]
    }


def test_messages_in_same_turn_are_ordered_by_dependency_depth(spark):
    rng = random.Random(1)
    chats = [
        {
            call_id: rng.sample(sorted(set("abcd") - {call_id}), rng.randint(0, 1))
            for call_id in "abcd"
        }
        for _ in range(30)
    ]
    messages = [
        make_tool_call_message(i, 1, call(call_id, *chat[call_id]))
        for i, chat in enumerate(chats)
        for call_id in chat
    ]
    messages += [
        result(i, 1, call_id, f"{i}{call_id}")
        for i, chat in enumerate(chats)
        for call_id in chat
    ]

    def get_depth(chat, call_id, depth=0):
        return (
            None
            if depth > len(chat)
            else (
                get_depth(chat, chat[call_id][0], depth + 1) if chat[call_id] else depth
            )
        )

    rows = fetch(link_tool_calls(documents(spark, messages, MESSAGE_SCHEMA), SCHEMAS))
    assert len(rows) == 4 * len(chats) and {None, 0, 1, 2} <= {
        row["step"] for row in rows
    }
    for row in rows:
        _, tool_result = json.loads(row["json"])
        call_id = tool_result["tool_call_id"]
        assert (
            row["step"] == get_depth(chats[row["conv_id"]], call_id)
            and tool_result["content"] == f"{row['conv_id']}{call_id}"
        )
        assert row["problems"] == (
            [f"{call_id}: circular dependency"] if row["step"] is None else []
        )


def test_handles_deeply_nested_json_and_invalid_utf8(spark):
    depths = [100, 101, 900, 9_990, 200_000]
    messages = [
        make_tool_call_message(depth, 1, call("a", arguments="[" * depth + "]" * depth))
        for depth in depths
    ]
    corrupted_df = documents(spark, messages, MESSAGE_SCHEMA).selectExpr(
        "* EXCEPT (text)", "CAST(X'61FF' AS string) AS text"
    )
    rows = sorted(link_tool_calls(corrupted_df, SCHEMAS).collect())
    assert ["a: malformed arguments" in row.problems for row in rows] == [
        depth > 100 for depth in depths
    ]
    assert {json.loads(row.json)[0]["content"] for row in rows} == {"a\ufffd"}
