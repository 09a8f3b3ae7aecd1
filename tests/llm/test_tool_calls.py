"""Tool calls in a made-up conversation: links, order, errors and canonical JSON."""

import json

from strandworks.llm.tool_calls import format_chats

TOOLS = [("find", "query", "string", True), ("find", "limit", "integer", False), ("sum", "values", "array", True), ("sum", "exact", "boolean", None)]


def call(i, name, arguments):
    return {"id": i, "name": name, "arguments": arguments}


def test_conversation(spark):
    calls = [call("c", "sum", {"values": ["${a}", "${b}"]}), call("b", "find", {"query": "${a} x", "limit": 2}), call("a", "find", {"limit": 1, "query": "é \"q\""}),
             call("d", "find", {"limit": 1.5, "other": 1}), call("e", "gone", {}), call("x", "sum", {"values": "${y}"}), call("y", "sum", {"values": ["${x}"]})]
    result = lambda i, content: ("tool", json.dumps({"tool_call_id": i, "content": content}))
    turns = [("user", "Hi { there"), ("assistant", json.dumps({"tool_calls": calls, "content": "Looking"})), result("a", '{"z": 1, "b": [2,  3]}'), result("b", "plain"),
             result("c", "5"), result("a", "again"), result("q", "lost"), ("assistant", None), ("assistant", '{"content": "no calls"}'),
             ("assistant", json.dumps({"tool_calls": [call("a", "find", {"query": "q"})]}))]
    rows = [(conv, i, role, text, "x") for conv in (1, 2) for i, (role, text) in enumerate(turns)] + [(None, 0, "assistant", turns[1][1], "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string")
    out = format_chats(df, spark.createDataFrame(TOOLS, "tool string, name string, type string, required boolean")).collect()
    own = sorted((r for r in out if r.conv_id == 1), key=lambda r: (r.turn, r.level, r.place))
    assert len(own) == sum(r.conv_id == 2 for r in out) and len(out) == 2 * len(own) + 8
    assert [r.call_id for r in own if r.turn == 1] == [None, "a", "d", "e", "b", "c", "x", "y"]
    by = {(r.turn, r.call_id): r for r in own}
    assert by[1, "a"].json == '{"arguments":{"limit":1,"query":"é \\"q\\""},"id":"a","name":"find","result":{"b":[2,3],"z":1}}'
    assert json.loads(by[1, "b"].json)["result"] == "plain" and json.loads(by[1, "c"].json)["result"] == 5
    assert [by[1, c].errors for c in "abc"] == [[], [], []]
    assert by[1, "d"].errors == ["no result", "missing query", "unknown other", "wrong type of limit"]
    assert by[1, "e"].errors == ["no result", "unknown tool"]
    assert by[1, "x"].errors == ["no result", "circular reference", "wrong type of values"] and by[1, "y"].errors == ["no result", "circular reference"]
    assert by[5, "a"].errors == ["repeated result"] and by[6, "q"].errors == ["no call"] and by[9, "a"].errors == ["repeated identifier"]
    assert by[0, None].json == '{"content":"Hi { there","role":"user"}' and by[1, None].json == '{"content":"Looking","role":"assistant"}'
    assert by[7, None].json == '{"role":"assistant"}'


def test_copies_and_calls_without_conversation(spark):
    """A made-up call and its result, each stored twice, and the call once more without conv_id."""
    asks = json.dumps({"tool_calls": [call("a", "find", {"query": "q"})]})
    rows = [(1, 0, "assistant", asks)] * 2 + [(1, 1, "tool", '{"tool_call_id": "a", "content": "5"}')] * 2 + [(None, 0, "assistant", asks)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = format_chats(df, spark.createDataFrame(TOOLS, "tool string, name string, type string, required boolean")).collect()
    calls = [r for r in out if r.call_id]
    assert sorted(r.errors for r in calls if r.conv_id and r.turn == 0) == [[], ["repeated identifier"]]
    assert [r.errors for r in calls if r.turn == 1] == [["repeated result"]]
    assert [r.errors for r in calls if r.conv_id is None] == [["no conversation", "no result"]]


def test_empty_tables(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    tools = spark.createDataFrame([], "tool string, name string, type string, required boolean")
    assert format_chats(df, tools).collect() == []
