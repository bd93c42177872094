"""Linked calls in a made-up chat with every kind of mistake."""

import json

from ledgerline.llm.tool_calls import link_calls

SCHEMA = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string, id string"
TOOLS = {"find": {"q": "string", "n": "integer?"}, "sum": {"xs": "array"}}


def call(name, arguments, id=None, after=None):
    return {"name": name, "arguments": arguments} | ({"id": id} if id else {}) | ({"after": after} if after else {})


def chat():
    def turn(n, *calls):
        return (1, n, "assistant", "on it", json.dumps(calls, indent=1), None, "clash")

    def result(n, id, text):
        return (1, n, "tool", text, None, id, None)

    return [
        (1, 0, "user", "hello", None, None, None),
        turn(1, call("find", {"q": "é\"", "n": 3}, "a", after="b"), call("sum", {"xs": [2, 1]}, "b")),
        result(2, "b", "3"), result(3, "a", None), result(4, "a", "again"),
        turn(5, call("find", {"n": "3", "z": 1}, "c", after="a"), call("find", {"q": "x"}, "a"), call("find", {"q": "x"})),
        turn(6, call("find", {"q": "x"}, "d", after="e"), call("nope", {}, "e", after="d"), call("sum", 7, "f", after="gone")),
        (1, 7, "assistant", None, "no json", None, None), (1, 8, "assistant", None, "[]", None, None),
        result(9, "lost", "?"), (2, 0, "tool", "other conversation", None, "c", None),
    ]


def test_links(spark):
    rows = link_calls(spark.createDataFrame(chat(), SCHEMA), TOOLS).collect()
    by = {(r.conv_id, r.id, r.turn): r for r in rows}
    assert len(rows) == len(by) == 10
    found = {k: (r.depth, r.status, r.errors, r.result_turn, r.n_results) for k, r in by.items()}
    assert found == {
        (1, "b", 1): (0, "linked", [], 2, 1),
        (1, "a", 1): (1, "linked", [], 3, 2),
        (1, "c", 5): (2, "no result", ["unknown z", "missing q", "n is no integer"], None, 0),
        (1, "a", 5): (None, "repeated", [], None, 0),
        (1, None, 5): (None, "repeated", [], None, 0),
        (1, "d", 6): (None, "in a circle", [], None, 0),
        (1, "e", 6): (None, "in a circle", ["unknown tool"], None, 0),
        (1, "f", 6): (0, "no result", ["no arguments"], None, 0),
        (1, "lost", None): (None, "no call", None, 9, 1),
        (2, "c", None): (None, "no call", None, 0, 1),
    }
    assert by[1, "b", 1].json == '{"arguments":{"xs":[2,1]},"id":"b","name":"sum","result":"3"}'
    assert by[1, "a", 1].json == '{"arguments":{"n":3,"q":"é\\""},"id":"a","name":"find"}'


def test_messages_that_share_a_turn(spark):
    """Made-up messages delivered twice, one of them with other arguments: no call is lost."""
    def message(q):
        return (1, 1, "assistant", None, json.dumps([call("find", {"q": q}, "a")]), None, None)

    rows = link_calls(spark.createDataFrame([message("x"), message("y"), message("y")], SCHEMA), TOOLS).collect()
    assert sorted(r.status for r in rows) == ["no result", "repeated", "repeated"]
    assert sorted(json.loads(r.json)["arguments"]["q"] for r in rows) == ["x", "y", "y"]


def test_long_chain(spark):
    calls = [(1, n, "assistant", None, json.dumps([call("find", {"q": "x"}, f"c{n}", after=f"c{n - 1}")]), None, None) for n in range(300)]
    rows = link_calls(spark.createDataFrame(calls[::-1], SCHEMA), TOOLS).collect()
    assert sorted((r.depth, r.turn) for r in rows) == [(n, n) for n in range(300)]
    assert link_calls(spark.createDataFrame([], SCHEMA), TOOLS).count() == 0
