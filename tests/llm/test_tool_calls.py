"""Linked tool calls on small chats.  All turns are made up for the tests."""

from __future__ import annotations

import json
import random

from listlens.llm import tool_calls
from listlens.llm.tool_calls import link_tool_calls

TURNS = "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
TOOLS = "name string, parameters array<struct<name:string,type:string,required:boolean>>"


def test_links_order_and_faults(spark):
    turns = [
        (1, 0, "assistant", None, [("b", "add", '{"y": "$a", "x": 1}'), ("a", "add", '{"y":2,"x":1}'), (None, "add", "{}")], None),
        (1, 1, "tool", "3", None, "a"), (1, 2, "tool", "4", None, "a"), (1, 3, "tool", "6", None, "b"),
        (2, 0, "assistant", "", [("a", "add", '{"x":"one","z":true}'), ("c", "add", "[1]"), ("d", "none", "{}"), ("e", "add", '{"x":1,"y":"$e"}')], None),
        (2, 0, "tool", "too early", None, "a"), (None, 0, "assistant", None, [("a", "add", "{}")], None), (3, None, None, None, None, None)]
    tools = [("add", [("x", "integer", True), ("y", "number", True)]), (None, None)]
    got = link_tool_calls(spark.createDataFrame(turns, TURNS), spark.createDataFrame(tools, TOOLS)).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.place, r.call_id, r.faults, r.json) for r in got] == [
        (1, 1, "a", [], '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'),
        (1, 2, "b", [], '{"arguments":{"x":1,"y":"$a"},"id":"b","name":"add","result":"6"}'),
        (2, 1, "a", ["missing y", "type of x", "unknown z"], '{"arguments":{"x":"one","z":true},"id":"a","name":"add"}'),
        (2, 2, "c", ["arguments"], '{"id":"c","name":"add"}'),
        (2, 3, "d", ["tool"], '{"arguments":{},"id":"d","name":"none"}'),
        (2, 4, "e", ["order"], '{"arguments":{"x":1,"y":"$e"},"id":"e","name":"add"}')]


def test_empty(spark):
    assert link_tool_calls(spark.createDataFrame([], TURNS), spark.createDataFrame([], TOOLS)).count() == 0


def test_places_run_on_through_a_long_conversation(spark):
    turns = [(1, t, "assistant", None, [("b%04d" % t, "add", '{"x":"$a%04d"}' % t), ("a%04d" % t, "add", "{}")], None) for t in range(300)]
    got = link_tool_calls(spark.createDataFrame(turns, TURNS), spark.createDataFrame([], TOOLS)).orderBy("place").collect()
    assert [r.place for r in got] == list(range(1, 601))
    assert [r.call_id for r in got] == [f"{kind}{t:04d}" for kind in "ab" for t in range(300)]


def test_ids_that_are_used_again_keep_their_calls(spark):
    """Every turn numbers its one to three calls anew; some use the result of a call before."""
    rng, turns, expected = random.Random(7), [], []
    for conv in range(5):
        latest = {}
        for turn in range(0, 40, 2):
            calls, answers = [], []
            for position in range(rng.randrange(1, 4)):
                uses = rng.choice([None, *latest]) if latest else None
                calls.append((f"call_{position}", f"t{turn}", json.dumps({"x": f"${uses}"} if uses else {"x": turn})))
                latest[f"call_{position}"] = True
                if rng.random() < 0.8:
                    answers.append((conv, turn + 1, "tool", f"result {turn} {position}", None, f"call_{position}"))
                result = {"result": answers[-1][3]} if answers and answers[-1][5] == f"call_{position}" else {}
                expected.append((conv, len([e for e in expected if e[0] == conv]) + 1,
                                 {"arguments": json.loads(calls[-1][2]), "id": f"call_{position}", "name": f"t{turn}"} | result))
            turns += [(conv, turn, "assistant", None, calls, None), *answers]
    got = link_tool_calls(spark.createDataFrame(turns, TURNS).repartition(5), spark.createDataFrame([], TOOLS)).collect()
    assert sorted((r.conv_id, r.place, r.json) for r in got) == [
        (conv, place, json.dumps(call, sort_keys=True, separators=(",", ":"))) for conv, place, call in expected]
    assert {tuple(r.faults) for r in got} == {("tool",)}


def test_a_long_chain_in_order_needs_no_passes(spark, monkeypatch):
    turns = [(1, t, "assistant", None, [(f"c{t}", "add", '{"x":"$c%d"}' % (t - 1) if t else "{}")], None) for t in range(500)]
    written, store = [], tool_calls.stored
    monkeypatch.setattr(tool_calls, "stored", lambda df, name: written.append(name) or store(df, name))
    got = link_tool_calls(spark.createDataFrame(turns, TURNS), spark.createDataFrame([], TOOLS)).orderBy("place").collect()
    assert [r.call_id for r in got] == [f"c{t}" for t in range(500)] and len(written) < 6
