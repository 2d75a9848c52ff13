"""Link tool calls in chats to their results, order and validate them, and write them as canonical JSON.

Everything is a DataFrame expression, a join or a window: no Python runs on the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listlens.llm.shared import stored

#: JSON types that a parameter may ask for, with the types that parsed values have.
TYPES = {"string": ["STRING"], "integer": ["BIGINT"], "number": ["BIGINT", "DOUBLE", "DECIMAL"], "boolean": ["BOOLEAN"],
         "array": ["ARRAY"], "object": ["OBJECT"]}

SLICE_TURNS = 128  # calls are numbered by slices of so many turns, so a very long conversation is no single task's work


CALL = ["conv_id", "call_id", "nth"]  # an id may name several calls of a conversation, one after the other


def _latest_call(rows: DataFrame, calls: DataFrame, when: list[str]) -> DataFrame:
    """Adds ``latest`` to ``rows`` (conv_id, call_id and the columns ``when``): which call of that id came last before them."""
    both = rows.withColumn("nth", F.lit(None).cast("int")).unionByName(calls.select("conv_id", "call_id", "nth", *when), allowMissingColumns=True)
    before = Window.partitionBy("conv_id", "call_id").orderBy(*when, F.asc_nulls_first("nth")).rowsBetween(Window.unboundedPreceding, -1)
    return both.withColumn("latest", F.last("nth", ignorenulls=True).over(before)).where("nth IS NULL").drop("nth")


def _levels(calls: DataFrame) -> DataFrame:
    """The key of each call with a level: a call comes one level after the last call whose result it uses.

    Where all calls of a conversation use earlier ones, they are in order as they stand and have level 0.  Elsewhere there is
    one pass for each level, and calls that use an unknown call, or each other in a circle, get no row.
    """
    used = calls.select("conv_id", F.explode("uses").alias("call_id"), "turn", "position", F.struct("call_id", "nth").alias("user"))
    needs = _latest_call(used, calls, ["turn", "position"])
    needs = stored(needs.select("conv_id", F.col("user.call_id"), F.col("user.nth"), F.struct(
        F.col("call_id"), F.coalesce("latest", F.lit(1)).alias("nth")).alias("used"), F.col("latest").isNull().alias("onward")), "needs")
    unordered = stored(needs.where("onward").select("conv_id").distinct(), "unordered")
    in_order = calls.join(unordered, "conv_id", "left_anti").select(*CALL, F.lit(0).alias("level"))
    needs = needs.join(unordered, "conv_id", "left_semi").drop("onward")
    done = stored(calls.where("size(uses) = 0").join(unordered, "conv_id", "left_semi").select(*CALL, F.lit(0).alias("level")), "level")
    total = needs.groupBy(*CALL).agg(F.count("*").alias("n"))
    level, found = 0, done.count()
    while found:
        level += 1
        met = needs.join(done.select("conv_id", F.struct("call_id", "nth").alias("used")), ["conv_id", "used"]).groupBy(*CALL).agg(F.count("*").alias("n"))
        new = stored(met.join(total, [*CALL, "n"]).join(done, CALL, "left_anti").select(*CALL, F.lit(level).alias("level")), "level")
        found, done = new.count(), done.union(new)
    return in_order.union(done)


def _numbered(linked: DataFrame, placed: DataFrame) -> DataFrame:
    """Adds ``place`` to ``linked``: the number of a call in its conversation by level, turn, position and id.

    placed: conv_id, turn and level of the same calls.  Calls without a level come last.
    """
    part = ["conv_id", "stage", "slice"]
    sliced = lambda df: df.withColumns({"stage": F.coalesce("level", F.lit(2**31 - 1)),
                                        "slice": F.coalesce(F.floor(F.col("turn") / SLICE_TURNS), F.lit(-(2**62)))})
    earlier = Window.partitionBy("conv_id").orderBy("stage", "slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sliced(placed).groupBy(*part).agg(F.count("*").alias("n")).select(*part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy(*part).orderBy("turn", "position", "call_id", "nth"))
    return sliced(linked).join(before, part).withColumn("place", (F.col("before") + own).cast("int"))


def _faults(arguments, parameters):
    """What is wrong with a call's arguments under the parameters of its tool."""
    names = F.transform(parameters, lambda p: p["name"])
    given = F.map_keys(arguments)
    kind = lambda p: F.regexp_extract(F.schema_of_variant(F.try_element_at(arguments, p["name"])), r"^\w+", 0)
    allowed = F.create_map(*(x for k, v in TYPES.items() for x in (F.lit(k), F.array(*map(F.lit, v)))))
    missing = F.filter(parameters, lambda p: p["required"] & ~F.array_contains(given, p["name"]))
    wrong = F.filter(parameters, lambda p: F.array_contains(given, p["name"]) & ~F.coalesce(
        F.array_contains(F.try_element_at(allowed, p["type"]), kind(p)), F.lit(False)))
    return F.array_sort(F.concat(
        F.transform(missing, lambda p: F.concat(F.lit("missing "), p["name"])), F.transform(wrong, lambda p: F.concat(F.lit("type of "), p["name"])),
        F.transform(F.array_except(given, names), lambda n: F.concat(F.lit("unknown "), n))))


def link_tool_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """conv_id, place, call_id, faults and json of every tool call, in an order in which the calls can be run.

    turns: conv_id, turn, role, text, tool_calls (array of id, name, arguments as JSON text) and tool_call_id, which names
    the call that a turn of role ``tool`` answers.  tools: name and parameters (array of name, type, required).  An
    argument ``"$id"`` stands for the result of call ``id``.

    json has sorted keys and no blanks: arguments, id, name, result.  A call without a result has none there.  Ids may
    be used again in a conversation: a result, like a ``"$id"``, means the latest earlier call with that id, or for ``"$id"``
    the first one if none is earlier.  The first result of a call counts.  Calls without an id are left out.  Faults are listed, never
    dropped: arguments that are no JSON object, break the tool's parameters or name an unknown tool, and calls whose order
    is undefined, which come last.  Values of ``"$id"`` are not checked against types.
    """
    calls = turns.select("conv_id", "turn", F.posexplode("tool_calls").alias("position", "call")).select(
        "conv_id", "turn", "position", F.col("call.id").alias("call_id"), "call.name", "call.arguments").where("conv_id is not null and call_id is not null")
    nth = F.row_number().over(Window.partitionBy("conv_id", "call_id").orderBy("turn", "position", "name", "arguments"))
    calls = calls.withColumn("nth", nth).withColumn("uses", F.array_distinct(
        F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(r'"\$([\w-]+)"'), F.lit(1))))
    calls = stored(calls, "calls")
    answers = turns.where("role = 'tool' and tool_call_id is not null").select("conv_id", F.col("tool_call_id").alias("call_id"), "turn", "text")
    answers = _latest_call(answers, calls, ["turn"]).where("latest IS NOT NULL").withColumnRenamed("latest", "nth")
    results = answers.groupBy(*CALL).agg(F.min_by("text", F.struct("turn", "text")).alias("result"))
    known = tools.groupBy("name").agg(F.first("parameters").alias("parameters"))
    levels = _levels(calls)
    linked = calls.join(results, CALL, "left").join(levels, CALL, "left").join(known, "name", "left")
    linked = _numbered(linked, calls.select(*CALL, "turn").join(levels, CALL, "left"))
    parsed = F.try_parse_json("arguments")
    is_object = F.coalesce(F.startswith(F.schema_of_variant(parsed), F.lit("OBJECT")), F.lit(False))
    linked = linked.withColumn("parsed", F.when(is_object, parsed)).withColumn("given", F.col("parsed").cast("map<string,variant>"))
    given = F.map_filter("given", lambda _, v: ~F.coalesce(F.to_json(v).rlike(r'^"\$[\w-]+"$'), F.lit(False)))
    used = F.map_keys(F.map_filter("given", lambda _, v: F.coalesce(F.to_json(v).rlike(r'^"\$[\w-]+"$'), F.lit(False))))
    parameters = F.filter("parameters", lambda p: ~F.array_contains(used, p["name"]))
    faults = F.when(~is_object, F.array(F.lit("arguments"))).when(F.col("parameters").isNull(), F.array(F.lit("tool"))).otherwise(_faults(given, parameters))
    return linked.select(
        "conv_id", "place", "call_id",
        F.concat(faults, F.when(F.col("level").isNull(), F.array(F.lit("order"))).otherwise(F.array().cast("array<string>"))).alias("faults"),
        F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", "result")).alias("json"))
