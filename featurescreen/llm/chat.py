"""Chat records with linked tool calls: one canonical JSON text for each conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurescreen.llm.storage import Workspace

KINDS = ("string", "number", "integer", "boolean", "object", "array")


def kind_of(value: Column) -> Column:
    """The JSON type of a value given as JSON text."""
    return (
        F.when(value.rlike(r'^\s*"'), "string")
        .when(value.rlike(r"^\s*\{"), "object")
        .when(value.rlike(r"^\s*\["), "array")
        .when(value.rlike(r"^\s*(true|false)\s*$"), "boolean")
        .when(value.rlike(r"^\s*-?\d+\s*$"), "integer")
        .when(value.rlike(r"^\s*-?\d+(\.\d+)?([eE][+-]?\d+)?\s*$"), "number")
        .otherwise("null")
    )


def canonical(entries: Column) -> Column:
    """A JSON object from (key, value) entries, keys in order and without spaces between; values are JSON texts.

    That holds at every depth, as a variant keeps the fields of an object in order. A value that isn't
    proper JSON is only trimmed.
    """
    plain = lambda v: F.coalesce(F.to_json(F.try_parse_json(v)), F.trim(v))
    parts = F.transform(F.array_sort(entries), lambda e: F.concat(quoted(e["key"]), F.lit(":"), plain(e["value"])))
    return F.concat(F.lit("{"), F.concat_ws(",", parts), F.lit("}"))


def quoted(text: Column) -> Column:
    """A JSON string; null stays null."""
    # to_json writes {"v":"..."}: the value stands between the fifth character and the last.
    whole = F.to_json(F.struct(text.alias("v")))
    return F.when(text.isNotNull(), F.substring(whole, F.lit(6), F.length(whole) - 6))


def checked_calls(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``calls`` with canonical ``arguments`` and the ``faults`` that the tool's schema finds in them.

    Arguments are a map from names to JSON texts. A schema has a row for each parameter of a tool:
    name, type and whether it is required. Faults name a missing or unknown tool, missing
    required, unknown and wrongly typed parameters, in order.
    """
    rules = schemas.where("tool is not null and parameter is not null").groupBy("tool").agg(F.map_from_entries(F.collect_set(F.struct("parameter", F.struct("type", "required")))).alias("rules"))
    rules = rules.withColumnRenamed("tool", "known_tool")
    given = F.coalesce("given", F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>")))
    entries = F.filter(F.map_entries(given), lambda e: e["value"].isNotNull())

    def fault(e: Column) -> Column:
        rule, kind = F.col("rules")[e["key"]], kind_of(e["value"])
        fits = (rule["type"] == kind) | ((rule["type"] == "number") & (kind == "integer"))
        return F.when(rule.isNull(), F.concat(F.lit("unknown "), e["key"])).when(~fits, F.concat(F.lit("type of "), e["key"]))

    missing = F.filter(F.map_entries("rules"), lambda r: r["value"]["required"] & ~F.array_contains(F.transform(entries, lambda e: e["key"]), r["key"]))
    found = F.concat(F.transform(missing, lambda r: F.concat(F.lit("missing "), r["key"])), F.filter(F.transform(entries, fault), lambda f: f.isNotNull()))
    faults = F.when(F.col("known_tool").isNull(), F.array(F.lit("unknown tool"))).otherwise(F.array_sort(found))
    asked = calls.withColumnRenamed("arguments", "given")
    return asked.join(rules, F.col("tool") == F.col("known_tool"), "left").select(*[c for c in calls.columns if c != "arguments"], canonical(entries).alias("arguments"), faults.alias("faults"))


def call_depths(calls: DataFrame, work: Workspace) -> DataFrame:
    """(conv_id, call_id, depth): how many calls of its turn must come before, one after another; null in a circle.

    A call follows those whose results it uses (``needs``: call ids in the same conversation). Turns
    put calls of different turns in order already, so only needs within a turn are followed. Each
    round settles all calls whose needs are settled: there are as many rounds as the longest
    chain within one turn has calls, however long conversations are.
    """
    keys = ["conv_id", "call_id"]
    needs = calls.select(*keys, "turn", F.explode("needs").alias("need")).distinct()
    known = calls.select("conv_id", F.col("call_id").alias("need"), F.col("turn").alias("need_turn"))
    within = needs.join(known, ["conv_id", "need"]).where(F.col("turn").eqNullSafe(F.col("need_turn")))
    open_needs = work.save(within.select("conv_id", "need", "call_id"), "needs-0")
    depths = [work.save(calls.select(*keys).distinct().join(open_needs, keys, "left_anti").withColumn("depth", F.lit(0)), "depth-0")]
    while not open_needs.isEmpty():
        n = len(depths)
        settled = depths[-1].select("conv_id", F.col("call_id").alias("need"))
        left = work.save(open_needs.join(settled, ["conv_id", "need"], "left_anti"), f"needs-{n}")
        done = open_needs.select(*keys).distinct().join(left, keys, "left_anti").withColumn("depth", F.lit(n))
        depths.append(work.save(done, f"depth-{n}"))
        if depths[-1].isEmpty():
            break
        open_needs = left
    out = depths[0]
    for more in depths[1:]:
        out = out.union(more)
    return out


def format_chats(turns: DataFrame, calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``messages`` (canonical JSON), ``n_turns``, ``n_calls``, ``n_valid`` and ``n_unanswered``.

    ``turns`` has conv_id, turn, role, text; ``calls`` conv_id, turn, call_id, tool, arguments
    (map of JSON texts) and needs (array of call ids); ``results`` conv_id, call_id, content;
    ``schemas`` tool, parameter, type, required. Calls join their results by conversation and
    call id and follow the text of their turn: those that others of the turn need first, circles
    last, then by call id. A repeated call or result id keeps the least of its rows, results without a
    call are left out, and calls of turns that don't exist stand at their place all the same.
    Null roles and texts become JSON nulls, null turns come first, rows without a conv_id are
    left out, and extra columns are ignored. Repeated turns are kept, in order of role and text.
    """
    work = Workspace(turns.sparkSession, "chats")
    keys = ["conv_id", "call_id"]
    one = calls.where("conv_id is not null and call_id is not null").select(
        *keys, F.struct("turn", "tool", F.to_json("arguments").alias("order"), F.array_sort("needs").alias("needs"), F.map_entries("arguments").alias("arguments")).alias("call")
    )
    one = one.groupBy(*keys).agg(F.min("call").alias("call")).select(*keys, "call.turn", "call.tool", "call.needs", F.map_from_entries("call.arguments").alias("arguments"))
    one = work.save(one, "calls")
    depths = call_depths(one, work)
    answers = results.where("conv_id is not null").groupBy(*keys).agg(F.min(F.coalesce("content", F.lit(""))).alias("content"))
    linked = checked_calls(one, schemas).join(depths, keys, "left").join(answers, keys, "left")
    null = F.lit("null")
    valid = F.size("faults") == 0
    body = F.concat(
        F.lit('{"arguments":'), "arguments",
        F.lit(',"faults":['), F.concat_ws(",", F.transform("faults", quoted)),
        F.lit('],"id":'), quoted(F.col("call_id")),
        F.lit(',"result":'), F.coalesce(quoted(F.col("content")), null),
        F.lit(',"role":"tool","tool":'), F.coalesce(quoted(F.col("tool")), null),
        F.lit("}"),
    )
    first = F.struct(F.col("turn"), F.lit(1).alias("part"), F.coalesce("depth", F.lit(2**31 - 1)).alias("depth"), F.col("call_id").alias("name"), body.alias("json"))
    tools = linked.select("conv_id", first.alias("message"), valid.cast("long").alias("valid"), F.col("content").isNull().cast("long").alias("unanswered"))
    said = F.concat(F.lit('{"content":'), F.coalesce(quoted(F.col("text")), null), F.lit(',"role":'), F.coalesce(quoted(F.col("role")), null), F.lit("}"))
    plain = F.struct(F.col("turn"), F.lit(0).alias("part"), F.lit(0).alias("depth"), F.col("role").alias("name"), said.alias("json"))
    spoken = turns.where("conv_id is not null").select("conv_id", plain.alias("message"), F.lit(None).cast("long").alias("valid"), F.lit(None).cast("long").alias("unanswered"))
    return gathered(spoken.union(tools))


def gathered(messages: DataFrame) -> DataFrame:
    """A conversation's messages as a JSON array, in order."""
    rows = messages.groupBy("conv_id").agg(
        F.concat(F.lit("["), F.concat_ws(",", F.transform(F.array_sort(F.collect_list("message")), lambda m: m["json"])), F.lit("]")).alias("messages"),
        F.count(F.when(F.col("message.part") == 0, 1)).alias("n_turns"),
        F.count("valid").alias("n_calls"),
        F.coalesce(F.sum("valid"), F.lit(0)).alias("n_valid"),
        F.coalesce(F.sum("unanswered"), F.lit(0)).alias("n_unanswered"),
    )
    return rows
