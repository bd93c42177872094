"""Linking tool calls in conversations to their results, in order, with checked arguments.

A message may carry calls, as a JSON array of objects with ``id``, ``name``,
``arguments`` and, if the call uses the result of another one, that call's id as
``after``.  A message of role ``tool`` answers the call named by its
``tool_call_id``.  Everything is joins and column expressions on JSON variants,
one row for each call, so a conversation of any length is spread like any other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import stored

#: JSON types by the start of the type that Spark reports for a variant.
TYPES = {"string": ("STRING",), "integer": ("BIGINT",), "number": ("BIGINT", "DECIMAL", "DOUBLE"), "boolean": ("BOOLEAN",),
         "array": ("ARRAY",), "object": ("OBJECT",)}

CALL = "array<struct<id string, name string, after string, arguments variant>>"


def read_calls(messages: DataFrame) -> DataFrame:
    """One row for each call; calls that are no JSON are left out."""
    calls = F.from_json("tool_calls", CALL)
    return messages.where("tool_calls is not null").select("conv_id", "turn", F.posexplode(calls).alias("place", "call")).select(
        "conv_id", "turn", "place", "call.*")


def argument_errors(tools: dict[str, dict[str, str]]) -> Column:
    """What is wrong with a call's arguments, as an array of texts.

    ``tools`` gives for each tool its parameters and their JSON types; a type that ends in "?" is optional.
    """
    out = F.array(F.lit("unknown tool"))
    keys = F.json_object_keys(F.to_json(F.struct("arguments")).substr(F.lit(14), F.length(F.to_json(F.struct("arguments"))) - 14))
    for tool, parameters in tools.items():
        found = [F.transform(F.array_except(F.coalesce(keys, F.array().cast("array<string>")), F.array(*map(F.lit, parameters))),
                             lambda k: F.concat(F.lit("unknown "), k))]
        for name, kind in parameters.items():
            actual = F.schema_of_variant(F.variant_get("arguments", f"$.{name}", "variant"))
            right = F.lit(False)
            for start in TYPES[kind.rstrip("?")]:
                right = right | actual.startswith(start)
            missing = F.lit(None) if kind.endswith("?") else F.lit(f"missing {name}")
            found.append(F.array_compact(F.array(F.when(actual.isNull(), missing).when(~right, F.lit(f"{name} is no {kind.rstrip('?')}")))))
        out = F.when(F.col("name") == tool, F.concat(*found)).otherwise(out)
    return F.when(F.coalesce(F.schema_of_variant("arguments").startswith("OBJECT"), F.lit(False)), out).otherwise(F.array(F.lit("no arguments")))


def call_depths(calls: DataFrame) -> DataFrame:
    """How many calls each call waits for, one after the other; NULL if they wait in a circle.

    Every round doubles the distance looked back, so a chain of n calls takes log2(n) rounds.
    """
    known = calls.select("conv_id", F.col("id").alias("after")).alias("k")
    steps = calls.alias("c").join(known, ["conv_id", "after"], "left_semi").select("conv_id", "id", F.col("after").alias("back"), F.lit(1).cast("long").alias("depth"))
    steps = stored(calls.select("conv_id", "id").join(steps, ["conv_id", "id"], "left").select(
        "conv_id", "id", "back", F.coalesce("depth", F.lit(0)).cast("long").alias("depth")), "call-depths")
    longest = max(1, steps.count()).bit_length()
    for _ in range(longest + 1):
        if steps.where("back is not null").isEmpty():
            break
        further = steps.select("conv_id", F.col("id").alias("back"), F.col("back").alias("next"), F.col("depth").alias("more"))
        steps = stored(steps.join(further, ["conv_id", "back"], "left").select(
            "conv_id", "id", F.col("next").alias("back"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "call-depths")
    return steps.select("conv_id", "id", F.when(F.col("back").isNull(), F.col("depth")).alias("depth"))


def link_calls(messages: DataFrame, tools: dict[str, dict[str, str]]) -> DataFrame:
    """Every call with its result, and every result without a call.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` and ``tool_call_id``.
    Sorting a conversation by ``depth``, ``turn`` and ``place`` puts each call after those it
    waits for.  ``status`` is ``linked``, ``no result``, ``no call``, ``in a circle``, or
    ``repeated`` for a call whose id an earlier one of its conversation has, or that has no id.
    Of several results the first counts.  ``json`` has sorted keys and no white space.
    """
    # Numbered once and stored, so that every call is either the first of its id or repeated.
    order = [F.col("turn"), F.col("place"), F.xxhash64("name", "after", F.to_json(F.struct("arguments")))]
    number = F.row_number().over(Window.partitionBy("conv_id", "id").orderBy(*order))
    calls = read_calls(messages)
    numbered = stored(calls.where("id is not null").withColumn("number", number).unionByName(
        calls.where("id is null").withColumn("number", F.lit(None).cast("int"))), "tool-calls")
    first = numbered.where("number = 1").drop("number")
    results = messages.where("role = 'tool' and tool_call_id is not null").groupBy("conv_id", F.col("tool_call_id").alias("id")).agg(
        F.min(F.struct("turn", "text")).alias("r"), F.count("*").alias("n_results"))
    linked = first.join(call_depths(first), ["conv_id", "id"], "left").join(results, ["conv_id", "id"], "full")
    status = (F.when(F.col("turn").isNull(), "no call").when(F.col("depth").isNull(), "in a circle")
              .when(F.col("r").isNull(), "no result").otherwise("linked"))
    columns = ["conv_id", "id", "turn", "place", "depth", "name"]
    out = linked.select(*columns, F.col("r.turn").alias("result_turn"), F.coalesce("n_results", F.lit(0)).cast("long").alias("n_results"), status.alias("status"),
                        F.when(F.col("turn").isNotNull(), argument_errors(tools)).alias("errors"),
                        F.to_json(F.struct("arguments", "id", "name", F.col("r.text").alias("result"))).alias("json"))
    spare = numbered.where("number is null or number > 1")
    return out.unionByName(spare.select(
        *[c for c in columns if c != "depth"], F.lit(None).cast("long").alias("depth"), F.lit(None).cast(messages.schema["turn"].dataType).alias("result_turn"),
        F.lit(0).cast("long").alias("n_results"), F.lit("repeated").alias("status"), argument_errors(tools).alias("errors"),
        F.to_json(F.struct("arguments", "id", "name")).alias("json")))
