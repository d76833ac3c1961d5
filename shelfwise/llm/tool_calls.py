"""Linking of tool calls in chats to their results, as canonical JSON.

Calls are hash-joined to their results by identifier, ordered so that each
call comes after those whose results it uses, validated against the
parameters of their tool and written as JSON with sorted keys and no blanks.

Everything here is built from Spark's own DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.workspace import ensure_checkpoint_dir

#: The types that a parameter may have, and the parsed JSON types that satisfy each.
JSON_TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|DECIMAL",
    "boolean": "BOOLEAN",
    "array": "ARRAY",
    "object": "OBJECT",
}


def call_steps(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and step: 0 for calls that need no other, else one more than the last one needed.

    ``calls`` has conv_id, call_id and needs, an array of call_ids of the same
    conversation.  Ids that no call has are ignored.  Calls in a circle, and
    those that need them, are missing from the result.

    A need is a call and the number of steps it lies back.  In each round,
    needs of placed calls become a least step, and a need of a call that waits
    for one other only becomes a need of that other, further back.  So a chain
    takes as many rounds as the logarithm of its length.
    """
    ensure_checkpoint_dir(calls.sparkSession)
    known = calls.select("conv_id", "call_id").distinct()
    needs = calls.select("conv_id", "call_id", F.explode("needs").alias("need")).distinct()
    met = needs.join(known.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left_semi")
    needed = met.groupBy("conv_id", "call_id").agg(F.collect_list(F.struct("need", F.lit(1).alias("back"))).alias("needs"))
    none = F.array().cast("array<struct<need: string, back: int>>")
    waiting = known.join(needed, ["conv_id", "call_id"], "left").select(
        "conv_id", "call_id", F.lit(0).alias("step"), F.coalesce("needs", none).alias("needs"), F.lit(1).alias("moved")
    )
    waiting = waiting.checkpoint()
    longest = waiting.count()
    while not waiting.where("moved > 0 and size(needs) > 0").isEmpty():
        waiting = _shorten(waiting, longest).checkpoint()
    return waiting.where(F.size("needs") == 0).select("conv_id", "call_id", "step")


def _shorten(waiting: DataFrame, longest: int) -> DataFrame:
    """One round of ``call_steps``; ``moved`` counts the needs that changed.

    A need further back than there are calls leads into a circle and stays.
    """
    ahead = waiting.where(F.size("needs") <= 1).select(
        "conv_id", F.col("call_id").alias("need"), F.col("step").alias("least"), F.get("needs", F.lit(0)).alias("next")
    )
    needs = waiting.select("conv_id", "call_id", "step", F.inline_outer("needs")).join(ahead, ["conv_id", "need"], "left")
    moves = F.col("least").isNotNull() & (F.col("back") <= longest)
    further = F.struct(F.col("next.need").alias("need"), (F.col("next.back") + F.col("back")).alias("back"))
    left = F.when(moves, F.when(F.col("next").isNotNull(), further)).when(F.col("need").isNotNull(), F.struct("need", "back"))
    return (
        needs.select("conv_id", "call_id", "step", "least", "back", moves.alias("moves"), left.alias("left"))
        .groupBy("conv_id", "call_id", F.col("left.need").alias("need"))
        .agg(
            F.max(F.greatest("step", F.when(F.col("moves"), F.col("least") + F.col("back")))).alias("step"),
            F.max("left.back").alias("back"),
            F.count_if("moves").alias("moved"),
        )
        .groupBy("conv_id", "call_id")
        .agg(
            F.max("step").alias("step"),
            F.collect_list(F.when(F.col("need").isNotNull(), F.struct("need", "back"))).alias("needs"),
            F.sum("moved").alias("moved"),
        )
    )


def _problem(arguments: Column, parameters: Column) -> Column:
    """The first rule that a call's arguments break, null if none.

    ``arguments`` maps names to parsed values, ``parameters`` lists name, type and required.
    """
    allowed = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    missing = F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(arguments, p["name"]))
    wrong = F.filter(
        parameters,
        lambda p: F.map_contains_key(arguments, p["name"])
        & ~F.coalesce(
            F.regexp(
                F.schema_of_variant(F.element_at(arguments, p["name"])),
                F.concat(F.lit("^("), F.element_at(allowed, p["type"]), F.lit(")")),
            ),
            F.lit(False),
        ),
    )
    unknown = F.array_except(F.map_keys(arguments), F.transform(parameters, lambda p: p["name"]))
    return (
        F.when(parameters.isNull(), F.lit("unknown tool"))
        .when(arguments.isNull(), F.lit("arguments are not a JSON object"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing "), F.element_at(missing, 1)["name"]))
        .when(F.size(unknown) > 0, F.concat(F.lit("unexpected "), F.element_at(unknown, 1)))
        .when(F.size(wrong) > 0, F.concat(F.lit("wrong type of "), F.element_at(wrong, 1)["name"]))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """conv_id, call_id, step, answered, problem and canonical JSON of each call with its result.

    ``calls`` has conv_id, call_id, tool, arguments (JSON text) and needs;
    ``results`` has conv_id, call_id and content; ``parameters`` has tool,
    name, type and required, a row per parameter.  Sorting by conv_id, step
    and call_id gives an order in which every call can run.

    Repeated rows count once.  A call with several different results has a row
    for each, a call without any has one with answered false, and a result
    without a call has one with the problem "no such call".  A call in a circle
    of needs has no step; nor has one without an identifier, which nothing can
    refer to.  Empty tables give no rows.
    """
    none = F.array().cast("array<string>")
    named = calls.select("conv_id", "call_id", "tool", "arguments", F.coalesce("needs", none).alias("needs")).distinct()
    steps = call_steps(named.where("conv_id is not null and call_id is not null"))
    answers = results.select("conv_id", "call_id", F.col("content").alias("result"), F.lit(True).alias("answered")).distinct()
    tools = parameters.groupBy("tool").agg(F.collect_set(F.struct("name", "type", "required")).alias("parameters"))
    parsed = F.try_parse_json("arguments")
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    linked = (
        named.withColumn("called", F.lit(True))
        .join(steps, ["conv_id", "call_id"], "left")
        .join(tools, "tool", "left")
        .withColumn("parsed", F.when(is_object, parsed))
        .withColumn("given", F.col("parsed").cast("map<string,variant>"))
        .join(answers, ["conv_id", "call_id"], "full")
    )
    body = F.struct(
        F.when(F.col("called"), F.coalesce("parsed", F.try_parse_json(F.lit("{}")))).alias("arguments"),
        F.col("call_id").alias("id"),
        F.col("tool").alias("name"),
        F.col("result"),
    )
    problem = (
        F.when(F.col("called").isNull(), F.lit("no such call"))
        .when(F.col("conv_id").isNull() | F.col("call_id").isNull(), F.lit("no identifier"))
        .otherwise(_problem(F.col("given"), F.col("parameters")))
    )
    return linked.select(
        "conv_id",
        "call_id",
        "step",
        F.coalesce("answered", F.lit(False)).alias("answered"),
        problem.alias("problem"),
        F.to_json(body).alias("json"),
    )
