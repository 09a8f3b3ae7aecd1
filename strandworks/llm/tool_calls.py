"""Chat messages with tool calls: linked to their results, put in order, checked and serialised.

An assistant message with calls is JSON: {"content": ..., "tool_calls": [{"id", "name", "arguments"}]};
a result is a message of role tool: {"tool_call_id": ..., "content": ...}. Arguments may use an earlier
result by writing ${id}. Everything else is a plain message. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandworks.llm.tables import Workspace

MESSAGE = "content string, tool_call_id string, tool_calls array<struct<id: string, name: string, arguments: string>>"
#: What the type names of a schema allow, as starts of the types that Spark gives JSON values.
TYPES = {"string": ("STRING",), "integer": ("BIGINT",), "number": ("BIGINT", "DECIMAL", "DOUBLE"), "boolean": ("BOOLEAN",), "array": ("ARRAY",), "object": ("OBJECT",)}


def _json(text: Column) -> Column:
    """A JSON text as a value, other text as a string. Values serialise with sorted keys and no spaces."""
    return F.coalesce(F.try_parse_json(text), F.try_parse_json(F.to_json(F.array(text))).cast("array<variant>")[0])


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, id, level): 0 without references to other calls, else one more than the highest of them.

    Each round settles a level, so there are as many rounds as the longest chain has calls. Calls in a
    circle, and those that wait for them, have no level and no row.
    """
    space = Workspace(calls.sparkSession)
    own = calls.select("conv_id", "id").distinct()
    uses = calls.select("conv_id", "id", F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(r"\$\{([^}]+)\}"), F.lit(1)))).alias("used"))
    open_ = space.save(uses.join(own.withColumnRenamed("id", "used"), ["conv_id", "used"], "left_semi"), "references")
    waiting = open_.select("conv_id", "id").distinct()
    ready, level, left = own.join(waiting, ["conv_id", "id"], "left_anti"), 0, open_.count()
    levels = ready.withColumn("level", F.lit(0))
    while left:
        rest = space.save(open_.join(ready.withColumnRenamed("id", "used"), ["conv_id", "used"], "left_anti"), "references")
        still, before = rest.select("conv_id", "id").distinct(), left
        left, level = rest.count(), level + 1
        if left == before:
            break
        ready = space.save(waiting.join(still, ["conv_id", "id"], "left_anti"), "ready")
        levels = levels.union(ready.withColumn("level", F.lit(level)))
        open_, waiting = rest, still
    return levels


def _errors(parameters: Column, arguments: Column) -> Column:
    """What is wrong with arguments: missing, of another type, or not in the schema."""
    kind = lambda p: F.schema_of_variant(arguments[p["name"]])
    fits = lambda p: F.coalesce(*(F.when(p["type"] == name, F.exists(F.array(*map(F.lit, starts)), lambda s: F.startswith(kind(p), s))) for name, starts in TYPES.items()), F.lit(True))
    given = lambda p: F.coalesce(F.map_contains_key(arguments, p["name"]), F.lit(False))
    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~given(p)), lambda p: F.concat(F.lit("missing "), p["name"]))
    wrong = F.transform(F.filter(parameters, lambda p: given(p) & ~fits(p)), lambda p: F.concat(F.lit("wrong type of "), p["name"]))
    unknown = F.transform(F.array_except(F.map_keys(arguments), parameters["name"]), lambda k: F.concat(F.lit("unknown "), k))
    return F.when(arguments.isNull(), F.array(F.lit("arguments are no object"))).when(parameters.isNull(), F.array(F.lit("unknown tool"))).otherwise(F.array_sort(F.concat(missing, wrong, unknown)))


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each message and each tool call, to be read by conv_id, turn, level, place.

    messages needs conv_id, turn, role and text; tools has a row for each parameter: tool, name, type
    (a JSON Schema type name) and required. Returns conv_id, turn, level and place (order within a
    turn: the message first, at level -1, then calls after those whose results they use), call_id,
    json (canonical: sorted keys, no spaces) and errors (empty if all is well).

    A call's json holds its result. The first result for an identifier counts; later ones, and results
    without a call, are rows of their own with an error, like calls that repeat an identifier, have no
    result or refer to each other in a circle. Exact copies of a call or a result count as repeats. Null
    texts are messages without content; rows without conv_id are kept as messages, and their calls
    link with nothing and have the error "no conversation".
    """
    space = Workspace(messages.sparkSession)
    rows = messages.select("conv_id", "turn", "role", "text").withColumn("m", F.from_json("text", MESSAGE))
    is_call = F.coalesce((F.col("role") == "assistant") & (F.size("m.tool_calls") > 0), F.lit(False))
    is_result = F.coalesce((F.col("role") == "tool") & F.col("m.tool_call_id").isNotNull(), F.lit(False))
    calls = rows.where(is_call).select("conv_id", "turn", F.posexplode("m.tool_calls").alias("place", "c")).select("conv_id", "turn", "place", "c.*")
    # Numbers tell exact copies of a row apart. They hold from here on, as the rows are written with them.
    number = F.monotonically_increasing_id().alias("number")
    calls = space.save(calls.select("*", number), "calls")
    results = space.save(rows.where(is_result).select("conv_id", "turn", F.col("m.tool_call_id").alias("id"), F.col("m.content").alias("result"), number), "results")

    key = ["conv_id", "id"]
    firsts = calls.groupBy(*key).agg(F.min(F.struct("turn", "place", "number")).alias("first_call"))
    answers = results.groupBy(*key).agg(F.min(F.struct("turn", "result", "number")).alias("answer"))
    schemas = tools.groupBy("tool").agg(F.collect_list(F.struct("name", "type", F.coalesce("required", F.lit(False)).alias("required"))).alias("parameters"))
    linked = (calls.join(firsts.hint("shuffle_hash"), key, "left").join(answers.hint("shuffle_hash"), key, "left").join(call_levels(calls), key, "left")
              .join(schemas.withColumnRenamed("tool", "name"), "name", "left").withColumn("given", F.from_json("arguments", "map<string, variant>")))
    first = F.coalesce(F.col("first_call.number") == F.col("number"), F.lit(False))
    problem = lambda wrong, text: F.when(wrong, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    errors = F.concat(problem(F.col("id").isNull(), "no identifier"), problem(F.col("conv_id").isNull(), "no conversation"),
                      problem(F.col("first_call").isNotNull() & ~first, "repeated identifier"), problem(F.col("answer").isNull(), "no result"),
                      problem(F.col("first_call").isNotNull() & F.col("level").isNull(), "circular reference"), _errors(F.col("parameters"), F.col("given")))
    answer = F.when(first, F.col("answer.result"))
    out_calls = linked.select("conv_id", "turn", F.coalesce("level", F.lit(1 << 30)).alias("level"), "place", F.col("id").alias("call_id"),
                              F.to_json(F.struct(_json(F.col("arguments")).alias("arguments"), "id", "name", _json(answer).alias("result"))).alias("json"), errors.alias("errors"))
    used = results.join(answers.hint("shuffle_hash"), key, "left").join(firsts.hint("shuffle_hash"), key, "left")
    spare = used.where(F.col("first_call").isNull() | ~F.col("number").eqNullSafe(F.col("answer.number")))
    out_results = spare.select("conv_id", "turn", F.lit(0).alias("level"), F.lit(0).alias("place"), F.col("id").alias("call_id"),
                               F.to_json(F.struct(_json(F.col("result")).alias("content"), F.lit("tool").alias("role"), F.col("id").alias("tool_call_id"))).alias("json"),
                               F.array(F.when(F.col("first_call").isNull(), "no call").otherwise("repeated result")).alias("errors"))
    content = F.when(is_call, F.col("m.content")).otherwise(F.col("text"))
    out_messages = rows.where(~is_result).select("conv_id", "turn", F.lit(-1).alias("level"), F.lit(0).alias("place"), F.lit(None).cast("string").alias("call_id"),
                                                 F.to_json(F.struct(content.alias("content"), "role")).alias("json"), F.array().cast("array<string>").alias("errors"))
    return out_messages.unionByName(out_calls).unionByName(out_results)
