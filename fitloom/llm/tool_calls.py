"""Format tool-use conversations: link calls to results, order and validate them, and emit canonical JSON.

Messages are never grouped by conversation. Calls and results are hash-joined on their ids only, and each
message is then joined to just the links it references, so conversations can be arbitrarily long.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    lit,
    md5,
    octet_length,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fitloom.llm.batches import SLICE_BYTES, split_ranges_by_size
from fitloom.llm.json_values import (
    canonical_json,
    check_schema,
    parse_strict_json,
    violations,
)
from fitloom.llm.rows import left_join_skewed, semi_join_ids
from fitloom.operators.joins import null_safe_join
from fitloom.runtime import ScratchSpace, stage

MESSAGE_SCHEMA = (
    "conv_id long, turn long, role string, text string, tool_call_id string,"
    " tool_calls array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
)
EXCHANGE_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("turn", pa.int64()),
        ("step", pa.int64()),
        ("role", pa.string()),
        ("json", pa.string()),
        ("n_calls", pa.int32()),
        ("n_answered", pa.int32()),
        ("problems", pa.list_(pa.string())),
    ]
)

_CALL_JOIN_KEYS = ["conv_id", "call_id"]
_VALID_CALLS = """transform(array_compact(tool_calls), call -> struct(
    make_valid_utf8(call.id) AS id, make_valid_utf8(call.name) AS name, make_valid_utf8(call.arguments) AS arguments,
    transform(call.depends_on, id -> make_valid_utf8(id)) AS depends_on)) AS tool_calls"""


def link_tool_calls(
    messages_df: DataFrame, schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Convert `MESSAGE_SCHEMA` rows to `EXCHANGE_SCHEMA` rows, merging each tool result into its call's row.

    A message with role "tool" is matched to the call in the same conversation whose id equals its
    `tool_call_id`, regardless of position. `json` is a canonical array of the message followed by its results.
    Calls and results are topologically sorted by `depends_on`, with ties kept in input order.
    `schemas` maps each tool to the JSON Schema of its arguments. Sorting by `turn` and `step` reconstructs the
    conversation: a message's `step` is greater than that of every other same-turn message it depends on, and is
    null if those dependencies lead to a cycle.

    Invalid rows are kept. `problems` lists unknown tools, malformed or invalid arguments, missing
    results, unknown, forward or circular dependencies, and ids already used by an earlier call.
    If a call has several results, the earliest is linked and the rest remain separate rows, as do
    unmatched results. Duplicate rows are removed. Null `conv_id` values form one conversation, a null
    `turn` sorts first, null call ids never match, and null or long text is preserved. Invalid UTF-8 is
    replaced with U+FFFD, and arguments nested deeper than `json_values.MAX_DEPTH` count as malformed.
    Other columns are ignored, and empty input returns no rows.
    """
    for schema in schemas.values():
        check_schema(schema)
    utf8_exprs = [
        f"make_valid_utf8({name}) AS {name}"
        for name in ("role", "text", "tool_call_id")
    ]
    # A content hash distinguishes messages within the same turn.
    message_key = struct("turn", unhex(md5(to_json(struct("*")))).alias("digest"))
    keyed_df = messages_df.selectExpr(
        "conv_id", "turn", *utf8_exprs, _VALID_CALLS
    ).withColumn("message", message_key)

    calls_df = keyed_df.selectExpr(
        "conv_id", "explode(tool_calls.id) AS call_id", "message"
    ).dropna(subset="call_id")
    results_df = keyed_df.where("role = 'tool'").withColumnRenamed(
        "tool_call_id", "call_id"
    )
    first_calls_df = calls_df.groupBy(*_CALL_JOIN_KEYS).agg(
        F.min("message").alias("caller")
    )
    first_results_df = results_df.groupBy(*_CALL_JOIN_KEYS).agg(
        F.min("message").alias("result")
    )
    links_df = stage(
        null_safe_join(
            first_calls_df,
            first_results_df.hint("shuffle_hash"),
            _CALL_JOIN_KEYS,
            "left",
        )
    )

    external_deps_sql = (
        "array_except(flatten(array_compact(tool_calls.depends_on)), tool_calls.id)"
    )
    refs_df = keyed_df.selectExpr(
        "conv_id", f"explode({external_deps_sql}) AS call_id", "message"
    ).distinct()
    deps_df = stage(
        left_join_skewed(refs_df, links_df.drop("result"), *_CALL_JOIN_KEYS).dropna(
            subset="caller"
        )
    )
    same_turn = "caller.turn <=> message.turn"
    met_deps_df = deps_df.where(f"caller < message OR {same_turn}").selectExpr(
        "message", f"struct(call_id, {same_turn} now) met"
    )

    answered_df = links_df.dropna(subset="result").join(
        results_df.selectExpr("message AS result", "text").distinct(), "result"
    )
    all_links_df = answered_df.unionByName(
        links_df.where("result IS NULL"), allowMissingColumns=True
    )
    call_results_df = all_links_df.selectExpr(
        "caller AS message",
        "struct(call_id, result IS NOT NULL AS answered, text) AS own",
    )
    metadata_df = call_results_df.unionByName(met_deps_df, True).unionByName(
        _compute_dependency_depths(
            deps_df.where(same_turn).select("message", "caller")
        ),
        True,
    )
    per_message_df = metadata_df.groupBy("message").agg(
        *[collect_list(name).alias(name) for name in ("own", "met")],
        F.max("step").alias("step"),
        F.sum(octet_length("own.text")).alias("result_bytes"),
    )
    remaining_df = (
        keyed_df.repartition("message")
        .distinct()
        .join(links_df.selectExpr("result AS message"), "message", "anti")
    )
    row_size = expr("1 + coalesce(octet_length(text), 0) + coalesce(result_bytes, 0)")

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_ranges_by_size(
                batch["size"].to_numpy(), SLICE_BYTES
            ):
                rows = batch[start:stop].to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [_build_exchange(row, schemas) for row in rows], EXCHANGE_SCHEMA
                )

    enriched_df = (
        remaining_df.join(per_message_df, "message", "left")
        .withColumn("size", row_size)
        .drop("message", "result_bytes")
    )
    return enriched_df.mapInArrow(render_partition, from_arrow_schema(EXCHANGE_SCHEMA))


def topological_sort(prerequisites: list[set[int]]) -> tuple[list[int], list[int]]:
    """Return the topological order (Kahn's algorithm, lowest index first) and the nodes blocked by a cycle."""
    in_degree = [len(deps) for deps in prerequisites]
    successors = [[] for _ in prerequisites]
    for node, deps in enumerate(prerequisites):
        for dep in deps:
            successors[dep].append(node)

    ready = [node for node, degree in enumerate(in_degree) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for node in successors[order[-1]]:
            in_degree[node] -= 1
            if not in_degree[node]:
                heapq.heappush(ready, node)
    return order, [node for node, degree in enumerate(in_degree) if degree]


def _compute_dependency_depths(edges_df: DataFrame) -> DataFrame:
    """Compute `step`, the length of the longest dependency chain, for each `message` that depends on a `caller`.

    Each iteration removes the edges to messages with no remaining dependencies. Edges that are never removed
    lead to a cycle, and their messages get -1.
    """
    depths_df = edges_df.where("false").selectExpr("message", "0 AS step")
    depth = 0
    num_edges = edges_df.count()
    if not num_edges:
        return depths_df
    with ScratchSpace(edges_df.sparkSession) as scratch:
        while num_edges and depth >= 0:
            pending_df = scratch.stage(edges_df.select("message").distinct())
            edges_df = scratch.stage(semi_join_ids(edges_df, pending_df.toDF("caller")))
            prev_num_edges, num_edges = num_edges, edges_df.count()
            depth = depth + 1 if num_edges < prev_num_edges else -1
            depths_df = scratch.stage(
                depths_df.join(pending_df, "message", "anti").union(
                    pending_df.withColumn("step", lit(depth))
                )
            )
        return stage(depths_df)


def _build_exchange(row: dict, schemas: Mapping[str, Mapping]) -> dict:
    calls = row["tool_calls"] or []
    links_by_id = {link["call_id"]: link for link in row["own"] or ()}
    same_turn_by_id = {link["call_id"]: link["now"] for link in row["met"] or ()}
    has_cycle = row["step"] == -1
    index_by_id = {}
    for index, call in enumerate(calls):
        index_by_id.setdefault(call["id"], index)
    index_by_id.pop(None, None)
    order, blocked = topological_sort(
        [
            {index_by_id[dep] for dep in call["depends_on"] or () if dep in index_by_id}
            for call in calls
        ]
    )

    message = {"role": row["role"], "content": row["text"]}
    results = []
    problems = []
    for position, index in enumerate(order + blocked):
        call = calls[index]
        arguments, errors = _validate_arguments(call, schemas)
        unmet_deps = [
            dep
            for dep in call["depends_on"] or ()
            if dep not in index_by_id and dep not in same_turn_by_id
        ]
        errors += [f"unmet dependency {dep}" for dep in unmet_deps]
        if (
            position >= len(order)
            or has_cycle
            and any(map(same_turn_by_id.get, call["depends_on"] or ()))
        ):
            errors.append("circular dependency")
        if call["id"] not in links_by_id or index_by_id[call["id"]] != index:
            errors.append("no id" if call["id"] is None else "id used before")
        elif (result := links_by_id[call["id"]])["answered"]:
            results.append(
                {"role": "tool", "tool_call_id": call["id"], "content": result["text"]}
            )
        else:
            errors.append("no result")
        message.setdefault("tool_calls", []).append(
            {"id": call["id"], "name": call["name"], "arguments": arguments}
        )
        problems += [f"{call['id']}: {error}" for error in errors]

    if row["role"] == "tool":
        message["tool_call_id"] = row["tool_call_id"]
        problems.append(f"{row['tool_call_id']}: result without an open call")
    return {
        "conv_id": row["conv_id"],
        "turn": row["turn"],
        "step": None if has_cycle else row["step"] or 0,
        "role": row["role"],
        "json": canonical_json([message, *results]),
        "n_calls": len(calls),
        "n_answered": len(results),
        "problems": problems,
    }


def _validate_arguments(
    call: dict, schemas: Mapping[str, Mapping]
) -> tuple[object, list[str]]:
    """Return the parsed arguments (or the raw string if it is not valid JSON) and any validation errors."""
    errors = [] if call["name"] in schemas else ["unknown tool"]
    try:
        arguments = parse_strict_json(call["arguments"] or "{}")
    except ValueError:
        return call["arguments"], [*errors, "malformed arguments"]
    return arguments, [*errors, *violations(arguments, schemas.get(call["name"], True))]
