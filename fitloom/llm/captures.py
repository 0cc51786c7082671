"""Group WARC records into captures using their WARC-Concurrent-To identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_sort,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    lower,
    struct,
    when,
)

from fitloom.llm.rows import left_join_skewed, deduplicate_by_key, semi_join_ids
from fitloom.runtime import ScratchSpace, stage

_IS_ANCHOR = "record_type IN ('response', 'revisit', 'resource')"
_IS_COMPANION = "record_type IN ('request', 'metadata')"


def assemble_captures(records: DataFrame, part_records: int = 1000) -> DataFrame:
    """Group the output of `read_records` into a materialised DataFrame with one nested row per capture.

    The columns are `capture_id`, `part`, `response` (a response, revisit or resource record), and the
    arrays `requests` and `metadata`, sorted by record id. Input records may be in any order and span
    files. References are followed in both directions and transitively, e.g. metadata that references
    the request. Drop `payload` beforehand if it is not needed, to avoid shuffling it.

    A record linked to several responses is assigned to the nearest, with ties broken by smallest id.
    A record linked to none forms its own capture with a null `response`. Other record types are
    dropped, and references to them or to missing records are ignored.
    To bound row size, a capture with more than `part_records` records is split into extra rows with
    `part` above 0. Records are deduplicated by id with `deduplicate_by_key`. Empty input returns no rows.
    """
    with ScratchSpace(records.sparkSession) as scratch:
        records = deduplicate_by_key(
            scratch.stage(records.filter(f"{_IS_ANCHOR} OR {_IS_COMPANION}")),
            "record_id",
        )
        assignments = _resolve_capture_ids(records, scratch)
        part_counts = assignments.groupBy("capture_id").agg(
            ceil(count("*") / part_records).alias("n_parts")
        )

        nested = records.select("record_id", "record_type", struct("*").alias("record"))
        anchors = nested.filter(_IS_ANCHOR).selectExpr(
            "record_id AS capture_id", "0 AS part", "record_type", "record"
        )
        joined = nested.filter(_IS_COMPANION).join(assignments, "record_id", "left")
        companions = left_join_skewed(
            joined, scratch.stage(part_counts.filter("n_parts > 1")), "capture_id"
        ).selectExpr(
            "coalesce(capture_id, record_id)",
            "CAST(pmod(xxhash64(record_id), coalesce(n_parts, 1)) AS int)",
            "record_type",
            "record",
        )
        return stage(
            anchors.union(companions)
            .groupBy("capture_id", "part")
            .agg(
                get(_collect_sorted_records(_IS_ANCHOR), 0).alias("response"),
                _collect_sorted_records("record_type = 'request'").alias("requests"),
                _collect_sorted_records("record_type = 'metadata'").alias("metadata"),
            )
        )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add `original`: the `response` and `metadata` of the capture a revisit refers to, or null if there is none."""
    with_original_id = captures.withColumn("original_id", col("response.refers_to"))
    with ScratchSpace(captures.sparkSession) as scratch:
        original_ids = scratch.stage(
            with_original_id.selectExpr("original_id AS capture_id").dropna().distinct()
        )
        referenced = semi_join_ids(captures.filter("part = 0"), original_ids)
        originals = stage(
            referenced.selectExpr(
                "capture_id AS original_id", "struct(response, metadata) AS original"
            )
        )
    return left_join_skewed(with_original_id, originals, "original_id").drop(
        "original_id"
    )


def get_field_value(records: Column, name: str) -> Column:
    """Return the value of the first field matching `name` (case-insensitive) in an array of records, or null."""
    fields = flatten(array_compact(records["fields"]))
    return get(F.filter(fields, lambda field: lower(field["name"]) == name.lower()), 0)[
        "value"
    ]


def _resolve_capture_ids(records: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map `record_id` to `capture_id` by breadth-first search from the anchor records. Only ids are joined."""
    references = records.select("record_id", explode("concurrent_to").alias("other_id"))
    edges = references.union(references.select("other_id", "record_id"))
    assignments = frontier = records.filter(_IS_ANCHOR).selectExpr(
        "record_id", "record_id AS capture_id"
    )
    unassigned = records.filter(_IS_COMPANION).select("record_id")
    n_unassigned = unassigned.count()
    while n_unassigned:
        candidates = left_join_skewed(
            edges, frontier.withColumnRenamed("record_id", "other_id"), "other_id"
        ).dropna()
        nearest = candidates.groupBy("record_id").agg(
            F.min("capture_id").alias("capture_id")
        )
        frontier = scratch.stage(nearest.join(unassigned, "record_id", "left_semi"))
        if not (frontier_size := frontier.count()):
            break
        assignments = assignments.union(frontier)
        n_unassigned = n_unassigned - frontier_size
        unassigned = unassigned.join(frontier, "record_id", "left_anti")
    return assignments


def _collect_sorted_records(condition: str) -> Column:
    keyed_records = collect_list(
        when(expr(condition), struct("record.record_id", "record"))
    )
    return array_sort(
        keyed_records,
        lambda a, b: when(a["record_id"] < b["record_id"], -1).otherwise(1),
    )["record"]
