"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Before each iteration, every task contracts its bounded partition of edges into stars, which saves most of the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.rows import with_group_totals
from fitloom.runtime import ScratchSpace

LINKS_PER_TASK = 1_000_000


def connected_components(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `links` is a two-column edge list. The number of iterations is logarithmic in component size.
    Each iteration is materialised in `scratch`, and no task has to collect all neighbours of a node.
    """
    while True:
        staged = scratch.stage(links)
        partitioned = staged.repartition(max(1, -(-staged.count() // LINKS_PER_TASK)))
        edges = scratch.stage(
            partitioned.mapInArrow(_contract_local_components, "node long, other long")
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "root")
        symmetric_edges = _with_min_neighbour(
            edges.union(edges.select("other", "node"))
        )
        large_star = symmetric_edges.filter("other > node").selectExpr(
            "other AS node", "least(node, lowest) AS other"
        )
        links = (
            _with_min_neighbour(large_star)
            .selectExpr("if(other = lowest, node, other) AS node", "lowest")
            .distinct()
        )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition: attach larger roots to smaller ones and compress paths until convergence."""
    edges = np.vstack(
        [
            np.empty((0, 2), np.int64),
            *(np.column_stack(batch.columns) for batch in batches),
        ]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (roots := np.sort(parent[endpoints], axis=1)).size and (
        roots[:, 0] != roots[:, 1]
    ).any():
        np.minimum.at(parent, roots[:, 1], roots[:, 0])
        while (parent != parent[parent]).any():
            parent = parent[parent]
    is_child = parent != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_child], "other": nodes[parent[is_child]]})


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(edges, ["node"], "other", lowest=(F.min, "other"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has two parents, or both a parent and a child."""
    roles = edges.selectExpr(
        "inline(array(named_struct('id', node, 'up', 1), named_struct('id', other, 'up', 0)))"
    )
    return (
        not roles.groupBy("id")
        .agg((F.sum("up") + 1 - F.min("up")).alias("roles"))
        .filter("roles > 1")
        .count()
    )
