"""Verify dense clusters of candidates, such as templated documents, without materialising their pairs.

Buckets that share members form a cluster. A cluster is dense if it has so many candidate pairs that
it is cheaper to replicate each set to a few bounded tiles and compute the intersections there. Each
tile merges components incrementally and emits only spanning edges, so it outputs fewer rows than it reads.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, size, struct

from fitloom.llm.batches import lengths_to_offsets
from fitloom.llm.components import connected_components
from fitloom.llm.rows import left_join_skewed, left_join_unique
from fitloom.runtime import ScratchSpace, get_shuffle_partitions

ENTRIES_PER_BLOCK = 2**20

# A cluster is dense if its candidate pairs exceed both this count per member and this fraction of all possible pairs.
_PAIRS_PER_MEMBER = 16
_PAIR_FRACTION = 1 / 64


def find_dense_clusters(buckets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the `doc_id` and cluster id (`crowd`) of every document in a dense cluster.

    `buckets` holds postings with their bucket's `pivot` and their candidate pair count, `n_pairs`.
    Either all members of a bucket belong to the same dense cluster, or none belongs to any.
    """
    members = buckets.groupBy("doc_id").agg(F.sum("n_pairs").alias("n_pairs"))
    roots = connected_components(
        buckets.select("doc_id", "pivot").distinct(), scratch
    ).toDF("doc_id", "root")
    labelled = left_join_unique(members, roots, "doc_id").withColumn(
        "crowd", coalesce("root", "doc_id")
    )
    labelled = scratch.stage(labelled)
    cluster_stats = labelled.groupBy("crowd").agg(
        F.count("*").alias("n"), avg("n_pairs").alias("pairs_each")
    )
    dense = cluster_stats.filter(
        f"pairs_each > greatest({_PAIRS_PER_MEMBER}, n * {_PAIR_FRACTION})"
    )
    return scratch.stage(
        left_join_skewed(labelled, scratch.stage(dense), "crowd")
        .filter("n > 0")
        .select("doc_id", "crowd")
    )


@dataclass(frozen=True)
class DenseClusterJoin:
    """Exact similarity join within dense clusters.

    Each task holds two blocks of about `block_rows` sets, or fewer if the sets are large.
    """

    threshold: Fraction
    block_rows: int

    def components(
        self,
        clusters: DataFrame,
        profiles: DataFrame,
        roots: DataFrame,
        scratch: ScratchSpace,
    ) -> DataFrame:
        """Return `roots` (`node`, `root`) updated with all edges found within `clusters`.

        Each iteration rehashes a cluster into new blocks and joins within each block, at linear cost.
        Outsiders are the members outside their cluster's largest component. Once an iteration fails to
        halve their number, they are compared against every block.
        """
        sets = scratch.stage(
            profiles.select("doc_id", "size", "holders", "weights").join(
                clusters, "doc_id"
            )
        )
        prev_n_outsiders = None
        for iteration in count():
            members, cluster_stats = self._standing(sets, roots, scratch)
            n_outsiders, max_outer_blocks = cluster_stats.agg(
                F.sum("n_outsiders"), F.max("outer_blocks")
            ).first()
            if not n_outsiders:
                return roots
            # The first iteration leaves a large component in every block; these are not merged until the second.
            is_last = max_outer_blocks == 1 or (
                iteration > 1 and 2 * n_outsiders > prev_n_outsiders
            )
            tiles = (
                _build_outsider_tiles(members)
                if is_last
                else _assign_blocks(members, iteration)
            )
            roots = connected_components(self._links(tiles).union(roots), scratch)
            prev_n_outsiders = n_outsiders
            if is_last:
                return roots

    def _standing(
        self, sets: DataFrame, roots: DataFrame, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        """Return the members and block counts of the clusters that still have multiple components."""

        def block_count_sql(rows_expr: str, entries_expr: str) -> str:
            return f"greatest(ceil(({rows_expr}) / {self.block_rows}), ceil(({entries_expr}) / {ENTRIES_PER_BLOCK}))"

        labelled = left_join_unique(sets, roots.toDF("doc_id", "root"), "doc_id")
        labelled = labelled.withColumn("component", coalesce("root", "doc_id"))
        component_sizes = labelled.groupBy("crowd", "component").agg(
            F.count("*").alias("n"), F.sum(size("holders")).alias("entries")
        )
        cluster_sizes = component_sizes.groupBy("crowd").agg(
            F.max(struct("n", "component", "entries")).alias("core"),
            F.sum("n").alias("n"),
            F.sum("entries").alias("entries"),
        )
        cluster_stats = cluster_sizes.filter("n > core.n").selectExpr(
            "crowd",
            "core.component AS core_id",
            "n - core.n AS n_outsiders",
            f"{block_count_sql('n', 'entries')} AS blocks",
            f"{block_count_sql('n - core.n', 'entries - core.entries')} AS outer_blocks",
        )
        cluster_stats = scratch.stage(cluster_stats)
        return (
            left_join_skewed(labelled, cluster_stats, "crowd").filter(
                "n_outsiders > 0"
            ),
            cluster_stats,
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        def find_tile_edges(tile: pa.Table) -> pa.Table:
            return find_spanning_edges(tile, self.threshold)

        keys = ["crowd", "outer_block", "block"]
        partitioned = tiles.repartition(
            get_shuffle_partitions(tiles.sparkSession), *keys
        )
        return partitioned.groupBy(*keys).applyInArrow(
            find_tile_edges, "a long, b long"
        )


def find_spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return edges (`a`, `b`) connecting the `component` of each `probes` set to those of similar `indexed` sets."""
    sizes = tile["size"].to_numpy()
    components = tile["component"].to_numpy().copy()
    lengths = pc.list_value_length(tile["holders"]).to_numpy()
    keys, weights = (
        pc.list_flatten(tile[column]).to_numpy() for column in ("holders", "weights")
    )
    row_ids = np.repeat(np.arange(len(tile)), lengths)
    offsets = lengths_to_offsets(lengths)

    index = np.flatnonzero(tile["indexed"].to_numpy()[row_ids])
    index = index[np.argsort(keys[index])]
    index_row_ids = row_ids[index]
    index_weights = weights[index]
    starts, stops = (
        np.searchsorted(keys[index], keys, side) for side in ("left", "right")
    )

    (num, denom), edges = threshold.as_integer_ratio(), []
    for row in np.flatnonzero(tile["probes"].to_numpy()):
        row_slice = slice(offsets[row], offsets[row + 1])
        n_matches = stops[row_slice] - starts[row_slice]
        matches = np.repeat(
            starts[row_slice] - lengths_to_offsets(n_matches)[:-1], n_matches
        ) + np.arange(n_matches.sum())
        overlaps = np.bincount(
            index_row_ids[matches], index_weights[matches], len(tile)
        ).astype(np.int64)
        is_new_edge = ((num + denom) * overlaps >= num * (sizes + sizes[row])) & (
            components != components[row]
        )
        if is_new_edge.any():
            matched_components = np.unique(components[is_new_edge])
            edges.extend((components[row], other) for other in matched_components)
            components[np.isin(components, matched_components)] = components[row]
    return pa.table(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T.copy())))


_SET_COLUMNS = ("crowd", "component", "size", "holders", "weights")


def _assign_blocks(members: DataFrame, salt: int) -> DataFrame:
    block_expr = f"pmod(xxhash64({salt}, doc_id), blocks) AS block"
    return members.selectExpr(
        *_SET_COLUMNS,
        "0L AS outer_block",
        block_expr,
        "true AS probes",
        "true AS indexed",
    )


def _build_outsider_tiles(members: DataFrame) -> DataFrame:
    def replicate(df: DataFrame, hashed: str, exploded: str, probes: bool) -> DataFrame:
        exprs = (
            f"pmod(xxhash64(doc_id), {hashed}s) AS {hashed}",
            f"explode(sequence(0L, {exploded}s - 1)) AS {exploded}",
        )
        return df.selectExpr(
            *_SET_COLUMNS, *exprs, f"{probes} AS probes", f"{not probes} AS indexed"
        )

    outsiders = replicate(
        members.filter("component != core_id"), "outer_block", "block", probes=True
    )
    return outsiders.unionByName(
        replicate(members, "block", "outer_block", probes=False)
    )
