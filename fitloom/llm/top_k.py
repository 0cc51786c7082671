"""Exact top-k inner product search using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

Vector dimensions are split into `m` slices, each producing one list of partial scores per query.
A score is bounded by the product of the two norms, so lists are scanned in descending norm order
and the scan stops once no remaining score can affect the result.

1. Score the list heads, i.e. the candidates with the largest norms. The k-th best score is a safe cutoff.
2. Apply the cutoff to every list. A candidate can reach it only if one of its partial scores is at least
   `cutoff / m`, so entries below that uniform threshold can be pruned.
3. Compute the missing partial scores of the remaining candidates to get the exact ranking.

Query blocks are paired with candidate blocks in tiles of bounded size, and a query is never shuffled to
blocks whose norms are too small to reach its cutoff. A tile contains all `m` lists for its candidates, so
no shuffle is needed between phases 2 and 3. No partial score is computed twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    row_number,
    transform,
)

from fitloom.llm.rows import deduplicate_by_key
from fitloom.operators.numbering import number_any
from fitloom.runtime import ScratchSpace, get_shuffle_partitions, stage

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_QUERIES_PER_BATCH = 128
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
_HITS_DDL = "query_id long, vec_id long, score long"
_NORM_SQL = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS length"
# Norm products are scaled up by this factor so that rounding error never prunes a valid candidate.
_MARGIN = 1 + 1e-9


def quantise(embeddings_df: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and an integer `vector` of `floor(scale * x)`, clamped to the int64 range.

    Rows whose `embedding` is null or has a null or non-finite component are dropped.
    """
    values = col("embedding").cast("array<double>")
    valid_df = embeddings_df.filter(forall(values, lambda x: F.abs(x) < float("inf")))
    return valid_df.select(
        "vec_id", transform(values, lambda x: floor(x * scale)).alias("vector")
    )


@dataclass(frozen=True)
class ThresholdSearch:
    """Finds the top `k` candidates for each query. The other settings affect performance, never the result.

    The optional `work` accumulator counts the partial scores computed.
    """

    k: int = 10
    slices: int = 2
    block_rows: int = 8192
    work: Accumulator | None = None

    def search(self, queries_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Return `query_id`, 1-based `rank`, `vec_id` and `score` for two DataFrames in `quantise` output format.

        A query never matches the candidate with the same id. Ties are broken by ascending `vec_id`, and
        all candidates are returned if there are fewer than `k`. Shorter or empty vectors are zero-padded.
        Scores are clamped to the int64 range. Rows with a null id, vector or component are dropped, and
        duplicate ids are resolved by `deduplicate_by_key`. Other columns are ignored. The result is
        empty if either input is empty.
        """
        num_heads = max(self.k + 1, self.block_rows // 4)
        with ScratchSpace(queries_df.sparkSession) as scratch:
            query_vectors_df = scratch.stage(
                _prepare_vectors(queries_df).selectExpr(
                    "vec_id AS query_id", "vector", _NORM_SQL
                )
            )
            eligible_df = scratch.stage(
                self._possible_winners(_prepare_vectors(candidates_df)).selectExpr(
                    "*", _NORM_SQL
                )
            )
            numbered_df = number_any(
                eligible_df.withColumn("order", -col("length")),
                ["order", "vec_id"],
                scratch,
            ).rows

            heads = (
                numbered_df.filter(col("rownum") <= num_heads)
                .select("vec_id", "vector")
                .toArrow()
            )
            head_hits_df = scratch.stage(
                self._ranked(self._among_heads(query_vectors_df, heads))
            )
            cutoffs_df = head_hits_df.filter(f"rank = {self.k}").selectExpr(
                "query_id", "score cutoff", "vec_id cutoff_id"
            )
            block = expr(f"(rownum - {num_heads} - 1) div {self.block_rows}").alias(
                "block"
            )
            tail_df = numbered_df.filter(col("rownum") > num_heads).select(
                "vec_id", "vector", "length", block
            )
            tail_hits_df = self._above_cutoffs(
                query_vectors_df.join(cutoffs_df, "query_id"), tail_df, scratch
            )
            return stage(self._ranked(head_hits_df.drop("rank").union(tail_hits_df)))

    def _possible_winners(self, candidates_df: DataFrame) -> DataFrame:
        """Keep the `k + 1` smallest ids per distinct vector, since duplicates tie and one may be the query itself.

        Spark applies this limit in each task before the shuffle, so heavily duplicated vectors do not cause skew.
        """
        row_num = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
        return (
            candidates_df.withColumn("copy_no", row_num)
            .filter(col("copy_no") <= self.k + 1)
            .drop("copy_no")
        )

    def _ranked(self, hits_df: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= self.k
        )

    def _among_heads(self, queries_df: DataFrame, heads: pa.Table) -> DataFrame:
        """Phase 1: find each query's top hits among a fixed number of candidates, without a cutoff."""

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self._search_tile(pa.table(batch), heads).to_batches()

        no_cutoff_df = queries_df.withColumns(
            {"cutoff": lit(_LOWEST), "cutoff_id": lit(_HIGHEST)}
        )
        return no_cutoff_df.mapInArrow(search_partition, _HITS_DDL)

    def _above_cutoffs(
        self, queries_df: DataFrame, candidates_df: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Search only the candidate blocks, ordered by descending norm, that could reach each query's cutoff."""
        max_norms = np.sort(
            candidates_df.groupBy("block")
            .agg(F.max("length"))
            .toArrow()
            .column(1)
            .to_numpy()
        )

        def count_blocks(cutoffs: pa.Array, norms: pa.Array) -> pa.Array:
            return pa.array(
                _count_above_norm_bound(max_norms, cutoffs.to_numpy(), norms.to_numpy())
            )

        queries_df = scratch.stage(
            queries_df.withColumn(
                "reach", arrow_udf(count_blocks, "long")("cutoff", "length")
            )
        )
        num_queries, grid_cols = queries_df.selectExpr(
            "count_if(reach > 0)", "greatest(max(reach), 1)"
        ).first()
        grid_rows = max(1, -(-num_queries // self.block_rows))
        tile_specs = [
            (
                queries_df.filter("reach > 0"),
                f"sequence(pmod(xxhash64(query_id), {grid_rows}), reach * {grid_rows} - 1, {grid_rows})",
            ),
            (
                candidates_df.filter(col("block") < grid_cols),
                f"sequence(block * {grid_rows}, block * {grid_rows} + {grid_rows - 1})",
            ),
        ]
        num_partitions = min(
            grid_rows * grid_cols, get_shuffle_partitions(queries_df.sparkSession)
        )
        left, right = (
            df.withColumn("tile", explode(expr(tiles_sql)))
            .repartition(num_partitions, "tile")
            .groupBy("tile")
            for df, tiles_sql in tile_specs
        )
        return left.cogroup(right).applyInArrow(
            lambda queries, candidates: self._search_tile(queries, candidates),
            _HITS_DDL,
        )

    def _search_tile(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        hits = [_HITS_SCHEMA.empty_table()]
        if queries.num_rows and candidates.num_rows:
            query_matrix, candidate_matrix = _to_exact_matrices(
                queries["vector"], candidates["vector"]
            )
            score_lists = [
                _ScoreLists(part)
                for part in np.array_split(candidate_matrix, self.slices, axis=1)
            ]
            vec_ids = candidates["vec_id"].to_numpy()
            for start in range(0, queries.num_rows, _QUERIES_PER_BATCH):
                batch_slice = slice(start, start + _QUERIES_PER_BATCH)
                mask = self._above_threshold(
                    score_lists,
                    query_matrix[batch_slice],
                    queries[batch_slice],
                    vec_ids,
                )
                hits.append(
                    self._resolve(score_lists, mask, queries[batch_slice], vec_ids)
                )
            if self.work:
                self.work.add(
                    sum(score_list.num_computed for score_list in score_lists)
                )
        return pa.concat_tables(hits)

    def _above_threshold(
        self,
        score_lists: list[_ScoreLists],
        query_matrix: np.ndarray,
        queries: pa.Table,
        vec_ids: np.ndarray,
    ) -> np.ndarray:
        """Phase 2: flag entries at or above `cutoff / m`. A candidate that would lose the tie-break must exceed it."""
        cutoffs, cutoff_ids = (
            queries[name].to_numpy()[:, None] for name in ("cutoff", "cutoff_id")
        )
        threshold, remainder = np.divmod(cutoffs, self.slices)
        mask = np.repeat(cutoffs == _LOWEST, len(vec_ids), axis=1)
        for score_list, part in zip(
            score_lists, np.array_split(query_matrix, self.slices, axis=1)
        ):
            columns, scores = score_list.read_down_to(part, threshold[:, 0])
            rows, positions = np.divmod(
                np.flatnonzero(scores >= threshold.astype(scores.dtype)), len(columns)
            )
            wins_tie = (remainder[rows, 0] == 0) & (
                vec_ids[columns[positions]] <= cutoff_ids[rows, 0]
            )
            mask[rows, columns[positions]] |= (
                scores[rows, positions] > threshold[rows, 0]
            ) | wins_tie
        return mask

    def _resolve(
        self,
        score_lists: list[_ScoreLists],
        mask: np.ndarray,
        queries: pa.Table,
        ids: np.ndarray,
    ) -> pa.Table:
        """Phase 3: compute full scores for flagged candidates and keep each query's top `k` that reach its cutoff."""
        query_ids = queries["query_id"].to_numpy()
        rows, columns = np.divmod(
            np.flatnonzero(mask & (query_ids[:, None] != ids)), len(ids)
        )
        scores = np.clip(
            sum(score_list.look_up(rows, columns) for score_list in score_lists),
            _LOWEST,
            _HIGHEST,
        ).astype(np.int64)
        meets_cutoff = scores >= queries["cutoff"].to_numpy()[rows]
        if meets_cutoff.sum() > 16 * self.k * len(query_ids):
            # With a loose cutoff, selecting each query's k-th best score is cheaper than sorting all qualifying hits.
            score_matrix = np.full(mask.shape, _LOWEST)
            score_matrix[rows, columns] = scores
            meets_cutoff &= (
                scores >= np.partition(score_matrix, -self.k, axis=1)[rows, -self.k]
            )
        rows, vec_ids, scores = (
            rows[meets_cutoff],
            ids[columns[meets_cutoff]],
            scores[meets_cutoff],
        )
        top_indices = np.lexsort((vec_ids, ~scores, rows))[
            np.arange(len(rows)) - np.searchsorted(rows, rows) < self.k
        ]
        return pa.table(
            [query_ids[rows[top_indices]], vec_ids[top_indices], scores[top_indices]],
            schema=_HITS_SCHEMA,
        )


class _ScoreLists:
    """One dimension slice of a tile's candidates, sorted by descending norm, with partial scores for a query batch."""

    def __init__(self, candidates: np.ndarray):
        norms = np.linalg.norm(candidates.astype(float), axis=1)
        self._order = np.argsort(-norms)
        self._places, self._candidates = (
            np.argsort(self._order),
            candidates[self._order],
        )
        self._ascending_lengths = np.sort(norms)
        self._queries = self._scores = None
        self.num_computed = 0

    def read_down_to(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of candidates whose norm bound reaches any threshold, and their scores for all queries."""
        norms = np.linalg.norm(queries.astype(float), axis=1)
        depth = _count_above_norm_bound(
            self._ascending_lengths, thresholds, norms
        ).max()
        self._queries, self._scores = queries, queries @ self._candidates[:depth].T
        self.num_computed += self._scores.size
        return self._order[:depth], self._scores

    def look_up(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return partial scores for the given (query, candidate) pairs, computing only those not already cached."""
        positions = self._places[columns]
        scores = np.zeros(len(rows), self._scores.dtype)
        is_cached = positions < self._scores.shape[1]
        scores[is_cached] = self._scores[rows[is_cached], positions[is_cached]]
        for missing in np.array_split(
            np.flatnonzero(~is_cached),
            1 + np.count_nonzero(~is_cached) // len(self._order),
        ):
            scores[missing] = (
                self._queries[rows[missing]] * self._candidates[positions[missing]]
            ).sum(axis=1)
            self.num_computed += len(missing)
        return scores


def _count_above_norm_bound(
    sorted_norms: np.ndarray, scores: np.ndarray, query_norms: np.ndarray
) -> np.ndarray:
    """For each query, count the entries of `sorted_norms` (ascending) large enough to reach its target score."""
    with np.errstate(divide="ignore", invalid="ignore"):
        min_norms = np.where(scores > 0, scores / (query_norms * _MARGIN), 0.0)
    return len(sorted_norms) - np.searchsorted(sorted_norms, min_norms)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.filter(forall("vector", lambda x: x.isNotNull()))
    typed_df = valid_df.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    return deduplicate_by_key(typed_df, "vec_id")


def _to_exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to zero-padded matrices of equal width, in the fastest dtype that keeps products exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(int(length.max()) for length in lengths)
    matrices, bound = [], width
    for column, length in zip(columns, lengths):
        matrix = np.zeros((len(length), width), np.int64)
        matrix[np.arange(width) < length[:, None]] = pc.list_flatten(column).to_numpy()
        bound *= max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
        matrices.append(matrix)
    dtype = np.float64 if bound < 2**53 else np.int64 if bound <= _HIGHEST else object
    return [matrix.astype(dtype) for matrix in matrices]
