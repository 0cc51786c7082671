"""Group near-duplicates as the connected components of an exact Jaccard join on word shingles.

1. Documents with identical shingle sets are collapsed to one representative.
2. A corpus-wide count prunes documents whose prefix contains only tokens unique to them.
3. The rest get prefix signatures (see `prefixes`) and are bucketed by signature.
4. Each bucket is verified against one pivot, which merges a large group of near-duplicates at linear
   cost. Only pairs that are still in different components are then verified individually.
5. Where many such pairs remain, as with templated documents, they are verified in tiles
   without being materialised (see `crowds`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, size

from fitloom.llm.components import connected_components
from fitloom.llm.crowds import DenseClusterJoin, find_dense_clusters
from fitloom.llm.prefixes import PROFILE_SCHEMA, PrefixScheme
from fitloom.llm.rows import (
    left_join_skewed,
    deduplicate_by_key,
    select_texts,
    with_group_totals,
    semi_join_ids,
    anti_join_ids,
)
from fitloom.llm.shingles import (
    count_exclusive_tokens,
    map_counted_sets,
    summarise_shingle_sets,
)
from fitloom.runtime import ScratchSpace, create_local_dataframe, stage

_POSTING_COLUMNS = ("signature", "doc_id", "size", "max_partner")
_OUTSIDE_PIVOT_COMPONENT = "component != pivot.component"


class SimilarPairs(NamedTuple):
    """Result of a similarity join.

    `pairs` holds representatives `a < b` with their `similarity`. `members` maps `doc_id` to `representative`.
    """

    pairs: DataFrame
    members: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Shingles are compared by 64-bit hash. `class_limits` (see `PrefixScheme`), `block_rows` (see
    `DenseClusterJoin`) and `tile_rows` (the number of bucket members paired per task) affect
    performance only, never the result.
    """

    width: int = 5
    threshold: float = 0.75
    class_limits: Sequence[int] = (16, 4096)
    tile_rows: int = 256
    block_rows: int = 2048

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return a materialised DataFrame of `doc_id`, `n_shingles` and `component_id` (the component's smallest id).

        A text with fewer than `width` words has one shingle, and long texts are not truncated. Null or
        blank texts have no shingles and match nothing. Rows with a null id are dropped and duplicate ids
        count once (see `deduplicate_by_key`). Other columns are ignored. Empty input returns no rows.
        """
        with ScratchSpace(docs.sparkSession) as scratch:
            members, profiles, n_tokens = self._index(docs, scratch)
            labelled = left_join_skewed(
                members, self._join(profiles, n_tokens // 16, scratch), "node"
            )
            return stage(
                labelled.selectExpr(
                    "doc_id",
                    "size AS n_shingles",
                    "coalesce(root, node) AS component_id",
                )
            )

    def similar_pairs(self, docs: DataFrame) -> SimilarPairs:
        """Return all similar pairs of distinct shingle sets, each set represented by its smallest `doc_id`.

        The number of pairs is quadratic in the size of a near-duplicate group; `components` avoids enumerating them.
        """
        with ScratchSpace(docs.sparkSession) as scratch:
            members, profiles, _ = self._index(docs, scratch)
            buckets = scratch.stage(
                _filter_active_buckets(_build_postings(profiles), _empty_roots(scratch))
            )
            pairs = self._verify(self._remaining_pairs(buckets), profiles, scratch)
            return SimilarPairs(
                stage(pairs),
                stage(members.selectExpr("doc_id", "node AS representative")),
            )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Return the row with the smallest `doc_id` in each component, with all its columns."""
        docs = deduplicate_by_key(docs)
        return anti_join_ids(
            docs,
            self.components(docs).filter("doc_id != component_id").select("doc_id"),
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _index(
        self, docs: DataFrame, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame, int]:
        """Return each document's representative `node`, the profiles of candidate nodes, and the token count."""
        texts = deduplicate_by_key(select_texts(docs))
        summaries = scratch.stage(summarise_shingle_sets(texts, self.width))
        grouped = with_group_totals(
            summaries, ["digest"], "doc_id", first_copy=(F.min, "doc_id")
        )
        members = scratch.stage(
            grouped.selectExpr(
                "doc_id", "size", "if(size > 0, first_copy, doc_id) AS node"
            )
        )

        (num, denom), n_tokens = self._ratio.as_integer_ratio(), _total(members, "size")
        exclusive_counts = count_exclusive_tokens(texts, self.width, n_tokens)
        representatives = members.filter("doc_id = node AND size > 0").join(
            exclusive_counts, "doc_id", "left"
        )
        candidates = scratch.stage(
            representatives.filter(
                f"{denom} * (size - coalesce(n_own, 0)) >= {num} * size"
            )
        )

        candidate_texts = scratch.stage(
            semi_join_ids(texts, candidates.select("doc_id"))
        )
        scheme = PrefixScheme(self._ratio, self.class_limits)
        profiles = map_counted_sets(
            candidate_texts,
            self.width,
            _total(candidates, "size"),
            scheme.profile,
            PROFILE_SCHEMA,
        )
        return members, scratch.stage(profiles.filter(size("signatures") > 0)), n_tokens

    def _join(
        self, profiles: DataFrame, max_direct_pairs: int, scratch: ScratchSpace
    ) -> DataFrame:
        """Return the `node` and `root` of the matched documents.

        Tries new pivots as long as each iteration halves the remaining pairs and more than `max_direct_pairs` remain.
        """

        def verify_and_merge(candidates: DataFrame) -> DataFrame:
            edges = self._verify(candidates, profiles, scratch).select("a", "b")
            return connected_components(edges.union(roots), scratch)

        postings, roots, prev_n_pairs = (
            _build_postings(profiles),
            _empty_roots(scratch),
            None,
        )
        while True:
            buckets = scratch.stage(_filter_active_buckets(postings, roots))
            n_pairs = _total(buckets.filter(_OUTSIDE_PIVOT_COMPONENT), "n_members")
            if not n_pairs:
                return roots
            if prev_n_pairs and n_pairs <= max_direct_pairs:
                return verify_and_merge(self._remaining_pairs(buckets))
            if prev_n_pairs and n_pairs > prev_n_pairs / 2:
                n_pairs_expr = (
                    f"if({_OUTSIDE_PIVOT_COMPONENT}, n_members, 0) AS n_pairs"
                )
                clusters = find_dense_clusters(
                    buckets.selectExpr("doc_id", n_pairs_expr, "pivot.doc_id AS pivot"),
                    scratch,
                )
                roots = DenseClusterJoin(self._ratio, self.block_rows).components(
                    clusters, profiles, roots, scratch
                )
                return verify_and_merge(
                    self._remaining_pairs(
                        anti_join_ids(buckets, clusters.select("doc_id"))
                    )
                )
            roots = verify_and_merge(
                buckets.filter(_OUTSIDE_PIVOT_COMPONENT).select(
                    "doc_id", "pivot.doc_id"
                )
            )
            postings = buckets.filter("doc_id != pivot.doc_id").select(
                *_POSTING_COLUMNS
            )
            prev_n_pairs = n_pairs

    def _remaining_pairs(self, buckets: DataFrame) -> DataFrame:
        """Return each bucket's cross-component candidate pairs. At least one side is outside the pivot's component."""
        n_tiles = f"ceil(n_members / {self.tile_rows})"
        outsiders = buckets.filter(_OUTSIDE_PIVOT_COMPONENT)
        left = outsiders.selectExpr(
            *_POSTING_COLUMNS,
            "component",
            f"explode(sequence(0L, {n_tiles} - 1)) AS tile",
        )
        other_expr = "struct(doc_id, size, max_partner, component) AS other"
        right = buckets.selectExpr(
            "signature", f"pmod(xxhash64(doc_id), {n_tiles}) AS tile", other_expr
        )
        pairs = left.join(right, ["signature", "tile"]).filter(
            "component != other.component AND size <= other.max_partner AND other.size <= max_partner"
        )
        return pairs.selectExpr(
            "least(doc_id, other.doc_id)", "greatest(doc_id, other.doc_id)"
        )

    def _verify(
        self, candidates: DataFrame, profiles: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Return `a`, `b` and `similarity` for candidate pairs whose exact Jaccard similarity meets the threshold."""
        pairs = scratch.stage(candidates.toDF("a", "b").distinct())
        for side in ("a", "b"):
            sets = profiles.selectExpr(
                f"doc_id AS {side}",
                f"size AS size_{side}",
                f"holders AS holders_{side}",
                f"weights AS weights_{side}",
            )
            pairs = left_join_skewed(pairs, sets, side)
        overlap_expr = (
            "aggregate(map_values(map_zip_with(map_from_arrays(holders_a, weights_a),"
            " map_from_arrays(holders_b, weights_b), (name, x, y) -> if(x = y, x, 0))), 0L, (sum, x) -> sum + x)"
        )
        num, denom = self._ratio.as_integer_ratio()
        overlaps = pairs.selectExpr(
            "a", "b", "size_a + size_b AS sizes", f"{overlap_expr} AS common"
        )
        matches = overlaps.filter(f"{num + denom} * common >= {num} * sizes")
        return matches.selectExpr("a", "b", "common / (sizes - common) AS similarity")


def _build_postings(profiles: DataFrame) -> DataFrame:
    postings_expr = (
        "inline(arrays_zip(signatures, max_partners)) AS (signature, max_partner)"
    )
    return profiles.selectExpr("doc_id", "size", postings_expr)


def _empty_roots(scratch: ScratchSpace) -> DataFrame:
    return create_local_dataframe(scratch.spark, [], "node long, root long")


def _filter_active_buckets(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Return postings that may still add an edge, with their `component` and their bucket's `pivot` and `n_members`.

    The smaller set of a similar pair always satisfies `size <= max_partner`. Members whose `size` or
    `max_partner` is below the size of the smallest such set can therefore be pruned. The pivot is the
    member with the largest `max_partner - size`, which among near-duplicates is the least edited one.
    """
    labelled = left_join_skewed(
        postings, roots.withColumnRenamed("node", "doc_id"), "doc_id"
    )
    buckets = with_group_totals(
        labelled.selectExpr(*_POSTING_COLUMNS, "coalesce(root, doc_id) AS component"),
        ["signature"],
        "doc_id",
        pivot=(F.max, expr("struct(max_partner - size AS room, doc_id, component)")),
        smallest=(F.min, expr("if(size <= max_partner, size, NULL)")),
        lowest=(F.min, "component"),
        highest=(F.max, "component"),
        n_members=(F.sum, lit(1)),
    )
    active = buckets.filter(
        "lowest != highest AND smallest <= least(size, max_partner)"
    )
    return active.drop("smallest", "lowest", "highest")


def _total(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0
