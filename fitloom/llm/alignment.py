"""Align the tokens of two tokenizers for distillation between models with different vocabularies.

Both tokenizers encode the text with a leading space. Shared token boundaries split the tokens into
groups, and a link is a pair of an A token and a B token whose byte spans overlap. Link counts over a
corpus show which ids in one vocabulary correspond to which in the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, inline, lit

from fitloom.llm.batches import (
    lengths_to_offsets,
    cache_per_worker,
    strings_from_buffers,
    get_text_buffers,
    slice_text_batches,
)
from fitloom.llm.rows import select_texts
from fitloom.llm.token_spans import SpanEncoder, Tokens
from fitloom.operators.joins import join_lookup_table
from fitloom.operators.numbering import number_stored
from fitloom.runtime import ScratchSpace, stage

FIELDS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
    "a_tokens": "array<struct<id: int, start: int, end: int>>",
    "b_tokens": "array<struct<id: int, start: int, end: int>>",
    "groups": "string",
    "links": "array<struct<a_id: int, b_id: int, n: int>>",
}

MAX_BROADCAST_BYTES = 32 * 2**20
# Parquet readers buffer many rows of a row group at once, so keep row groups small when rows hold long arrays.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 2 * 2**20,
    "parquet.page.size.row.check.min": 10,
}
_PAIR_KEY_SQL = "shiftleft(bigint(a_id), 32) | b_id AS pair"


class TokenAligner:
    """Align a byte-level BPE model from `tokenizers` (A) with a SentencePiece BPE model with byte fallback (B)."""

    def __init__(self, spark: SparkSession, byte_level_file: str, piece_file: str):
        models = Path(byte_level_file).read_bytes(), Path(piece_file).read_bytes()
        # Validate on the driver so that unsupported models fail here rather than in the first task.
        SpanEncoder(models)
        self._encoder = cache_per_worker(spark, models, SpanEncoder)

    def align(self, docs: DataFrame, *fields: str) -> DataFrame:
        """Return `doc_id` and the requested `FIELDS` (all by default) for each full text, without a shuffle.

        `a_tokens` and `b_tokens` hold end-exclusive byte offsets into the space-prefixed text.
        `groups` has the format `a1,a2|b1;a3|b2,b3`. `links` lists the linked id pairs in ascending
        order, each with its link count `n` in this text.

        A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip its
        bytes (e.g. B on U+2581). Each input row produces one output row, even with a null or duplicate id.
        Other columns are ignored, and empty input produces empty output.
        """
        get_encoder, fields = self._encoder, fields or tuple(FIELDS)

        def align_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                alignment = _Alignment(get_encoder(), batch["text"])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"]}
                    | {name: getattr(alignment, name) for name in fields}
                )

        schema = ", ".join(
            ["doc_id long", *(f"{name} {FIELDS[name]}" for name in fields)]
        )
        return select_texts(docs).mapInArrow(align_batches, schema)


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Aggregate `links` into one row per (`a_id`, `b_id`) pair with its total `count`.

    `is_best` flags the highest count for each B id, including ties. Links are partially aggregated
    in each task, and the number of rows per B id is bounded by A's vocabulary size.
    """
    counts = (
        aligned_df.select(inline("links"))
        .groupBy("a_id", "b_id")
        .agg(F.sum("n").alias("count"))
    )
    return counts.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def with_link_agreement(aligned_df: DataFrame) -> DataFrame:
    """Replace `links` with two metrics of their corpus frequency, counting every occurrence of duplicate rows.

    `n_best` counts a row's links whose pair is flagged `is_best`, and `count_sum` sums the `count` of each
    link's pair. Both are 0 for rows without links. `aligned_df` is evaluated once.
    """
    passthrough_cols = aligned_df.drop("links").columns
    with ScratchSpace(aligned_df.sparkSession) as scratch:
        numbered_df = number_stored(scratch.stage(aligned_df, _SMALL_ROW_GROUPS)).rows
        pair_counts = scratch.stage(
            count_links(numbered_df).selectExpr(_PAIR_KEY_SQL, "count", "is_best")
        )
        links = numbered_df.select("rownum", inline("links")).selectExpr(
            "rownum", _PAIR_KEY_SQL, "n"
        )
        totals = (
            join_lookup_table(links, pair_counts, ["pair"], MAX_BROADCAST_BYTES)
            .groupBy("rownum")
            .agg(
                expr("sum(if(is_best, n, 0)) AS n_best"),
                expr("sum(n * count) AS count_sum"),
            )
        )
        metric_cols = [
            coalesce(name, lit(0)).alias(name) for name in ("n_best", "count_sum")
        ]
        return stage(
            numbered_df.drop("links")
            .join(totals, "rownum", "left")
            .select(*passthrough_cols, *metric_cols)
        )


class _Alignment:
    """Compute the `FIELDS` for a batch of texts. Distinct words are concatenated, aligned once and then looked up."""

    def __init__(self, encoder: SpanEncoder, texts: pa.Array):
        vocabulary, codes, offsets = encoder.cut(
            pc.binary_join_element_wise(" ", texts, "")
        )
        self._a, self._b = encoder.encode(vocabulary)
        failure_counts = np.diff(
            lengths_to_offsets(np.diff(self._a.offsets)[codes] == 0)[offsets]
        )
        has_tokens = (failure_counts == 0) & (pc.binary_length(texts).to_numpy() > 0)
        self._codes = codes[np.repeat(has_tokens, np.diff(offsets))]
        self._offsets = lengths_to_offsets(np.diff(offsets) * has_tokens)

        # Each span between consecutive token boundaries is one link. It ends a group if both tokens end there.
        a_ends = np.cumsum(self._a.lengths)
        b_ends = np.cumsum(self._b.lengths)
        is_token_end = np.zeros((2, self._a.lengths.sum() + 1), bool)
        is_token_end[0, a_ends] = is_token_end[1, b_ends] = True
        self._ends_a, self._ends_b = is_token_end[:, is_token_end[0] | is_token_end[1]]
        self._ends_group = self._ends_a & self._ends_b
        self._link_offsets = np.r_[0, np.flatnonzero(self._ends_a) + 1][self._a.offsets]

    @property
    def n_a(self) -> np.ndarray:
        return self._per_text(self._a.offsets)

    @property
    def n_b(self) -> np.ndarray:
        return self._per_text(self._b.offsets)

    @property
    def n_groups(self) -> np.ndarray:
        return self._per_text(lengths_to_offsets(self._ends_group)[self._link_offsets])

    @property
    def n_links(self) -> np.ndarray:
        return self._per_text(self._link_offsets)

    @property
    def a_tokens(self) -> pa.Array:
        return self._spans(self._a)

    @property
    def b_tokens(self) -> pa.Array:
        return self._spans(self._b)

    @property
    def groups(self) -> pa.Array:
        group_ids = lengths_to_offsets(self._ends_group)[:-1]
        side_keys = np.r_[2 * group_ids[self._ends_a], 2 * group_ids[self._ends_b] + 1]
        order = np.argsort(side_keys, kind="stable")
        ids = np.r_[self._a.ids, self._b.ids][order]
        side_keys = side_keys[order]
        delimiters = pa.array([",", "|", ";"]).take(
            np.where(np.diff(side_keys, append=-1) == 0, 0, 1 + side_keys % 2)
        )
        data, offsets = get_text_buffers(
            pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), delimiters, "")
        )
        word_groups = strings_from_buffers(
            data, offsets[self._a.offsets + self._b.offsets]
        )

        # Omit the trailing delimiter for the last word of each text.
        codes = self._codes.copy()
        codes[self._offsets[1:][np.diff(self._offsets) > 0] - 1] += len(word_groups)
        data, offsets = get_text_buffers(
            pa.concat_arrays([word_groups, pc.ascii_rtrim(word_groups, ";")]).take(
                codes
            )
        )
        return strings_from_buffers(data, offsets[self._offsets])

    @property
    def links(self) -> pa.Array:
        a_ids = self._a.ids[lengths_to_offsets(self._ends_a)[:-1]]
        b_ids = self._b.ids[lengths_to_offsets(self._ends_b)[:-1]]
        pairs, pair_codes = np.unique(
            a_ids.astype(np.int64) << 32 | b_ids, return_inverse=True
        )
        text_keys = np.arange(len(self._offsets)) << 32
        # Expand each word's links once per text, so cost scales with distinct words rather than text length.
        word_keys, word_counts = np.unique(
            np.repeat(text_keys[:-1], np.diff(self._offsets)) | self._codes,
            return_counts=True,
        )
        codes = word_keys & 2**32 - 1
        sizes = np.diff(self._link_offsets)[codes]
        link_keys = np.repeat(word_keys - codes, sizes) | _gather_word_items(
            codes, pair_codes, self._link_offsets
        )
        unique_link_keys, inverse = np.unique(link_keys, return_inverse=True)
        link_pairs = pairs[unique_link_keys & 2**32 - 1]
        columns = {
            "a_id": link_pairs >> 32,
            "b_id": link_pairs & 2**32 - 1,
            "n": np.bincount(inverse, np.repeat(word_counts, sizes)),
        }
        return _to_struct_lists(columns, np.searchsorted(unique_link_keys, text_keys))

    def _spans(self, tokens: Tokens) -> pa.Array:
        ids, lengths = (
            _gather_word_items(self._codes, values, tokens.offsets)
            for values in (tokens.ids, tokens.lengths)
        )
        counts = self._per_text(tokens.offsets)
        byte_offsets = lengths_to_offsets(lengths)
        starts = byte_offsets[:-1] - np.repeat(
            byte_offsets[lengths_to_offsets(counts)[:-1]], counts
        )
        return _to_struct_lists(
            {"id": ids, "start": starts, "end": starts + lengths},
            lengths_to_offsets(counts),
        )

    def _per_text(self, word_offsets: np.ndarray) -> np.ndarray:
        """Count the items in each text, given the item offsets of each distinct word."""
        return np.diff(
            lengths_to_offsets(np.diff(word_offsets)[self._codes])[self._offsets]
        )


def _gather_word_items(
    codes: np.ndarray, items: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Gather and concatenate the items of the words indexed by `codes`."""
    return (
        pa.LargeListArray.from_arrays(word_offsets, items).take(codes).values.to_numpy()
    )


def _to_struct_lists(columns: dict[str, np.ndarray], offsets: np.ndarray) -> pa.Array:
    records = pa.StructArray.from_arrays(
        [column.astype(np.int32) for column in columns.values()], list(columns)
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), records)
