"""A part-of-speech tagger based on word shape and neighbouring words.

The model is naive Bayes over a few features per token, trained by counting. Counts are kept in a table
keyed by the 64-bit feature hash (`clue`), so vocabulary and tag set sizes are unbounded. Tagging joins
each token's features to that table. Features not seen in training contribute no evidence.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    count,
    lag,
    lead,
    lit,
    struct,
    xxhash64,
)

from fitloom.operators import joins
from fitloom.runtime import stage
from fitloom.sources.warehouse import Warehouse

# Total pseudocount added to each feature's tag counts, distributed according to the tag priors.
_SMOOTHING = 3.0
_SEGMENT_WORDS = 4_096
_SENTENCE_ENDS = "('.', '!', '?')"
# One feature's vote for one tag: the tag hash, the tag's log prior and the feature's log-evidence.
_VOTE_DTYPE = np.dtype([("tag", "<i8"), ("prior", "<f4"), ("evidence", "<f4")])


class Tagger(NamedTuple):
    """Training token counts, by `pos` in `tags` and by feature hash (`clue`) and `pos` in `clues`."""

    tags: DataFrame
    clues: DataFrame

    def store(self, warehouse: Warehouse, name: str) -> Tagger:
        """Overwrite both tables in one operation and return the tagger read back from the warehouse."""
        warehouse.replace(name, self.clues, tags=self.tags)
        return Tagger.read(warehouse, name)

    @classmethod
    def read(cls, warehouse: Warehouse, name: str) -> Tagger:
        """Load the tagger stored under `name`."""
        return cls(warehouse.read(name, "tags"), warehouse.read(name))


def with_neighbours(tokens: DataFrame, sequence_col: str) -> DataFrame:
    """Add `word_before` and `word_after` to distinct tokens with columns `sequence_col`, `word_no` and `word`.

    The window is partitioned by sequence and segment so that long sequences are spread across tasks.
    A token on a segment boundary is replicated to the adjacent segment, where it is used only as context.
    """
    segment_bounds = ", ".join(
        f"(bigint(word_no) + {offset}) div {_SEGMENT_WORDS}" for offset in (-1, 1)
    )
    window = Window.partitionBy(sequence_col, "_segment").orderBy("word_no")
    token = struct("word_no", "word")
    return (
        tokens.selectExpr("*", f"explode(sequence({segment_bounds})) AS _segment")
        .withColumns(
            {"_before": lag(token).over(window), "_after": lead(token).over(window)}
        )
        .filter(f"_segment = word_no div {_SEGMENT_WORDS}")
        .select(
            *tokens.columns,
            F.expr(
                "if(_before.word_no + 1L = word_no, _before.word, NULL) AS word_before"
            ),
            F.expr(
                "if(_after.word_no - 1L = word_no, _after.word, NULL) AS word_after"
            ),
        )
    )


def train_tagger(tokens: DataFrame) -> Tagger:
    """Train a tagger on tokens with `word`, its neighbours and `pos`, ignoring rows where `pos` is null."""
    labelled_df = tokens.filter("pos IS NOT NULL")
    token_count = count("*").alias("num_tokens")
    features_df = _folded(labelled_df).selectExpr(
        "pos", f"explode(array({', '.join(_feature_hashes_sql())})) AS clue"
    )
    return Tagger(
        labelled_df.groupBy("pos").agg(token_count),
        features_df.groupBy("clue", "pos").agg(token_count),
    )


def tag_in_context(tokens: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace the neighbour columns with `predicted`: the most likely tag, or null if the tagger has no tags."""
    output_cols = tokens.drop("word_before", "word_after").columns
    tags_df = tagger.tags.withColumn("_tag", xxhash64("pos"))
    total, most_frequent = tags_df.agg(
        F.sum("num_tokens"), F.max(struct("num_tokens", "_tag"))
    ).first()
    if not total:
        return tokens.select(*output_cols, lit(None).cast("string").alias("predicted"))
    fallback = np.array(
        [(most_frequent["_tag"], np.log(most_frequent["num_tokens"] / total), 0)],
        _VOTE_DTYPE,
    )

    def predict_batch(*votes: pa.Array) -> pa.Array:
        return pa.array(
            _predict_tags([*votes, pa.repeat(fallback.tobytes(), len(votes[0]))])
        )

    votes_df = stage(_pack_votes_by_feature(tagger, total))
    feature_exprs = _feature_hashes_sql()
    df = _folded(tokens).selectExpr(
        *output_cols, *[f"{expr} AS _clue{i}" for i, expr in enumerate(feature_exprs)]
    )
    can_broadcast = joins.estimate_size_bytes(votes_df)[0] <= joins.MAX_BROADCAST_BYTES
    for i in range(len(feature_exprs)):
        lookup_df = votes_df.toDF(f"_clue{i}", f"_votes{i}")
        join_keys = [f"_clue{i}"]
        # Joining to a large lookup table scans the input twice, so materialise it before each join.
        df = (
            df.join(broadcast(lookup_df), join_keys, "left")
            if can_broadcast
            else joins.join_lookup_table(stage(df), lookup_df, join_keys)
        )

    predicted_tag = arrow_udf(predict_batch, "bigint")(
        *[f"_votes{i}" for i in range(len(feature_exprs))]
    )
    tag_names_df = tags_df.selectExpr("_tag", "pos AS predicted")
    return joins.join_lookup_table(
        df.select(*output_cols, predicted_tag.alias("_tag")), tag_names_df, ["_tag"]
    ).drop("_tag")


def _pack_votes_by_feature(tagger: Tagger, total: int) -> DataFrame:
    """Return one row per feature hash (`clue`), with its `votes` packed as binary `_VOTE_DTYPE` records."""

    def pack_votes(votes: pa.Array) -> pa.Array:
        records = np.rec.fromarrays(
            [field.to_numpy() for field in votes.flatten().flatten()], _VOTE_DTYPE
        )
        offsets = (
            np.r_[0, np.cumsum(votes.value_lengths())].astype(np.int32)
            * _VOTE_DTYPE.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
        return pa.Array.from_buffers(pa.binary(), len(votes), buffers)

    priors_df = tagger.tags.selectExpr("pos", f"num_tokens / {total} AS share")
    vote_sql = f"struct(xxhash64(pos) AS tag, ln(share) AS prior, log1p(num_tokens / share / {_SMOOTHING}) AS evidence)"
    votes_df = (
        joins.join_lookup_table(tagger.clues, priors_df, ["pos"])
        .groupBy("clue")
        .agg(F.expr(f"collect_list({vote_sql}) AS votes"))
    )
    return votes_df.withColumn("votes", arrow_udf(pack_votes, "binary")("votes"))


def _predict_tags(columns: list[pa.Array]) -> np.ndarray:
    """Return each row's highest-scoring tag hash, scored as log prior plus evidence from all packed vote columns."""
    packed = pa.concat_arrays(columns).fill_null(b"")
    offsets = (
        np.frombuffer(packed.buffers()[1], np.int32, len(packed) + 1)
        // _VOTE_DTYPE.itemsize
    )
    votes = np.frombuffer(packed.buffers()[2], _VOTE_DTYPE, offsets[-1])
    row_ids = np.repeat(np.arange(len(packed)) % len(columns[0]), np.diff(offsets))

    order = np.argsort(
        row_ids * len(votes)
        + pa.array(votes["tag"]).dictionary_encode().indices.to_numpy(),
        kind="stable",
    )
    row_ids = row_ids[order]
    tags = votes["tag"][order]
    group_starts = np.flatnonzero(
        np.r_[True, (row_ids[1:] != row_ids[:-1]) | (tags[1:] != tags[:-1])]
    )
    scores = (
        np.add.reduceat(votes["evidence"][order], group_starts)
        + votes["prior"][order[group_starts]]
    )

    row_ids = row_ids[group_starts]
    tags = tags[group_starts]
    row_starts = np.flatnonzero(np.diff(row_ids, prepend=-1))
    is_best = scores == np.maximum.reduceat(scores, row_starts)[row_ids]
    return np.minimum.reduceat(
        np.where(is_best, tags, np.iinfo(np.int64).max), row_starts
    )


def _folded(tokens: DataFrame) -> DataFrame:
    """Add the lowercased word and neighbours. Neighbours across a sentence boundary are set to null."""
    return tokens.selectExpr(
        "*",
        "lower(word) AS _this",
        f"if(word_before IN {_SENTENCE_ENDS}, NULL, lower(word_before)) AS _before",
        f"if(word IN {_SENTENCE_ENDS}, NULL, lower(word_after)) AS _after",
    )


def _feature_hashes_sql() -> list[str]:
    def word_shape_sql(word_col: str, lower_col: str, suffix_length: int) -> str:
        """Build SQL for a word's capitalisation, leading-digit and suffix features."""
        return f"{word_col} != {lower_col}, {lower_col} >= '0' AND {lower_col} < ':', right({lower_col}, {suffix_length})"

    feature_exprs = [
        "_this",
        f"{word_shape_sql('word', '_this', 1)}, _before IS NULL",
        f"{word_shape_sql('word', '_this', 3)}, _before IS NULL",
        "_before",
        word_shape_sql("word_before", "_before", 2),
        word_shape_sql("word_after", "_after", 2),
    ]
    return [f"xxhash64({i}, {expr})" for i, expr in enumerate(feature_exprs)]
