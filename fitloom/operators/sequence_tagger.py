"""A hidden Markov model part-of-speech tagger that decodes the tags of each sentence jointly.

Training counts emissions (symbols per tag) and transitions (pairs of consecutive tags). A token's
symbol is its word if that occurs at least twice in training, and otherwise its two-character suffix.
Emission counts stay in a DataFrame that is joined to the tokens, so the vocabulary can be any size.
Tasks hold only the tag set and the observed transitions in memory.

Tokens have non-null `sentence_id`, `word_no` and `word` columns and a nullable `pos`. Duplicate rows
for the same sentence and word number count once, and gaps in `word_no` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit, struct
from pyspark.sql.types import StructType

from fitloom.operators.joins import join_lookup_table
from fitloom.runtime import create_local_dataframe, stage
from fitloom.solvers.sparse_rows import SparseRows
from fitloom.solvers.viterbi import TransitionModel
from fitloom.sources.warehouse import Warehouse

TAGGED_SCHEMA = (
    "tags array<string>, log_probability double, num_errors int, num_labelled int"
)

_MIN_WORD_COUNT, _ENDING_LENGTH = 2, 2
# Additive smoothing for every (symbol, tag) count, including one extra out-of-vocabulary symbol.
_SMOOTHING = 0.01


class SequenceTagger(NamedTuple):
    """Emission counts by `is_word`, `symbol` and `pos`, and transition counts by `previous` and `pos`.

    A null `previous` marks the start of a sentence.
    """

    symbols: DataFrame
    transitions: DataFrame

    def store(self, warehouse: Warehouse, name: str) -> SequenceTagger:
        """Overwrite both tables atomically and return a tagger backed by the stored tables."""
        warehouse.replace(name, self.symbols, transitions=self.transitions)
        return SequenceTagger.read(warehouse, name)

    @classmethod
    def read(cls, warehouse: Warehouse, name: str) -> SequenceTagger:
        """Load the tagger stored under `name`."""
        return cls(warehouse.read(name), warehouse.read(name, "transitions"))


def train_sequence_tagger(tokens_df: DataFrame) -> SequenceTagger:
    """Count emissions of labelled tokens and transitions between adjacent labelled tokens in one pass."""
    previous_token = lag(struct("pos")).over(
        Window.partitionBy("sentence_id").orderBy("word_no")
    )
    features_expr = "inline(array(struct(true AS of_word, word AS clue), struct(false AS of_word, before.pos AS clue)))"
    counts_df = stage(
        _partition_by_sentence(tokens_df)
        .withColumn("before", previous_token)
        .filter("pos IS NOT NULL")
        .selectExpr("pos", "before IS NULL AS opens", features_expr)
        .filter("clue IS NOT NULL OR opens")
        .groupBy("of_word", "clue", "pos")
        .agg(count("*").alias("num_tokens"))
    )
    is_frequent_word = (
        F.sum("num_tokens").over(Window.partitionBy("clue")) >= _MIN_WORD_COUNT
    )
    emissions_df = (
        counts_df.filter("of_word")
        .withColumn("is_word", is_frequent_word)
        .groupBy(
            "is_word",
            expr(f"if(is_word, clue, right(clue, {_ENDING_LENGTH})) AS symbol"),
            "pos",
        )
        .agg(F.sum("num_tokens").alias("num_tokens"))
    )
    return SequenceTagger(
        emissions_df,
        counts_df.filter("NOT of_word").selectExpr(
            "clue AS previous", "pos", "num_tokens"
        ),
    )


def tag_sentences(
    tokens_df: DataFrame, tagger: SequenceTagger, suffix_weight: float = 0.0
) -> DataFrame:
    """Return the most probable `tags` (one per token) and their natural `log_probability` per `sentence_id`.

    Labels are not used for tagging. `num_errors` counts the tokens whose predicted tag differs from
    their label, out of `num_labelled`. All four columns are null if the tag set is empty. Tokens are
    shuffled once, and sentences are decoded whole regardless of length.

    `suffix_weight` adds that many pseudo-counts to each known word, following the tag distribution of
    its suffix. Context can then give a rare word a tag that it never had in training.
    """
    spark = tokens_df.sparkSession
    tokens_df = _partition_by_sentence(tokens_df)
    schema = StructType(
        [tokens_df.schema["sentence_id"], *StructType.fromDDL(TAGGED_SCHEMA)]
    )
    tag_counts = (
        tagger.symbols.groupBy("pos")
        .agg(F.sum("num_tokens").alias("num_tokens"))
        .toArrow()
        .sort_by("pos")
    )
    if not len(tag_counts):
        return tokens_df.select("sentence_id").distinct().to(schema)

    num_symbols = tagger.symbols.select("is_word", "symbol").distinct().count()
    tag_names = tag_counts["pos"].combine_chunks()
    unseen_log_probs = np.log(
        _SMOOTHING
        / (tag_counts["num_tokens"].to_numpy() + _SMOOTHING * (num_symbols + 1))
    )
    transitions = tagger.transitions.toArrow()
    from_states, to_states = (
        pc.index_in(transitions[column], tag_names).fill_null(-1).to_numpy()
        for column in ("previous", "pos")
    )
    broadcast_model = spark.sparkContext.broadcast(
        (
            tag_names,
            unseen_log_probs,
            from_states,
            to_states,
            transitions["num_tokens"].to_numpy(),
        )
    )

    def tag_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tag_names, unseen_log_probs, *transitions = broadcast_model.value
        transition_model = TransitionModel(len(tag_names), *transitions)
        for batch, offsets in _rebatch_by_sentence(batches):
            emission_counts = SparseRows.from_lists(
                batch["tag_numbers"], batch["counts"]
            ).without_repeats()
            emission_scores = emission_counts._replace(
                values=np.log1p(emission_counts.values / _SMOOTHING)
            )
            states, log_probs = transition_model.best_paths(
                offsets, unseen_log_probs, emission_scores
            )
            predicted_tags = tag_names.take(states)
            masks = (
                pc.not_equal(predicted_tags, batch["pos"]).fill_null(False),
                batch["pos"].is_valid(),
            )
            counts = [
                np.add.reduceat(np.asarray(mask), offsets[:-1], dtype=np.int32)
                for mask in masks
            ]
            sentence_ids = batch["sentence_id"].take(offsets[:-1])
            tag_sequences = pa.ListArray.from_arrays(offsets, predicted_tags)
            yield pa.record_batch(
                [sentence_ids, tag_sequences, log_probs, *counts], schema.names
            )

    # If the emission tables were small enough to broadcast, tokens are still partitioned by sentence and Spark skips this shuffle.
    partitioned_df = _with_emission_counts(
        tokens_df, tagger, tag_names, suffix_weight
    ).repartition("sentence_id")
    return partitioned_df.sortWithinPartitions("sentence_id", "word_no").mapInArrow(
        tag_batches, schema
    )


def _partition_by_sentence(tokens_df: DataFrame) -> DataFrame:
    label = (
        col("pos")
        if "pos" in tokens_df.columns
        else lit(None).cast("string").alias("pos")
    )
    return (
        tokens_df.select("sentence_id", "word_no", "word", label)
        .repartition("sentence_id")
        .distinct()
    )


def _with_emission_counts(
    tokens_df: DataFrame,
    tagger: SequenceTagger,
    tag_names: pa.Array,
    suffix_weight: float,
) -> DataFrame:
    """Replace `word` with the indices of the tags that emitted its symbol and their emission counts."""
    tag_index_df = create_local_dataframe(
        tokens_df.sparkSession, enumerate(tag_names.to_pylist()), "tag int, pos string"
    )
    emissions_df = stage(
        join_lookup_table(tagger.symbols, tag_index_df, ["pos"])
        .groupBy("is_word", "symbol")
        .agg(
            expr("collect_list(struct(tag, double(num_tokens) AS count)) AS seen"),
            F.sum("num_tokens").alias("n"),
        )
        .select("is_word", "symbol", "seen.tag", "seen.count", "n")
    )
    words_df = (
        emissions_df.filter("is_word")
        .drop("is_word", "n")
        .toDF("word", "word_tags", "word_counts")
    )
    suffixes_df = (
        emissions_df.filter("NOT is_word")
        .drop("is_word")
        .toDF("ending", "ending_tags", "ending_counts", "n")
    )
    suffix = expr(
        f"if(word_tags IS NULL OR {suffix_weight > 0}, right(word, {_ENDING_LENGTH}), NULL)"
    )
    suffix_counts_expr = f"if(word_tags IS NULL, ending_counts, transform(ending_counts, count -> {suffix_weight}D * count / n))"
    return join_lookup_table(
        join_lookup_table(tokens_df, words_df, ["word"]).withColumn("ending", suffix),
        suffixes_df,
        ["ending"],
    ).selectExpr(
        "sentence_id",
        "word_no",
        "pos",
        "concat(coalesce(word_tags, array()), coalesce(ending_tags, array())) AS tag_numbers",
        f"concat(coalesce(word_counts, array()), coalesce({suffix_counts_expr}, array())) AS counts",
    )


def _rebatch_by_sentence(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to sentence boundaries, yielding each with its sentence offsets, including the end offset."""

    def find_sentence_offsets(batch: pa.RecordBatch) -> np.ndarray:
        is_boundary = pc.not_equal(batch["sentence_id"][1:], batch["sentence_id"][:-1])
        return np.r_[0, np.flatnonzero(is_boundary) + 1, len(batch)].astype(np.int32)

    pending = []
    for batch in filter(len, batches):
        if last_start := find_sentence_offsets(batch)[-2]:
            complete_batch = pa.concat_batches([*pending, batch[:last_start]])
            pending = []
            yield complete_batch, find_sentence_offsets(complete_batch)
        pending.append(batch[last_start:])
    if pending:
        complete_batch = pa.concat_batches(pending)
        yield complete_batch, find_sentence_offsets(complete_batch)
