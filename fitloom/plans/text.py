"""Tokenization and part-of-speech (POS) tagging jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fitloom.operators.context_tagger import (
    Tagger,
    tag_in_context,
    train_tagger,
    with_neighbours,
)
from fitloom.operators.evaluation import accuracy
from fitloom.operators.sequence_tagger import tag_sentences, train_sequence_tagger
from fitloom.operators.splitting import IS_TRAINING, split_by_key
from fitloom.operators.tagging import (
    get_most_common_words,
    validate_unseen_word_tags,
    tag_from_lexicon,
    tokenize,
)
from fitloom.runtime import ScratchSpace
from fitloom.sources.tables import load
from fitloom.sources.warehouse import Warehouse

TAGGER_NAME = "context_tagger"


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each passage into word and punctuation tokens, with their positions."""
    return tokenize(load(spark, data_dir, "texts"), "id", "words")


def text_tagging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each token with its most likely part of speech according to the lexicon."""
    return tag_from_lexicon(
        tokenize_words(spark, data_dir), load(spark, data_dir, "pos_lexicon")
    )


def top_words_by_tag(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the most frequent words for each part of speech across all passages."""
    lexicon_df = load(spark, data_dir, "pos_lexicon")
    return get_most_common_words(tokenize_words(spark, data_dir), lexicon_df, count)


def train_context_tagger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Train a tagger on about 80% of the sentences, tag all of them, and save the train and test accuracy."""
    warehouse = Warehouse(spark, output_dir)
    with ScratchSpace(spark) as scratch:
        tokens_df = split_by_key(
            scratch.stage(_load_labelled_tokens(spark, data_dir)), "sentence_id", seed
        ).drop("random")
        tagger = train_tagger(tokens_df.filter(IS_TRAINING)).store(
            warehouse, TAGGER_NAME
        )
        tagged_df = warehouse.replace(
            f"{TAGGER_NAME}_results", tag_in_context(tokens_df, tagger)
        )
    scored_df = tagged_df.withColumn("correct", expr("int(predicted = pos)"))
    warehouse.replace(f"{TAGGER_NAME}_accuracy", accuracy(scored_df, ["train_test"]))
    return tagged_df


def stored_tagger_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a tagger on all labelled sentences, save it, and tag every passage with the saved model.

    The lexicon is not used for tagging. It only validates the tags of words unseen in training,
    and the resulting agreement rate is saved.
    """
    warehouse = Warehouse(spark, output_dir)
    lexicon_df = load(spark, data_dir, "pos_lexicon")
    with ScratchSpace(spark) as scratch:
        labelled_df = scratch.stage(_load_labelled_tokens(spark, data_dir))
        train_tagger(labelled_df).store(warehouse, TAGGER_NAME)
        tagged_df = warehouse.replace(
            "texts_tagged", tag_passages(load(spark, data_dir, "texts"), warehouse)
        )
        warehouse.replace(
            f"{TAGGER_NAME}_unseen_check",
            validate_unseen_word_tags(tagged_df, labelled_df, lexicon_df),
        )
    return tagged_df


def sequence_tagger_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    ending_weight: float = 0.0,
) -> DataFrame:
    """Train a sequence tagger on about 80% of the sentences, tag all of them, and save the train and test accuracy."""
    tokens_df = load(spark, data_dir, "tagged_words")
    warehouse = Warehouse(spark, output_dir)
    train_df = split_by_key(tokens_df, "sentence_id", seed).filter(IS_TRAINING)
    tagger = train_sequence_tagger(train_df).store(warehouse, "sequence_tagger")
    sentences_df = split_by_key(
        tag_sentences(tokens_df, tagger, ending_weight), "sentence_id", seed
    ).drop("random")
    tagged_df = warehouse.replace("sequence_tagger_results", sentences_df)

    totals_df = tagged_df.groupBy("train_test").agg(
        *[F.sum(c).alias(c) for c in ("num_labelled", "num_errors")]
    )
    accuracy_col = expr("1 - try_divide(num_errors, num_labelled)")
    warehouse.replace(
        "sequence_tagger_accuracy", totals_df.withColumn("accuracy", accuracy_col)
    )
    return tagged_df.select(
        "sentence_id", "train_test", "tags", "log_probability", "num_errors"
    )


def tag_passages(passages_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Tokenize the `words` column and predict each token's `pos` with the tagger saved by an earlier job."""
    tokens_df = tokenize(passages_df, "id", "words", neighbours=True)
    return tag_in_context(
        tokens_df, Tagger.read(warehouse, TAGGER_NAME)
    ).withColumnRenamed("predicted", "pos")


def _load_labelled_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_neighbours(
        load(spark, data_dir, "tagged_words").distinct(), "sentence_id"
    )
