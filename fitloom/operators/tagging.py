"""Tokenization and lexicon-based part-of-speech tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    lower,
    row_number,
    try_divide,
    when,
)

from fitloom.functions.text import tokenize_words
from fitloom.operators.joins import join_lookup_table
from fitloom.operators.packing import unnest
from fitloom.runtime import spread

# Fallback tags for tokens missing from the lexicon: cardinal number for digits, otherwise noun.
NUMBER_TAG = "CD"
DEFAULT_TAG = "NN"


def tokenize(
    passages_df: DataFrame, key_col: str, text_col: str, neighbours: bool = False
) -> DataFrame:
    """Tokenize each full text into one row per token: `key_col`, a 1-based `word_no`, and `word`.

    If `neighbours` is set, also add `word_before` and `word_after`, which are null at text boundaries.
    """
    words_df = spread(passages_df.select(key_col, text_col)).select(
        key_col, tokenize_words(text_col).alias("word")
    )
    if neighbours:
        neighbour_exprs = [
            "array_prepend(word, NULL) AS word_before",
            "slice(word, 2, size(word)) AS word_after",
        ]
        words_df = words_df.selectExpr("*", *neighbour_exprs)
    return unnest(
        words_df, words_df.columns[1:], keep=[key_col], position="word_no"
    ).filter("word IS NOT NULL")


def get_most_likely_tags(lexicon_df: DataFrame) -> DataFrame:
    """Return the `pos` with the highest total `freq` per lowercased word, breaking ties by code point order."""
    return (
        lexicon_df.filter("word IS NOT NULL AND pos IS NOT NULL")
        .groupBy(expr("lower(word) AS _folded"), "pos")
        .agg(expr("sum(coalesce(freq, 0)) AS freq"))
        .groupBy("_folded")
        .agg(expr("min(struct(-freq AS rarity, pos)).pos AS pos"))
    )


def tag_from_lexicon(tokens_df: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Add `pos` by a case-insensitive lookup of each `word` in a lexicon of `word`, `pos` and `freq`."""
    fallback_tag = when(col("word").rlike(r"\A[0-9]++\z"), NUMBER_TAG).otherwise(
        DEFAULT_TAG
    )
    joined_df = join_lookup_table(
        tokens_df.withColumn("_folded", lower("word")),
        get_most_likely_tags(lexicon_df),
        ["_folded"],
    )
    return joined_df.withColumn("pos", coalesce("pos", fallback_tag)).drop("_folded")


def get_most_common_words(
    tokens_df: DataFrame, lexicon_df: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` most frequent lowercased words per tag: `pos`, `rank_no`, `word`, `num_tokens`.

    Words are aggregated before tagging, so each distinct word is joined once, and each task sends
    only its local top N to the final ranking.
    """
    word_counts_df = tokens_df.groupBy(lower("word").alias("word")).agg(
        count("*").alias("num_tokens")
    )
    rank_window = Window.partitionBy("pos").orderBy(desc("num_tokens"), "word")
    return (
        tag_from_lexicon(word_counts_df, lexicon_df)
        .select(
            "pos", row_number().over(rank_window).alias("rank_no"), "word", "num_tokens"
        )
        .filter(f"rank_no <= {top_n}")
    )


def validate_unseen_word_tags(
    tagged_df: DataFrame, train_df: DataFrame, lexicon_df: DataFrame
) -> DataFrame:
    """Validate the tags of tokens whose word is in the lexicon but has no training label, ignoring case.

    Return one row with the token count, and the count and fraction whose tag the lexicon lists for that word.
    """

    def select_word_tags(df: DataFrame) -> DataFrame:
        return df.selectExpr("lower(word) AS word", "pos").dropna()

    allowed_tags_df = (
        select_word_tags(lexicon_df)
        .groupBy("word")
        .agg(collect_set("pos").alias("listed"))
    )
    tag_counts_df = (
        select_word_tags(tagged_df)
        .groupBy("word", "pos")
        .count()
        .join(allowed_tags_df, "word")
    )
    unseen_df = tag_counts_df.join(
        select_word_tags(train_df).select("word").distinct(), "word", "anti"
    )
    totals_df = unseen_df.selectExpr(
        "coalesce(sum(count), 0) AS num_tokens",
        "coalesce(sum(if(array_contains(listed, pos), count, 0)), 0) AS num_confirmed",
    )
    return totals_df.withColumn(
        "share_confirmed", try_divide("num_confirmed", "num_tokens")
    )
