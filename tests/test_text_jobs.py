"""Tests for the context tagger, evaluated by its accuracy on held-out sentences."""

import math
from collections import Counter

import numpy as np
import pytest

from fitloom.operators import context_tagger, joins
from fitloom.operators.context_tagger import with_neighbours
from fitloom.plans import text
from fitloom.runtime import create_local_dataframe
from fitloom.sources.tables import load
from tests.support.compare import assert_same_rows, column, fetch, grouped, pick
from tests.support.tables import Tables

TOKEN_COLUMNS = ["sentence_id", "word_no", "word", "pos"]


def most_frequent_tag(rows):
    return min(
        Counter(column(rows, "pos")).items(), key=lambda item: (-item[1], item[0])
    )[0]


def count_tags_by_word(rows):
    valid_rows = [row for row in rows if None not in (row["word"], row["pos"])]
    rows_by_word = grouped(valid_rows, lambda row: row["word"].lower())
    return {
        word: Counter(column(word_rows, "pos"))
        for word, word_rows in rows_by_word.items()
    }


def test_context_tagger_halves_errors_of_unigram_baseline(spark, tables, warehouse):
    actual = fetch(text.train_context_tagger(spark, tables.dir, warehouse.root))
    assert_same_rows(
        pick(actual, *TOKEN_COLUMNS), tables.sql("SELECT DISTINCT * FROM tagged_words")
    )
    splits = [
        split
        for _, split in {(row["sentence_id"], row["train_test"]) for row in actual}
    ]
    assert len(splits) == len(grouped(actual, "sentence_id"))
    assert splits.count("train") == pytest.approx(
        0.8 * len(splits), abs=2 * math.sqrt(len(splits))
    )

    rows_by_split = grouped(
        [row for row in actual if row["pos"] is not None], "train_test"
    )
    assert set(column(actual, "predicted")) <= set(
        column(rows_by_split["train"], "pos")
    )
    tag_by_word = {
        word: most_frequent_tag(rows)
        for word, rows in grouped(
            rows_by_split["train"], lambda r: r["word"].lower()
        ).items()
    }
    default_tag = most_frequent_tag(rows_by_split["train"])
    baseline_errors = sum(
        tag_by_word.get(row["word"].lower(), default_tag) != row["pos"]
        for row in rows_by_split["test"]
    )
    errors = sum(row["predicted"] != row["pos"] for row in rows_by_split["test"])
    assert errors <= 0.5 * baseline_errors
    [metrics] = fetch(
        warehouse.read("context_tagger_accuracy").filter("train_test = 'test'")
    )
    assert metrics["accuracy"] == pytest.approx(1 - errors / len(rows_by_split["test"]))


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward, tmp_path):
    original = fetch(text.train_context_tagger(spark, awkward.dir))
    relabelled = [
        {**row, "pos": "XX"} if row["train_test"] == "test" else row for row in original
    ]
    relabelled_tables = Tables.write(
        tmp_path, tagged_words=pick(relabelled, *TOKEN_COLUMNS)
    )
    assert_same_rows(
        fetch(text.train_context_tagger(spark, relabelled_tables.dir)), relabelled
    )


def test_tagger_supports_thousands_of_tags(spark):
    words_df = spark.range(2_500).selectExpr(
        "concat('w', id) AS word", "concat('T', id) AS pos"
    )
    tokens_df = words_df.selectExpr(
        "*", "string(NULL) AS word_before", "string(NULL) AS word_after"
    )
    tagged = fetch(
        context_tagger.tag_in_context(tokens_df, context_tagger.train_tagger(tokens_df))
    )
    assert len(tagged) == 2_500 and column(tagged, "predicted") == column(tagged, "pos")


def test_predictions_are_unchanged_when_tagger_exceeds_broadcast_limit(
    spark, awkward, monkeypatch
):
    broadcast_result = fetch(text.train_context_tagger(spark, awkward.dir))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    assert_same_rows(
        fetch(text.train_context_tagger(spark, awkward.dir)), broadcast_result
    )


def test_saved_tagger_tags_new_passages(spark, awkward, warehouse, tmp_path):
    text.train_context_tagger(spark, awkward.dir, warehouse.root)
    passages = Tables.write(
        tmp_path, texts=[(1, "The duck can duck. The saw can fish."), (2, None)]
    )
    tagged_df = text.tag_passages(
        load(spark, passages.dir, "texts"), warehouse
    ).orderBy("word_no")
    assert column(fetch(tagged_df), "pos") == ["DT", "NN", "MD", "VB", "."] * 2


@pytest.mark.parametrize("segment_words", [1, 2, 4_096])
def test_neighbours_are_found_across_segments_but_not_across_gaps(
    spark, monkeypatch, segment_words
):
    monkeypatch.setattr(context_tagger, "_SEGMENT_WORDS", segment_words)
    words = {(1, i): f"w{i}" for i in (-2, -1, 0, 1, 2, 3, 5, 6, 2**31 - 1)} | {
        (2, 4): "alone"
    }
    tokens_df = create_local_dataframe(
        spark,
        [(*key, word) for key, word in words.items()],
        "s int, word_no int, word string",
    )
    assert sorted(with_neighbours(tokens_df, "s").collect()) == [
        (s, i, word, words.get((s, i - 1)), words.get((s, i + 1)))
        for (s, i), word in words.items()
    ]
