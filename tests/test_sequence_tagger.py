import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from fitloom.operators import joins
from fitloom.operators.sequence_tagger import (
    SequenceTagger,
    tag_sentences,
    train_sequence_tagger,
)
from fitloom.plans import text
from fitloom.runtime import create_local_dataframe
from fitloom.solvers import viterbi
from fitloom.solvers.sparse_rows import SparseRows
from fitloom.sources.schemas import SCHEMAS
from fitloom.sources.tables import load
from tests.support.compare import assert_same_rows, column, fetch, grouped
from tests.support.plans import find_shuffles


def group_by_sentence(rows):
    sentences = grouped(rows, "sentence_id").items()
    return {
        sentence_id: sorted(
            {(row["word_no"], row["word"], row["pos"]) for row in tokens}
        )
        for sentence_id, tokens in sentences
    }


class ReferenceTagger:
    def __init__(self, sentences):
        labelled = [
            (word, pos)
            for tokens in sentences
            for _, word, pos in tokens
            if pos is not None
        ]
        self.words = Counter(word for word, _ in labelled)
        self.tags = Counter(pos for _, pos in labelled)
        self.given = Counter((pos, self.symbol(word)) for word, pos in labelled)
        self.num_symbols = len({symbol for _, symbol in self.given})
        tag_sequences = ([0, *(pos for *_, pos in tokens)] for tokens in sentences)
        transitions = [
            pair
            for tags in tag_sequences
            for pair in pairwise(tags)
            if None not in pair
        ]
        self.pairs = Counter(transitions)
        self.leaving = Counter(prev_tag for prev_tag, _ in transitions)

    def symbol(self, word):
        return word if self.words[word] > 1 else (word[-2:],)

    def step(self, prev_tag, tag, word):
        emission = (self.given[tag, self.symbol(word)] + 0.01) / (
            self.tags[tag] + 0.01 * (self.num_symbols + 1)
        )
        return math.log(
            emission
            * (self.pairs[prev_tag, tag] + 1)
            / (self.leaving[prev_tag] + len(self.tags))
        )

    def total(self, tags, words):
        return sum(map(self.step, [0, *tags], tags, words))

    def best_total(self, words):
        best_scores = {0: 0.0}
        for word in words:
            best_scores = {
                tag: max(
                    score + self.step(prev_tag, tag, word)
                    for prev_tag, score in best_scores.items()
                )
                for tag in self.tags
            }
        return max(best_scores.values())


def test_predicts_most_probable_tag_sequence_for_each_sentence(
    spark, tables, warehouse
):
    sentences = group_by_sentence(tables.rows("tagged_words"))
    actual = fetch(text.sequence_tagger_job(spark, tables.dir, warehouse.root))
    splits = grouped(actual, "train_test")
    assert sorted(column(actual, "sentence_id")) == sorted(sentences)
    assert abs(len(splits["train"]) - 0.8 * len(actual)) <= 3 * math.sqrt(len(actual))
    model = ReferenceTagger(
        [
            sentences[sentence_id]
            for sentence_id in column(splits["train"], "sentence_id")
        ]
    )
    for i, row in enumerate(actual):
        _, words, labels = zip(*sentences[row["sentence_id"]])
        assert row["log_probability"] == pytest.approx(
            model.total(row["tags"], words), 1e-10
        )
        assert row["num_errors"] == sum(
            pos not in (None, tag) for tag, pos in zip(row["tags"], labels, strict=True)
        )
        if i < 200:
            assert row["log_probability"] == pytest.approx(
                model.best_total(words), 1e-10
            )
    for row in fetch(warehouse.read("sequence_tagger_accuracy")):
        split_rows = splits[row["train_test"]]
        num_labelled = sum(
            pos is not None
            for sentence_id in column(split_rows, "sentence_id")
            for *_, pos in sentences[sentence_id]
        )
        assert row["accuracy"] == pytest.approx(
            1 - sum(column(split_rows, "num_errors")) / num_labelled
        )


def test_holdout_accuracy_matches_context_tagger_and_exceeds_it_with_suffixes(
    spark, given, warehouse
):
    def compute_holdout_accuracy(job, name, **options):
        job(spark, str(given.folder.with_name("sf0.1")), warehouse.root, **options)
        return (
            warehouse.read(f"{name}_tagger_accuracy")
            .filter("train_test = 'test'")
            .first()
            .accuracy
        )

    baseline_accuracy = compute_holdout_accuracy(text.train_context_tagger, "context")
    assert compute_holdout_accuracy(
        text.sequence_tagger_job, "sequence"
    ) == pytest.approx(baseline_accuracy, abs=0.0005)
    assert (
        compute_holdout_accuracy(
            text.sequence_tagger_job, "sequence", ending_weight=1.0
        )
        > baseline_accuracy
    )


@pytest.mark.parametrize("max_cells", [1, 40, 2**20])
def test_viterbi_matches_exhaustive_search_at_any_memory_limit(monkeypatch, max_cells):
    monkeypatch.setattr(viterbi, "_MAX_CELLS", max_cells)
    rng = np.random.default_rng(max_cells)
    counts = rng.integers(0, 2, (4, 3)) * rng.integers(1, 30, (4, 3))
    offsets = np.cumsum([0, *rng.integers(1, 8, 25)])
    log_transitions = np.log((counts + 1) / (counts.sum(axis=1, keepdims=True) + 3))
    base_scores = -rng.random(3)
    emissions = rng.integers(0, 2, (offsets[-1], 3)) * rng.random((offsets[-1], 3)) * 3
    sparse_emissions = SparseRows(
        np.r_[0, np.cumsum((emissions > 0).sum(axis=1))],
        emissions.nonzero()[1],
        emissions[emissions > 0],
    )
    model = viterbi.TransitionModel(
        3, counts.nonzero()[0] - 1, counts.nonzero()[1], counts[counts > 0]
    )

    states, best_scores = model.best_paths(offsets, base_scores, sparse_emissions)
    for (start, stop), best_score in zip(pairwise(offsets), best_scores):
        paths = np.array(list(product(range(3), repeat=stop - start)))
        prev_states = np.column_stack([np.zeros(len(paths), int), paths[:, :-1] + 1])
        scores = (
            log_transitions[prev_states, paths]
            + (base_scores + emissions)[np.arange(start, stop), paths]
        ).sum(axis=1)
        [decoded_path_score] = scores[(paths == states[start:stop]).all(axis=1)]
        assert [best_score, decoded_path_score] == pytest.approx([scores.max()] * 2)


def test_tags_long_unlabelled_sentence_with_one_shuffle(spark, awkward, warehouse):
    train_sequence_tagger(load(spark, awkward.dir, "tagged_words")).store(
        warehouse, "tagger"
    )
    word_expr = "array('The', 'saw', 'can', 'saw', '.')[id % 5] AS word"
    tokens_df = spark.range(25_005).selectExpr(
        "id div 25000 AS sentence_id", "int(3 * id) AS word_no", word_expr
    )
    tagged_df = tag_sentences(tokens_df, SequenceTagger.read(warehouse, "tagger"))
    assert len(find_shuffles(tagged_df)) == 1
    assert [row.tags for row in sorted(tagged_df.collect())] == [
        ["DT", "NN", "MD", "VB", "."] * n for n in (5_000, 1)
    ]


def test_tags_are_unchanged_when_symbols_exceed_broadcast_limit(
    spark, awkward, monkeypatch, configure
):
    expected = fetch(text.sequence_tagger_job(spark, awkward.dir))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 150)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    assert_same_rows(fetch(text.sequence_tagger_job(spark, awkward.dir)), expected)


def test_handles_thousands_of_tags(spark):
    tokens_df = spark.range(6_000).selectExpr(
        "id div 30 AS sentence_id", "id AS word_no", "string(id % 3000) AS word"
    )
    tokens_df = tokens_df.selectExpr("*", "concat('tag ', word) AS pos")
    assert set(
        column(
            fetch(tag_sentences(tokens_df, train_sequence_tagger(tokens_df))),
            "num_errors",
        )
    ) == {0}


def test_returns_null_predictions_without_training_labels(spark):
    tokens_df = create_local_dataframe(
        spark, [(7, 1, "a", None), (7, 2, "b", None)], SCHEMAS["tagged_words"]
    )
    assert tag_sentences(tokens_df, train_sequence_tagger(tokens_df)).collect() == [
        (7, None, None, None, None)
    ]
