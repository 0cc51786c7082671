import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fitloom.llm import jobs, quality
from fitloom.llm.rows import select_texts
from fitloom.llm.text_features import FEATURES, extract_text_features
from fitloom.llm.usage import NgramCounts
from fitloom.runtime import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_numbered_documents,
    generate_text,
    store,
)
from tests.support.compare import assert_same_rows, column, fetch

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_random_features(spark, num_rows):
    values = np.random.default_rng(0).random((num_rows, len(FEATURES)), np.float32)
    schema = ", ".join(["doc_id long", *(f"{name} float" for name in FEATURES)])
    return values, create_local_dataframe(
        spark, [(doc_id, *row) for doc_id, row in enumerate(values.tolist())], schema
    )


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, given, tmp_path
):
    scores = fetch(jobs.quality_scores(spark, given.dir))
    assert len(scores) == len(given.rows("documents"))
    for row in scores:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out = {row["doc_id"]: row["predicted"] for row in scores if row["held_out"]}
    labels = [
        (row["doc_id"], row["quality"])
        for row in given.rows("labels")
        if row["quality"] is not None
    ]
    for target_label in (0, 1):
        assert (
            np.mean(
                [
                    held_out[doc_id] == label
                    for doc_id, label in labels
                    if doc_id in held_out and label == target_label
                ]
            )
            >= 0.9
        )

    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out else label) for doc_id, label in labels
    ]
    (tmp_path / "documents.parquet").symlink_to(given.folder / "documents.parquet")
    data_dir = store(
        create_local_dataframe(spark, flipped_labels, LABELS_SCHEMA), tmp_path, "labels"
    )
    assert_same_rows(fetch(jobs.quality_scores(spark, data_dir)), scores)


def test_bradley_terry_recovers_weights_from_noisy_preferences(spark):
    (values, features), rng = make_random_features(spark, 500), np.random.default_rng(1)
    weights, (first, second) = rng.normal(size=len(FEATURES)), rng.integers(
        500, size=(2, 30_000)
    )
    first_wins = rng.random(30_000) < 1 / (
        1 + np.exp((values[second] - values[first]) @ weights)
    )
    pairs = np.where(first_wins, [first, second], [second, first]).T.tolist() + [
        (None, 1),
        (1, 10**9),
    ]
    preferences = create_local_dataframe(spark, pairs, "winner long, loser long")
    assert quality.fit_bradley_terry(features, preferences) == pytest.approx(
        weights, abs=0.15
    )


def test_cutoff_matches_requested_corpus_quantile(spark):
    values, features = make_random_features(spark, 2_000)
    for reject_rate in (0.0, 0.25, 1.0):
        cutoff = quality.compute_quantile_cutoff(
            features, (3.0,) * len(FEATURES), reject_share=reject_rate
        )
        assert (
            reject_rate - 0.005
            <= np.mean(3 * values.sum(axis=1) < cutoff)
            <= reject_rate
        )


def test_learned_reject_rate_applies_to_full_corpus(spark):
    values, features = make_random_features(spark, 6_000)
    utilities = values.sum(axis=1)
    weights = (1.0,) * len(FEATURES)
    threshold = np.quantile(utilities[:2_000], 0.2)
    labels = create_local_dataframe(
        spark,
        enumerate((utilities[:2_000] > threshold).tolist()),
        "doc_id long, good boolean",
    )
    assert quality.compute_quantile_cutoff(features, weights, labels) == pytest.approx(
        threshold, abs=0.02
    )
    for shift in (-2, 2):
        shifted_features = features.withColumn(
            "short",
            features["short"] + (features["doc_id"] >= 2_000).cast("int") * shift,
        )
        cutoff = quality.compute_quantile_cutoff(shifted_features, weights, labels)
        assert np.mean(
            np.r_[utilities[:2_000], utilities[2_000:] + shift] < cutoff
        ) == pytest.approx(0.2, abs=0.045)


def test_rejects_gibberish_without_labeled_examples(spark, given):
    labels = {row["doc_id"]: row["quality"] for row in given.rows("labels")}
    rows = [(row["doc_id"], row["text"]) for row in given.rows("documents")]
    rng = random.Random(0)
    positives = [
        (doc_id, text)
        for doc_id, text in rows
        if labels.get(doc_id) == 1 and len((text or "").split()) > 20
    ]
    # These texts are corrupted on purpose.
    scrambled = [
        re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), text)
        for _, text in positives[:25]
    ]
    docs = create_local_dataframe(
        spark, [*rows, *zip(range(-25, 0), scrambled)], "doc_id long, text string"
    )
    scores = fetch(
        quality.score_documents(docs, jobs.training_labels(spark, given.dir))
    )
    accepted_ids = {row["doc_id"] for row in scores if row["predicted"]}
    assert not accepted_ids & set(range(-25, 0))
    assert np.mean([doc_id in accepted_ids for doc_id, _ in positives]) >= 0.99


def test_word_scores_match_exact_count_reference(spark):
    texts = [
        *(generate_text(i, 300) for i in range(5)),
        "Ünï 123 ba-ne, BANE! 日本語",
        "$$$ 42",
        "",
    ]
    normalized = [
        ["".join(filter(str.isalpha, word.lower())) for word in text.split()]
        for text in texts
    ]
    normalized = [
        [f" {word} ".encode() for word in words if word] for words in normalized
    ]
    word_counts = Counter(word for text in normalized for word in text)
    trigram_counts = Counter(
        word[i : i + 3] for word in word_counts.elements() for i in range(len(word) - 2)
    )
    bigram_counts = Counter(trigram[:2] for trigram in trigram_counts.elements())

    def score_word(word):
        inverse_probs = [
            (bigram_counts[word[i : i + 2]] + 1) / trigram_counts[word[i : i + 3]]
            for i in range(len(word) - 2)
        ]
        return (
            np.log2((word_counts.total() + 1) / word_counts[word]) / 16,
            np.minimum(np.log2(inverse_probs), 6).mean() / 6,
        )

    expected = np.array(
        [np.mean([*map(score_word, text)] or [(0, 0)], axis=0) for text in normalized]
    )
    ngram_counts = NgramCounts.of(select_texts(make_numbered_documents(spark, texts)))
    # The tolerance allows for a few hash collisions.
    assert extract_text_features(pa.array(texts), ngram_counts)[
        :, -2:
    ] == pytest.approx(expected, abs=0.003)


def test_features_include_every_chunk_of_long_text(spark):
    ngram_counts = NgramCounts.of(
        select_texts(make_numbered_documents(spark, [generate_text(0, 5_000)]))
    )
    passage = generate_text(1, 1_000) + " "
    short_features, long_features = extract_text_features(
        pa.array([passage + "$$$ " * 1_000, passage * 400 + "$$$ " * 400_000]),
        ngram_counts,
    )
    for name in ("with_symbols", "short", "word_rarity", "letter_surprise"):
        assert long_features[FEATURES.index(name)] == pytest.approx(
            short_features[FEATURES.index(name)], rel=1e-9
        )


def test_features_cover_full_text_and_are_independent_of_batching():
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        "x y z x y z z\nSHOUT!! |",
        "z z",
        generate_text(0, 50_000) + " $$$" * 50_000,
    ]
    batch_features = extract_text_features(pa.array(texts))
    assert np.array_equal(
        batch_features,
        np.vstack([extract_text_features(pa.array([text])) for text in texts]),
    )
    assert (
        0 <= batch_features.min()
        and batch_features.max() <= 1
        and not batch_features[:4].any()
    )
    counts = dict(zip(FEATURES, np.rint(9 * batch_features[-3])))
    feature_names = [
        "upper_case",
        "with_symbols",
        "same_as_previous",
        "repeated_words",
        "repeated_triples",
        "lines_per_word",
    ]
    assert [counts[name] for name in feature_names] == [1, 1, 1, 4, 1, 1]
    assert batch_features[-1, FEATURES.index("with_symbols")] == 0.5


def test_repeated_word_ratio_is_stable_for_long_texts():
    short_ratio, long_ratio = extract_text_features(
        pa.array([generate_text(1, 2_000), generate_text(1, 200_000)])
    )[:, FEATURES.index("repeated_words")]
    assert long_ratio == pytest.approx(short_ratio, abs=0.03)


def test_filter_keeps_prose_and_drops_low_quality_despite_dirty_labels(spark):
    # Every third text is corrupted on purpose.
    texts = [
        (
            generate_text(i, 50 + i)
            if i % 3
            else generate_text(i, 50 + i).upper().replace(" ", "!! ")
        )
        for i in range(90)
    ]
    docs = make_numbered_documents(
        spark,
        texts,
        (1, texts[1], None),
        (None, "x", "s"),
        (-1, None, None),
        (-2, " \n", None),
    )
    labels = [(i, int(i % 3 > 0)) for i in range(45)] * 2
    labels += [(None, 1), (50, None), (51, 9), (52, 0), (52, 1), (999, 0)]
    filtered_df = quality.drop_low_quality(
        docs, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert filtered_df.columns == docs.columns and sorted(
        column(fetch(filtered_df), "doc_id")
    ) == [i for i in range(90) if i % 3]


@pytest.mark.parametrize(
    "texts, labels",
    [
        ([], []),
        (EDGE_CASE_TEXTS, []),
        (EDGE_CASE_TEXTS, [(4, 1)]),
        (EDGE_CASE_TEXTS, [(4, 0)]),
    ],
)
def test_keeps_all_documents_without_preference_pairs(spark, texts, labels):
    assert quality.drop_low_quality(
        make_numbered_documents(spark, texts),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
    ).count() == len(texts)
