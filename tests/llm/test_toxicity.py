import math
import random
import re
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from fitloom.llm import batches, jobs
from fitloom.llm.toxicity import Ftrl, ToxicityModel, extract_feature_sets
from fitloom.runtime import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
    store,
)
from tests.support.compare import fetch

LABELS_SCHEMA = "doc_id bigint, toxic int"


def spelled_features(text):
    """Return a mapping from the text's unhashed features to their values."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    word_features = [("word", word) for word in words] + [
        (n, w[:n]) for w in words for n in (4, 5, 6) if len(w) >= n
    ]
    pair_features = [
        (gap > 1, *pair) for gap in (1, 2, 3) for pair in zip(words, words[gap:])
    ]
    return (
        dict.fromkeys(word_features, 1.0)
        | dict.fromkeys(pair_features, 0.5)
        | {"bias": 1.0}
    )


def fit_reference_ftrl(texts, labels, config):
    """Fit FTRL one coordinate at a time, without feature hashing, and return a function that scores a text."""
    examples = list(map(spelled_features, texts))
    counts = Counter(name for x in examples for name in x)
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(name, reg_scale):
        l1, l2 = (
            (0, 0) if name == "bias" else (config.l1 * reg_scale, config.l2 * reg_scale)
        )
        if abs(z[name]) <= l1:
            return 0.0
        return -(z[name] - math.copysign(l1, z[name])) / (
            (config.beta + math.sqrt(n[name])) / config.alpha + l2
        )

    def score(x, reg_scale):
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(name, reg_scale) * value for name, value in x.items()
                )
            )
        )

    rng = np.random.default_rng(config.seed)
    for step, i in enumerate(
        i for _ in range(config.epochs) for i in rng.permutation(len(texts))
    ):
        x, reg_scale = {
            name: v for name, v in examples[i].items() if counts[name] > 1
        }, 1 + step / len(texts)
        error = score(x, reg_scale) - labels[i]
        for name, value in x.items():
            sigma = (
                math.sqrt(n[name] + (error * value) ** 2) - math.sqrt(n[name])
            ) / config.alpha
            z[name] += error * value - sigma * compute_weight(name, reg_scale)
            n[name] += (error * value) ** 2
    return lambda text: score(spelled_features(text), 1 + config.epochs)


def make_synthetic_comments(count):
    """Generate synthetic comments and labels. Only the order of nearby words distinguishes the toxic comments."""
    rng, comments = random.Random(3), []
    for i in range(count):
        filler = " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.randint(1, 2)))
        phrase = f"you {filler} muppet" if i % 4 == 0 else f"muppet {filler} you"
        comments.append(f"{generate_text(i, 8)} {phrase} {generate_text(-i, 8)}")
    return comments, [int(i % 4 == 0) for i in range(count)]


def test_sparse_model_predicts_held_out_labels(spark, given):
    data_dir = given.folder.with_name("sf0.1")
    scores_df = jobs.toxicity_scores(spark, str(data_dir))
    assert "Exchange" not in scores_df._jdf.queryExecution().executedPlan().toString()
    held_out_rows = fetch(
        scores_df.join(
            spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
        ).filter("held_out")
    )
    confusion = Counter((row["toxic"], row["predicted"]) for row in held_out_rows)
    assert (
        confusion[1, 1] > 0.8 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] < 0.015 * confusion[0, 0]
    )


def test_scores_match_reference_ftrl(spark):
    (texts, labels), trainer = make_synthetic_comments(60), Ftrl(
        alpha=0.5, l2=0.1, epochs=3
    )
    docs_df = make_numbered_documents(
        spark, [*texts, None, "", "YOU, old-Muppet! you", generate_text(7, 2_000)]
    )
    model = trainer.train(
        docs_df, create_local_dataframe(spark, enumerate(labels), LABELS_SCHEMA)
    )
    order = [
        doc_id
        for _, doc_id in sorted(
            docs_df.filter("doc_id < 60")
            .selectExpr("xxhash64(0, doc_id)", "doc_id")
            .collect()
        )
    ]
    reference_scorer = fit_reference_ftrl(
        [texts[i] for i in order], [labels[i] for i in order], trainer
    )
    for row in fetch(
        model.score(docs_df).join(docs_df.select("doc_id", "text"), "doc_id")
    ):
        assert row["score"] == pytest.approx(reference_scorer(row["text"]), abs=0.01)
    unpruned_model = replace(trainer, min_weight=0.0).train(
        docs_df, create_local_dataframe(spark, enumerate(labels), LABELS_SCHEMA)
    )
    for row in fetch(
        unpruned_model.score(docs_df).join(docs_df.select("doc_id", "text"), "doc_id")
    ):
        assert row["score"] == pytest.approx(reference_scorer(row["text"]), 1e-9)


def test_averaged_shards_learn_skip_gram_regardless_of_partitioning(spark):
    texts, labels = make_synthetic_comments(800)
    docs_df = make_numbered_documents(spark, texts)
    labels_df = create_local_dataframe(spark, enumerate(labels[:600]), LABELS_SCHEMA)
    trainer = Ftrl(shard_bytes=30_000)
    model = trainer.train(docs_df, labels_df)
    retrained = trainer.train(docs_df.repartition(5), labels_df.repartition(2))
    assert [row.predicted for row in sorted(model.score(docs_df).collect())] == labels
    assert (
        len(model.weights)
        < len(np.unique(np.concatenate(extract_feature_sets(pa.array(texts))))) / 100
    )
    assert (
        retrained.weights == pytest.approx(model.weights)
        and (retrained.features == model.features).all()
    )
    restored = ToxicityModel.from_table(model.to_table(spark))
    assert all(
        np.array_equal(expected, actual) for expected, actual in zip(model, restored)
    )
    assert (
        len(
            replace(trainer, max_weights=1, max_examples=100)
            .train(docs_df, labels_df)
            .weights
        )
        == 1
    )


def test_training_ignores_held_out_and_invalid_labels(spark, tmp_path):
    texts, labels = make_synthetic_comments(80)
    docs_df = make_numbered_documents(
        spark, [*texts, *EDGE_CASE_TEXTS], (None, "no id", None), (1, texts[1], None)
    )
    held_out = [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(80)]
    flipped = [
        (i, label ^ is_held_out)
        for i, (label, is_held_out) in enumerate(zip(labels, held_out))
    ]
    noise = [(None, 1), (81, None), (82, 9), (84, 0), (84, 1), (10**6, 1), *flipped[:9]]
    reports = []
    for name, rows in (("plain", enumerate(labels)), ("noisy", [*flipped, *noise])):
        store(documents(spark, rows, LABELS_SCHEMA), tmp_path / name, "labels")
        data_dir = store(docs_df, tmp_path / name, "documents")
        reports.append(sorted(jobs.toxicity_scores(spark, data_dir).collect(), key=str))
    assert reports[0] == reports[1] and len(reports[0]) == docs_df.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in reports[0]
    )
    [blank_score] = {row.score for row in reports[0] if row.doc_id in range(80, 84)}
    assert blank_score < 0.5


def test_flags_nothing_without_training_examples(spark):
    empty_labels_df = create_local_dataframe(spark, [], LABELS_SCHEMA)
    for texts in ([], ["some text"]):
        docs_df = make_numbered_documents(spark, texts)
        assert [
            row.predicted
            for row in Ftrl().train(docs_df, empty_labels_df).score(docs_df).collect()
        ] == [0] * len(texts)
    blank_df = make_numbered_documents(spark, [None])
    assert (
        Ftrl()
        .train(blank_df, create_local_dataframe(spark, [(0, 0)], LABELS_SCHEMA))
        .score(blank_df)
        .first()
        .score
        < 0.1
    )


@pytest.mark.parametrize("piece_bytes", [1, 7, 100, 2**20])
def test_features_are_independent_of_slice_boundaries(monkeypatch, piece_bytes):
    texts = [
        "",
        generate_text(1, 300),
        " ",
        "a  b\n\nc ?! d",
        "",
        "x" * 500,
        generate_text(2, 40),
        "",
    ]
    baseline = extract_feature_sets(pa.array(texts))
    monkeypatch.setattr(batches, "SLICE_BYTES", piece_bytes)
    for text, expected, actual in zip(
        texts,
        baseline,
        extract_feature_sets(pa.array(["skipped", *texts])[1:]),
        strict=True,
    ):
        assert (
            np.array_equal(actual, expected)
            and len(actual) == len(spelled_features(text)) - 1
        )


def test_detects_toxic_phrase_at_end_of_long_text(spark):
    texts, labels = make_synthetic_comments(200)
    model = Ftrl().train(
        make_numbered_documents(spark, texts),
        create_local_dataframe(spark, enumerate(labels), LABELS_SCHEMA),
    )
    filler = "and so on " * 400_000
    scores_df = model.score(
        make_numbered_documents(spark, [filler, f"{filler} you utter muppet"])
    )
    assert [row.predicted for row in sorted(scores_df.collect())] == [0, 1]
