"""Rank documents by quality with a Bradley-Terry model, and reject those below a quantile of the corpus.

A document's utility is a weighted sum of its text features, and it is preferred to another with
probability `sigmoid(utility - other utility)`. The weights minimise the logistic loss on the feature
differences of preference pairs, which may come from judges or be sampled from good and bad labels.
Labels rarely cover gibberish, so good documents are also preferred to synthetic negatives: copies
of good documents with their letters shuffled.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fitloom.llm.batches import iter_text_chunks, slice_text_batches
from fitloom.llm.rows import (
    left_join_skewed,
    deduplicate_by_key,
    select_texts,
    semi_join_ids,
    anti_join_ids,
)
from fitloom.llm.text_features import FEATURES, extract_text_features
from fitloom.llm.usage import NgramCounts
from fitloom.runtime import ScratchSpace, stage

_BINS_PER_UNIT = 64
_DEFAULT_NUM_OPPONENTS = 8

# Number of standard errors by which the fraction of bad documents may differ from the fraction of bad labels.
_WILSON_Z_SCORE = 4


@dataclass(frozen=True)
class QualityModel:
    """Linear quality model with `weights` for `FEATURES` and a utility `cutoff` below which documents are rejected."""

    weights: tuple[float, ...]
    cutoff: float

    def score(self, features: DataFrame, keep_from: float = 0.5) -> DataFrame:
        """Return `doc_id`, a `score` between 0 and 1, and `predicted`: 1 if the score is at least `keep_from`, else 0.

        The score is the probability of being preferred to a fixed baseline, chosen so that a document at
        the cutoff scores `keep_from`. Identical texts get identical scores. A text without words scores 0,
        unless all model weights are zero.
        """
        baseline = self.cutoff - math.log(keep_from / (1 - keep_from))
        probability = 1 / (1 + exp(baseline - utility_score(self.weights)))
        reject_as_empty = (col("length") == 0) & lit(any(self.weights))
        scored = features.select(
            "doc_id", when(reject_as_empty, 0.0).otherwise(probability).alias("score")
        )
        return scored.withColumn("predicted", (col("score") >= keep_from).cast("int"))


def extract_document_features(
    docs: DataFrame, ngram_counts: NgramCounts | None = None
) -> DataFrame:
    """Return a staged table of `doc_id` and the `FEATURES` of each full text, the only inputs needed for scoring.

    Words are scored using `ngram_counts`, computed over all of `docs` by default. To score new documents
    with an existing model, pass the counts it was trained with.

    All features are 0 for a null or blank text, and long texts are not truncated. Rows with a null id
    are dropped and duplicate ids are resolved by `deduplicate_by_key`. Other columns are ignored, and
    empty input returns no rows.
    """
    texts = deduplicate_by_key(select_texts(docs))
    return _extract_features(texts, ngram_counts or NgramCounts.of(texts))


def shuffle_letters(texts: DataFrame) -> DataFrame:
    """Shuffle the letters of each `text`, seeded by its content. Uppercase letters and non-letters stay in place."""

    def shuffle(chunk: str) -> str:
        characters = np.frombuffer(chunk.encode("utf-32-le"), "<U1").copy()
        mask = np.char.isalpha(characters) & ~np.char.isupper(characters)
        characters[mask] = np.random.default_rng(
            zlib.crc32(chunk.encode())
        ).permutation(characters[mask])
        return characters.tobytes().decode("utf-32-le")

    def corrupt_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            chunked_texts = (
                iter_text_chunks(batch["text"].slice(i, 1)) for i in range(len(batch))
            )
            shuffled = [
                "".join(shuffle(chunk[0].as_py()) for _, chunk in chunks)
                for chunks in chunked_texts
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": shuffled})

    return texts.mapInArrow(corrupt_batches, "doc_id long, text string")


def utility_score(weights: tuple[float, ...]) -> Column:
    """Build a column expression for the utility of each row from `extract_document_features`."""
    return expr(
        " + ".join(
            f"{weight!r}D * {name}"
            for weight, name in zip(weights, FEATURES, strict=True)
        )
    )


def preferences_from_labels(
    labels: DataFrame, pairs_per_doc: int = _DEFAULT_NUM_OPPONENTS, seed: int = 0
) -> DataFrame:
    """Sample preference pairs of `winner` and `loser` ids from a table of `doc_id` and boolean `good`.

    Each majority-class document is paired with about `pairs_per_doc` minority-class documents, so the
    number of pairs is linear in the number of labels. Returns no pairs unless both classes are present.
    """
    n_good, n_bad = labels.agg(count_if("good"), count_if(~col("good"))).first()
    is_minority = col("good") == (n_good < n_bad)
    candidates = labels.withColumn(
        "turn", explode(sequence(lit(1), lit(pairs_per_doc)))
    )
    row_hash = xxhash64(lit(seed), "turn", "doc_id")
    candidates = candidates.withColumn(
        "slot", pmod(row_hash, lit(max(1, min(n_good, n_bad) // 3)))
    )

    sampled = (
        candidates.filter(is_minority)
        .groupBy("turn", "slot")
        .agg(min_by("doc_id", row_hash).alias("opponent"))
    )
    pairs = left_join_skewed(
        candidates.filter(~is_minority), stage(sampled), "turn", "slot"
    ).dropna()
    return pairs.selectExpr(
        "if(good, doc_id, opponent) AS winner", "if(good, opponent, doc_id) AS loser"
    )


def fit_bradley_terry(
    features: DataFrame,
    preferences: DataFrame,
    negatives: DataFrame | None = None,
    *,
    max_pairs: int = 50_000,
    ridge: float = 1e-5,
    seed: int = 0,
) -> tuple[float, ...]:
    """Fit weights that minimise the mean pairwise logistic loss plus `ridge / 2` times their squared L2 norm.

    The fit uses a seeded sample of at most `max_pairs` preferences. Pairs that reference an unknown document
    are ignored, duplicates count each time, and the weights are zero if there are no pairs. `negatives` holds
    the features of corrupted documents, keyed by the ids of their originals. Each is ranked below its own
    original and some of the other originals, in at most `max_pairs` additional pairs.
    """
    sample = preferences.orderBy(
        xxhash64(lit(seed), "winner", "loser"), "winner", "loser"
    ).limit(max_pairs)
    vectors = features.select("doc_id", array(*FEATURES).alias("vector"))
    winners = vectors.toDF("winner", "better").join(
        broadcast(sample.select("winner", "loser")), "winner"
    )
    pairs = vectors.toDF("loser", "worse").join(broadcast(winners), "loser").toArrow()
    pairs = pairs.sort_by([("winner", "ascending"), ("loser", "ascending")])
    differences = [
        _to_feature_matrix(pairs["better"]) - _to_feature_matrix(pairs["worse"])
    ]
    if len(pairs) and negatives is not None:
        negative_sample = _sample_rows(
            negatives, max_pairs // _DEFAULT_NUM_OPPONENTS, seed
        ).select("doc_id", array(*FEATURES).alias("worse"))
        joined = (
            vectors.join(broadcast(negative_sample), "doc_id")
            .toArrow()
            .sort_by("doc_id")
        )
        originals = _to_feature_matrix(joined["vector"])
        corrupted = _to_feature_matrix(joined["worse"])
        differences += [
            np.roll(originals, shift, axis=0) - corrupted
            for shift in range(_DEFAULT_NUM_OPPONENTS)
        ]
    return tuple(_minimise_pair_loss(np.vstack(differences), ridge).tolist())


def compute_quantile_cutoff(
    features: DataFrame,
    weights: tuple[float, ...],
    labels: DataFrame | None = None,
    reject_share: float | None = None,
) -> float:
    """Compute a quantile of all document utilities, using a histogram whose size is bounded by the weights.

    With `reject_share`, this is the highest quantile that rejects at most that fraction, without splitting ties.
    Otherwise the fraction is estimated from the bad `labels`, assuming the labels are a representative sample of
    the corpus. Within the sampling error, the quantile that misclassifies the fewest labels is chosen, taking the
    middle one on ties. Pass `reject_share` if the labels were class-balanced or hand-picked.
    """
    labelled = (
        features.withColumn("good", lit(True))
        if labels is None
        else features.join(labels, "doc_id", "left")
    )
    counts = labelled.groupBy(floor(utility_score(weights) * _BINS_PER_UNIT)).agg(
        count("*"), count_if("good"), count_if(~col("good"))
    )
    bin_counts = np.array(counts.collect() or [(0, 0, 0, 0)], np.int64)
    # Pad each end with one utility unit of empty bins, so that the cutoff can keep or reject everything.
    min_bin = bin_counts[:, 0].min() - _BINS_PER_UNIT
    histogram = np.zeros(
        (bin_counts[:, 0].max() + _BINS_PER_UNIT - min_bin, 3), np.int64
    )
    histogram[bin_counts[:, 0] - min_bin] = bin_counts[:, 1:]

    rejected, good_rejected, bad_rejected = (histogram.cumsum(axis=0) - histogram).T
    if reject_share is None:
        low, high = _wilson_interval(bad_rejected[-1], good_rejected[-1])
        n_min = rejected[rejected <= low * rejected[-1]][-1]
        n_max = rejected[rejected >= high * rejected[-1]][0]
        errors = np.where(
            (n_min <= rejected) & (rejected <= n_max),
            good_rejected - bad_rejected,
            np.inf,
        )
        best_bins = np.flatnonzero(errors == errors.min())
    else:
        best_bins = np.flatnonzero(
            rejected == rejected[rejected <= reject_share * rejected[-1]][-1]
        )
    return float(min_bin + best_bins[len(best_bins) // 2]) / _BINS_PER_UNIT


def train_quality_model(
    features: DataFrame,
    labels: DataFrame,
    negatives: DataFrame | None = None,
    *,
    reject_share: float | None = None,
    max_pairs: int = 50_000,
    seed: int = 0,
) -> QualityModel:
    """Train a model on `labels.quality` (1 is good, 0 is bad) and synthetic `negatives` (see `fit_bradley_terry`).

    Nulls and other label values are ignored, as are documents with conflicting labels. Nothing is
    rejected unless both classes are present.
    """
    binary_labels = stage(_to_binary_labels(labels))
    preferences = preferences_from_labels(binary_labels, seed=seed)
    weights = fit_bradley_terry(
        features, preferences, negatives, max_pairs=max_pairs, seed=seed
    )
    return QualityModel(
        weights, compute_quantile_cutoff(features, weights, binary_labels, reject_share)
    )


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    keep_from: float = 0.5,
    reject_share: float | None = None,
    max_negatives: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Train on `labels` and score all of `docs` (see `extract_document_features` and `QualityModel.score`).

    Synthetic negatives are generated from a seeded sample of at most `max_negatives` documents labelled good.
    """
    texts = deduplicate_by_key(select_texts(docs))
    ngram_counts = NgramCounts.of(texts)
    features = _extract_features(texts, ngram_counts)
    sampled_ids = stage(
        _sample_rows(
            _to_binary_labels(labels).filter("good"), max_negatives, seed
        ).select("doc_id")
    )
    # Two Python steps in one task would start a second worker per core, which stays alive for all later jobs.
    with ScratchSpace(docs.sparkSession) as scratch:
        negatives = _extract_features(
            scratch.stage(shuffle_letters(semi_join_ids(texts, sampled_ids))),
            ngram_counts,
        )
    model = train_quality_model(
        features, labels, negatives, reject_share=reject_share, seed=seed
    )
    return model.score(features, keep_from)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Train on `labels` and keep the rows at or above the cutoff, with all their columns."""
    docs = deduplicate_by_key(docs)
    scores = score_documents(docs, labels, reject_share=reject_share)
    return anti_join_ids(docs, scores.filter("predicted = 0").select("doc_id"))


def _extract_features(texts: DataFrame, ngram_counts: NgramCounts) -> DataFrame:
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(ngram_counts)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            columns = extract_text_features(
                batch["text"], broadcast_counts.value
            ).T.astype(np.float32, order="C")
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **dict(zip(FEATURES, columns))}
            )

    return stage(
        texts.mapInArrow(
            featurise,
            ", ".join(["doc_id long", *(f"{name} float" for name in FEATURES)]),
        )
    )


def _to_binary_labels(labels: DataFrame) -> DataFrame:
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("vote"))
    )
    return mean_labels.filter("vote IN (0, 1)").selectExpr(
        "CAST(doc_id AS long) AS doc_id", "vote = 1 AS good"
    )


def _sample_rows(rows: DataFrame, max_rows: int, seed: int) -> DataFrame:
    return rows.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(max_rows)


def _to_feature_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(-1, len(FEATURES))
    )


def _wilson_interval(n_bad: int, n_good: int) -> tuple[float, float]:
    """Return the Wilson score interval for the fraction of bad documents, or (0, 0) if either class is missing."""
    if not n_bad or not n_good:
        return 0.0, 0.0
    n = float(n_bad + n_good)
    z_squared = _WILSON_Z_SCORE**2
    centre = n_bad + z_squared / 2
    margin = _WILSON_Z_SCORE * math.sqrt(n_bad / n * n_good + z_squared / 4)
    return (centre - margin) / (n + z_squared), (centre + margin) / (n + z_squared)


def _minimise_pair_loss(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise the pairwise loss with Newton's method, halving each step until it does not increase the loss."""
    n_pairs = max(1, len(differences))
    weights = np.zeros(differences.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ candidate).sum() / n_pairs
            + ridge / 2 * candidate @ candidate
        )

    for _ in range(100):
        p_misrank = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - p_misrank @ differences / n_pairs
        hessian = (
            differences.T * p_misrank * (1 - p_misrank)
        ) @ differences / n_pairs + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-14:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights
