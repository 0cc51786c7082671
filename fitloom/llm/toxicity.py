"""Score documents for toxicity using logistic regression over hashed word n-grams and skip-grams.

Weights are trained online with FTRL-Proximal (McMahan et al., 2013). Per-feature learning rates let
a rare toxic term get a large weight from few examples, while L1 regularization keeps nearly all
other weights at exactly 0. Shards are trained in parallel and their weights are averaged
(Zinkevich et al., 2010). The resulting model is small enough to broadcast, so scoring needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from fitloom.llm.batches import cache_per_worker, slice_text_batches
from fitloom.llm.rows import deduplicate_by_key, select_texts
from fitloom.llm.word_grams import is_pair, extract_word_grams
from fitloom.runtime import ScratchSpace

# Schema of a model stored as a table. The row with a null feature holds the bias.
WEIGHTS_SCHEMA = "feature long, weight double"

_FILTER_BITS = 22


class ToxicityModel(NamedTuple):
    """Logistic model: log-odds are `bias` plus the `weights` of the `features` (sorted ascending) present in a text."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return `doc_id`, `score` in [0, 1] and `predicted` (1 if the score is at least `threshold`, else 0).

        Each score depends only on the document's full text. Null text or text with no words is scored
        on the bias alone. There is one output row per input row, including null and duplicate ids. Other
        columns are ignored, and empty input returns no rows.
        """
        get_scorer = cache_per_worker(docs_df.sparkSession, tuple(self), _Scorer)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": _sigmoid(get_scorer().log_odds(batch["text"])),
                    }
                )

        scored_df = select_texts(docs_df).mapInArrow(
            score_batches, "doc_id long, score double"
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a `WEIGHTS_SCHEMA` DataFrame for storage."""
        return spark.createDataFrame(_weights_table(self), WEIGHTS_SCHEMA)

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> ToxicityModel:
        """Load a model from a `WEIGHTS_SCHEMA` DataFrame."""
        table = weights_df.toArrow()
        feature_rows = table.drop_null()
        bias = table["weight"].filter(table["feature"].is_null())
        features = feature_rows["feature"].to_numpy().view(np.uint64)
        order = np.argsort(features)
        return cls(
            features[order],
            feature_rows["weight"].to_numpy()[order],
            float(sum(bias.to_pylist())),
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal trainer with a per-feature learning rate of `alpha / (beta + sqrt(sum of squared gradients))`.

    `l1` and `l2` regularize a shard's summed loss, so they accumulate with each epoch. A feature has
    value 1 when present, or `pair_value` if it is a word pair, and is used in a shard only if it
    occurs in at least `min_count` of the shard's texts.

    Sample, shard and model sizes are bounded for any corpus. Training uses a seeded sample of at most
    `max_examples` labelled documents, in shards of about `shard_bytes` of text. The model keeps up to
    `max_weights` averaged weights with the largest magnitudes, dropping any below `min_weight`.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.0
    epochs: int = 16
    pair_value: float = 0.5
    min_count: int = 2
    max_examples: int = 50_000
    shard_bytes: int = 6 * 2**20
    min_weight: float = 0.005
    max_weights: int = 2**18
    seed: int = 0

    def train(
        self, docs_df: DataFrame, labels_df: DataFrame, label_col: str = "toxic"
    ) -> ToxicityModel:
        """Train a model on the documents whose `label_col` is 0 or 1.

        Other label values, null labels, documents with conflicting labels and labels with no matching
        document are ignored. Rows are deduplicated by id. With no examples, every score is just below 0.5.
        """
        sample_key = xxhash64(lit(self.seed), "doc_id")
        typed_labels_df = labels_df.select(
            col("doc_id").cast("long").alias("doc_id"),
            col(label_col).cast("double").alias("y"),
        )
        valid_labels_df = (
            typed_labels_df.dropna()
            .filter("y IN (0, 1)")
            .groupBy("doc_id")
            .agg(avg("y").alias("y"))
            .filter("y IN (0, 1)")
        )
        sample_df = valid_labels_df.orderBy(sample_key).limit(self.max_examples)

        with ScratchSpace(docs_df.sparkSession) as scratch:
            examples_df = deduplicate_by_key(
                scratch.stage(
                    select_texts(docs_df).join(broadcast(sample_df), "doc_id")
                )
            )
            num_examples, num_bytes = examples_df.selectExpr(
                "count(*)", "sum(octet_length(text) + 1)"
            ).first()
            if not num_examples:
                return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -1e-9)
            num_shards = math.ceil(num_bytes / self.shard_bytes)
            shards = examples_df.select(sample_key.alias("draw"), "text", "y").groupBy(
                pmod("draw", lit(num_shards))
            )
            weights_df = scratch.stage(
                shards.applyInArrow(
                    lambda shard: self._learn_shard(shard), WEIGHTS_SCHEMA
                )
            )

            mean_weight = F.sum("weight") / weights_df.filter("feature IS NULL").count()
            averaged_df = weights_df.groupBy("feature").agg(mean_weight.alias("weight"))
            pruned_df = averaged_df.filter(
                isnull("feature") | (F.abs("weight") >= self.min_weight)
            )
            ranked_df = pruned_df.orderBy(
                isnotnull("feature"), -F.abs("weight"), "feature"
            )
            return ToxicityModel.from_table(ranked_df.limit(1 + self.max_weights))

    def learn(
        self,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        feature_values: np.ndarray,
    ) -> np.ndarray:
        """Fit one weight per feature. Each example lists its active features as indices into `feature_values`.

        Every example must end with the last index, which is the unregularized bias. Examples are
        shuffled each epoch using `seed`.
        """

        def compute_weights(
            z: np.ndarray, grad_norms: np.ndarray, epochs_done: float
        ) -> np.ndarray:
            l1 = self.l1 * (1 + epochs_done)
            l2 = self.l2 * (1 + epochs_done)
            weights = (
                self.alpha
                * (z.clip(-l1, l1) - z)
                / (self.beta + self.alpha * l2 + grad_norms)
            )
            weights[-1] = -self.alpha * z[-1] / (self.beta + grad_norms[-1])
            return weights

        linear_terms, grad_norms = np.zeros((2, len(feature_values)))
        rng = np.random.default_rng(self.seed)
        example_order = np.concatenate(
            [rng.permutation(len(examples)) for _ in range(self.epochs)]
        )
        for step, example_index in enumerate(example_order.tolist()):
            indices = examples[example_index]
            x, z, old_norms = (
                feature_values[indices],
                linear_terms[indices],
                grad_norms[indices],
            )
            weights = compute_weights(z, old_norms, step / len(examples))
            gradient = (_sigmoid(weights @ x) - labels[example_index]) * x
            grad_norms[indices] = new_norms = np.sqrt(
                old_norms * old_norms + gradient * gradient
            )
            linear_terms[indices] = (
                z + gradient - (new_norms - old_norms) / self.alpha * weights
            )
        return compute_weights(linear_terms, grad_norms, self.epochs)

    def _learn_shard(self, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        feature_sets = [
            features
            for batch in slice_text_batches(shard.to_batches())
            for features in extract_feature_sets(batch["text"])
        ]
        all_features = np.concatenate(feature_sets)
        all_features.sort()
        shifted = all_features[self.min_count - 1 :]
        vocab = np.unique(shifted[shifted == all_features[: len(shifted)]])

        examples = [
            np.append(_lookup_feature_indices(vocab, features)[0], len(vocab))
            for features in feature_sets
        ]
        feature_values = np.append(np.where(is_pair(vocab), self.pair_value, 1.0), 1.0)
        weights = (
            self.learn(examples, shard["y"].to_numpy(), feature_values) * feature_values
        )
        nonzero_indices = np.flatnonzero(weights[:-1])
        return _weights_table(
            ToxicityModel(vocab[nonzero_indices], weights[nonzero_indices], weights[-1])
        )


def extract_feature_sets(texts: pa.Array) -> list[np.ndarray]:
    """Return the distinct features of each text, in ascending order."""
    chunks_by_text = [[] for _ in range(len(texts))]
    for text_indices, features in extract_word_grams(texts):
        for chunks, chunk in zip(
            chunks_by_text,
            np.split(features, np.searchsorted(text_indices, np.arange(1, len(texts)))),
        ):
            chunks.append(chunk)
    return [_dedupe_sorted(np.concatenate(chunks)) for chunks in chunks_by_text]


class _Scorer:
    """Looks up features in a model. A hash-prefix filter skips the binary search for nearly all unknown features."""

    def __init__(self, model: tuple):
        self._features, self._weights, self._bias = model
        self._may_hold = np.zeros(2**_FILTER_BITS, bool)
        self._may_hold[self._features >> 64 - _FILTER_BITS] = True

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        matches = np.zeros(0, np.int64)
        for text_indices, features in extract_word_grams(texts):
            candidates = np.flatnonzero(self._may_hold[features >> 64 - _FILTER_BITS])
            feature_indices, is_known = _lookup_feature_indices(
                self._features, features[candidates]
            )
            matches = _dedupe_sorted(
                np.r_[
                    matches, text_indices[candidates[is_known]] << 32 | feature_indices
                ]
            )
        return self._bias + np.bincount(
            matches >> 32, self._weights[matches & 2**32 - 1], len(texts)
        )


def _lookup_feature_indices(
    vocab: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching features in `vocab` (sorted ascending), and a mask of which features matched."""
    indices = np.searchsorted(vocab, features)
    is_known = indices < len(vocab)
    is_known[is_known] = vocab[indices[is_known]] == features[is_known]
    return indices[is_known], is_known


def _dedupe_sorted(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.r_[True, values[1:] != values[:-1]][: len(values)]]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _weights_table(model: ToxicityModel) -> pa.Table:
    features = pa.concat_arrays(
        [pa.array(model.features.view(np.int64)), pa.nulls(1, pa.int64())]
    )
    return pa.table(
        {"feature": features, "weight": np.append(model.weights, model.bias)}
    )
