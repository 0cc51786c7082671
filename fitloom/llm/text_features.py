"""Document-level features that separate prose from low-quality text in any whitespace-delimited language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm.batches import (
    SLICE_BYTES,
    split_ranges_by_size,
    lengths_to_offsets,
    split_words,
    iter_text_chunks,
)
from fitloom.llm.usage import NgramCounts

# Each of these features is the fraction of a text's words that match the regex.
WORD_SHAPES = {
    "upper_case": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalised": r"^\p{Lu}\p{Ll}",
    "without_letters": r"^\PL+$",
    "with_digits": r"\pN",
    "with_symbols": r"""[^\pL\pM\pN.,;:!?'"()-]""",
    "with_runs_of_marks": r"[^\pL\pM\pN]{2}",
    "ending_sentences": r"[.!?]$",
    "ending_clauses": r"[,;:]$",
    "short": r"^.{1,3}$",
    "long": r"^.{13}",
}
_RATIO_FEATURES = (
    *WORD_SHAPES,
    "same_as_previous",
    "repeated_words",
    "repeated_triples",
    "lines_per_word",
)
FEATURES = (*_RATIO_FEATURES, "length", "word_rarity", "letter_surprise")

# Count repeats within windows of this many words. Otherwise, any very long text would look repetitive.
_WORDS_PER_WINDOW = 256


def extract_text_features(
    texts: pa.Array, ngram_counts: NgramCounts | None = None
) -> np.ndarray:
    """Return one row of `FEATURES` per text, with values in [0, 1]. Texts with no words get all zeros.

    The last two features average `ngram_counts.rate` over words containing letters, and are 0 without `ngram_counts`.
    """
    sums = np.zeros((len(texts), len(_RATIO_FEATURES) + 4))
    for text_indices, chunks in _iter_bounded_chunks(texts):
        sums[text_indices] += _compute_feature_sums(chunks, ngram_counts)
    counts, n_words, n_alpha_words, scores = np.split(
        sums, len(_RATIO_FEATURES) + np.arange(3), axis=1
    )
    return np.hstack(
        [
            counts / np.maximum(1, n_words),
            n_words / (n_words + 100),
            scores / np.maximum(1, n_alpha_words),
        ]
    )


def _iter_bounded_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Batch short texts whole and chunk each long text separately, so features never depend on neighbouring texts."""
    sizes = pc.binary_length(texts).to_numpy()
    short_indices = np.flatnonzero(sizes <= SLICE_BYTES)
    for start, stop in split_ranges_by_size(sizes[short_indices], SLICE_BYTES):
        yield short_indices[start:stop], texts.take(short_indices[start:stop])
    for index in np.flatnonzero(sizes > SLICE_BYTES).tolist():
        for _, chunk in iter_text_chunks(texts.slice(index, 1)):
            yield np.array([index]), chunk


def _compute_feature_sums(
    texts: pa.Array, ngram_counts: NgramCounts | None
) -> np.ndarray:
    """Compute statistics that are additive across chunks: `_RATIO_FEATURES` numerators, word counts and scores."""
    vocabulary, codes, offsets = split_words(texts)
    n_words = np.diff(offsets)
    text_indices = np.repeat(np.arange(len(texts)), n_words)

    counts = []
    for pattern in WORD_SHAPES.values():
        matches = pc.match_substring_regex(vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        counts.append(np.diff(lengths_to_offsets(matches[codes])[offsets]))

    word_keys = text_indices * len(vocabulary) + codes
    counts.append(
        np.bincount(
            text_indices[1:][word_keys[1:] == word_keys[:-1]], minlength=len(texts)
        )
    )
    positions = np.arange(len(codes)) - offsets[text_indices]
    trigrams = (
        np.roll(codes, 2).astype(np.int64) * len(vocabulary) + np.roll(codes, 1)
    ) * len(vocabulary) + codes
    for values in (codes, np.where(positions >= 2, trigrams, -1)):
        counts.append(_count_repeats(values, text_indices, positions, len(texts)))
    counts.append(np.minimum(n_words, pc.count_substring(texts, "\n").to_numpy()))

    scores = (
        ngram_counts.rate(vocabulary)
        if ngram_counts
        else np.zeros((3, len(vocabulary)))
    )
    return np.column_stack(
        [
            *counts,
            n_words,
            *(np.bincount(text_indices, score[codes], len(texts)) for score in scores),
        ]
    )


def _count_repeats(
    values: np.ndarray, text_indices: np.ndarray, positions: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the values in each text that already occurred in the same window, ignoring the -1 sentinel."""
    columns = positions % _WORDS_PER_WINDOW
    window_text_indices = text_indices[columns == 0]
    windows = np.full((len(window_text_indices), _WORDS_PER_WINDOW), -1)
    windows[np.cumsum(columns == 0) - 1, columns] = values
    windows.sort(axis=1)
    is_repeat = (windows[:, 1:] == windows[:, :-1]) & (windows[:, 1:] != -1)
    return np.bincount(window_text_indices, is_repeat.sum(axis=1), n_texts)
