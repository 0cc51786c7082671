"""Extract hashed word n-grams and skip-grams from full texts, processed in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fitloom.llm.batches import split_words, iter_text_chunks

# Word prefixes of these lengths act as stems, so a model generalizes to other inflections of a word.
STEM_LENGTHS = (4, 5, 6)
# Maximum number of words between the two words of a skip-gram.
MAX_SKIP = 2

_WORD_SEPARATOR = r"[^\pL\pM\pN]+"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_word_grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of text indices and 64-bit feature hashes, which may include duplicates.

    Words are lowercased runs of letters, marks and digits. Features represent words, stems, bigrams
    and skip-grams. Use `is_pair` to identify the bigrams and skip-grams.
    """
    text_ids = np.zeros(0, np.int64)
    word_hashes = np.zeros(0, np.uint64)
    for chunk_text_ids, chunks in iter_text_chunks(texts):
        vocabulary, codes, chunk_ids = _tokenize_lower_case(chunks)
        # Carry over the last words of the previous chunk to capture pairs that span the boundary.
        text_ids = np.r_[text_ids[-MAX_SKIP - 1 :], chunk_text_ids[chunk_ids]]
        word_hashes = np.r_[
            word_hashes[-MAX_SKIP - 1 :], hash_strings(vocabulary)[codes]
        ]
        yield text_ids, word_hashes << 1

        word_lengths = pc.utf8_length(vocabulary).to_numpy()[codes]
        for length in STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
            stem_hashes = _mix_hashes(hash_strings(stems.dictionary), length)[
                stems.indices.to_numpy()
            ]
            yield chunk_text_ids[chunk_ids[word_lengths >= length]], stem_hashes[
                codes[word_lengths >= length]
            ] << 1

        for distance in range(1, MAX_SKIP + 2):
            in_same_text = text_ids[distance:] == text_ids[:-distance]
            pair_hashes = (
                _mix_hashes(word_hashes[:-distance], min(distance, 2))
                + word_hashes[distance:]
            )
            yield text_ids[distance:][in_same_text], pair_hashes[in_same_text] << 1 | 1


def is_pair(features: np.ndarray) -> np.ndarray:
    """Return whether each feature is a bigram or skip-gram."""
    return features & 1 == 1


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(strings)
    )


def _tokenize_lower_case(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased vocabulary, plus the vocabulary index and text index of each word occurrence."""
    raw_vocabulary, codes, offsets = split_words(texts)
    parts = pc.split_pattern_regex(pc.utf8_lower(raw_vocabulary), _WORD_SEPARATOR)
    words = parts.values.dictionary_encode()
    code_lists = pa.ListArray.from_arrays(parts.offsets, words.indices).take(codes)
    text_ids = np.repeat(
        np.arange(len(texts)), np.diff(code_lists.offsets.to_numpy()[offsets])
    )
    codes = code_lists.values.to_numpy()
    is_word = pc.binary_length(words.dictionary).to_numpy()[codes] > 0
    return words.dictionary, codes[is_word], text_ids[is_word]


def _mix_hashes(hashes: np.ndarray, salt: int) -> np.ndarray:
    mixed = (hashes + np.uint64(salt)) * _HASH_MULTIPLIER
    return (mixed ^ mixed >> 32) * _HASH_MULTIPLIER
