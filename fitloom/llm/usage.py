"""Score word rarity and spelling surprisal against a corpus, using hashed word and letter trigram counts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.batches import (
    split_words,
    get_text_buffers,
    iter_text_chunks,
    slice_text_batches,
)
from fitloom.llm.word_grams import hash_strings

# The count table has three sections: hashed words, byte bigrams and hashed byte trigrams.
_WORD_BITS, _PAIR_BITS, _TRIPLE_BITS = 16, 16, 18
_BIGRAM_OFFSET = 2**_WORD_BITS
_TRIGRAM_OFFSET = _BIGRAM_OFFSET + 2**_PAIR_BITS
NUM_SLOTS = _TRIGRAM_OFFSET + 2**_TRIPLE_BITS

# Cap the surprisal per letter so that a few names or codes do not dominate a text's score.
_MAX_LETTER_BITS = 6
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class _NgramSlots(NamedTuple):
    """Count table slots for a vocabulary's words, their trigrams and each trigram's leading bigram.

    `owners` holds the vocabulary index of the word that each trigram belongs to.
    """

    has_letters: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    triples: np.ndarray
    owners: np.ndarray


class NgramCounts(NamedTuple):
    """A table of `NUM_SLOTS` counts, regardless of corpus size. Case and non-letter characters are ignored."""

    counts: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame) -> NgramCounts:
        """Count the words and byte n-grams in `text`. Each task pre-aggregates its counts to avoid hot keys."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(NUM_SLOTS)
            for batch in slice_text_batches(batches):
                for _, chunks in iter_text_chunks(batch["text"]):
                    vocabulary, codes, _ = split_words(chunks)
                    slots = _compute_ngram_slots(vocabulary)
                    freqs = np.bincount(codes, minlength=len(vocabulary))
                    weights = np.r_[
                        freqs * slots.has_letters,
                        freqs[slots.owners],
                        freqs[slots.owners],
                    ]
                    totals += np.bincount(
                        np.r_[slots.words, slots.pairs, slots.triples],
                        weights,
                        NUM_SLOTS,
                    )
            used_slots = np.flatnonzero(totals)
            yield pa.record_batch(
                {
                    "slot": used_slots.astype(np.int32),
                    "n": totals[used_slots].astype(np.int64),
                }
            )

        partial_counts = texts.select("text").mapInArrow(
            count_partition, "slot int, n long"
        )
        table = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(NUM_SLOTS, np.int64)
        counts[table["slot"].to_numpy()] = table["n"].to_numpy()
        return cls(counts)

    def rate(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return whether each word has letters, its rarity, and the mean surprisal of its letters.

        Rarity is the word's unigram surprisal, and a letter's surprisal is conditioned on the two
        preceding letters. Both scores are scaled to [0, 1] and are 0 for a word without letters.
        """
        slots = _compute_ngram_slots(vocabulary)
        counts = self.counts
        rarity = _scaled_surprisal(
            counts[slots.words], counts[:_BIGRAM_OFFSET].sum(), _WORD_BITS
        )
        surprisal = _scaled_surprisal(
            counts[slots.triples], counts[slots.pairs], _MAX_LETTER_BITS
        )
        total, num_trigrams = (
            np.bincount(slots.owners, weights, len(vocabulary))
            for weights in (surprisal, None)
        )
        return (
            slots.has_letters,
            rarity * slots.has_letters,
            total / np.maximum(1, num_trigrams),
        )


def _compute_ngram_slots(vocabulary: pa.Array) -> _NgramSlots:
    letters = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM]+", "")
    data, offsets = get_text_buffers(pc.binary_join_element_wise("", letters, "", " "))
    word_ids = np.repeat(np.arange(len(vocabulary), dtype=np.int32), np.diff(offsets))
    in_word = word_ids[2:] == word_ids[:-2]
    bigrams = (data[:-2].astype(np.uint32) << 8 | data[1:-1])[in_word]
    trigrams = (bigrams << 8 | data[2:][in_word]) * _HASH_MULTIPLIER >> (
        32 - _TRIPLE_BITS
    )
    words = (hash_strings(letters) % _BIGRAM_OFFSET).astype(np.int64)
    has_letters = np.diff(offsets) > 2
    return _NgramSlots(
        has_letters,
        words,
        _BIGRAM_OFFSET + bigrams,
        _TRIGRAM_OFFSET + trigrams,
        word_ids[2:][in_word],
    )


def _scaled_surprisal(
    counts: np.ndarray, totals: np.ndarray, max_bits: int
) -> np.ndarray:
    return -np.log2(np.clip(counts / (totals + 1), 2.0**-max_bits, 1)) / max_bits
