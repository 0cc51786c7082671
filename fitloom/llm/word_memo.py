"""Encode each distinct word once, for tokenizers whose tokens never cross a word boundary."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Sequence
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fitloom.llm.batches import TokenizedTexts

ID_LIST_TYPE = pa.list_(pa.int32())

_WORDS_PER_CALL = 4096
_BYTES_PER_SLOT = 16


class WordTokenCache:
    """A per-word token id cache that is cleared when it exceeds `max_bytes`. Cache state never affects results.

    Each word hashes to two candidate slots, and an entry is a hit only if its bytes match the word.
    Entries are appended in place, so the time and memory per call do not grow with the cache size.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        max_bytes: int = 48 * 2**20,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._forget()

    def encode(self, texts: TokenizedTexts) -> pa.ListArray:
        """Encode each text by concatenating the token ids of its words."""
        buffers = (self._spellings, self._spelling_offsets, self._ids, self._id_offsets)
        if sum(len(buffer) * buffer.itemsize for buffer in buffers) > self._max_bytes:
            self._forget()
        entries = self._entries_of(texts.vocabulary.cast(pa.binary()))
        ids_per_word = self._ids_at(entries).take(texts.codes)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(texts.offsets), ids_per_word.values
        )

    def _entries_of(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache entry index of each word, inserting entries for cache misses."""
        words = vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        candidate_slots = hashes.view(np.uint32).reshape(-1, 2).T % len(self._slots)
        entries = np.zeros(len(words), np.int32)
        for candidate_entries in self._slots[candidate_slots]:
            is_hit = pc.equal(
                self._spellings_at(candidate_entries), vocabulary
            ).to_numpy(zero_copy_only=False)
            np.copyto(entries, candidate_entries, where=is_hit)

        misses = np.flatnonzero(entries == 0)
        entries[misses] = len(self._id_offsets) - 1 + np.arange(len(misses))
        for new_words in batched(words[misses], _WORDS_PER_CALL):
            self._append(new_words)
        primary_slots, fallback_slots = candidate_slots[:, misses]
        self._slots[
            np.where(self._slots[primary_slots] == 0, primary_slots, fallback_slots)
        ] = entries[misses]
        return entries

    def _append(self, words: Sequence[bytes]) -> None:
        ids = self._encode_words(list(map(bytes.decode, words)))
        self._spelling_offsets.extend(
            accumulate(map(len, words), initial=self._spelling_offsets.pop())
        )
        self._spellings.frombytes(b"".join(words))
        self._id_offsets.frombytes(
            (ids.offsets.to_numpy()[1:] + len(self._ids)).tobytes()
        )
        self._ids.frombytes(ids.values.to_numpy().tobytes())

    def _spellings_at(self, entries: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self._spelling_offsets),
            pa.py_buffer(self._spellings),
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(self._spelling_offsets) - 1, buffers
        ).take(entries)

    def _ids_at(self, entries: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.asarray(self._id_offsets), np.asarray(self._ids)
        ).take(entries)

    def _forget(self) -> None:
        """Clear the cache. Entry 0 is an empty sentinel that marks a free slot."""
        self._slots = np.zeros(max(1, self._max_bytes // _BYTES_PER_SLOT), np.int32)
        self._spellings, self._spelling_offsets = array("B"), array("i", [0, 0])
        self._ids, self._id_offsets = array("i"), array("i", [0, 0])
