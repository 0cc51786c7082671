"""Executor-side Arrow and NumPy helpers for processing text in bounded slices."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Processing a text takes about 20 times its size in memory.
SLICE_BYTES = 2**20

_WORD_END = re.compile(rb"\S(?=\s)")


class TokenizedTexts(NamedTuple):
    """Texts split into dictionary-encoded words. Text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges whose total size is at most `limit` plus one item."""
    if len(sizes):
        boundaries = (
            np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
        )
        yield from pairwise([0, *boundaries.tolist(), len(sizes)])


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries by the byte size of `column`, to limit task memory on long texts.

    Arrow's memory pool retains freed pages even while a worker is idle, so they are released after each batch.
    """
    for batch in batches:
        for start, stop in split_ranges_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes or SLICE_BYTES
        ):
            yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes, and each text's start offset followed by the final end offset."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from the UTF-8 bytes between consecutive `offsets`, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def iter_text_chunks(
    texts: pa.Array, max_bytes: int | None = None
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (text indices, text fragments) in order, in chunks of about `max_bytes`.

    Texts are split only where whitespace follows a word, so long texts can be processed in bounded memory.
    """
    data, offsets = get_text_buffers(texts)
    first_row, start = 0, 0
    while first_row < len(texts):
        word_end = _WORD_END.search(
            data.data, min(start + (max_bytes or SLICE_BYTES), len(data))
        )
        stop = word_end.end() if word_end else len(data)
        last_row = int(np.searchsorted(offsets, stop, "right")) - 1
        chunk_offsets = np.clip(offsets[first_row : last_row + 2], start, stop)
        yield np.arange(
            first_row, first_row + len(chunk_offsets) - 1
        ), strings_from_buffers(data, chunk_offsets)
        first_row, start = last_row, stop


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets
    )


def cache_per_worker[M, T](
    spark: SparkSession, model: M, build: Callable[[M], T]
) -> Callable[[], T]:
    """Broadcast a model and return a getter that builds it once per Python worker rather than once per task."""
    broadcast = spark.sparkContext.broadcast({"model": model})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["model"])
        return cache["built"]

    return get_or_build
