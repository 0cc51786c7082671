"""Store a tokenized corpus as flat token id arrays with Elias-Fano encoded document boundaries.

A store is a folder of shards plus a manifest. Ordered by `first_doc_id`, the shards contain all
documents in ascending `doc_id` order. Each shard has two files, both little-endian:

    <name>.ids   concatenated token ids, 2 or 4 bytes each, suitable for memory mapping
    <name>.idx   "EFTOKEN1", bytes per token id, first doc_id, then two Elias-Fano sequences:
                 the document boundaries, and each doc_id's offset from the first doc_id
"""

from __future__ import annotations

import string
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, compress
from operator import not_
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from fitloom.llm import files
from fitloom.llm.batches import (
    split_ranges_by_size,
    lengths_to_offsets,
    cache_per_worker,
    split_words,
    slice_text_batches,
)
from fitloom.llm.elias_fano import EliasFano
from fitloom.llm.rows import deduplicate_by_key, select_texts
from fitloom.llm.word_memo import ID_LIST_TYPE, WordTokenCache
from fitloom.runtime import qualified

MAGIC = b"EFTOKEN1"

_HEADER = "<8sBq"
_MANIFEST_SCHEMA = "name string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, index_bytes long"
_IDS_PER_READ = 2**20
# Each distinct word is looked up once per slice, so larger slices are faster.
_BYTES_PER_ENCODE = 4 * 2**20
_WHITESPACE_PROBE = " Two  words,\tthen\r\nmore \x0b\x0c 12 it's "
_MARKS = ".,;:!?"
_PLAIN_WORD = rf"^\pL*[A-Za-z][{_MARKS}]?$"


class TextEncoder:
    """Encodes texts with a `tokenizers` model, without adding special tokens.

    With `by_word`, each distinct word is encoded once and cached. If the tokenizer also lowercases and splits
    off trailing punctuation, "Word," and "word" share one stem, which is passed directly to the tokenizer's model.
    """

    def __init__(self, model: bytes, by_word: bool):
        self.tokenizer = Tokenizer.from_buffer(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._stems = WordTokenCache(self._encode_stems) if by_word else None
        self._memo = None
        if by_word:
            self._memo = WordTokenCache(
                self._encode_by_stems if self._has_stems() else self._encode_words
            )
        if self.encode(pa.array([_WHITESPACE_PROBE])).to_pylist() != [
            self._encode_text(_WHITESPACE_PROBE)
        ]:
            raise ValueError(
                "this tokenizer encodes white space, so it cannot be applied word by word"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._memo:
            return self._memo.encode(split_words(texts))
        return pa.array(map(self._encode_text, texts.to_pylist()), ID_LIST_TYPE)

    def _encode_text(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = lengths_to_offsets(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(encoding.ids, pa.int32())
        )

    def _encode_by_stems(self, words: list[str]) -> pa.ListArray:
        raw_words = pa.array(words, pa.string())
        normalized = pc.ascii_lower(raw_words)
        for mark in _MARKS:
            normalized = pc.replace_substring(normalized, mark, f" {mark}")
        is_plain = pc.match_substring_regex(raw_words, _PLAIN_WORD)
        return self._stems.encode(
            split_words(pc.if_else(is_plain, normalized, raw_words))
        )

    def _encode_stems(self, stems: list[str]) -> pa.ListArray:
        needs_fallback = [not (stem.isascii() and stem.isalpha()) for stem in stems]
        tokens = map(
            self.tokenizer.model.tokenize, compress(stems, map(not_, needs_fallback))
        )
        fast_path_ids = pa.array(
            [[token.id for token in stem_tokens] for stem_tokens in tokens],
            ID_LIST_TYPE,
        )
        token_ids = pa.concat_arrays(
            [fast_path_ids, self._encode_words(list(compress(stems, needs_fallback)))]
        )
        return token_ids.take(np.argsort(np.argsort(needs_fallback, kind="stable")))

    def _has_stems(self) -> bool:
        """Check that stem encoding matches word encoding for every letter pair and punctuation mark.

        Return False if an added token consists only of those characters, since it could match inside any word.
        """
        letters = string.ascii_letters
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if any(
            all(map(str.isalpha, set(token.content) - set(_MARKS)))
            for token in added_tokens
        ):
            return False
        probes = [
            100 * letters,
            *(first + last for first in letters for last in ["", *letters, *_MARKS]),
        ]
        return self._encode_by_stems(probes).equals(self._encode_words(probes))


def write_token_store(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    *,
    by_word: bool = False,
    shard_tokens: int = 2**27,
) -> DataFrame:
    """Tokenize each document, append `end_id`, write the store and return its manifest.

    `by_word` encodes each distinct word once. It is several times faster and produces the same ids for
    tokenizers that discard whitespace; other tokenizers raise ValueError. A task starts a new shard
    once the current one reaches `shard_tokens`.

    Null or empty text is stored as just `end_id`. Text is never truncated or deduplicated by content.
    Rows with a null id are dropped and duplicate ids are resolved by `deduplicate_by_key`. Other
    columns are ignored, and empty input produces a store with no shards.
    """
    spark = docs_df.sparkSession
    folder, model = qualified(spark, folder), Path(tokenizer_file).read_bytes()
    max_token_id = max(
        end_id, *TextEncoder(model, by_word).tokenizer.get_vocab().values()
    )
    id_dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
    get_encoder = cache_per_worker(spark, model, partial(TextEncoder, by_word=by_word))

    def encode_batch(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        token_ids = get_encoder().encode(batch["text"])
        offsets = token_ids.offsets.to_numpy()
        terminated_ids = np.insert(
            token_ids.values.to_numpy().astype(id_dtype), offsets[1:], end_id
        )
        return batch["doc_id"].to_numpy().copy(), np.diff(offsets) + 1, terminated_ids

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = map(
            encode_batch,
            slice_text_batches(batches, max_bytes=min(_BYTES_PER_ENCODE, shard_tokens)),
        )
        for first_run in runs:
            yield pa.RecordBatch.from_pylist(
                [_write_shard(folder, chain([first_run], runs), id_dtype, shard_tokens)]
            )

    sorted_df = (
        deduplicate_by_key(select_texts(docs_df))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return files.commit_manifest(
        sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA), folder
    )


def read_token_store(
    spark: SparkSession, folder: str, *, as_bytes: bool = False
) -> DataFrame:
    """Return one row per stored document with `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    With `as_bytes`, `ids` is a binary column of little-endian unsigned 32-bit integers instead of an array.
    """
    folder = qualified(spark, folder)
    # An unpartitioned window is safe here because the manifest has only one row per shard.
    running_total = F.sum("n_tokens").over(Window.orderBy("first_doc_id"))
    shards_df = files.read_manifest(spark, folder).select(
        "name", (running_total - col("n_tokens")).alias("start")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = Shard(f"{folder}/{entry['name']}")
            for start, stop in split_ranges_by_size(
                np.diff(shard.offsets(0, shard.n_docs)), _IDS_PER_READ
            ):
                offsets = shard.offsets(start, stop)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids(start, stop),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": _build_id_column(
                            shard.ids(start, stop), offsets - offsets[0], as_bytes
                        ),
                    }
                )

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return files.repartition_by_file(shards_df).mapInArrow(read_partition, schema)


class Shard:
    """Random-access reader for one shard. Documents are indexed from 0, and ranges exclude `stop`."""

    def __init__(self, location: str):
        self._location = location
        with files.open_stream(f"{location}.idx") as index:
            magic, self._id_bytes, self._first_doc_id = struct.unpack(
                _HEADER, index.read(struct.calcsize(_HEADER))
            )
            if magic != MAGIC:
                raise ValueError(f"{location}.idx is not the index of a token shard")
            self._boundaries = EliasFano.read(index)
            self._distances = EliasFano.read(index)
        self.n_docs = self._distances.count

    def doc_ids(self, start: int, stop: int) -> np.ndarray:
        """Return the `doc_id` of each document in the range."""
        return self._distances.select(start, stop).view(np.int64) + self._first_doc_id

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return each document's start offset in the token id array, followed by the last one's end offset."""
        return self._boundaries.select(start, stop + 1).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the concatenated token ids of the documents in the range."""
        begin, end = (int(self._boundaries.select(i, i + 1)[0]) for i in (start, stop))
        with files.open_seekable(f"{self._location}.ids") as source:
            data = source.read_at(
                (end - begin) * self._id_bytes, begin * self._id_bytes
            )
        return np.frombuffer(data, f"<u{self._id_bytes}", end - begin)


def _write_shard(
    folder: str, runs: Iterable[tuple], id_dtype: np.dtype, shard_tokens: int
) -> dict:
    """Write batches of (doc ids, lengths, token ids) until the shard is full, and return its manifest row."""
    name = files.new_file_name()
    doc_id_chunks = []
    length_chunks = []
    n_tokens = 0
    with files.create_file(folder, f"{name}.ids") as sink:
        for doc_ids, lengths, token_ids in runs:
            sink.write(token_ids.tobytes())
            doc_id_chunks.append(doc_ids)
            length_chunks.append(lengths)
            n_tokens += len(token_ids)
            if n_tokens >= shard_tokens:
                break

    doc_ids = np.concatenate(doc_id_chunks)
    index = (
        struct.pack(_HEADER, MAGIC, id_dtype.itemsize, doc_ids[0])
        + EliasFano.of(lengths_to_offsets(np.concatenate(length_chunks))).to_bytes()
        + EliasFano.of((doc_ids - doc_ids[0]).view(np.uint64)).to_bytes()
    )
    with files.create_file(folder, f"{name}.idx") as sink:
        sink.write(index)
    return {
        "name": name,
        "first_doc_id": int(doc_ids[0]),
        "last_doc_id": int(doc_ids[-1]),
        "n_docs": len(doc_ids),
        "n_tokens": n_tokens,
        "index_bytes": len(index),
    }


def _build_id_column(
    token_ids: np.ndarray, offsets: np.ndarray, as_bytes: bool
) -> pa.Array:
    if not as_bytes:
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), token_ids.astype(np.int32)
        )
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(token_ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
