"""Hash word shingles to 64-bit tokens and compute their document frequencies.

Tokens are pre-aggregated within each task and shuffled as packed arrays, one per destination bucket.
This limits skew: even a token found in a third of all documents adds only one entry per sender.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from fitloom.llm.batches import lengths_to_offsets, split_words, slice_text_batches
from fitloom.runtime import get_shuffle_partitions

TOKENS_PER_BUCKET = 2**22

# Bytes of text scattered per batch. Sized to keep the packed arrays large even with many buckets.
_BYTES_PER_SCATTER = 4 * 2**20


class CountedSet(NamedTuple):
    """A document's tokens, each with its document frequency and a fingerprint of the documents containing it."""

    doc_id: int
    tokens: np.ndarray
    frequencies: np.ndarray
    holders: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted tokens, after ASCII lowercasing.

    A text with fewer than `width` words produces a single shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.codes]
    shingle_hashes = _hash_shingles(hashes, width)

    def get_tokens(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return _hash_shingles(hashes[start:end], end - start)
        return _sorted_unique(shingle_hashes[start : end - width + 1])

    return [get_tokens(*bounds) for bounds in pairwise(words.offsets.tolist())]


def summarise_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each `doc_id` with the `size` and 128-bit `digest` of its shingle set."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = shingle_sets(batch["text"], width)
            digests = [xxhash.xxh3_128_digest(tokens.tobytes()) for tokens in sets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": list(map(len, sets)),
                    "digest": digests,
                }
            )

    return texts.mapInArrow(
        summarise_partition, "doc_id long, size long, digest binary"
    )


def count_exclusive_tokens(
    texts: DataFrame, width: int, total_tokens: int
) -> DataFrame:
    """Return `doc_id` and `n_own`, a close lower bound on the number of tokens exclusive to that document.

    Documents with a count of 0 are omitted. Tokens are shuffled as a bucket id plus a 32-bit key,
    so collisions can make exclusive tokens appear shared.
    """
    n_buckets = _bucket_count(texts, total_tokens)

    def scatter_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, max_bytes=_BYTES_PER_SCATTER):
            sets = _shingle_batches([batch], width)
            tokens = np.concatenate(sets)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, sets)))
            is_unique, duplicates = _find_duplicates(tokens)
            # Two entries are enough to mark a token as shared, however many documents in the batch contain it.
            tokens = np.concatenate([tokens[is_unique], duplicates, duplicates])
            doc_ids = np.pad(doc_ids[is_unique], (0, 2 * len(duplicates)))
            yield _pack_by_bucket(
                _assign_buckets(tokens, n_buckets),
                keys=tokens.astype(np.uint32),
                owners=doc_ids,
            )

    def count_in_bucket(packed: pa.Table) -> pa.Table:
        is_unique, _ = _find_duplicates(_unpack(packed["keys"], np.uint32))
        doc_ids, counts = np.unique(
            _unpack(packed["owners"], np.int64)[is_unique], return_counts=True
        )
        buckets = _assign_buckets(_splitmix64(doc_ids), n_buckets)
        return pa.table(
            _pack_by_bucket(buckets, owners=doc_ids, counts=counts.astype(np.uint32))
        )

    def sum_counts_by_doc(packed: pa.Table) -> pa.Table:
        counts = {
            "doc_id": _unpack(packed["owners"], np.int64),
            "n": _unpack(packed["counts"], np.uint32),
        }
        totals = (
            pa.table(counts)
            .group_by("doc_id", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return pa.table(
            {"doc_id": totals["doc_id"], "n_own": totals["n_sum"].cast(pa.int64())}
        )

    bucketed_df = texts.mapInArrow(
        scatter_tokens, "bucket int, keys binary, owners binary"
    )
    counts_df = _group_by_bucket(bucketed_df).applyInArrow(
        count_in_bucket, "bucket int, owners binary, counts binary"
    )
    return _group_by_bucket(counts_df).applyInArrow(
        sum_counts_by_doc, "doc_id long, n_own long"
    )


def map_counted_sets(
    texts: DataFrame,
    width: int,
    total_tokens: int,
    build_row: Callable[[CountedSet], dict],
    schema: pa.Schema,
) -> DataFrame:
    """Compute document frequencies across `texts`, then map each document to a row with `build_row`.

    Each block of documents sends its distinct tokens to their buckets for aggregation and receives the
    totals in request order. A token's `holders` fingerprint is a sum of hashed document ids, so it is also additive.
    """
    # Each token needs about eight times as much memory here as in `count_exclusive_tokens`.
    n_buckets = _bucket_count(texts, 8 * total_tokens)

    def pre_aggregate(block: pa.Table) -> pa.Table:
        sets = _shingle_batches(block.to_batches(), width)
        tokens, inverse, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        fingerprints = _sum_by_index(
            inverse,
            np.repeat(_splitmix64(block["doc_id"].to_numpy()), list(map(len, sets))),
        )
        packed = _pack_by_bucket(
            _assign_buckets(tokens, n_buckets),
            tokens=tokens,
            counts=counts,
            holders=fingerprints,
        )
        return pa.table(
            packed.append_column(
                "sender", pa.repeat(block["bucket"][0], packed.num_rows)
            )
        )

    def merge_counts(packed: pa.Table) -> pa.Table:
        _, inverse = np.unique(
            _unpack(packed["tokens"], np.uint64), return_inverse=True
        )
        offsets = lengths_to_offsets(pc.binary_length(packed["tokens"]).to_numpy() // 8)
        totals = {
            name: _pack(
                _sum_by_index(inverse, _unpack(packed[name], np.int64))[inverse],
                offsets,
            )
            for name in ("counts", "holders")
        }
        return pa.table(
            {"bucket": packed["sender"], "sender": packed["bucket"], **totals}
        )

    def build_output(block: pa.Table, totals: pa.Table) -> pa.Table:
        sets = _shingle_batches(block.to_batches(), width)
        totals = totals.sort_by("sender")
        counts = _unpack(totals["counts"], np.int64)
        fingerprints = _unpack(totals["holders"], np.int64)
        _, inverse = np.unique(np.concatenate(sets), return_inverse=True)
        per_doc = zip(
            block["doc_id"].to_pylist(),
            sets,
            np.split(inverse, lengths_to_offsets(list(map(len, sets)))[1:-1]),
        )
        rows = [
            build_row(CountedSet(doc_id, tokens, counts[idx], fingerprints[idx]))
            for doc_id, tokens, idx in per_doc
        ]
        return pa.Table.from_pylist(rows, schema)

    def group_docs() -> GroupedData:
        bucket_expr = f"CAST(pmod(xxhash64(doc_id), {n_buckets}) AS int) AS bucket"
        return _group_by_bucket(
            texts.selectExpr(bucket_expr, "doc_id AS doc_id", "text AS text")
        )

    partials_df = group_docs().applyInArrow(
        pre_aggregate,
        "bucket int, tokens binary, counts binary, holders binary, sender int",
    )
    totals_df = _group_by_bucket(partials_df).applyInArrow(
        merge_counts, "bucket int, sender int, counts binary, holders binary"
    )
    return (
        group_docs()
        .cogroup(_group_by_bucket(totals_df))
        .applyInArrow(build_output, from_arrow_schema(schema))
    )


def _shingle_batches(batches: Iterable[pa.RecordBatch], width: int) -> list[np.ndarray]:
    return [
        tokens
        for batch in slice_text_batches(batches)
        for tokens in shingle_sets(batch["text"], width)
    ]


def _hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    n_shingles = max(0, len(hashes) - width + 1)
    tokens = hashes[:n_shingles]
    for offset in range(1, width):
        tokens = _splitmix64(tokens) + hashes[offset : offset + n_shingles]
    return tokens


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def _find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values that occur exactly once, and the distinct duplicated values."""
    sorted_values = np.sort(values)
    duplicates = _sorted_unique(
        sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    )
    return (
        ~pc.is_in(pa.array(values), pa.array(duplicates)).to_numpy(
            zero_copy_only=False
        ),
        duplicates,
    )


def _sum_by_index(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    totals = np.zeros(indices.max(initial=-1) + 1, values.dtype)
    np.add.at(totals, indices, values)
    return totals


def _bucket_count(rows: DataFrame, total_tokens: int) -> int:
    """Return a multiple of the shuffle partition count large enough for each bucket to fit in memory."""
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    return n_partitions * max(1, -(-total_tokens // (n_partitions * TOKENS_PER_BUCKET)))


def _assign_buckets(tokens: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition tokens into buckets, so sorted tokens are also in bucket order."""
    buckets = (tokens >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    return buckets.astype(np.min_scalar_type(n_buckets))


def _pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per non-empty bucket, with each column's values packed as binary in input order."""
    order = np.argsort(buckets, kind="stable")
    sizes = np.bincount(buckets)
    nonempty_buckets = np.flatnonzero(sizes)
    offsets = lengths_to_offsets(sizes[nonempty_buckets])
    packed = {name: _pack(values[order], offsets) for name, values in columns.items()}
    return pa.record_batch({"bucket": nonempty_buckets.astype(np.int32), **packed})


def _group_by_bucket(df: DataFrame) -> GroupedData:
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "bucket"
    ).groupBy("bucket")


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
