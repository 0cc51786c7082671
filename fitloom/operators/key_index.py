"""A table with a Bloom filter index for batched key lookups without a full scan.

Every write hash-partitions its rows into files by key and commits one Bloom filter per file
atomically with the data. The hash narrows a key down to one candidate file per write, and that
file's filter rules out nearly all absent keys. A lookup therefore reads only the filters for its
keys' partitions, and then only the files that may contain a match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    isnotnull,
    lit,
    xxhash64,
)

from fitloom.functions.sql_text import string_sql
from fitloom.runtime import ScratchSpace
from fitloom.sources.catalog import ROWS
from fitloom.sources.layout import get_bucket_id
from fitloom.sources.warehouse import Warehouse

INDEX_NAME = "key_index"
KEYS_PER_FILE = 500_000

# Gives a false positive rate of about one in five million. The rate must be far lower than usual because
# each filter is probed with many keys per batch, and a single false positive causes the file to be read.
_BITS_PER_KEY, _NUM_PROBES = 32, 22
# Write each filter as its own row group, so Parquet can skip it unless its slot is requested.
_INDEX_FILE_OPTIONS = {
    "parquet.block.row.count.limit": 1,
    "parquet.bloom.filter.enabled#slot": True,
    "parquet.bloom.filter.expected.ndv#slot": 1,
}


@dataclass(frozen=True)
class IndexedTable:
    """Table `name`, indexed on `key`. Assumes few rows per key. Null keys never match."""

    warehouse: Warehouse
    name: str
    key: str
    keys_per_file: int = KEYS_PER_FILE

    def replace(self, rows: DataFrame, num_rows: int | None = None) -> None:
        """Create or replace the table and its index. Passing `num_rows` avoids staging the rows to count them."""
        self._write(self.warehouse.replace, rows, num_rows)

    def append(self, rows: DataFrame, num_rows: int | None = None) -> None:
        """Atomically append rows and their index entries, without rewriting existing data."""
        schema = self.warehouse.definition(self.name).schemas[ROWS]
        self._write(
            self.warehouse.append, rows.toDF(*schema.names).to(schema), num_rows
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in the `key` column of `keys`."""
        files_sql = ", ".join(map(string_sql, self.files_for(keys))) or "NULL"
        # Spark uses a file name predicate to prune the file listing before opening any files.
        candidates = self.warehouse.read(self.name).filter(
            f"_metadata.file_name IN ({files_sql})"
        )
        return candidates.join(
            keys.select(self.key).distinct(), self.key, "semi"
        ).select(*candidates.columns)

    def files_for(self, keys: DataFrame) -> list[str]:
        """Return the names of the files that may contain any of the keys, with no false negatives.

        Filters are probed on the executors. Only slot IDs and file names are collected to the driver.
        """
        index = self.warehouse.read(self.name, INDEX_NAME)
        key_type = self.warehouse.definition(self.name).schemas[ROWS][self.key].dataType
        key = col(self.key).try_cast(key_type)
        slots = [
            _index_slot(key, num_cells)
            for [num_cells] in index.select("num_cells").distinct().collect()
        ]
        if not slots:
            return []
        slot = explode(array(*slots)).alias("slot")
        key_hash = xxhash64(key).alias("hash")
        probes = keys.filter(key.isNotNull()).select(slot, key_hash)

        bloom_filters = _read_bloom_filters(
            index, [slot for [slot] in probes.select("slot").distinct().collect()]
        )
        filters_and_probes = bloom_filters.unionByName(
            probes.distinct(), allowMissingColumns=True
        )
        sorted_by_slot = filters_and_probes.repartition("slot").sortWithinPartitions(
            "slot", asc_nulls_last("file")
        )
        return sorted(
            file
            for [file] in sorted_by_slot.mapInArrow(
                _find_candidate_files, "file string"
            ).collect()
        )

    def _write(
        self, write_fn: Callable[..., object], rows: DataFrame, num_rows: int | None
    ) -> None:
        with ScratchSpace(self.warehouse.spark) as scratch:
            if num_rows is None:
                rows = scratch.stage(rows)
                num_rows = rows.count()
            # Round up to a power of two to limit the number of distinct partition counts across writes.
            num_cells = 2 ** math.ceil(math.log2(max(1, num_rows / self.keys_per_file)))
            partitioned = rows.repartition(num_cells, self.key).sortWithinPartitions(
                self.key
            )
            companions = {INDEX_NAME: partial(self._index_of, num_cells=num_cells)}
            write_fn(
                self.name,
                partitioned,
                companion_options=_INDEX_FILE_OPTIONS,
                **companions,
            )

    def _index_of(self, written_rows: DataFrame, num_cells: int) -> DataFrame:
        keys = written_rows.filter(isnotnull(self.key)).select(
            lit(num_cells).alias("num_cells"),
            _index_slot(self.key, num_cells).alias("slot"),
            col("_metadata.file_name").alias("file"),
            xxhash64(self.key).alias("hash"),
        )
        keys_by_file = keys.groupBy("slot", "file")
        return keys_by_file.applyInArrow(
            _build_bloom_filter, "num_cells int, slot bigint, file string, bits binary"
        )


def _index_slot(key: Column | str, num_cells: int) -> Column:
    """Encode a key's hash partition and the partition count, a power of two, as a single slot ID."""
    return get_bucket_id(key, num_cells).cast("bigint") + num_cells


def _read_bloom_filters(index: DataFrame, slots: Iterable[int]) -> DataFrame:
    slots_sql = ", ".join(f"{slot}L" for slot in slots) or "NULL"
    return index.filter(f"slot IN ({slots_sql})").select("slot", "file", "bits")


def _build_bloom_filter(keys: pa.Table) -> pa.Table:
    bits = np.zeros(_BITS_PER_KEY * max(len(keys), 1_024), bool)
    for probe in range(_NUM_PROBES):
        bits[_bit_positions(keys["hash"].to_numpy(), probe, len(bits))] = True
    return (
        keys[:1]
        .drop_columns("hash")
        .append_column("bits", [[np.packbits(bits, bitorder="little").tobytes()]])
    )


def _find_candidate_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the files whose Bloom filter matches at least one key.

    Rows must be sorted by slot, with each slot's filters before its keys. A filter is skipped after its first match.
    """
    current_slot, pending_filters = None, {}
    for batch in filter(len, batches):
        slots = batch["slot"].to_numpy()
        matched_files = []
        offsets = np.r_[0, np.flatnonzero(np.diff(slots)) + 1]
        for offset, length in zip(offsets, np.diff(offsets, append=len(slots))):
            group = batch.slice(offset, length)
            if slots[offset] != current_slot:
                current_slot, pending_filters = slots[offset], {}
            pending_filters.update(
                zip(
                    group["file"].drop_null().to_pylist(),
                    group["bits"].drop_null().to_pylist(),
                )
            )
            hashes = group["hash"].drop_null().to_numpy()
            for file in [
                file
                for file, bits in pending_filters.items()
                if _might_contain_any(bits, hashes)
            ]:
                matched_files.append(file)
                del pending_filters[file]
        yield pa.record_batch({"file": pa.array(matched_files, pa.string())})


def _might_contain_any(bloom_filter: bytes, hashes: np.ndarray) -> bool:
    bits = np.frombuffer(bloom_filter, np.uint8)
    for probe in range(_NUM_PROBES):
        positions = _bit_positions(hashes, probe, 8 * len(bits))
        hashes = hashes[bits[positions >> 3] >> (positions & 7) & 1 == 1]
    return len(hashes) > 0


def _bit_positions(hashes: np.ndarray, probe: int, num_bits: int) -> np.ndarray:
    """Map hashes to bit positions by multiply-shift hashing, with a different odd multiplier per probe."""
    multiplier = np.uint64(pow(0x9E3779B97F4A7C15, probe + 1, 2**64))
    return (
        (hashes.view(np.uint64) * multiplier >> 32) * np.uint64(num_bits) >> 32
    ).view(np.int64)
