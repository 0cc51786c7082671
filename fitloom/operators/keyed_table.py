"""A table with a primary key that accepts batches of insert requests in any order."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from fitloom.operators.key_index import KEYS_PER_FILE, IndexedTable
from fitloom.operators.merging import first_per_key, with_insert_status
from fitloom.runtime import run_concurrently, get_directory_size
from fitloom.sources.warehouse import Warehouse

# Minimum number of data directories before compaction is considered.
_MIN_FOLDERS_TO_MERGE = 16


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the request with the lowest `order` for each new `key`, regardless of arrival order.

    The base rows are immutable and stored separately. Batches are append-only: each accepted request
    records the request it supersedes, if any. Appended batches are compacted once their size reaches
    that of the previously compacted data, so compaction writes about twice the inserted volume in
    total. A log of sequence numbers and keys is used to report each request's status.

    Base and accepted rows are indexed by key, so a batch reads only the files that may contain its keys,
    regardless of how those keys are distributed.
    """

    warehouse: Warehouse
    name: str
    key: str
    order: str
    keys_per_file: int = KEYS_PER_FILE

    def start_from(self, rows: DataFrame) -> None:
        """Create the base table from `rows` if it does not exist. The keys must be unique."""
        if not self.warehouse.exists(self._start):
            self._indexed(self._start).replace(rows, rows.count())

    def insert(self, requests: DataFrame) -> None:
        """Atomically merge requests into the table. Replaying a request is idempotent."""
        run_concurrently(
            self.warehouse.spark,
            [partial(self._admit, requests), partial(self._record, requests)],
        )
        for table in (self._admitted, self._log):
            self.warehouse.drop_superseded(table)

    def rows(self) -> DataFrame:
        """Return the current table contents, which never include null or duplicate keys."""
        base_rows = self.warehouse.read(self._start)
        return base_rows.union(
            self._standing(self._requests(self._admitted)).select(*base_rows.columns)
        )

    def outcomes(self) -> DataFrame:
        """Return one row per logged request, with its order, key and current `status`."""
        requests = self._requests(self._log).select(self.order, self.key).distinct()
        return with_insert_status(
            requests,
            self._standing(self._requests(self._admitted)),
            self.key,
            self.order,
        )

    def _admit(self, requests: DataFrame) -> None:
        key = self.key
        accepted_table = self._indexed(self._admitted)
        is_first_batch = not self.warehouse.exists(self._admitted)
        base_keys = self._indexed(self._start).fetch(requests).select(key)
        existing = (
            self._requests(self._admitted)
            if is_first_batch
            else accepted_table.fetch(requests)
        )
        min_orders = existing.groupBy(key).agg(F.min(self.order).alias("_displaces"))
        candidates = (
            first_per_key(requests, key, self.order)
            .join(base_keys, key, "anti")
            .join(min_orders, key, "left")
        )
        accepted = candidates.filter(
            isnull("_displaces") | (col(self.order) < col("_displaces"))
        )
        (accepted_table.replace if is_first_batch else accepted_table.append)(accepted)
        if self._is_due_for_merging(self._admitted):
            accepted_table.replace(self._standing(self.warehouse.read(self._admitted)))

    def _record(self, requests: DataFrame) -> None:
        warehouse = self.warehouse
        write_fn = (
            warehouse.append if warehouse.exists(self._log) else warehouse.replace
        )
        write_fn(self._log, requests.select(self.order, self.key))
        if self._is_due_for_merging(self._log):
            warehouse.replace(self._log, warehouse.read(self._log))

    def _standing(self, accepted: DataFrame) -> DataFrame:
        """Return the accepted requests that have not been superseded."""
        superseded = accepted.select(
            self.key, col("_displaces").alias(self.order)
        ).dropna()
        return accepted.join(superseded, [self.key, self.order], "anti").select(
            *accepted.columns
        )

    def _is_due_for_merging(self, table: str) -> bool:
        paths = self.warehouse.locations(table)
        if len(paths) < _MIN_FOLDERS_TO_MERGE:
            return False
        compacted_size, *appended_sizes = (
            get_directory_size(self.warehouse.spark, path) for path in paths
        )
        return sum(appended_sizes) >= compacted_size

    def _indexed(self, table: str) -> IndexedTable:
        return IndexedTable(self.warehouse, table, self.key, self.keys_per_file)

    def _requests(self, table: str) -> DataFrame:
        """Read a table of requests, or return an empty DataFrame if no batch has been written yet."""
        if self.warehouse.exists(table):
            return self.warehouse.read(table)
        order_columns = dict.fromkeys([self.order, "_displaces"], expr("0L"))
        return (
            self.warehouse.read(self._start).filter("false").withColumns(order_columns)
        )

    @property
    def _start(self) -> str:
        return f"{self.name}_start"

    @property
    def _admitted(self) -> str:
        return f"{self.name}_admitted"

    @property
    def _log(self) -> str:
        return f"{self.name}_requests"
