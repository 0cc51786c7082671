"""Test that compaction and redistribution change only a table's physical layout."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fitloom.operators.key_index import IndexedTable
from fitloom.operators.maintenance import audit_placement, compact, redistribute
from fitloom.plans import upkeep
from fitloom.sources.integrity import Constraints
from fitloom.sources.layout import Buckets
from fitloom.sources.tables import load
from tests.support.compare import assert_same_rows, column, fetch
from tests.support.plans import find_shuffles


def bucket_sizes(spark, tables, key, num_buckets):
    return Counter(
        row[0] % num_buckets
        for row in load(spark, tables.dir, "census")
        .selectExpr(f"hash({key})")
        .collect()
    )


def test_compaction_reduces_file_count_and_preserves_bucketing(spark, given, warehouse):
    report = fetch(
        upkeep.table_compaction_job(spark, given.dir, warehouse.root, num_buckets=4)
    )
    assert {row["bucket_no"]: row["num_rows"] for row in report} == bucket_sizes(
        spark, given, "person_id", 4
    )
    assert all(
        row["misplaced"] == 0 and row["num_files"] < row["files_before"]
        for row in report
    )
    assert sum(column(report, "num_files")) == warehouse.num_files("census_loads")
    assert_same_rows(fetch(warehouse.read("census_loads")), given.rows("census"))


def test_redistribution_selects_least_skewed_key(spark, tables, warehouse):
    report = fetch(
        upkeep.redistribution_job(spark, tables.dir, warehouse.root, num_buckets=8)
    )
    for row in report:
        sizes = bucket_sizes(spark, tables, row["key"], 8)
        assert (row["buckets_used"], row["largest_bucket"]) == (
            len(sizes),
            max(sizes.values()),
        )
        assert row["skew"] == pytest.approx(8 * max(sizes.values()) / sizes.total())
    [chosen] = [row for row in report if row["chosen"]]
    assert chosen["skew"] == min(column(report, "skew"))
    assert not find_shuffles(
        warehouse.read("census_placed").groupBy(chosen["key"]).count()
    )
    assert_same_rows(fetch(warehouse.read("census_placed")), tables.rows("census"))


def test_rewrite_preserves_existing_readers_constraints_and_companion_tables(
    spark, warehouse
):
    constraints = Constraints(primary_key="id")
    warehouse.replace(
        "t",
        spark.range(50_000),
        buckets=Buckets("id", 2),
        constraints=constraints,
        notes=spark.range(2),
    )
    assert not compact(warehouse, "t")
    warehouse.append("t", spark.range(-10, 0), notes=spark.range(3))
    snapshot_df = warehouse.read("t")
    assert not compact(warehouse, "t", min_growth=0.5) and compact(warehouse, "t")
    redistribute(warehouse, "t", Buckets("id", 3))
    definition = warehouse.definition("t")
    assert (definition.buckets, definition.constraints) == (
        Buckets("id", 3),
        constraints,
    )
    assert (
        snapshot_df.count() == warehouse.read("t").count() == 50_010
        and warehouse.read("t", "notes").count() == 5
    )


def test_audit_detects_rows_in_wrong_bucket(spark, warehouse):
    warehouse.replace("t", spark.range(100), buckets=Buckets("id", 2))
    sizes = {
        row.bucket_no: row.num_rows for row in audit_placement(warehouse, "t").collect()
    }
    # Simulate a writer that ignores bucketing and writes every key to bucket 0.
    pq.write_table(
        pa.table({"id": range(100)}),
        Path(warehouse.locations("t")[0], "part-stray_00000.c000.parquet"),
    )
    assert {
        row.bucket_no: row.misplaced
        for row in audit_placement(warehouse, "t").collect()
    } == {0: sizes[1], 1: 0}


def test_redistribute_rejects_table_with_key_index(spark, warehouse):
    IndexedTable(warehouse, "t", "id").replace(spark.range(10), 10)
    with pytest.raises(ValueError, match="key index"):
        redistribute(warehouse, "t", Buckets("id", 2))
