import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from fitloom.operators import key_index
from fitloom.operators.key_index import IndexedTable
from fitloom.operators.keyed_table import KeyedTable
from fitloom.plans.shared_tables import indexed_text_lookup
from fitloom.plans.sql import load_sql
from fitloom.runtime import create_local_dataframe
from fitloom.sources.schemas import SCHEMAS
from fitloom.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, fetch
from tests.support.plans import count_scanned_rows


def make_even_id_rows(spark, start, stop):
    return spark.range(start, stop, 2).selectExpr("id", "concat('text ', id) AS words")


def read_ids_by_file(warehouse, name):
    files = (
        file
        for folder in warehouse.locations(name)
        for file in Path(folder).glob("*.parquet")
    )
    return {file: set(pq.read_table(file)["id"].to_pylist()) for file in files}


def corrupt_files(files):
    """Overwrite files with zeros so that any query that reads them fails."""
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))


def test_lookup_skips_files_without_matching_keys(spark, warehouse):
    IndexedTable(warehouse, "t", "id", keys_per_file=1_000).replace(
        make_even_id_rows(spark, 0, 60_000)
    )
    table = IndexedTable(
        Warehouse(spark, warehouse.root), "t", "id", keys_per_file=1_000
    )
    table.append(make_even_id_rows(spark, -8_000, 0))
    existing_ids = {-4_000, 10, 31_000, 59_998}
    lookup_ids = [
        *existing_ids,
        *existing_ids,
        None,
        *random.Random(0).sample(range(-9_999, 70_000, 2), 5_000),
    ]
    keys_df = create_local_dataframe(spark, zip(lookup_ids), "id int")
    ids_by_file = read_ids_by_file(warehouse, "t")

    assert len(ids_by_file) == 36 and table.files_for(keys_df) == sorted(
        file.name for file in ids_by_file if ids_by_file[file] & existing_ids
    )
    corrupt_files(file for file in ids_by_file if not ids_by_file[file] & existing_ids)
    assert sorted(table.fetch(keys_df).collect()) == [
        (key, f"text {key}") for key in sorted(existing_ids)
    ]


def test_reads_only_requested_bloom_filters(spark, warehouse):
    IndexedTable(warehouse, "t", "id", keys_per_file=100).replace(
        make_even_id_rows(spark, 0, 6_000), num_rows=3_000
    )
    filters_df = key_index._read_bloom_filters(
        warehouse.read("t", key_index.INDEX_NAME), range(32, 64, 3)
    )
    assert len(filters_df.collect()) == count_scanned_rows(filters_df) == 11


def test_batch_insert_skips_files_without_matching_ids(spark, warehouse):
    table = KeyedTable(
        warehouse, "texts", key="id", order="insert_no", keys_per_file=500
    )
    table.start_from(make_even_id_rows(spark, 0, 16_000))
    table.insert(
        make_even_id_rows(spark, 1, 8_000).selectExpr("100 + id AS insert_no", "*")
    )
    ids_by_file = read_ids_by_file(warehouse, "texts_start") | read_ids_by_file(
        warehouse, "texts_admitted"
    )
    unrelated_files = {
        file: file.read_bytes()
        for file in ids_by_file
        if not ids_by_file[file] & {0, 7_999, 15_998, 5}
    }
    assert len(unrelated_files) >= len(ids_by_file) - 4 >= 20

    corrupt_files(unrelated_files)
    requests = [
        (1, 0),
        (2, 7_999),
        (3, 15_998),
        (4, 15_999),
        (5, -(2**63)),
        (6, None),
        (10**6, 5),
    ]
    table.insert(
        create_local_dataframe(
            spark, [(*request, "new") for request in requests], SCHEMAS["text_inserts"]
        )
    )
    for file, content in unrelated_files.items():
        file.write_bytes(content)
    statuses = dict(table.outcomes().select("insert_no", "status").collect())
    expected = [
        "exists",
        "inserted",
        "exists",
        "inserted",
        "inserted",
        "null_id",
        "duplicate",
    ]
    assert [statuses[insert_no] for insert_no, _ in requests] == expected and statuses[
        8_099
    ] == "duplicate"


def test_lookup_job_matches_sql_with_many_small_files(spark, given):
    actual = fetch(indexed_text_lookup(spark, given.dir, keys_per_file=40))
    assert_same_rows(actual, given.sql(load_sql("requested_passages")))


def test_handles_string_keys_empty_writes_and_failed_append(spark, warehouse):
    table = IndexedTable(warehouse, "t", "name")
    names_df = create_local_dataframe(spark, [("",), ("é",), (None,)], "name string")
    table.replace(names_df.filter("false"))
    assert table.fetch(names_df).collect() == []
    table.append(names_df)
    table.append(names_df.filter("false"))
    with pytest.raises(PySparkException, match="broken"):
        table.append(
            spark.range(9).selectExpr("if(id = 8, raise_error('broken'), 'é')"),
            num_rows=9,
        )
    assert (
        sorted(table.fetch(names_df).collect()) == [("",), ("é",)]
        and table.files_for(names_df.filter("false")) == []
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    inserted_hashes, *absent_batches = np.random.default_rng(0).integers(
        -(2**63), 2**63, (101, 50_000)
    )
    bits = key_index._build_bloom_filter(
        pa.table({"file": ["f"] * len(inserted_hashes), "hash": inserted_hashes})
    )["bits"][0].as_py()
    assert all(
        key_index._might_contain_any(bits, inserted_hashes[i : i + 1])
        for i in range(0, len(inserted_hashes), 97)
    )
    assert (
        sum(key_index._might_contain_any(bits, hashes) for hashes in absent_batches)
        <= 4
    )
