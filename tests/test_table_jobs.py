"""Tests for the returned and persisted output of the table packing, layout and loading jobs."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fitloom.plans import loading
from fitloom.plans import tables as jobs
from fitloom.plans.sql import load_sql
from tests.support.brute_force import nulls_last_key
from tests.support.compare import (
    assert_full_chunks,
    assert_same_rows,
    column,
    fetch,
    grouped,
    pick,
    unpack_chunks,
)
from tests.support.plans import find_shuffles
from tests.support.tables import Tables


def test_preview_returns_ten_source_rows(spark, tables):
    preview_counts = Counter(
        tuple(row.values()) for row in fetch(jobs.preview_rows(spark, tables.dir))
    )
    assert preview_counts.total() == 10 and preview_counts <= Counter(
        tuple(row.values()) for row in tables.rows("census")
    )


def test_sorted_export_orders_both_files_and_returned_rows(
    spark, tables, warehouse, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    returned_rows = fetch(jobs.sorted_export(spark, tables.dir, warehouse.root))
    [output_dir] = warehouse.locations("census_sorted")
    files = sorted(Path(output_dir).glob("*.parquet"))
    assert len(files) > 1
    for rows in (
        returned_rows,
        [row for file in files for row in pq.read_table(file).to_pylist()],
    ):
        keys = [nulls_last_key(row["district_id"], row["person_id"]) for row in rows]
        assert keys == sorted(keys) and len(keys) == len(tables.rows("census"))


def test_each_district_is_stored_in_one_bucket(spark, tables, warehouse):
    actual = fetch(jobs.write_by_key(spark, tables.dir, warehouse.root))
    expected = tables.sql(
        "SELECT district_id, count(*) AS num_rows, sum(earns) AS earns_sum FROM census GROUP BY 1"
    )
    assert_same_rows(pick(actual, "district_id", "num_rows", "earns_sum"), expected)
    bucket_counts = Counter(column(actual, "bucket_no"))
    assert (
        set(bucket_counts) <= set(range(32))
        and max(bucket_counts.values()) <= len(actual) / 16 + 20
    )
    assert_same_rows(
        fetch(warehouse.read("census_by_district").drop("bucket_no")),
        tables.rows("census"),
    )


def test_write_evenly_balances_rows_across_slices(spark, tables, warehouse):
    actual = fetch(jobs.write_evenly(spark, tables.dir, warehouse.root))
    census = tables.rows("census")
    sizes = column(actual, "num_rows")
    assert sorted(column(actual, "slice_no")) == list(range(32))
    assert sum(sizes) == len(census) and max(sizes) - min(sizes) <= 1
    assert sum(column(actual, "earns_sum")) == sum(row["earns"] or 0 for row in census)
    assert_same_rows(fetch(warehouse.read("census_sliced").drop("slice_no")), census)


def test_pack_columns_round_trip(spark, tables):
    chunks = fetch(jobs.pack_columns(spark, tables.dir))
    houses = tables.rows("houses")
    assert_full_chunks(chunks, len(houses))
    assert_same_rows(
        unpack_chunks(chunks, jobs.HOUSE_MEASURES),
        pick(houses, *jobs.HOUSE_MEASURES),
        0,
    )


def test_pack_by_district_round_trip(spark, tables):
    chunks = fetch(jobs.pack_by_district(spark, tables.dir))
    census = tables.rows("census")
    sizes = Counter(column(census, "district_id"))
    for district, district_chunks in grouped(chunks, "district_id").items():
        assert_full_chunks(district_chunks, sizes[district])
    answer_cols = jobs.CENSUS_ANSWER_COLUMNS
    assert_same_rows(
        unpack_chunks(chunks, answer_cols, ["district_id"]),
        pick(census, "district_id", *answer_cols),
    )


@pytest.mark.parametrize("num_copies", [0, 2, 17_100])
def test_pack_by_district_uses_one_shuffle_and_preserves_nulls_and_duplicates(
    spark, tmp_path, num_copies
):
    rows = [
        {"earns": 10, "married": 1},
        {"hours": 40, "bachelor": 0},
        {},
        {"district_id": 4, "earns": 30},
    ]
    tables = Tables.write(tmp_path, census=rows * num_copies)
    packed_df = jobs.pack_by_district(spark, tables.dir)
    answer_cols = jobs.CENSUS_ANSWER_COLUMNS
    assert len(find_shuffles(packed_df)) == 1
    assert packed_df.columns == ["district_id", "chunk_no", "num_rows", *answer_cols]

    chunks = fetch(packed_df)
    census = tables.rows("census")
    assert_full_chunks(grouped(chunks, "district_id")[None], 3 * num_copies)
    assert_full_chunks(grouped(chunks, "district_id")[4], num_copies)
    assert_same_rows(
        unpack_chunks(chunks, answer_cols, ["district_id"]),
        pick(census, "district_id", *answer_cols),
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (loading.houses_load_job, "houses"),
        (loading.patients_load_job, "patients"),
        (loading.arrays_load_job, "array_pairs"),
    ],
)
def test_each_line_is_loaded_or_quarantined_exactly_once_after_rerun(
    spark, awkward, warehouse, job, table
):
    job(spark, awkward.dir, warehouse.root)
    lines = fetch(job(spark, awkward.dir, warehouse.root))
    outcomes = grouped(
        lines, lambda line: line.get("accepted", line.get("status") == "loaded")
    )
    loaded_df = warehouse.read(f"{table}_loaded")
    assert loaded_df.columns == list(awkward.rows(table)[0])
    assert_same_rows(fetch(loaded_df), pick(outcomes[True], *loaded_df.columns))

    raw_text_by_id = {
        line["line_id"]: line["row_text"] for line in awkward.rows("value_rows")
    }
    quarantine = fetch(warehouse.read(f"{table}_loaded", "quarantine"))
    assert sorted(column(quarantine, "line_id")) == sorted(
        column(outcomes[False], "line_id")
    )
    assert all(
        line["reason"] and line["row_text"] == raw_text_by_id[line["line_id"]]
        for line in quarantine
    )


def test_rejected_inserts_are_quarantined_with_violated_constraint(
    spark, awkward, warehouse
):
    for _rerun in range(2):
        merged_df = loading.text_insert_job(spark, awkward.dir, warehouse.root)
    assert_same_rows(fetch(merged_df), awkward.sql(load_sql("merged_texts")))
    expected = [
        {
            "insert_no": row["insert_no"],
            "broken_constraint": "NOT NULL" if row["id"] is None else "PRIMARY KEY",
        }
        for row in awkward.sql(load_sql("insert_outcomes"))
        if row["status"] != "inserted"
    ]
    quarantine_df = warehouse.read("texts_merged", "quarantine")
    assert_same_rows(
        fetch(quarantine_df.select("insert_no", "broken_constraint")), expected
    )


def test_insert_job_rerun_starts_from_current_source_table(spark, warehouse, tmp_path):
    initial_tables = Tables.write(
        tmp_path / "first", texts=[(1, "old")], text_inserts=[(5, 2, "merged")]
    )
    loading.text_insert_job(spark, initial_tables.dir, warehouse.root)
    texts = [(1, "old"), (2, "merged"), (3, "new")]
    inserts = [(4, 2, "rival"), (6, 3, "taken"), (7, 4, "free")]
    updated_tables = Tables.write(
        tmp_path / "second", texts=texts, text_inserts=inserts
    )
    merged_df = loading.text_insert_job(spark, updated_tables.dir, warehouse.root)
    assert (
        sorted(merged_df.collect())
        == sorted(warehouse.read("texts_merged").collect())
        == [*texts, (4, "free")]
    )


def test_sorted_export_result_reuses_shuffle_output(spark, awkward, tmp_path):
    rows = awkward.rows("census")
    landing = Tables(tmp_path)
    for part in range(3):
        landing.deliver("census", rows[part::3])
    result_df = jobs.sorted_export(spark, landing.dir)
    for file in (tmp_path / "census.parquet").iterdir():
        file.write_bytes(b"")
    actual = fetch(result_df)
    keys = [nulls_last_key(row["district_id"], row["person_id"]) for row in actual]
    assert keys == sorted(keys)
    assert_same_rows(actual, rows)
