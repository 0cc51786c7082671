from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from fitloom.operators import numbering
from fitloom.operators.numbering import (
    SPLIT_COLUMN,
    number_any,
    number_stored,
    number_within_groups,
)
from fitloom.operators.packing import pack, pack_in_stored_order, unnest
from fitloom.runtime import create_local_dataframe, stage
from fitloom.sources.layout import repartition_by_bucket, sort_rows
from tests.support.compare import (
    assert_full_chunks,
    assert_same_rows,
    column,
    fetch,
    grouped,
    unpack_chunks,
)
from tests.support.plans import find_shuffles


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 6,000 rows staged in 40 files, half of which are duplicates of one row."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 5 WHEN id % 7 = 0 THEN NULL ELSE id % 301 END AS key"
    )
    return stage(
        spark.range(0, 6_000, 1, 40).selectExpr(
            key_expr, "if(id % 2 = 0, NULL, id) AS value"
        )
    )


def partition_sizes(df):
    return Counter(
        column(fetch(df.select(spark_partition_id().alias("task"), "*")), "task")
    )


@pytest.mark.parametrize("max_broadcast_files", [0, 100])
def test_number_stored_is_stable_across_file_splits(
    skewed, configure, monkeypatch, max_broadcast_files
):
    monkeypatch.setattr(numbering, "_MAX_BROADCAST_FILES", max_broadcast_files)
    numbered = number_stored(skewed)
    baseline = fetch(numbered.rows)
    assert numbered.size == 6_000 and sorted(column(baseline, "rownum")) == list(
        range(1, 6_001)
    )
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    assert_same_rows(fetch(number_stored(skewed).rows), baseline)


def test_number_stored_rejects_filtered_table(skewed):
    with pytest.raises(ValueError, match="number_any"):
        number_stored(skewed.filter("key != 5"))


def test_ordered_row_numbers_are_consecutive_with_hot_key(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_rows = fetch(number_any(skewed, ["key"]).rows.orderBy("rownum"))
    assert column(numbered_rows, "rownum") == list(range(1, 6_001))
    assert column(numbered_rows, "key") == sorted(
        column(fetch(skewed), "key"), key=lambda key: (key is None, key)
    )
    assert max(partition_sizes(sort_rows(skewed, ["key", "value"])).values()) < 1_500


def test_hot_bucket_is_split_across_partitions(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    repartitioned_df = repartition_by_bucket(skewed, "key", 4).select(
        "key", spark_partition_id().alias("task")
    )
    assert len({row["task"] for row in fetch(repartitioned_df) if row["key"] == 5}) > 1


@pytest.mark.parametrize("piece_rows", [64, 10_000])
def test_split_groups_are_numbered_consecutively_and_round_trip_through_packing(
    skewed, piece_rows
):
    numbered_df = number_within_groups(skewed, ["key"], piece_rows)
    for rows in grouped(fetch(numbered_df), "key").values():
        assert sorted(column(rows, "rownum")) == list(range(1, len(rows) + 1))
    packed_df = pack(numbered_df, ["value"], by=["key"], chunk_rows=7)
    assert_same_rows(fetch(unnest(packed_df, ["value"], keep=["key"])), fetch(skewed))


@pytest.mark.parametrize(
    "piece_rows, chunk_rows, max_cells",
    [(64, 7, 1_000), (64, 7, 1), (3, 100, 1_000), (10_000, 7, 1_000)],
)
def test_chunk_aligned_splits_are_packed_in_one_shuffle(
    skewed, monkeypatch, piece_rows, chunk_rows, max_cells
):
    monkeypatch.setattr(numbering, "_MAX_CELLS", max_cells)
    numbered_df = number_within_groups(skewed, ["key"], piece_rows, chunk_rows)
    packed_df = pack(
        numbered_df, ["value"], by=["key", SPLIT_COLUMN], chunk_rows=chunk_rows
    )
    assert len(find_shuffles(packed_df)) == 1
    chunks, rows = fetch(packed_df), fetch(skewed)
    group_sizes = Counter(column(rows, "key"))
    for key, group_chunks in grouped(chunks, "key").items():
        assert_full_chunks(group_chunks, group_sizes[key], chunk_rows)
    assert_same_rows(unpack_chunks(chunks, ["value"], ["key"]), rows)


def test_skewed_group_numbering_is_distributed_and_deterministic(
    skewed, configure, monkeypatch
):
    monkeypatch.setattr(numbering, "_MAX_TASK_ROWS", 300)
    baseline = fetch(number_within_groups(skewed, ["key"], 64, 8))
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.shuffle.partitions": "1",
        }
    )
    numbered_df = number_within_groups(skewed, ["key"], 64, 8)
    assert_same_rows(fetch(numbered_df), baseline)
    assert max(partition_sizes(numbered_df).values()) < 1_000


def test_partition_size_stays_bounded_for_large_table(spark, configure):
    df = stage(spark.range(1_200_000).selectExpr("nullif(id % 1000, 0) AS key"))
    configure({"spark.sql.shuffle.partitions": "1"})
    sizes = partition_sizes(number_within_groups(df, ["key"])).values()
    assert sum(sizes) == 1_200_000 and max(sizes) <= 500_000


def test_ordered_pack_sorts_by_row_number(spark):
    df = create_local_dataframe(
        spark,
        [(3, "c"), (1, None), (5, "e"), (2, "b"), (4, "d")],
        "rownum bigint, v string",
    )
    packed_df = pack(df, ["v"], chunk_rows=3, ordered=True)
    assert sorted(packed_df.collect()) == [(0, 3, [None, "b", "c"]), (1, 2, ["d", "e"])]


def test_unnest_drops_row_with_null_array_unless_padded(spark):
    df = create_local_dataframe(
        spark, [([1, 2], None)], "a array<int>, b array<string>"
    )
    assert unnest(df, ["a", "b"]).collect() == []
    assert unnest(df, ["a", "b"], pad_null_arrays=True).collect() == [
        (1, None),
        (2, None),
    ]


def test_pack_in_stored_order_shuffles_only_chunks_at_file_boundaries(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    spark.range(0, 1_003, 1, 3).selectExpr(
        "id", "nullif(id % 5, 0) AS value"
    ).write.parquet(str(tmp_path / "rows"))
    packed_df = pack_in_stored_order(
        number_stored(spark.read.parquet(str(tmp_path / "rows"))).rows,
        ["id", "value"],
        10,
    )
    chunks = fetch(packed_df)
    assert_full_chunks(chunks, 1_003, 10)
    expected = [
        {"chunk_no": i // 10, "id": i, "value": i % 5 or None} for i in range(1_003)
    ]
    assert_same_rows(unpack_chunks(chunks, ["id", "value"], ["chunk_no"]), expected)

    node = packed_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().last()
    assert node.metrics().apply("shuffleRecordsWritten").value() <= 5
