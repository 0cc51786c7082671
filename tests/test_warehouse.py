from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from fitloom.runtime import ScratchSpace, create_local_dataframe, create_scratch_dir
from fitloom.sources.layout import get_bucket_id, save_bucketed
from fitloom.sources.schemas import SCHEMAS
from fitloom.sources.tables import SchemaMismatch, load, read_table
from fitloom.sources.warehouse import MissingTable, Warehouse


def values(df):
    return sorted(row[0] for row in df.collect())


def make_frame_failing_on_last_row(spark):
    return spark.range(0, 100, 1, 4).selectExpr(
        "if(id = 99, raise_error('broken'), id) AS id"
    )


def test_failed_replace_preserves_table_and_companion(spark, warehouse):
    warehouse.replace("t", spark.range(2), notes=spark.range(1))
    for df, notes_df in [
        (make_frame_failing_on_last_row(spark), spark.range(5)),
        (spark.range(5), make_frame_failing_on_last_row(spark)),
    ]:
        with pytest.raises(PySparkException, match="broken"):
            warehouse.replace("t", df, notes=notes_df)
    reader = Warehouse(spark, warehouse.root)
    assert values(reader.read("t")) == [0, 1] and values(reader.read("t", "notes")) == [
        0
    ]


def test_replace_supports_self_referencing_query(spark, warehouse):
    original_df = warehouse.replace("t", spark.range(3))
    assert values(
        warehouse.replace("t", original_df.selectExpr("id * 10 AS tens"))
    ) == [0, 10, 20]
    assert values(original_df) == [0, 1, 2]


def test_append_matches_columns_by_position_and_is_atomic(spark, warehouse):
    warehouse.replace(
        "t", create_local_dataframe(spark, [(1, 2)], "x bigint, y bigint")
    )
    warehouse.append("t", create_local_dataframe(spark, [(3, None)], "y int, x int"))
    with pytest.raises(SchemaMismatch):
        warehouse.append("t", spark.range(1))
    with pytest.raises(PySparkException, match="broken"):
        warehouse.append(
            "t", make_frame_failing_on_last_row(spark).selectExpr("id", "0")
        )
    assert sorted(
        Warehouse(spark, warehouse.root).read("t").select("x", "y").collect()
    ) == [(1, 2), (3, None)]
    with pytest.raises(MissingTable):
        warehouse.append("absent", spark.range(1))


def test_drop_superseded_removes_only_own_stale_versions(spark, warehouse):
    other_writer_df = Warehouse(spark, warehouse.root).replace("t", spark.range(1))
    *_, previous_df, current_df = [
        warehouse.replace("t", spark.range(num_rows)) for num_rows in (2, 3, 4)
    ]
    warehouse.drop_superseded("t")
    assert len(list(Path(warehouse.root, "t").iterdir())) == 3
    assert [df.count() for df in (other_writer_df, previous_df, current_df)] == [
        1,
        3,
        4,
    ]


def test_scratch_dir_is_under_checkpoint_dir(spark):
    scratch_dir = create_scratch_dir(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(checkpoint_dir) and scratch_dir != create_scratch_dir(
        spark
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(fake_spark)


@pytest.mark.parametrize(
    "schema", ["x int", "x int, y bigint", "y int, x int", "x int, y int, z int"]
)
def test_read_table_rejects_schema_mismatch(spark, awkward, schema):
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{awkward.dir}/xy_pairs.parquet", schema)


def test_bucketed_table_is_read_from_catalog_and_grouped_without_shuffle(
    spark, awkward, tmp_path
):
    spark.sql(f"CREATE DATABASE placed LOCATION '{tmp_path}'")
    save_bucketed(
        load(spark, awkward.dir, "census"),
        "placed.census",
        str(tmp_path / "census"),
        "district_id",
        4,
    )
    census_df = read_table(spark, "catalog:placed.census", SCHEMAS["census"])
    assert load(spark, "catalog:placed", "census").count() == len(
        awkward.rows("census")
    )
    assert (
        "Exchange"
        not in census_df.groupBy("district_id")
        .count()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    for bucket_id, file_name in (
        census_df.select(get_bucket_id("district_id", 4), "_metadata.file_name")
        .distinct()
        .collect()
    ):
        assert f"_{bucket_id:05d}." in file_name


def test_scratch_space_cleans_up_on_exit_and_leaves_checkpoint_dir_unchanged(spark):
    original_checkpoint_dir = spark.sparkContext.getCheckpointDir()
    with ScratchSpace(spark) as scratch:
        [file_uri] = scratch.stage(spark.range(3, numPartitions=1)).inputFiles()
        assert Path(urlparse(file_uri).path).exists()
    assert (
        not Path(urlparse(file_uri).path).exists()
        and spark.sparkContext.getCheckpointDir() == original_checkpoint_dir
    )
