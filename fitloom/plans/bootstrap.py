"""Bootstrap sampling of the keyless x-y pairs: single or multiple samples, in long or packed format."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.formula import Formula
from fitloom.operators.linear import fit_linear
from fitloom.operators.numbering import NumberedRows, number_stored
from fitloom.operators.packing import PACKED_FILE_OPTIONS, pack
from fitloom.operators.resampling import (
    Bags,
    draw_bags,
    draw_indices,
    draw_packed_bags,
    sample_rows,
    take_rows,
)
from fitloom.runtime import run_concurrently
from fitloom.sources.tables import load, series
from fitloom.sources.warehouse import Warehouse

LINE_FORMULA = Formula("y", ("x",))
PACKED_BAGS_TABLE = "multiple_bags"
NUM_SMALL_BAGS = 500
SMALL_BAG_SIZE = 750

_SAMPLE_COLUMNS = ("rownum", "x", "y")


def store_packed_bags(
    pairs: NumberedRows,
    warehouse: Warehouse,
    num_bags: int = NUM_SMALL_BAGS,
    bag_size: int = SMALL_BAG_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Overwrite the sampled indices table and the bag table, which has one row of aligned arrays per bag."""
    sampled_indices = draw_indices(
        warehouse.spark, pairs.size, num_bags, bag_size, seed
    )
    indices = warehouse.replace(f"{PACKED_BAGS_TABLE}_indices", sampled_indices)
    sampled_rows = take_rows(pairs, indices, num_bags * bag_size).repartition(
        "groupnum"
    )
    bags = pack(
        sampled_rows,
        ["x", "y"],
        by=["groupnum"],
        position="draw_no",
        chunk_rows=bag_size,
    )
    return warehouse.replace(PACKED_BAGS_TABLE, bags.select("groupnum", "x", "y"))


def bootstrap_sample_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write one bootstrap sample with exactly the source table's row count, plus a packed copy."""
    pairs = number_stored(load(spark, data_dir, "xy_pairs"))
    warehouse = Warehouse(spark, output_dir)
    bag = Bags.full_size(pairs, 1, seed)
    sample = draw_bags(pairs.rows, bag)
    packed = draw_packed_bags(pairs.rows, bag)
    return warehouse.replace(
        "xy_sample", sample.select(*_SAMPLE_COLUMNS), packed=packed.drop("groupnum")
    )


def bootstrap_bags_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_bags: int = 15,
    seed: int = 0,
) -> DataFrame:
    """Return full-size bags in long format, and write the numbered rows and the sampled indices.

    The result is equivalent to joining those two tables, but no join is needed because the draws
    are derived from the row number.
    """
    pairs = number_stored(load(spark, data_dir, "xy_pairs"))
    warehouse = Warehouse(spark, output_dir)
    bags = Bags.full_size(pairs, num_bags, seed)
    indices = draw_bags(series(spark, 1, pairs.size, "rownum"), bags).select(
        "groupnum", "rownum"
    )
    numbered, _ = run_concurrently(
        spark,
        [
            partial(warehouse.replace, "xy_numbered", pairs.rows),
            partial(warehouse.replace, "xy_bag_indices", indices),
        ],
    )
    return draw_bags(numbered, bags).select("groupnum", *_SAMPLE_COLUMNS)


def bag_indices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_bags: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Write the sampled row numbers for bags 1.5 times the size of the source table."""
    num_rows = load(spark, data_dir, "xy_pairs").count()
    sampled_indices = draw_indices(
        spark, num_rows, num_bags, (3 * num_rows + 1) // 2, seed
    )
    return Warehouse(spark, output_dir).replace(
        "xy_oversized_indices", sampled_indices.drop("draw_no")
    )


def packed_bags_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_bags: int = NUM_SMALL_BAGS,
    bag_size: int = SMALL_BAG_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Write many small bags, each as one row of aligned arrays, repartitioned by bag."""
    pairs = number_stored(load(spark, data_dir, "xy_pairs"))
    return store_packed_bags(
        pairs, Warehouse(spark, output_dir), num_bags, bag_size, seed
    )


def full_size_packed_bags_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_bags: int = 15,
    seed: int = 0,
) -> DataFrame:
    """Write full-size bags as aligned arrays, partitioned by bag and chunked to support any bag size."""
    pairs = number_stored(load(spark, data_dir, "xy_pairs"))
    warehouse = Warehouse(spark, output_dir)
    packed = draw_packed_bags(pairs.rows, Bags.full_size(pairs, num_bags, seed))
    # Sampled rows rarely repeat within a row group, so dictionary encoding would only add overhead.
    options = {**PACKED_FILE_OPTIONS, "parquet.enable.dictionary": False}
    return warehouse.replace(
        "xy_full_bags", packed, partition_by=["groupnum"], options=options
    )


def bag_regressions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Fit a linear regression on each of 500 small bags in parallel to estimate coefficient variability."""
    valid_df = load(spark, data_dir, "xy_pairs").filter(LINE_FORMULA.usable())
    warehouse = Warehouse(spark, output_dir)
    sampled_rows = sample_rows(
        valid_df, valid_df.count(), NUM_SMALL_BAGS, SMALL_BAG_SIZE, seed
    )
    bags = warehouse.replace("xy_small_bags", sampled_rows.drop("draw_no"))
    models = warehouse.replace(
        "xy_bag_linregr", fit_linear(bags, LINE_FORMULA, ["groupnum"])
    )
    return models.selectExpr(
        "groupnum",
        "int(num_rows) AS num_rows",
        "if(rank = 2, coef[0], NULL) AS intercept",
        "if(rank = 2, coef[1], NULL) AS slope",
    )
