"""Table-level jobs: validation, row numbering, array packing and storage layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.constraints import count_key_violations, union_reports
from fitloom.operators.numbering import (
    SPLIT_COLUMN,
    assign_contiguous_slices,
    assign_round_robin_groups,
    number_any,
    number_stored,
    number_within_groups,
)
from fitloom.operators.packing import (
    CHUNK_ROWS,
    PACKED_FILE_OPTIONS,
    pack,
    pack_in_stored_order,
)
from fitloom.runtime import ScratchSpace, reuse_shuffle
from fitloom.sources.layout import repartition_by_bucket, sort_rows
from fitloom.sources.tables import load, load_all, series
from fitloom.sources.warehouse import Warehouse

KEYED_TABLES = ("census", "houses", "patients", "array_pairs", "point_samples", "texts")
HOUSE_MEASURES = ("tax", "bedroom", "bath", "price", "size", "lot")
CENSUS_ANSWER_COLUMNS = ("earns", "hours", "bachelor", "married")
NUM_BUCKETS = 32


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source table against its declared schema and count its rows."""
    tables = load_all(spark, data_dir, [*KEYED_TABLES, "xy_pairs"])
    row_counts = {
        name: table.selectExpr("count(*) AS num_rows") for name, table in tables.items()
    }
    return union_reports(row_counts, "table_name")


def key_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each table's first column satisfies NOT NULL and PRIMARY KEY constraints."""
    tables = load_all(spark, data_dir, KEYED_TABLES)
    reports = {
        name: count_key_violations(table, table.columns[0])
        for name, table in tables.items()
    }
    return union_reports(reports, "table_name")


def preview_rows(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return up to `count` census rows without a full table scan."""
    return load(spark, data_dir, "census").limit(count)


def sorted_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the census sorted by district and person, with file names that follow the sort order."""
    census = reuse_shuffle(
        sort_rows(load(spark, data_dir, "census"), ["district_id", "person_id"])
    )
    Warehouse(spark, output_dir).replace("census_sorted", census)
    # Spark scans files by size rather than name, so return the sorted DataFrame instead of reading the files back.
    return census


def append_by_position(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a table from the x-y pairs and append the census hours and earnings by column position."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace("observations", load(spark, data_dir, "xy_pairs"))
    warehouse.append(
        "observations", load(spark, data_dir, "census").select("hours", "earns")
    )
    return warehouse.read("observations")


def write_by_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the census bucketed by district and return each district's bucket, row count and total earnings."""
    bucketed_df = repartition_by_bucket(
        load(spark, data_dir, "census"), "district_id", NUM_BUCKETS
    )
    warehouse = Warehouse(spark, output_dir)
    saved_df = warehouse.replace(
        "census_by_district", bucketed_df, partition_by=["bucket_no"]
    )
    return saved_df.groupBy("district_id", "bucket_no").agg(
        F.count("*").alias("num_rows"), F.sum("earns").alias("earns_sum")
    )


def write_evenly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the census in equal-sized partitions regardless of skew and return per-partition totals."""
    sliced_df = assign_contiguous_slices(
        number_stored(load(spark, data_dir, "census")), NUM_BUCKETS
    )
    saved_df = Warehouse(spark, output_dir).replace(
        "census_sliced", sliced_df, partition_by=["slice_no"]
    )
    slice_defaults = spark.range(NUM_BUCKETS, numPartitions=1).selectExpr(
        "int(id)", "0", "0"
    )
    return (
        saved_df.selectExpr("slice_no", "1 AS stored", "earns")
        .union(slice_defaults)
        .groupBy("slice_no")
        .agg(F.sum("stored").alias("num_rows"), F.sum("earns").alias("earns_sum"))
    )


def series_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one synthetic row (i, i, 2i) per census row. The pattern makes misaligned columns easy to detect."""
    rownums = series(spark, 1, load(spark, data_dir, "census").count(), "rownum")
    series_df = rownums.selectExpr("rownum", "rownum AS x", "2 * rownum AS y")
    return Warehouse(spark, output_dir).replace("series", series_df)


def number_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign 1-based row numbers to the keyless x-y pairs in ascending order, so they can be sampled by index."""
    with ScratchSpace(spark) as scratch:
        numbered_pairs = number_any(
            load(spark, data_dir, "xy_pairs"), ["x", "y"], scratch
        )
        return Warehouse(spark, output_dir).replace("xy_ordered", numbered_pairs.rows)


def round_robin_groups(
    spark: SparkSession, data_dir: str, num_groups: int = 15
) -> DataFrame:
    """Assign patients round-robin to equal-sized groups, in ascending order of all columns."""
    patients = load(spark, data_dir, "patients")
    return assign_round_robin_groups(number_any(patients, patients.columns), num_groups)


def pack_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the house columns as aligned, bounded-length arrays for functions that operate on whole columns."""
    packed_df = pack_in_stored_order(
        number_stored(load(spark, data_dir, "houses")).rows, HOUSE_MEASURES
    )
    return Warehouse(spark, output_dir).replace(
        "houses_packed", packed_df, options=PACKED_FILE_OPTIONS
    )


def pack_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each district's census responses into aligned arrays, splitting large districts into chunks."""
    numbered_df = number_within_groups(
        load(spark, data_dir, "census"), ["district_id"], chunk_rows=CHUNK_ROWS
    )
    return pack(
        numbered_df, CENSUS_ANSWER_COLUMNS, by=["district_id", SPLIT_COLUMN]
    ).drop(SPLIT_COLUMN)
