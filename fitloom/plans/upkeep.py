"""Maintenance jobs for incrementally loaded tables: constraint enforcement, compaction and rebucketing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from fitloom.operators.guarded_table import GuardedTable
from fitloom.operators.maintenance import (
    audit_placement,
    compact,
    placement_skew,
    redistribute,
)
from fitloom.plans.tables import NUM_BUCKETS
from fitloom.session import new_session
from fitloom.sources.integrity import Constraints
from fitloom.sources.layout import Buckets
from fitloom.sources.tables import load
from fitloom.sources.warehouse import Warehouse

PATIENT_CONSTRAINTS = Constraints(
    primary_key="id",
    not_null="second_attack",
    checks={
        "known_label": "second_attack IN (0, 1)",
        "known_treatment": "treatment IN (0, 1)",
        "anxiety_on_scale": "trait_anxiety BETWEEN 20 AND 80",
    },
)
TEXT_CONSTRAINTS = Constraints(
    primary_key="id", not_null="words", checks={"not_blank": "words RLIKE '[^ ]'"}
)
CENSUS_KEYS = ("district_id", "person_id", "hours", "loaded_on")


def constrained_patients_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the patients with primary key and check constraints, and return each row with its violation, if any."""
    table = GuardedTable(Warehouse(spark, output_dir), "patients_checked")
    table.create(load(spark, data_dir, "patients"), PATIENT_CONSTRAINTS)
    return table.outcomes()


def constrained_text_inserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Write the passages with constraints, then enforce them on inserts from a new session.

    The new session opens the table by name alone. The table is bucketed by its primary key, so
    checking new keys never shuffles the existing ones.
    """
    table = GuardedTable(Warehouse(spark, output_dir), "texts_checked")
    table.create(
        load(spark, data_dir, "texts"), TEXT_CONSTRAINTS, Buckets("id", num_buckets)
    )

    session = new_session(spark)
    reopened_table = GuardedTable(Warehouse(session, table.warehouse.root), table.name)
    reopened_table.insert(load(session, data_dir, "text_inserts"), order=["insert_no"])
    return reopened_table.outcomes()


def table_compaction_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Load the census into a bucketed table by quarter, and audit each bucket before and after compaction."""
    census_df = load(spark, data_dir, "census")
    warehouse = Warehouse(spark, output_dir)
    table_name = "census_loads"
    quarter = coalesce(F.quarter("loaded_on"), lit(1))
    warehouse.replace(
        table_name,
        census_df.filter(quarter == 1),
        buckets=Buckets("person_id", num_buckets, ("loaded_on",)),
    )
    for quarter_no in (2, 3, 4):
        warehouse.append(table_name, census_df.filter(quarter == quarter_no))

    before_df = audit_placement(warehouse, table_name).selectExpr(
        "bucket_no", "num_files AS files_before"
    )
    compact(warehouse, table_name)
    return audit_placement(warehouse, table_name).join(before_df, "bucket_no", "full")


def redistribution_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Bucket the census by district, measure the skew of each candidate key, and rebucket by the least skewed."""
    warehouse = Warehouse(spark, output_dir)
    table_name = "census_placed"
    df = warehouse.replace(
        table_name,
        load(spark, data_dir, "census"),
        buckets=Buckets("district_id", num_buckets),
    )
    skew_df = warehouse.replace(
        "census_key_skew", placement_skew(df, CENSUS_KEYS, num_buckets)
    )
    best_key = skew_df.sort("largest_bucket", "key").first().key
    redistribute(warehouse, table_name, Buckets(best_key, num_buckets))
    return skew_df.select(
        "key",
        (col("key") == best_key).alias("chosen"),
        "buckets_used",
        "largest_bucket",
        "skew",
    )
