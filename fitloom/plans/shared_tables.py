"""Persistent tables shared across sessions by name, along with their bucketing metadata and key indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit

from fitloom.functions.sql_functions import register_sql_functions
from fitloom.operators.joins import join_stored
from fitloom.operators.key_index import KEYS_PER_FILE, IndexedTable
from fitloom.operators.profiling import profile_tables
from fitloom.plans.prices import train_price_model
from fitloom.plans.tables import NUM_BUCKETS
from fitloom.session import new_session
from fitloom.sources.layout import Buckets
from fitloom.sources.tables import load, load_all
from fitloom.sources.warehouse import Warehouse

_SCORE_HOUSES_SQL = """
    SELECT id, price, linear_predict(coef, array(1, tax, if(abs(bath) < double('inf'), bath, NULL), size)) AS predict
    FROM (SELECT *, (SELECT coef FROM models.houses_linregr) AS coef FROM raw.houses)
"""


def shared_catalog_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save data and a model under qualified names, score in a second session, and profile the tables in a third.

    The sessions share only the warehouse directory, simulating three independent applications.
    """
    warehouse_dir = store_raw_tables(Warehouse(spark, output_dir), data_dir)
    score_stored_houses(new_session(spark, own_catalog=True), warehouse_dir)
    return profile_tables(
        Warehouse(new_session(spark), warehouse_dir), ["raw", "results"]
    )


def store_raw_tables(warehouse: Warehouse, data_dir: str) -> str:
    """Copy three source tables to the `raw` schema, save a price model in `models`, and return the warehouse root."""
    for name, table in load_all(
        warehouse.spark, data_dir, ["houses", "patients", "xy_pairs"]
    ).items():
        warehouse.replace(f"raw.{name}", table)
    train_price_model(warehouse.read("raw.houses"), warehouse, "models.houses_linregr")
    return warehouse.root


def score_stored_houses(spark: SparkSession, warehouse_dir: str) -> None:
    """Drop the unused `raw.xy_pairs` table, score `raw.houses` with the saved model, and write the predictions."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.drop("raw.xy_pairs")
    warehouse.register_views()
    register_sql_functions(spark, ["linear_predict"])
    warehouse.replace("results.houses", spark.sql(_SCORE_HOUSES_SQL))


def placed_table_append_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_from: str = "2024-12-01",
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Write historical responses and per-person aggregates as co-bucketed tables, then append and join by name.

    Only the first session specifies the bucket key and count. Later sessions read them from the table metadata.
    """
    census = load(spark, data_dir, "census")
    initial_warehouse = Warehouse(spark, output_dir)
    is_new = coalesce(col("loaded_on") >= lit(new_from).cast("date"), lit(False))
    per_person = census.filter(~is_new).groupBy("person_id")
    history = per_person.agg(
        count("*").alias("old_rows"), avg("earns").alias("old_mean")
    )
    initial_warehouse.replace(
        "answers",
        census.filter(~is_new),
        buckets=Buckets("person_id", num_buckets, ("loaded_on",)),
    )
    initial_warehouse.replace(
        "persons", history, buckets=Buckets("person_id", num_buckets)
    )

    append_session = new_session(spark)
    Warehouse(append_session, initial_warehouse.root).append(
        "answers", load(append_session, data_dir, "census").filter(is_new)
    )

    join_warehouse = Warehouse(new_session(spark), initial_warehouse.root)
    return join_stored(join_warehouse, "answers", "persons").select(
        "person_id",
        "loaded_on",
        "earns",
        expr("coalesce(old_rows, 0) AS old_rows"),
        "old_mean",
        join_warehouse.definition("answers").buckets.number().alias("bucket_no"),
    )


def indexed_text_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys_per_file: int = KEYS_PER_FILE,
) -> DataFrame:
    """Write the passages with a key index and look up those whose id matches an insert request."""
    passages = load(spark, data_dir, "texts")
    table = IndexedTable(
        Warehouse(spark, output_dir), "texts_indexed", "id", keys_per_file
    )
    table.replace(passages, passages.count())
    return table.fetch(load(spark, data_dir, "text_inserts"))
