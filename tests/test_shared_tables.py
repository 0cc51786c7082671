"""Table names, schemas and bucketing are stored with the table and persist across Spark sessions."""

import math
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException

from fitloom.operators import joins
from fitloom.operators.joins import join_stored
from fitloom.operators.profiling import profile_columns
from fitloom.plans import shared_tables
from fitloom.plans.sql import load_sql
from fitloom.runtime import create_local_dataframe
from fitloom.session import new_session
from fitloom.sources.catalog import TableNameConflict
from fitloom.sources.layout import Buckets
from fitloom.sources.schemas import SCHEMAS
from fitloom.sources.warehouse import DEFINITION, MissingTable, Warehouse
from tests.support.compare import assert_same_rows, column, fetch
from tests.support.plans import get_executed_plan, find_shuffles

KEY_BUCKETS = Buckets("key", 4, ("at",))


def values(df):
    return sorted(row[0] for row in df.collect())


def events(spark, start, stop):
    """Generate skewed events: about half of the rows have key 0, and key 50 is replaced with null."""
    return spark.range(start, stop, 1, 3).selectExpr(
        "nullif(id % 2 * (id % 101), 50) AS key", "-id AS at"
    )


def list_parquet_files(warehouse, table_name):
    return [
        file
        for directory in warehouse.locations(table_name)
        for file in Path(directory).glob("*.parquet")
    ]


def parse_bucket_id(file):
    return int(re.search(r"_(\d+)\.", file.name)[1])


def expected_profile(table_name, schema, rows):
    for ordinal, (field, dtype) in enumerate(
        (field_ddl.split()[:2] for field_ddl in schema.split(",")), 1
    ):
        finite_values = [
            float(value)
            for value in column(rows, field)
            if value is not None and math.isfinite(value)
        ]
        metadata = {
            "table_name": table_name,
            "column_no": ordinal,
            "column_name": field,
            "column_type": dtype,
        }
        min_max = {
            "min_value": min(finite_values, default=None),
            "max_value": max(finite_values, default=None),
        }
        yield metadata | {
            "num_rows": len(rows),
            "num_values": len(finite_values),
        } | min_max


def test_shared_catalog_job_reads_tables_written_by_earlier_sessions(
    spark, tables, warehouse
):
    houses = tables.rows("houses")
    sales = np.array(
        [[1, row["tax"], row["bath"], row["size"], row["price"]] for row in houses],
        float,
    )
    valid_sales = sales[np.isfinite(sales).all(axis=1)]
    predictions = (
        sales[:, :4] @ np.linalg.lstsq(valid_sales[:, :4], valid_sales[:, 4])[0]
    )
    scored = [
        row | {"predict": prediction} for row, prediction in zip(houses, predictions)
    ]
    expected = [
        *expected_profile("raw.houses", SCHEMAS["houses"], houses),
        *expected_profile("raw.patients", SCHEMAS["patients"], tables.rows("patients")),
        *expected_profile(
            "results.houses", "id bigint, price int, predict double", scored
        ),
    ]
    for _rerun in range(2):
        assert_same_rows(
            fetch(shared_tables.shared_catalog_job(spark, tables.dir, warehouse.root)),
            expected,
        )
        assert warehouse.tables() == [
            "models.houses_linregr",
            "raw.houses",
            "raw.patients",
            "results.houses",
        ]
    assert (
        warehouse.read("results.houses").filter("predict IS NULL").count()
        == (~np.isfinite(predictions)).sum()
    )
    assert not spark.catalog.databaseExists("raw")


def test_sql_cli_resolves_qualified_table_names_in_separate_process(
    spark, warehouse, tmp_path
):
    warehouse.replace("raw.events", events(spark, 0, 300), buckets=KEY_BUCKETS)
    warehouse.append("raw.events", events(spark, 300, 400))
    warehouse.replace("kept.events", spark.range(7), notes=spark.range(2))
    counts = ", ".join(
        f"(SELECT count(*) FROM {name})"
        for name in ("raw.events", "kept.events", "kept.events_notes")
    )
    command = [
        "sql",
        warehouse.root,
        f"SELECT array({counts}) AS n",
        "--master",
        "local[1]",
        "--save",
        tmp_path / "n",
    ]
    subprocess.run(
        [sys.executable, "-m", "fitloom", *command],
        check=True,
        timeout=300,
        cwd=Path(__file__).parents[1],
    )
    assert pq.read_table(tmp_path / "n").to_pylist() == [{"n": [400, 7, 2]}]


@pytest.mark.parametrize("name", ["plain", "raw.qualified"])
def test_views_reflect_replace_append_and_drop(spark, warehouse, name):
    session = new_session(spark, own_catalog=True)
    view_warehouse = Warehouse(session, warehouse.root, views=True)
    view_warehouse.replace(name, session.range(2), notes=session.range(1))
    view_warehouse.append(name, session.range(5, 6))
    assert values(session.table(name)) == [0, 1, 5] and values(
        session.table(f"{name}_notes")
    ) == [0]

    snapshot_df = warehouse.read(name)
    for _attempt in range(2):
        view_warehouse.drop(name)
    assert warehouse.tables() == [] and values(snapshot_df) == [0, 1, 5]
    for dropped_name in (name, f"{name}_notes"):
        with pytest.raises(AnalysisException, match="NOT_FOUND"):
            session.table(dropped_name)
    with pytest.raises(MissingTable):
        warehouse.append(name, spark.range(1))
    view_warehouse.replace(
        name,
        session.range(9, 10).selectExpr("id", "id % 2 AS odd"),
        partition_by=["odd"],
    )
    assert session.table(name).collect() == [(9, 1)]


def test_catalog_table_not_owned_by_warehouse_is_never_replaced_or_dropped(
    spark, warehouse, tmp_path
):
    session = new_session(spark, own_catalog=True)
    session.sql(f"CREATE SCHEMA raw LOCATION '{tmp_path / 'theirs'}'")
    session.range(3).write.saveAsTable("raw.t")
    warehouse.replace("raw.t", spark.range(1))
    with pytest.raises(TableNameConflict):
        Warehouse(session, warehouse.root).register_views()
    Warehouse(session, warehouse.root, views=True).drop("raw.t")
    assert values(session.table("raw.t")) == [0, 1, 2]


@pytest.mark.parametrize("name", ["", "a.b.c", "../up", "a*", ".hidden"])
def test_rejects_unsafe_table_names(spark, warehouse, name):
    with pytest.raises(ValueError, match="not a name"):
        warehouse.replace(name, spark.range(1))


def test_reads_tables_without_definition_file(spark, warehouse):
    warehouse.replace("t", spark.range(2), notes=spark.range(1))
    next(Path(warehouse.root).glob(f"t/*/{DEFINITION}")).unlink()
    reopened = Warehouse(spark, warehouse.root)
    reopened.append("t", spark.range(2, 3))
    assert values(reopened.read("t")) == [0, 1, 2] and values(
        reopened.read("t", "notes")
    ) == [0]


def test_profile_columns_handles_any_type_and_name(spark):
    df = create_local_dataframe(
        spark,
        [("a", -math.inf, [1]), (None, 2.5, None)],
        "`it's.odd` string, x float, xs array<int>",
    )
    assert sorted(profile_columns(df).collect()) == [
        (1, "it's.odd", "string", 2, 1, None, None),
        (2, "x", "float", 2, 1, 2.5, 2.5),
        (3, "xs", "array<int>", 2, 1, None, None),
    ]


def test_appended_answers_join_history_without_shuffle_or_sort(
    spark, tables, warehouse
):
    joined_df = shared_tables.placed_table_append_job(spark, tables.dir, warehouse.root)
    assert not find_shuffles(joined_df) and "Sort" not in get_executed_plan(joined_df)
    assert_same_rows(
        fetch(joined_df.drop("bucket_no")), tables.sql(load_sql("answers_with_history"))
    )

    reported_buckets = set(
        joined_df.select("person_id", "bucket_no").distinct().collect()
    )
    answer_buckets, person_buckets = (
        {
            (k, parse_bucket_id(file))
            for file in list_parquet_files(warehouse, name)
            for k in pq.read_table(file)[0].to_pylist()
        }
        for name in ("answers", "persons")
    )
    assert person_buckets <= answer_buckets == reported_buckets and len(
        dict(reported_buckets)
    ) == len(reported_buckets)
    assert (
        max(Counter(dict(reported_buckets).values()).values())
        <= len(reported_buckets) / 16 + 20
    )


def test_append_preserves_bucketing_and_sort_order_without_rewriting_files(
    spark, warehouse
):
    warehouse.replace("events", events(spark, 0, 600), buckets=KEY_BUCKETS)
    original_files = {
        file: file.read_bytes() for file in list_parquet_files(warehouse, "events")
    }
    reopened = Warehouse(new_session(spark), warehouse.root)
    reopened.append(
        "events",
        events(reopened.spark, 600, 900).selectExpr("int(key) AS narrower", "at"),
    )
    with pytest.raises(PySparkException, match="broken"):
        reopened.append(
            "events",
            events(reopened.spark, 0, 99).selectExpr(
                "key", "if(at = -98, raise_error('broken'), at)"
            ),
        )

    assert reopened.definition("events").buckets == KEY_BUCKETS and not find_shuffles(
        reopened.read("events").groupBy("key").count()
    )
    assert (
        original_files.items()
        < {
            file: file.read_bytes() for file in list_parquet_files(reopened, "events")
        }.items()
    )
    assert_same_rows(fetch(reopened.read("events")), fetch(events(spark, 0, 900)))
    assert_same_rows(
        *(
            fetch(df.groupBy("key").count())
            for df in (reopened.read("events"), events(spark, 0, 900))
        )
    )
    for arrow_table in map(pq.read_table, list_parquet_files(reopened, "events")):
        assert arrow_table == arrow_table.sort_by(
            [("key", "ascending"), ("at", "ascending")], null_placement="at_start"
        )


@pytest.mark.parametrize(
    "placement, key_type, budget, method",
    [
        (Buckets("key", 4), "bigint", 2**20, "ShuffledHashJoin"),
        (Buckets("key", 4), "bigint", 100, "SortMergeJoin"),
        (Buckets("key", 3), "bigint", 2**20, None),
        (Buckets("key", 4), "int", 2**20, None),
    ],
)
def test_join_strategy_depends_on_bucketing_and_table_size(
    spark, warehouse, monkeypatch, placement, key_type, budget, method
):
    monkeypatch.setattr(joins, "MAX_HASHED_BYTES", budget)
    names = {None: "no key", **{key: f"key {key}" for key in range(0, 120, 2)}}
    warehouse.replace("events", events(spark, 0, 600), buckets=KEY_BUCKETS)
    warehouse.replace(
        "names",
        create_local_dataframe(spark, names.items(), f"key {key_type}, name string"),
        buckets=placement,
    )
    joined_df = join_stored(
        Warehouse(new_session(spark), warehouse.root), "events", "names"
    )
    if method:
        assert method in get_executed_plan(joined_df) and not find_shuffles(joined_df)
    assert_same_rows(
        fetch(joined_df),
        [row | {"name": names.get(row["key"])} for row in fetch(events(spark, 0, 600))],
    )


def test_only_keys_exceeding_bucket_size_are_flagged_as_skewed(spark, warehouse):
    assert joins._find_skewed_keys(
        warehouse.replace("events", events(spark, 0, 600), buckets=KEY_BUCKETS),
        "key",
        4,
    ) == [0]


def test_sql_in_new_session_joins_bucketed_tables_without_shuffle(
    spark, warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse.replace("raw.events", events(spark, 0, 60), buckets=KEY_BUCKETS)
    warehouse.append("raw.events", events(spark, 60, 90))
    warehouse.replace("keys", spark.range(101).toDF("key"), buckets=Buckets("key", 4))
    session = new_session(spark, own_catalog=True)
    Warehouse(session, warehouse.root).register_views()
    joined_df = session.sql("SELECT at FROM raw.events JOIN keys USING (key)")
    assert not find_shuffles(joined_df) and values(joined_df) == values(
        events(spark, 0, 90).dropna().select("at")
    )
