from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.errors import PythonException

from fitloom.functions.registry import UnknownFunction
from fitloom.operators.user_aggregates import (
    Aggregate,
    apply_aggregate,
    define_aggregate,
)
from fitloom.plans.district_functions import InequalityAggregate, custom_aggregate_job
from fitloom.runtime import create_local_dataframe
from fitloom.session import new_session
from fitloom.sources.warehouse import Warehouse
from tests.support.awkward import INT_MAX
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

INEQUALITY_SCHEMA = "num_rows bigint, num_earners bigint, gini double, mode_earns int"


def brute_force_inequality(values):
    earnings = [value for value in values if value is not None and value > 0]
    abs_diff_sum = sum(abs(a - b) for a in earnings for b in earnings)
    counts = Counter(earnings)
    return {
        "num_rows": len(values),
        "num_earners": len(earnings),
        "gini": (
            abs_diff_sum / (2 * len(earnings) * sum(earnings)) if earnings else None
        ),
        "mode_earns": min(
            counts, key=lambda value: (-counts[value], value), default=None
        ),
    }


def define_best_pair(spark):
    class MaxByAggregate(Aggregate):
        """Return the x value for the maximum y, and the largest number of states merged in one call."""

        def summarise(self, x, y):
            valid_mask = pc.and_(x.is_valid(), y.is_valid())
            return (
                max(
                    zip(
                        y.filter(valid_mask).to_pylist(),
                        x.filter(valid_mask).to_pylist(),
                    ),
                    default=(),
                ),
                0,
            )

        def merge(self, states):
            return max(max_pair for max_pair, _ in states), max(
                len(states), *(max_fan_in for _, max_fan_in in states)
            )

        def finish(self, parts):
            [(max_pair, max_fan_in)] = parts
            return max_pair[1] if max_pair else None, max_fan_in

    define_aggregate(
        spark,
        "best_pair",
        MaxByAggregate(),
        "x array<string>, y array<double>",
        "x string, widest int",
    )


@pytest.mark.parametrize("chunk_rows", [1, 7, 1_000])
def test_inequality_matches_brute_force_for_any_chunk_size(
    spark, awkward, warehouse, configure, chunk_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    districts = grouped(awkward.rows("census"), "district_id")
    expected = [
        {"district_id": key} | brute_force_inequality(column(rows, "earns"))
        for key, rows in districts.items()
    ]
    result_df = custom_aggregate_job(
        spark, awkward.dir, warehouse.root, chunk_rows=chunk_rows
    )
    assert_same_rows(fetch(result_df), expected, 0)
    chunks = fetch(warehouse.read("district_earnings_packed"))
    assert max(column(chunks, "num_rows")) <= chunk_rows
    assert_same_rows(
        unpack_chunks(chunks, ["earns"], ["district_id"]),
        pick(awkward.rows("census"), "district_id", "earns"),
    )


@pytest.mark.parametrize("num_copies", [0, 2, 20_000])
def test_packs_earnings_into_full_chunks_with_one_shuffle(
    spark, warehouse, tmp_path, monkeypatch, num_copies
):
    def spy_replace(self, name, df, **options):
        shuffles.extend(find_shuffles(df))
        return original_replace(self, name, df, **options)

    shuffles, original_replace = [], Warehouse.replace
    monkeypatch.setattr(Warehouse, "replace", spy_replace)
    rows = [{"earns": earns} for earns in (None, 10, 30)] + [{"district_id": 4}]
    tables = Tables.write(tmp_path / "input", census=rows * num_copies)
    actual = fetch(
        custom_aggregate_job(spark, tables.dir, warehouse.root, chunk_rows=700)
    )
    assert len(shuffles) == 1

    expected = [
        (None, 3 * num_copies, 2 * num_copies, 0.25, 10),
        (4, num_copies, 0, None, None),
    ]
    assert Counter(tuple(row.values()) for row in actual) == Counter(
        expected if num_copies else []
    )
    packed_df = warehouse.read("district_earnings_packed")
    assert packed_df.columns == ["district_id", "chunk_no", "num_rows", "earns"]
    assert_full_chunks(
        fetch(packed_df.filter("district_id IS NULL")), 3 * num_copies, 700
    )


def test_multipart_state_gives_same_result_in_tree_aggregation_and_sql(spark):
    define_aggregate(
        spark, "spread", InequalityAggregate(), "x array<int>", INEQUALITY_SCHEMA
    )
    chunks = [
        *np.random.default_rng(0).integers(-9, INT_MAX, (40, 6)).tolist(),
        [INT_MAX, None, INT_MAX],
        [],
        None,
    ]
    packed_df = create_local_dataframe(
        spark, [(None, chunk) for chunk in chunks], "k string, x array<bigint>"
    ).repartition(9)
    expected = [
        {"k": None}
        | brute_force_inequality([value for chunk in chunks for value in chunk or ()])
    ]
    assert (
        fetch(apply_aggregate(packed_df, "SPREAD", ["x"], ["k"], fan_in=2)) == expected
    )
    assert (
        fetch(
            spark.sql(
                "SELECT k, r.* FROM (SELECT k, spread(x) AS r FROM {t} GROUP BY k)",
                t=packed_df,
            )
        )
        == expected
    )


def test_sums_beyond_64_bits_stay_exact():
    state = 2**41, np.array([1, INT_MAX], np.int32), np.array([2**40, 2**40])
    parts = [
        part
        for _, part in InequalityAggregate().split(
            InequalityAggregate().merge([state, state])
        )
    ]
    gini = (INT_MAX - 1) / (2 * (INT_MAX + 1))
    assert len(parts) == 2 and InequalityAggregate().finish(iter(parts)) == (
        2**42,
        2**42,
        gini,
        1,
    )


def test_states_merged_per_task_do_not_exceed_fan_in(spark):
    define_best_pair(spark)
    packed_df = spark.range(0, 270, 1, 27).selectExpr(
        "id % 2 AS k", "array(id, NULL) AS x", "array(id % 100, 999) AS y"
    )
    result_df = apply_aggregate(packed_df, "best_pair", ["x", "y"], ["k"], fan_in=3)
    assert len(find_shuffles(result_df)) == 3 and sorted(result_df.collect()) == [
        (0, "98", 3),
        (1, "99", 3),
    ]


def test_global_aggregate_returns_one_row_even_for_empty_input(spark):
    define_best_pair(spark)
    packed_df = spark.range(5).selectExpr("id AS k", "array(id) AS x")
    assert column(fetch(apply_aggregate(packed_df, "best_pair", ["x", "x"])), "x") == [
        "4"
    ]
    assert column(
        fetch(apply_aggregate(packed_df.filter("false"), "best_pair", ["x", "x"])), "x"
    ) == [None]
    assert (
        apply_aggregate(
            packed_df.filter("false"), "best_pair", ["x", "x"], ["k"]
        ).collect()
        == []
    )


def test_invalid_calls_raise_descriptive_errors(spark):
    define_best_pair(spark)
    with pytest.raises(ValueError, match="takes"):
        apply_aggregate(spark.range(1), "best_pair", ["array(id)"])
    with pytest.raises(UnknownFunction):
        apply_aggregate(
            new_session(spark).range(1), "best_pair", ["array(id)", "array(id)"]
        )
    with pytest.raises(PythonException, match="differ in length"):
        apply_aggregate(
            spark.range(1), "best_pair", ["array(id)", "array(id, id)"]
        ).collect()
