from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from fitloom.operators.group_functions import (
    GroupFunction,
    RunningFunction,
    apply_group_function,
    define_group_function,
)
from fitloom.plans.district_functions import (
    ExponentialMovingAverage,
    ordered_table_function_job,
)
from fitloom.runtime import create_local_dataframe
from tests.support.compare import assert_same_rows, column, fetch, grouped, pick


def make_single_task_function():
    class SingleTaskMovingAverage(GroupFunction):
        def __init__(self):
            self.level = ExponentialMovingAverage()

        def read(self, batch):
            return self.level.read(batch)

    return SingleTaskMovingAverage


def define_running_total(spark, base):
    class RunningTotal(base):
        """Emit the running total for each row, then the negated total at the end of the group."""

        total = 0

        def read(self, batch):
            totals = self.total + np.cumsum(batch["x"])
            self.total = int(totals[-1])
            yield pa.record_batch({"any name": totals})

        def finish(self):
            yield pa.record_batch({"total": [-self.total]})

        def follow(self, previous):
            self.total += previous.total

    define_group_function(
        spark, "running_total", RunningTotal, "x bigint", "total bigint"
    )


def define_count_up(spark):
    class CountUp(GroupFunction):
        """Emit `range(n)` for each row, along with Arrow's allocated bytes as each batch is built."""

        def read(self, batch):
            for n in batch["n"].to_pylist():
                for start in range(0, n, 50_000):
                    numbers = pa.array(range(start, min(n, start + 50_000)))
                    yield pa.record_batch(
                        [numbers, pa.repeat(pa.total_allocated_bytes(), len(numbers))],
                        ["i", "held"],
                    )

    define_group_function(spark, "count_up", CountUp, "n int", "i bigint, held bigint")


@pytest.mark.parametrize(
    "function", [ExponentialMovingAverage, make_single_task_function()]
)
def test_moving_average_matches_recurrence_across_batches_and_partitions(
    spark, awkward, configure, function
):
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.shuffle.partitions": "23",
    }
    configure(
        small_batch_conf | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    valid_rows = [
        row
        for row in awkward.rows("census")
        if row["surveyed_at"] and row["earns"] is not None
    ]
    expected = []
    for rows in grouped(
        pick(valid_rows, "district_id", "person_id", "surveyed_at", "earns"),
        "district_id",
    ).values():
        rows.sort(
            key=lambda row: (
                row["surveyed_at"],
                row["person_id"] is None,
                row["person_id"],
                row["earns"],
            )
        )
        averages = accumulate(
            map(float, column(rows, "earns")),
            lambda ema, earns: 0.9 * ema + 0.1 * earns,
        )
        expected += [
            row | {"step_no": i, "smoothed": ema}
            for i, (row, ema) in enumerate(zip(rows, averages), 1)
        ]
    assert_same_rows(
        fetch(ordered_table_function_job(spark, awkward.dir, function)), expected, 1e-10
    )


@pytest.mark.parametrize(
    "base, largest_share", [(RunningFunction, 0.3), (GroupFunction, 1.0)]
)
@pytest.mark.parametrize("by", [["k"], []])
def test_skewed_group_finishes_once_and_splits_across_tasks_if_supported(
    spark, configure, base, largest_share, by
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    define_running_total(spark, base)
    df = spark.range(1, 30_001, 1, 5).selectExpr(
        "if(id % 10 < 8, double('nan'), nullif(id % 10, 9)) AS k", "id AS x"
    )
    actual_df = apply_group_function(df, "running_total", ["x"], by, ["-x"]).withColumn(
        "task", spark_partition_id()
    )

    expected = []
    for group_rows in grouped(
        fetch(df), lambda row: by and str(row["k"]) or None
    ).values():
        totals = list(accumulate(sorted(column(group_rows, "x"), reverse=True)))
        expected += [
            {key: group_rows[0][key] for key in by} | {"total": total}
            for total in (*totals, -totals[-1])
        ]
    assert_same_rows(fetch(actual_df.drop("task").coalesce(1)), expected)
    assert max(
        Counter(column(fetch(actual_df), "task")).values()
    ) <= largest_share * len(expected)


def test_single_row_expands_to_millions_of_records_in_bounded_memory(spark):
    define_count_up(spark)
    df = create_local_dataframe(
        spark, [("big", 6_000_000), ("none", 0)], "k string, n bigint"
    )
    n = 6_000_000
    sql_df = spark.sql("SELECT * FROM count_up(TABLE(SELECT n FROM {rows}))", rows=df)
    for actual_df in (apply_group_function(df, "count_up", ["n"], ["k"]), sql_df):
        count, total, peak_bytes = actual_df.selectExpr(
            "count(*)", "sum(i)", "max(held)"
        ).first()
        assert (count, total) == (n, n * (n - 1) // 2) and peak_bytes < 16 * n / 4


def test_sql_call_respects_partition_by_and_order_by(spark):
    define_running_total(spark, GroupFunction)
    table = "TABLE(SELECT int(id) AS x FROM range(1, 6))"
    actual_df = spark.sql(
        f"SELECT * FROM running_total({table} PARTITION BY x % 2 ORDER BY x)"
    )
    assert sorted(total for [total] in actual_df.collect()) == [-9, -6, 1, 2, 4, 6, 9]


@pytest.mark.parametrize("base", [RunningFunction, GroupFunction])
def test_empty_input_returns_no_rows(spark, base):
    define_running_total(spark, base)
    assert (
        apply_group_function(
            spark.range(9).filter("id < 0"), "running_total", ["id"]
        ).collect()
        == []
    )


def test_grouping_key_can_be_function_argument(spark):
    define_running_total(spark, RunningFunction)
    actual_df = apply_group_function(
        spark.range(2, 5).selectExpr("id div 2 AS x"), "running_total", ["x"], ["x"]
    )
    assert sorted(actual_df.collect()) == [(1, -2), (1, 1), (1, 2), (2, -2), (2, 2)]
