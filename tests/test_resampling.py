import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from fitloom.operators.bagging import (
    compute_bag_statistics,
    fit_linear_bags,
    fit_logistic_bags,
)
from fitloom.operators.formula import Formula
from fitloom.operators.resampling import (
    Bags,
    draw_bags,
    draw_packed_bags,
    sample_rows,
    with_draw_counts,
)
from fitloom.sources.tables import series
from tests.support import brute_force as bf
from tests.support.compare import (
    assert_full_chunks,
    assert_same_rows,
    assert_uniform,
    column,
    fetch,
    grouped,
    unpack_chunks,
)


def make_numbered_rows(spark, size):
    exprs = [
        "int(sqrt(rownum)) AS x",
        "hash(rownum) % 100 AS y",
        "int(hash(rownum) % 200 < sqrt(rownum)) AS flag",
    ]
    return series(spark, 1, size, "rownum").selectExpr("rownum", *exprs)


def test_bags_have_exact_size_and_are_independent_of_partitioning(spark, configure):
    df = make_numbered_rows(spark, 30_000).select("rownum")
    bags = Bags(30_000, num_bags=2, bag_size=7_001)
    draws = fetch(draw_bags(df, bags))
    for bag in grouped(draws, "groupnum").values():
        assert sorted(column(bag, "draw_no")) == list(range(1, 7_002))
        assert_uniform(np.array(column(bag, "rownum")) / 30_000)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "777"})
    assert_same_rows(fetch(draw_bags(df.repartition(7), bags)), draws)


def test_packed_bags_match_unpacked_draws_by_chunk(spark):
    df = make_numbered_rows(spark, 20_000).selectExpr("rownum", "nullif(x, 100) AS x")
    bags = Bags(20_000, 3, 2_050)
    chunks = fetch(draw_packed_bags(df, bags, chunk_rows=100))
    for bag_chunks in grouped(chunks, "groupnum").values():
        assert_full_chunks(bag_chunks, 2_050, 100)
    expected_df = draw_bags(df, bags).selectExpr(
        "groupnum", "(draw_no - 1) div 100 AS chunk_no", "rownum", "x"
    )
    assert_same_rows(
        unpack_chunks(chunks, ["rownum", "x"], ["groupnum", "chunk_no"]),
        fetch(expected_df),
    )


def test_block_draw_counts_match_offsets_for_huge_table():
    bags = Bags(num_rows=10**13, num_bags=3, bag_size=10**13)
    tail_batch = pa.record_batch({"rownum": np.arange(10**13 - 50_000, 10**13) + 1})
    blocks = list(bags.counted([tail_batch]))
    for (_, counts, offsets), (_, _, next_offsets) in zip(
        blocks, [*blocks[1:], (None, None, 10**13)]
    ):
        assert (offsets + counts.sum(axis=1) == next_offsets).all()
    all_counts = np.hstack([counts for _, counts, _ in blocks])
    assert [all_counts.mean(), all_counts.var()] == pytest.approx([1, 1], abs=0.03)


@pytest.mark.parametrize("size", [1, 3, 9_000])
def test_weighted_bags_match_materialized_bags(spark, size):
    df = make_numbered_rows(spark, size)
    bags = Bags(size, 6, size, seed=2)
    materialized_bags = grouped(fetch(draw_bags(df, bags)), "groupnum")
    fits = {
        bag: bf.fit_least_squares(draws, "y", ["rownum"])
        for bag, draws in materialized_bags.items()
    }
    assert_same_rows(
        fetch(
            fit_linear_bags(df, bags, Formula("y", ["rownum"])).select(
                "groupnum", "coef", "rank"
            )
        ),
        [
            {"groupnum": bag, "coef": fit.coef, "rank": fit.rank}
            for bag, fit in fits.items()
        ],
    )
    values_by_bag = {
        bag: sorted(column(draws, "x")) for bag, draws in materialized_bags.items()
    }
    median_index = (size - 1) // 2
    assert_same_rows(
        fetch(compute_bag_statistics(df, bags, "x")),
        [
            {
                "groupnum": bag,
                "num_rows": size,
                "mean": np.mean(x),
                "median": x[median_index],
            }
            for bag, x in values_by_bag.items()
        ],
    )


def test_logistic_bags_match_fits_on_materialized_bags(spark):
    df = make_numbered_rows(spark, 2_000)
    bags = Bags(2_000, 3, 2_000)
    expected = [
        {
            "groupnum": bag,
            "coef": bf.fit_logistic(
                bf.build_design_matrix(draws, ["x"]), np.array(column(draws, "flag"))
            ).coef,
        }
        for bag, draws in grouped(fetch(draw_bags(df, bags)), "groupnum").items()
    ]
    models_df = fit_logistic_bags(with_draw_counts(df, bags), 3, Formula("flag", ["x"]))
    assert_same_rows(fetch(models_df.select("groupnum", "coef")), expected)


def test_small_sample_of_large_table_is_uniform_with_replacement(spark):
    draws = fetch(
        sample_rows(spark.range(200_000), 200_000, num_bags=4, bag_size=4_000)
    )
    assert Counter(column(draws, "groupnum")) == dict.fromkeys(range(4), 4_000)
    for bag in grouped(draws, "groupnum").values():
        assert_uniform(np.array(column(bag, "id")) / 200_000)
    expected_distinct = 200_000 * (1 - (1 - 1 / 200_000) ** 16_000)
    assert len(set(column(draws, "id"))) == pytest.approx(expected_distinct, abs=120)


def test_sample_larger_than_table_is_uniform(spark):
    draw_counts = Counter(
        column(
            fetch(sample_rows(spark.range(10), 10, num_bags=2, bag_size=2_500)), "id"
        )
    )
    assert draw_counts.total() == 5_000 and [
        draw_counts[i] for i in range(10)
    ] == pytest.approx([500] * 10, abs=90)


def test_pickled_task_runs_without_package_installed():
    worker_script = "import pickle, sys; sys.modules['fitloom'] = None; print(pickle.load(sys.stdin.buffer)())"
    bags = Bags(5, 2, 5)
    batch = pa.record_batch({"rownum": range(1, 6)})
    pickled_task = cloudpickle.dumps(
        lambda: sum(len(draws) for _, _, draws in bags.drawn([batch]))
    )
    assert (
        subprocess.check_output(
            [sys.executable, "-c", worker_script], input=pickled_task
        ).strip()
        == b"10"
    )
