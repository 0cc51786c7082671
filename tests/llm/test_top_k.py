import numpy as np
import pytest

from fitloom.llm import jobs
from fitloom.llm.sql import load_statement
from fitloom.llm.top_k import ThresholdSearch, quantise
from tests.llm.support import documents, duck, store
from tests.support.compare import assert_same_rows, fetch

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def make_edge_case_vectors():
    rng = np.random.default_rng(1)
    repeated_vector = [0.5, -0.25, 0.0, 1.0, 0.75]
    invalid_vectors = [None, [1.0, None], [float("nan")] * 5, [float("-inf"), 0.0]]
    queries = [
        repeated_vector,
        [0.0] * 5,
        [],
        [-1.0, 0.001],
        [3e5, -3e5, 1.0, 0.0, 2e5],
        *invalid_vectors,
    ]
    candidates = [
        *[repeated_vector] * 40,
        *(rng.integers(-2, 3, (50, 5)) / 1024).tolist(),
        *rng.normal(size=(60, 5)).tolist(),
    ]
    return [
        *((100 * i - 100, v) for i, v in enumerate(queries)),
        *((2 * i + 1, v) for i, v in enumerate(candidates)),
    ]


def test_search_matches_brute_force_on_sample_data(spark, given):
    expected = duck(given.dir, "embeddings", load_statement("nearest_vectors"))
    assert_same_rows(fetch(jobs.nearest_vectors(spark, given.dir)), expected)


@pytest.mark.parametrize("slices, block_rows", [(2, 8192), (3, 40), (7, 4)])
def test_handles_ties_duplicates_and_edge_cases_for_any_tiling(
    spark, tmp_path, slices, block_rows
):
    rows = make_edge_case_vectors()
    data_dir = store(documents(spark, rows, EMBEDDINGS_SCHEMA), tmp_path, "embeddings")
    vectors_df = quantise(
        documents(spark, [*rows, *rows[:3], (None, [9.0] * 5)], EMBEDDINGS_SCHEMA), 1024
    )
    result_df = ThresholdSearch(10, slices, block_rows).search(
        vectors_df.filter("vec_id % 100 = 0"), vectors_df
    )
    assert_same_rows(
        fetch(result_df),
        duck(data_dir, "embeddings", load_statement("nearest_vectors")),
    )


def test_returns_all_candidates_when_fewer_than_k_and_saturates_on_overflow(spark):
    vectors_df = quantise(
        documents(
            spark,
            [(0, [2.0**40]), (1, [2.0**40]), (2, [-3e38]), (3, [1.0])],
            EMBEDDINGS_SCHEMA,
        ),
        1024,
    )
    result_df = ThresholdSearch().search(vectors_df.filter("vec_id = 0"), vectors_df)
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 3, 2**60),
        (0, 3, 2, -(2**63)),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_other_candidates(spark, tmp_path, rows):
    data_dir = store(documents(spark, rows, EMBEDDINGS_SCHEMA), tmp_path, "embeddings")
    assert jobs.nearest_vectors(spark, data_dir).collect() == []


@pytest.mark.parametrize("spread_of_lengths, most_work", [(0.0, 1.0), (1.5, 0.2)])
def test_scores_are_not_recomputed_and_threshold_prunes_low_norm_vectors(
    spark, tmp_path, spread_of_lengths, most_work
):
    rng = np.random.default_rng(2)
    work_counter = spark.sparkContext.accumulator(0)
    vectors = rng.normal(size=(3_000, 16)) * rng.lognormal(
        sigma=spread_of_lengths, size=(3_000, 1)
    )
    embeddings_df = documents(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    quantised_df = quantise(embeddings_df, 1024)
    result_df = ThresholdSearch(block_rows=256, work=work_counter).search(
        quantised_df.filter("vec_id % 100 = 0"), quantised_df
    )
    expected = duck(
        store(embeddings_df, tmp_path, "embeddings"),
        "embeddings",
        load_statement("nearest_vectors"),
    )
    assert_same_rows(fetch(result_df), expected)
    assert 0 < work_counter.value <= most_work * 2 * 30 * 3_000
