import math

import numpy as np
import pytest

from fitloom.llm import jobs
from fitloom.llm.subspace import chebyshev_filter, leading_eigenpairs
from fitloom.llm.whitening import fit_whitening
from tests.llm.support import documents, store
from tests.support.compare import column, fetch, grouped
from tests.support.plans import get_executed_plan, find_shuffles

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
SPECTRA = {
    "nearly flat": 1 + np.linspace(1e-3, 0, 120),
    "steep": 10.0 ** -np.arange(120),
    "one far above": np.r_[1e9, np.linspace(2, 1, 119)],
    "a few far below": np.r_[np.linspace(1.1, 1, 117), 0.01, 0, 0],
    "tied across the block's edge": np.r_[3, 2, np.ones(60), np.linspace(0.9, 0.1, 58)],
    "low rank": np.r_[3, 2, 1, np.zeros(117)],
    "all equal": np.ones(120),
    "zero": np.zeros(120),
}


def make_matrix_with_spectrum(spectrum):
    eigenvectors = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    ).Q
    return (eigenvectors * spectrum) @ eigenvectors.T


def assert_matches_dense_solver(actual, rows):
    valid_rows = [
        r
        for r in rows
        if r["embedding"]
        and all(c is not None and math.isfinite(c) for c in r["embedding"])
    ]
    quantised = {
        row["vec_id"]: tuple(math.floor(64 * c) + 1_000_000 for c in row["embedding"])
        for row in valid_rows
    }
    distinct_vectors = np.array(sorted(set(quantised.values())), object)
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    scaled = n * distinct_vectors - sums
    variances, eigenvectors = np.linalg.eigh((scaled.T @ scaled).astype(float) / n**3)

    by_component = grouped(actual, "component")
    assert sorted(by_component) == list(
        range(1, min(16, n - 1, distinct_vectors.shape[1]) + 1)
    )
    for component, group in by_component.items():
        assert sorted(column(group, "vec_id"), key=str) == sorted(
            column(valid_rows, "vec_id"), key=str
        )
        deviations = (
            n
            * np.array(
                [quantised[vec_id] for vec_id in column(group, "vec_id")], object
            )
            - sums
        )
        expected = (
            deviations.astype(float)
            / n
            @ eigenvectors[:, -component]
            / math.sqrt(variances[-component])
        )
        whitened = np.array(column(group, "whitened"))
        assert np.abs(whitened - np.sign(whitened @ expected) * expected).max() < 1e-9
        assert column(group, "deviation") == (deviations**2).sum(axis=1).tolist()
        assert {(row["n"], row["identity_error"] < 1e-12) for row in group} == {
            (n, True)
        }
        assert column(group, "explained") == pytest.approx(
            [variances[-component] / variances.sum()] * len(group), 1e-11
        )


def test_report_matches_dense_solver(spark, given):
    report_df = jobs.whitened_embeddings(spark, given.dir)
    assert get_executed_plan(report_df).count(
        "ArrowEvalPython"
    ) == 1 and not find_shuffles(report_df)
    assert_matches_dense_solver(fetch(report_df), given.rows("embeddings"))


@pytest.mark.parametrize("count, width", [(60, 40), (5, 40), (30, 3)])
def test_fit_deduplicates_and_excludes_invalid_vectors(spark, tmp_path, count, width):
    vectors = np.random.default_rng(count).standard_normal((count, width)).tolist()
    invalid_vectors = [
        None,
        [],
        *(
            [invalid, *vectors[0][1:]]
            for invalid in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    rows = [
        *enumerate([*vectors, *[vectors[1]] * 40, *invalid_vectors]),
        (None, vectors[2]),
        (3, vectors[3]),
    ]
    embeddings_df = documents(spark, rows, EMBEDDINGS_SCHEMA).selectExpr(
        "*", "1 AS x", "2 AS n", "3 AS values"
    )
    actual = fetch(
        jobs.whitened_embeddings(spark, store(embeddings_df, tmp_path, "embeddings"))
    )
    assert_matches_dense_solver(actual, fetch(embeddings_df))


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]] * 3])
def test_zero_variance_returns_no_components(spark, tmp_path, vectors):
    data_dir = store(
        documents(spark, enumerate(vectors), EMBEDDINGS_SCHEMA), tmp_path, "embeddings"
    )
    assert jobs.whitened_embeddings(spark, data_dir).collect() == []


def test_deviation_is_null_on_long_overflow_and_out_of_range_vector_is_excluded(
    spark, tmp_path
):
    data_dir = store(
        documents(spark, enumerate([[0.0], [1e12], [3e38]]), EMBEDDINGS_SCHEMA),
        tmp_path,
        "embeddings",
    )
    result_df = jobs.whitened_embeddings(spark, data_dir).select(
        "vec_id", "deviation", "whitened"
    )
    assert sorted(result_df.collect()) == [(0, None, -1.0), (1, None, 1.0)]


def test_handles_equal_variances_and_mismatched_dimensions(spark):
    vectors = [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0], [5.0], [1.0, 2.0, 3.0]]
    embeddings_df = documents(spark, enumerate(vectors), EMBEDDINGS_SCHEMA)
    model = fit_whitening(embeddings_df)
    *whitened, too_short, too_long = column(
        fetch(embeddings_df.select(model.whiten("embedding").alias("w"))), "w"
    )
    assert too_short is too_long is None and model.explained == pytest.approx(
        [0.5, 0.5]
    )
    assert np.cov(np.array(whitened).T, bias=True) == pytest.approx(np.eye(2))


@pytest.mark.parametrize("name", SPECTRA)
def test_eigensolver_converges_in_few_passes_on_difficult_spectra(name):
    spectrum = SPECTRA[name]
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    passes = []
    values, vectors, residuals = leading_eigenpairs(
        lambda block: passes.append(1) or matrix @ block, len(matrix), 8
    )
    assert values == pytest.approx(spectrum[:8], abs=1e-14 * spectrum[0])
    assert vectors.T @ vectors == pytest.approx(np.eye(8), abs=1e-13)
    assert (
        max(residuals.max(), np.abs(matrix @ vectors - vectors * values).max())
        <= 1e-13 * spectrum[0]
    )
    assert len(passes) < 160


def test_filter_uses_small_block_and_fewer_passes_than_unfiltered_iteration():
    spectrum = np.linspace(2, 1, 200)
    block_widths = []
    matrix = make_matrix_with_spectrum(spectrum)
    leading_eigenpairs(
        lambda block: block_widths.append(block.shape[1]) or matrix @ block,
        len(matrix),
        16,
    )
    unfiltered_passes = math.log(1e-13) / math.log(spectrum[32] / spectrum[15])
    assert max(block_widths) == 32 and len(block_widths) < unfiltered_passes / 6


def test_filter_matches_chebyshev_polynomial():
    spectrum = np.linspace(1, 4, 7)[:, None]
    ones = np.ones((7, 1))
    filtered = chebyshev_filter(
        lambda block: spectrum * block, ones, spectrum, 1.0, 3.0, 6, np.zeros((7, 0))
    )
    assert filtered / filtered[0] == pytest.approx(
        np.polynomial.Chebyshev.basis(6)(spectrum - 2)
    )
