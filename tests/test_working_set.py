"""Test that sparse fits collect data proportional to model size and still converge to the optimum over all features."""

import pickle

import numpy as np
import pytest

from fitloom.operators import sparse
from fitloom.operators.sparse import SparseFormula, TooManyFeaturesError
from fitloom.operators.sparse_models import fit_sparse_elastic_net, fit_sparse_path
from fitloom.runtime import create_local_dataframe
from fitloom.solvers.descent import Optimiser
from fitloom.solvers.penalised import Penalty

STEP_PATCH_TARGET = "fitloom.operators.working_set._STEP"
ENTRIES_FORMULA = SparseFormula("y", "entries")
# Feature -1 determines the label. Each row also has ten features unique to that row.
SINGLE_SIGNAL_FORMULA = SparseFormula(
    "10 * (id % 2)",
    "transform(sequence(0, 10), k -> if(k = 10, (-1L AS k, id % 2 AS x), (10 * id + k AS k, 1L AS x)))",
)


@pytest.fixture
def collected_bytes(spark, monkeypatch):
    """Record the pickled size in bytes of each result collected to the driver during the test."""
    sizes, dataframe_cls = [], type(spark.range(0))

    def track_result_size(action):
        def wrapper(df):
            result = action(df)
            sizes.append(len(pickle.dumps(result)))
            return result

        return wrapper

    for method_name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(
            dataframe_cls,
            method_name,
            track_result_size(getattr(dataframe_cls, method_name)),
        )
    return sizes


@pytest.fixture
def masked(spark):
    """Build a dataset where feature 0 is the label plus noise and feature 1 is that noise.

    Feature 1 is a suppressor variable: it only improves the fit once feature 0 is in the model.
    """
    rng = np.random.default_rng(0)
    y = np.arange(200) % 2.0
    noise = np.arange(200) // 2 % 2.0
    sparse_features = rng.normal(1, 1, (200, 20)) * (rng.random((200, 20)) < 0.1)
    x = np.c_[
        y + noise,
        noise,
        1e6 + y + rng.normal(0, 1, 200),
        np.full(200, 0.1),
        sparse_features,
    ]
    split_entries = [
        [(index or None, value / 2) for index, value in enumerate(row) if value] * 2
        for row in x.tolist()
    ]
    return create_local_dataframe(
        spark,
        zip(y.tolist(), split_entries),
        "y double, entries array<struct<k: int, x: double>>",
    ).coalesce(2)


def coefficients(model):
    return {(row.is_intercept, row.feature): row.coef for row in model.terms.collect()}


def test_unselected_features_are_not_collected(spark, collected_bytes):
    model = fit_sparse_elastic_net(
        spark.range(20_000), SINGLE_SIGNAL_FORMULA, Penalty(0.5), Optimiser()
    )
    assert sum(collected_bytes) < 100_000
    summary = model.summary.first()
    coef = coefficients(model)
    assert summary.converged and summary.num_features == len(coef) - 1 == 200_001
    slope = (5 - 0.25) / (1 + 0.25) / 0.5
    expected = {(False, -1): slope, (True, None): 5 - slope / 2}
    assert {term: value for term, value in coef.items() if value} == pytest.approx(
        expected
    )


def test_dense_model_collects_one_vector_per_iteration(spark, collected_bytes):
    df = spark.range(14_000, numPartitions=4)
    ridge = Penalty(0.5, alpha=0.0)
    fit_sparse_elastic_net(df, SINGLE_SIGNAL_FORMULA, ridge, Optimiser(max_rounds=1))
    assert collected_bytes[-1] == pytest.approx(8 * 140_000, 0.01)


def test_feature_limit_applies_only_to_working_set(spark, monkeypatch):
    monkeypatch.setattr(sparse, "MAX_FEATURES", 100)
    df = spark.range(7_000, numPartitions=2)
    assert (
        fit_sparse_elastic_net(
            df, SINGLE_SIGNAL_FORMULA, Penalty(0.5), Optimiser()
        ).terms.count()
        == 70_002
    )
    with pytest.raises(TooManyFeaturesError):
        fit_sparse_elastic_net(df, SINGLE_SIGNAL_FORMULA, Penalty(0.001), Optimiser())


@pytest.mark.parametrize(("binary", "standardize"), [(False, True), (True, False)])
def test_incremental_working_set_matches_full_fit(
    masked, monkeypatch, binary, standardize
):
    penalties = [Penalty(strength, standardize=standardize) for strength in (10, 0.1)]
    full_models = fit_sparse_path(
        masked, ENTRIES_FORMULA, penalties, Optimiser(tolerance=1e-8), binary
    )
    monkeypatch.setattr(STEP_PATCH_TARGET, 1)
    incremental_models = fit_sparse_path(
        masked, ENTRIES_FORMULA, penalties, Optimiser(tolerance=1e-8), binary
    )
    for actual, expected in zip(
        map(coefficients, incremental_models),
        map(coefficients, full_models),
        strict=True,
    ):
        assert actual == pytest.approx(expected, rel=1e-5, abs=0)
    assert [coefficients(model)[False, 1] < 0 for model in incremental_models] == [
        False,
        True,
    ]
    assert all(model.summary.first().converged for model in incremental_models)


def test_not_converged_when_max_rounds_reached_with_incomplete_working_set(
    masked, monkeypatch
):
    monkeypatch.setattr(STEP_PATCH_TARGET, 1)
    for max_rounds in (2, 3):
        summary = fit_sparse_elastic_net(
            masked, ENTRIES_FORMULA, Penalty(0.1), Optimiser("lbfgs", max_rounds)
        ).summary.first()
        assert (summary.num_iterations, summary.converged) == (max_rounds, False)


def test_overflowing_feature_raises_instead_of_being_skipped(spark, monkeypatch):
    monkeypatch.setattr(STEP_PATCH_TARGET, 1)
    with pytest.raises(ArithmeticError), np.errstate(all="ignore"):
        fit_sparse_elastic_net(
            spark.range(4),
            SparseFormula("id", "map(0, id * 1e200, 1, 1D)"),
            Penalty(0.1),
        )
