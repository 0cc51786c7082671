"""Each model on a sparse regularisation path minimises the objective for its penalty."""

import numpy as np
import pytest

from fitloom.operators.sparse import SparseFormula
from fitloom.operators.sparse_models import fit_sparse_path
from fitloom.plans import sparse_models
from fitloom.runtime import create_local_dataframe
from fitloom.solvers.penalised import Penalty
from tests.support.compare import assert_same_rows, fetch, pick


def test_path_models_satisfy_optimality_conditions_and_use_warm_starts(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(1, 1, (400, 30)) * (rng.random((400, 30)) < 0.2)
    y = 2 + x[:, :6] @ [4, -3, 2, 1, -0.5, 0.3] + rng.normal(0, 0.3, 400)
    samples = [
        (label, [(f"{i}", v) for i, v in enumerate(row) if v])
        for label, row in zip(y.tolist(), x.tolist())
    ]
    df = create_local_dataframe(spark, samples, "y double, x map<string, double>")
    penalties = [*map(Penalty, (2, 0.1, 0.1))]
    models = fit_sparse_path(df, SparseFormula("y", "x"), penalties)

    nonzero_counts = []
    for penalty, model in zip(penalties, models, strict=True):
        coef = {row.feature: row.coef for row in model.terms.collect()}
        slopes = np.array([coef[f"{i}"] for i in range(30)])
        residuals = y - coef[None] - x @ slopes
        weights = slopes * x.std(axis=0)
        neg_grad = (
            residuals @ (x - x.mean(axis=0)) / x.std(axis=0) / len(y)
            - penalty.l2 * weights
        )
        l1_subgrad = np.where(
            weights != 0,
            penalty.l1 * np.sign(weights),
            np.clip(neg_grad, -penalty.l1, penalty.l1),
        )
        assert np.r_[residuals.mean(), neg_grad] == pytest.approx(
            np.r_[0, l1_subgrad], abs=1e-5
        )
        nonzero_counts.append(np.count_nonzero(weights))
    assert 0 < nonzero_counts[0] < nonzero_counts[1] == nonzero_counts[2]
    assert (
        models[2].summary.first().num_iterations
        <= 2
        < models[1].summary.first().num_iterations
    )


def test_last_step_of_district_path_matches_single_fit(spark, given):
    path = fetch(
        sparse_models.sparse_elastic_net_path(
            spark, given.dir, last_lambda=0.2, num_steps=2
        )
    )
    single_fit = fetch(
        sparse_models.sparse_elastic_net_job(
            spark, given.dir, lambda_value=0.2, optimiser="lbfgs"
        )
    )
    last_step = pick(
        [row for row in path if row["lambda_value"] == 0.2],
        "attribute",
        "district_id",
        "coef",
    )
    assert_same_rows(last_step, [row for row in single_fit if row["coef"]], 1e-5)
    assert {row["lambda_value"] for row in path} == {0.4, 0.2}
