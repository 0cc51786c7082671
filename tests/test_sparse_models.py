from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from fitloom.operators import logistic, sparse
from fitloom.operators.elastic_net import fit_elastic_net, fit_elastic_net_logistic
from fitloom.operators.formula import Formula
from fitloom.operators.sparse import SparseFormula, TooManyFeaturesError
from fitloom.operators.sparse_models import (
    fit_sparse_elastic_net,
    fit_sparse_logistic,
    predict_sparse,
)
from fitloom.plans import sparse_models, wide_models
from fitloom.plans.risk import RISK_FORMULA
from fitloom.plans.sql import load_sql
from fitloom.runtime import create_local_dataframe
from fitloom.solvers.descent import OPTIMISERS, Optimiser
from fitloom.solvers.penalised import Penalty
from fitloom.sources.tables import load
from tests.support.compare import column, fetch, grouped
from tests.support.tables import Tables


class SparseDesignMatrix:
    """COO design matrix built from one feature-to-value dict per sample, used to check optimality conditions."""

    def __init__(self, samples):
        feature_index = defaultdict(lambda: len(feature_index))
        entries = [
            (i, feature_index[name], value)
            for i, sample in enumerate(samples)
            for name, value in sample.items()
        ]
        self.rows, self.columns, self.values = map(np.array, zip(*entries))
        self.names = list(feature_index)
        self.size = len(samples)

    def times(self, coef):
        return np.bincount(self.rows, self.values * coef[self.columns], self.size)

    def mean_products(self, row_weights, power=1):
        return (
            np.bincount(self.columns, self.values**power * row_weights[self.rows])
            / self.size
        )

    def deviations(self):
        ones = np.ones(self.size)
        return np.sqrt(self.mean_products(ones, 2) - self.mean_products(ones) ** 2)


def assert_elastic_net_minimum(design, labels, coef, intercept, penalty):
    residuals = labels - intercept - design.times(coef)
    stddevs = design.deviations()
    neg_grad = (
        design.mean_products(residuals - residuals.mean()) / stddevs
        - penalty.l2 * coef * stddevs
    )
    assert abs(residuals.mean()) < 1e-7
    assert (
        np.where(
            coef == 0,
            np.abs(neg_grad) - penalty.l1,
            np.abs(neg_grad - penalty.l1 * np.sign(coef)),
        ).max()
        < 1e-7
    )


def test_district_coefficients_satisfy_optimality_conditions(spark, tables, warehouse):
    feature_cols = ("hours", "bachelor", "married")
    valid_rows = [
        row
        for row in tables.rows("census")
        if None not in (row["earns"], *map(row.get, feature_cols))
    ]
    design = SparseDesignMatrix(
        [
            {(x, None): row[x] for x in feature_cols}
            | {("district", row["district_id"]): 1}
            for row in valid_rows
        ]
    )
    actual = sparse_models.sparse_elastic_net_job(
        spark, tables.dir, warehouse.root
    ).collect()
    coef = {(attribute, district): value for attribute, district, value in actual}
    assert len(actual) == len(coef) and coef.keys() == {
        *design.names,
        ("intercept", None),
    }
    labels = np.array(column(valid_rows, "earns")) / 1000
    slopes = np.array([coef[name] for name in design.names])
    assert_elastic_net_minimum(
        design, labels, slopes, coef["intercept", None], Penalty(0.1)
    )
    [summary] = fetch(warehouse.read("census_district_en", "summary"))
    assert (
        summary["num_rows_used"],
        summary["num_features"],
        summary["converged"],
    ) == (len(valid_rows), len(slopes), True)


def test_phrase_model_with_over_100k_features_satisfies_optimality_conditions(
    spark, given, warehouse
):
    passages = Tables(given.folder.with_name("sf0.1"))
    samples = []
    labels = []
    for tokens in grouped(passages.sql(load_sql("passage_tokens")), "id").values():
        tokens = column(sorted(tokens, key=lambda token: token["word_no"]), "word")
        if words := [token.lower() for token in tokens if token[0].isalnum()]:
            counts = Counter([*words, *map(" ".join, zip(words, words[1:]))])
            samples.append(
                {phrase: count / len(words) for phrase, count in counts.items()}
            )
            labels.append(len(words) / max(1, sum(token in ".!?" for token in tokens)))
    design = SparseDesignMatrix(samples)
    coef = dict(
        sparse_models.phrase_elastic_net_job(spark, passages.dir, warehouse.root)
        .drop("num_cases")
        .collect()
    )
    assert (
        warehouse.read("sentence_length_en").count() - 1 == len(design.names) > 100_000
    )
    slopes = np.array([coef.get(name, 0.0) for name in design.names])
    assert 0 < np.count_nonzero(slopes) == len(coef) - 1 < 1_000
    assert_elastic_net_minimum(
        design, np.array(labels), slopes, coef[None], Penalty(0.5)
    )


def test_verb_coefficients_are_optimal_and_reproduce_stored_accuracy(
    spark, tables, warehouse
):
    tokens = {
        (row["sentence_id"], row["word_no"]): row for row in tables.rows("tagged_words")
    }
    labelled_keys = [key for key in tokens if tokens[key]["pos"] is not None]
    offsets = {"previous": -1, "current": 0, "next": 1}
    samples = [
        {
            (name, tokens[sentence, i + offset]["word"]): 1
            for name, offset in offsets.items()
            if (sentence, i + offset) in tokens
        }
        for sentence, i in labelled_keys
    ]
    design = SparseDesignMatrix(samples)
    labels = np.array([tokens[key]["pos"].startswith("VB") for key in labelled_keys])
    terms_df = sparse_models.sparse_logistic_job(spark, tables.dir, warehouse.root)
    actual = {(row.attribute, row.word): row for row in terms_df.collect()}
    intercept = actual.pop(("intercept", None))
    assert {name: row.num_cases for name, row in actual.items()} == Counter(
        name for sample in samples for name in sample
    )

    coef = np.array([actual[name].coef for name in design.names])
    log_odds = intercept.coef + design.times(coef)
    errors = 1 / (1 + np.exp(-log_odds)) - labels
    assert (
        max(
            abs(errors.mean()),
            np.abs(design.mean_products(errors) + 0.0001 * coef).max(),
        )
        < 1e-10
    )
    [summary], [metrics] = fetch(warehouse.read("verb_logregr", "summary")), fetch(
        warehouse.read("verb_accuracy")
    )
    assert (
        summary["num_rows_used"]
        == intercept.num_cases
        == len(samples)
        == len(tokens) - summary["num_rows_skipped"]
    )
    assert metrics["accuracy"] == pytest.approx(np.mean((log_odds > 0) == labels))


@pytest.mark.parametrize("method", OPTIMISERS)
def test_sparse_fit_with_shuffle_aggregation_matches_dense_fit(
    spark, awkward, monkeypatch, method
):
    monkeypatch.setattr(sparse, "_MAX_COLLECTED_NUMBERS", 0)
    monkeypatch.setattr(sparse, "_SLICE_LENGTH", 2)
    patients_df = load(spark, awkward.dir, "patients").repartition(2)
    penalty = Penalty(0.02, standardize=method == "fista")
    optimiser = Optimiser(method, tolerance=1e-9)
    dense_formula = Formula(
        "second_attack", ["treatment", "trait_anxiety + 1e6", "0.1D"]
    )
    entries_sql = ", ".join(
        f"struct({i}, ({feature}) / 2)"
        for i, feature in [*enumerate(dense_formula.features)] * 2
    )
    sparse_to_dense = {
        fit_sparse_elastic_net: fit_elastic_net,
        fit_sparse_logistic: fit_elastic_net_logistic,
    }
    for fit_sparse, fit_dense in sparse_to_dense.items():
        terms_df, summary_df = fit_sparse(
            patients_df,
            SparseFormula(dense_formula.label, f"array({entries_sql})"),
            penalty,
            optimiser,
        )
        expected = fit_dense(patients_df, dense_formula, penalty).first()
        assert column(fetch(terms_df.orderBy("feature")), "coef") == pytest.approx(
            expected.coef, 1e-6
        )
        assert summary_df.first().num_rows_used == expected.num_rows


def test_training_skips_invalid_rows_and_prediction_handles_edge_cases(
    spark, warehouse
):
    entries = [
        [("a", 1.0)],
        [(None, 1.0)],
        [],
        None,
        [("a", None)],
        [("b", float("nan"))],
        [None],
        [("unseen", 9.0)],
    ]
    labels = [3.0, 5.0, 1.0, 7.0, 7.0, 7.0, 7.0, None]
    df = create_local_dataframe(
        spark,
        zip(labels, entries),
        "y double, entries array<struct<k: string, x: double>>",
    ).coalesce(1)
    formula = SparseFormula("y", "entries")
    terms_df = fit_sparse_elastic_net(df, formula, Penalty(0), Optimiser()).store(
        warehouse, "m"
    )
    summary = warehouse.read("m", "summary").first()
    assert (summary.num_features, summary.num_rows_used, summary.num_rows_skipped) == (
        2,
        3,
        5,
    )
    scores = column(fetch(predict_sparse(df, terms_df, formula)), "predict")
    assert scores == pytest.approx([3, 5, 1, None, None, None, None, 1])

    unfitted_terms_df = fit_sparse_logistic(
        df, replace(formula, label="y > 0"), Penalty(1)
    ).terms
    assert set(
        column(fetch(predict_sparse(df, unfitted_terms_df, formula)), "predict")
    ) == {None}


def test_feature_keys_are_distinguished_by_null_position_and_feature_limit_is_enforced(
    spark, monkeypatch
):
    df = spark.range(2)
    formula = SparseFormula(
        "id", "map(struct(nullif(id, 0) * 7, nullif(id, 1) + 7), 1)"
    )
    assert (
        fit_sparse_elastic_net(df, formula, Penalty(0), Optimiser()).terms.count() == 3
    )
    monkeypatch.setattr(sparse, "MAX_FEATURES", 1)
    with pytest.raises(TooManyFeaturesError):
        fit_sparse_elastic_net(df, formula, Penalty(1))


def test_gradient_based_logistic_fit_matches_newton(spark, given, awkward, monkeypatch):
    patients_df = load(spark, awkward.dir, "patients")
    no_intercept_formula = replace(RISK_FORMULA, intercept=False)
    newton_fits = [
        wide_models.array_logistic(spark, given.dir).first(),
        logistic.fit_logistic(patients_df, no_intercept_formula).first(),
    ]
    monkeypatch.delattr(logistic, "likelihood_sums")
    gradient_fits = [
        wide_models.array_logistic_by_gradients(spark, given.dir).first(),
        logistic.fit_logistic(
            patients_df, no_intercept_formula, optimiser=Optimiser()
        ).first(),
    ]
    for actual, expected in zip(gradient_fits, newton_fits):
        assert actual.converged and actual.num_rows == expected.num_rows
        assert actual.coef == pytest.approx(expected.coef, 1e-5, 1e-6)
        assert actual.log_likelihood == pytest.approx(expected.log_likelihood, 1e-11)


@pytest.mark.parametrize("method", OPTIMISERS)
@pytest.mark.parametrize("seed", range(12))
def test_optimisers_agree_with_coordinate_descent_on_correlated_features(method, seed):
    rng = np.random.default_rng(seed)
    penalty = Penalty(0.05, alpha=seed % 3 / 2.5, tolerance=1e-13)
    x = rng.standard_normal((30, 40)) + seed % 4 * rng.standard_normal((30, 1))
    x[:, 1:4] = x[:, :1]
    x /= x.std(axis=0)
    gram = x.T @ x / 30
    target = x.T @ rng.standard_normal(30) / 30

    def compute_loss_and_grad(w):
        return (
            w @ gram @ w / 2 - target @ w + penalty.l2 * w @ w / 2,
            gram @ w - target + penalty.l2 * w,
        )

    minimum = Optimiser(method).minimise(
        compute_loss_and_grad, np.zeros(40), np.full(40, penalty.l1)
    )
    expected = penalty.minimise(gram, target, np.ones(40))
    assert minimum.converged and minimum.point == pytest.approx(expected, abs=1e-6)
    assert ((minimum.point == 0) == (expected == 0)).all()
    assert Optimiser(method, max_rounds=3).minimise(
        compute_loss_and_grad, np.zeros(40), np.full(40, penalty.l1)
    )[1:] == (3, False)
