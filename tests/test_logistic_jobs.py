"""Test the logistic regression jobs against an in-memory reference implementation."""

import math

import numpy as np

from fitloom.operators import joins
from fitloom.plans import districts, risk, wide_models
from tests.support import brute_force as bf
from tests.support.compare import assert_same_rows, column, fetch, grouped, pick
from tests.support.expected import (
    RISK_FACTORS,
    fit_risk_model,
    add_logistic_predictions,
    get_labelled_patients,
)

PATIENT_COLUMNS = ["id", "second_attack", *RISK_FACTORS]


def probabilities_and_labels(tables):
    rows = get_labelled_patients(tables)
    return (
        bf.sigmoid(
            bf.build_design_matrix(rows, RISK_FACTORS) @ fit_risk_model(rows).coef
        ),
        np.array(column(rows, "second_attack")) == 1,
    )


def test_risk_model_report(spark, tables, warehouse):
    fit = fit_risk_model(get_labelled_patients(tables))
    expected = [
        {
            "attribute": name,
            "coefficient": coef,
            "standard_error": std_err,
            "z_stat": coef / std_err,
            "pvalue": math.erfc(abs(coef / std_err) / math.sqrt(2)),
            "odds_ratio": math.exp(coef),
        }
        for name, coef, std_err in zip(
            ["intercept", *RISK_FACTORS], fit.coef, fit.std_err
        )
    ]
    assert_same_rows(
        fetch(risk.patients_logistic_job(spark, tables.dir, warehouse.root)), expected
    )
    [model] = fetch(warehouse.read("patients_logregr"))
    assert (
        model["converged"]
        and model["num_iterations"] <= 20
        and model["num_rows"] == len(get_labelled_patients(tables))
    )


def test_predictions_and_accuracy(spark, tables):
    expected = add_logistic_predictions(
        tables.rows("patients"), fit_risk_model(get_labelled_patients(tables)).coef
    )
    for row in expected:
        row["predicted"] = (
            None if row["logr_predict"] is None else row["logr_predict"] == 1
        )
    assert_same_rows(
        fetch(risk.patients_prediction_job(spark, tables.dir)),
        pick(expected, "id", "predicted", "logr_predict", "second_attack", "correct"),
    )
    correct_flags = column(bf.usable(expected, "correct"), "correct")
    actual = fetch(risk.patients_accuracy_job(spark, tables.dir))
    assert_same_rows(
        actual, [{"accuracy": np.mean(correct_flags), "num_rows": len(correct_flags)}]
    )


def test_threshold_sweep(spark, tables):
    probabilities, is_positive = probabilities_and_labels(tables)
    expected = []
    for pct in range(5, 100, 5):
        predicted = probabilities > pct / 100
        confusion_masks = {
            "true_pos": predicted & is_positive,
            "false_pos": predicted & ~is_positive,
            "true_neg": ~predicted & ~is_positive,
            "false_neg": ~predicted & is_positive,
        }
        counts = {name: int(mask.sum()) for name, mask in confusion_masks.items()}
        expected.append(
            {
                "threshold_pct": pct,
                **counts,
                "accuracy": np.mean(predicted == is_positive),
            }
        )
    assert_same_rows(fetch(risk.logistic_threshold_sweep(spark, tables.dir)), expected)


def test_ranking_metrics_match_pairwise_reference(spark, tables, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    probabilities, is_positive = probabilities_and_labels(tables)
    expected = {
        "num_rows": len(is_positive),
        "auc": np.mean(
            [
                np.mean(np.sign(p - probabilities[~is_positive]) + 1) / 2
                for p in probabilities[is_positive]
            ]
        ),
        "log_loss": -np.mean(
            np.log(np.where(is_positive, probabilities, 1 - probabilities))
        ),
        "baseline_accuracy": max(is_positive.mean(), 1 - is_positive.mean()),
    }
    assert_same_rows(
        fetch(risk.logistic_ranking_quality(spark, tables.dir)), [expected]
    )


def test_holdout_logistic_fits_on_training_rows_only(spark, tables, warehouse):
    actual = fetch(risk.holdout_logistic(spark, tables.dir, warehouse.root))
    assert_same_rows(pick(actual, *PATIENT_COLUMNS), get_labelled_patients(tables))
    splits = grouped(actual, "train_test")
    coef = fit_risk_model(splits["train"]).coef
    expected = [
        {**row, "probability": bf.sigmoid(bf.score(row, RISK_FACTORS, coef))}
        for row in add_logistic_predictions(actual, coef)
    ]
    assert_same_rows(actual, expected)
    assert_same_rows(
        fetch(
            warehouse.read("patients_holdout_accuracy").select("train_test", "accuracy")
        ),
        [
            {"train_test": name, "accuracy": np.mean(column(rows, "correct"))}
            for name, rows in splits.items()
        ],
    )


def test_array_logistic(spark, tables):
    rows = [
        row
        for row in bf.filter_valid_vectors(tables.rows("feature_rows"), "x", 24)
        if row["outcome"] in (0, 1)
    ]
    fit = bf.fit_logistic(
        np.array([[1.0, *row["x"]] for row in rows]), np.array(column(rows, "outcome"))
    )
    [model] = fetch(wide_models.array_logistic(spark, tables.dir))
    assert 1 <= model.pop("num_iterations") <= 20
    assert_same_rows([model], [{**vars(fit), "num_rows": len(rows)}])


def test_district_logistic_models(spark, tables):
    valid_rows = [
        row
        for row in bf.usable(tables.rows("census"), "earns")
        if row["bachelor"] in (0, 1)
    ]
    expected = []
    for district, rows in grouped(valid_rows, "district_id").items():
        negatives, positives = (
            column(grouped(rows, "bachelor")[label], "earns") for label in (0, 1)
        )
        estimable = (
            bool(negatives and positives)
            and max(negatives) > min(positives)
            and max(positives) > min(negatives)
        )
        coef = [None, None]
        if estimable:
            coef = bf.fit_logistic(
                bf.build_design_matrix(rows, ["earns"]) / [1, 10_000],
                np.array(column(rows, "bachelor")),
            ).coef
        model = {"estimable": estimable, "intercept": coef[0], "slope": coef[1]}
        expected.append({"district_id": district, "num_rows": len(rows), **model})
    assert_same_rows(
        fetch(districts.district_logistic_models(spark, tables.dir)), expected
    )


def test_district_logistic_scoring_uses_matching_district_model(
    spark, awkward, warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 300)
    actual = fetch(
        districts.district_logistic_scoring(spark, awkward.dir, warehouse.root)
    )
    coef_by_district = dict(
        warehouse.read("district_logregr")
        .select("district_id", "coef")
        .filter("coef IS NOT NULL")
        .collect()
    )
    expected = []
    for row in pick(
        awkward.rows("census"), "person_id", "district_id", "earns", "bachelor"
    ):
        scores = {"probability": None, "predicted": None}
        if row["district_id"] in coef_by_district and row["earns"] is not None:
            log_odds = np.dot(
                coef_by_district[row["district_id"]], [1, row["earns"] / 10_000]
            )
            scores = {
                "probability": bf.sigmoid(log_odds),
                "predicted": bool(log_odds > 0),
            }
        expected.append(row | scores)
    assert_same_rows(actual, expected)
