"""Expected results for both batch and streaming jobs, computed by brute force from the source tables."""

import numpy as np

from tests.support import brute_force as bf
from tests.support.compare import column

WORK_FEATURES = ["hours", "bachelor", "married"]
RISK_FACTORS = ["treatment", "trait_anxiety"]


def answers(tables):
    return bf.usable(tables.rows("census"), "earns", *WORK_FEATURES)


def add_linear_predictions(rows, label, features, coef):
    predictions = [bf.score(row, features, coef) for row in rows]
    return [
        {
            **row,
            "predict": value,
            "residual": None if None in (value, row[label]) else row[label] - value,
        }
        for row, value in zip(rows, predictions)
    ]


def residuals(tables):
    return add_linear_predictions(
        answers(tables),
        "earns",
        WORK_FEATURES,
        bf.fit_least_squares(answers(tables), "earns", WORK_FEATURES).coef,
    )


def get_labelled_patients(tables):
    return [
        row
        for row in bf.usable(tables.rows("patients"), *RISK_FACTORS)
        if row["second_attack"] in (0, 1)
    ]


def fit_risk_model(rows):
    return bf.fit_logistic(
        bf.build_design_matrix(rows, RISK_FACTORS),
        np.array(column(rows, "second_attack")),
    )


def add_logistic_predictions(rows, coef):
    result = []
    for row in rows:
        log_odds = bf.score(row, RISK_FACTORS, coef)
        prediction = None if log_odds is None else int(log_odds > 0)
        correct = (
            None
            if None in (prediction, row["second_attack"])
            else int(prediction == row["second_attack"])
        )
        result.append({**row, "logr_predict": prediction, "correct": correct})
    return result


def samples(tables):
    return np.array(
        column(
            bf.filter_valid_vectors(tables.rows("point_samples"), "points", 13),
            "points",
        )
    )


def squared_distances(points, centres):
    return np.stack(
        [np.sum((points - centre) ** 2, axis=1) for centre in centres], axis=1
    )


def fit_reference_kmeans(points):
    centres = points.mean(axis=0) + np.outer([-1, 1], points.std(axis=0))
    assignments, iterations, reassigned_fraction = np.full(len(points), -1), 0, 1.0
    while iterations < 20 and reassigned_fraction >= 0.001:
        prev_assignments, assignments = assignments, squared_distances(
            points, centres
        ).argmin(axis=1)
        centres = [
            points[assignments == i].mean(axis=0) if i in assignments else centres[i]
            for i in (0, 1)
        ]
        iterations, reassigned_fraction = iterations + 1, np.mean(
            prev_assignments != assignments
        )
    sizes = np.bincount(assignments, minlength=2).tolist()
    return [
        {
            "cluster_id": i,
            "centroid": centres[i].tolist(),
            "size": sizes[i],
            "num_iterations": iterations,
        }
        for i in (0, 1)
    ]
