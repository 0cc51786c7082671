"""Compare elastic-net jobs with a reference proximal gradient descent fit on the raw rows."""

import numpy as np

from fitloom.plans import prices, wide_models
from tests.support import brute_force as bf
from tests.support.compare import assert_same_rows, column, fetch


def cases(tables, label):
    return bf.usable(
        bf.filter_valid_vectors(tables.rows("feature_rows"), "x", 24), label
    )


def to_feature_label_arrays(rows, label):
    return np.array(column(rows, "x")), np.array(column(rows, label), float)


def test_houses_elastic_net(spark, tables):
    features = ["tax", "bath", "size"]
    rows = bf.usable(tables.rows("houses"), "price", *features)
    coef = bf.elastic_net(
        bf.build_design_matrix(rows, features)[:, 1:],
        np.array(column(rows, "price"), float),
        0.1,
    )
    expected = [
        {"attributes": name, "coef": value}
        for name, value in zip(["intercept", *features], coef)
    ]
    assert_same_rows(fetch(prices.houses_elastic_net_job(spark, tables.dir)), expected)


def test_regularisation_path_selects_same_features_as_reference(spark, tables):
    x, y = to_feature_label_arrays(cases(tables, "y"), "y")
    expected = [
        {
            "lambda_value": lambda_value,
            "term_no": i,
            "coef": value,
            "selected": value != 0,
        }
        for lambda_value in (3.0, 1.0, 0.1)
        for i, value in enumerate(bf.elastic_net(x, y, lambda_value))
    ]
    assert 0 < sum(column(expected, "selected")) < len(expected)
    actual_df = wide_models.elastic_net_path(spark, tables.dir).selectExpr(
        "*", "coef != 0 AS selected"
    )
    assert_same_rows(fetch(actual_df), expected)


def test_logistic_elastic_net(spark, tables):
    x, y = to_feature_label_arrays(
        [row for row in cases(tables, "outcome") if row["outcome"] in (0, 1)], "outcome"
    )
    coef = bf.elastic_net(x, y, 0.1, binary=True)
    expected = [
        {"term_no": i, "coef": value, "selected": value != 0}
        for i, value in enumerate(coef)
    ]
    actual_df = wide_models.elastic_net_logistic(spark, tables.dir).selectExpr(
        "*", "coef != 0 AS selected"
    )
    assert_same_rows(fetch(actual_df), expected)


def test_cross_validation_scores_penalties_and_refits_best(spark, tables, warehouse):
    x, y = to_feature_label_arrays(
        sorted(
            cases(tables, "y"),
            key=lambda row: (bf.nulls_last_key(row["id"]), row["y"], row["x"]),
        ),
        "y",
    )
    fold_ids = np.arange(1, len(y) + 1) % 5
    rmse = {}
    for lambda_value in (0.0, 0.01, 0.1, 1.0):
        coef = np.array(
            [
                bf.elastic_net(x[fold_ids != i], y[fold_ids != i], lambda_value)
                for i in range(5)
            ]
        )[fold_ids]
        rmse[lambda_value] = np.sqrt(
            np.mean((y - coef[:, 0] - np.sum(coef[:, 1:] * x, axis=1)) ** 2)
        )
    best_lambda = min(rmse, key=rmse.get)
    expected = [
        {"lambda_value": key, "rmse": value, "best": key == best_lambda}
        for key, value in rmse.items()
    ]
    assert_same_rows(
        fetch(
            wide_models.elastic_net_cross_validation(spark, tables.dir, warehouse.root)
        ),
        expected,
    )
    assert_same_rows(
        fetch(warehouse.read("features_en").select("coef")),
        [{"coef": bf.elastic_net(x, y, best_lambda)}],
    )
