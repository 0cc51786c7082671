"""Check that rows with large sentinel values do not reduce the rank or accuracy of any fit."""

from datetime import date, datetime

import numpy as np
import pytest

from fitloom.plans import districts, earnings, prices, risk, streams, wide_models
from tests.support import brute_force as bf
from tests.support.awkward import INT_MAX, make_edge_case_rows
from tests.support.compare import assert_same_rows, column, fetch, grouped, pick
from tests.support.expected import (
    WORK_FEATURES,
    answers,
    fit_risk_model,
    get_labelled_patients,
)
from tests.support.tables import Tables

SENTINEL_VALUES = (9_999_999, 99_999_999, INT_MAX)
HOUSE_FEATURES = ["tax", "bath", "size"]


@pytest.fixture(scope="module")
def extreme(tmp_path_factory):
    """Write the edge-case tables with synthetic sentinel rows, spread over tiny groups and combined on the hot key."""
    rows = make_edge_case_rows()
    for i, value in enumerate(SENTINEL_VALUES):
        time_values = (datetime(2024, 10 + i, 15), date(2024, 10 + i, 15))
        rows["census"] += [
            (1, district, *[value] * 4, *time_values)
            for district in (7, 10 + i, 100 + i)
        ]
        rows["census"].append((1, 13 + i, 30_000, *[value] * 3, *time_values))
        rows["houses"] += [
            (1, value, group, float(value), value, value, 1)
            for group in (3, (2, None, 13)[i])
        ]
    rows["feature_rows"] += [
        (10**6 + i, 1.0, 1, [float(INT_MAX)] * 24) for i in range(2)
    ]
    rows["patients"].append((1, 0, INT_MAX, INT_MAX))
    return Tables.write(tmp_path_factory.mktemp("extreme"), **rows)


def fit_exact_models(rows, key, label, features):
    fits = {
        group: bf.fit_least_squares(members, label, features)
        for group, members in grouped(rows, key).items()
    }
    return [
        {"group": group, "rank": fit.rank, "coef": fit.coef}
        for group, fit in fits.items()
    ]


def fetch_stored_models(models_df, key):
    return fetch(models_df.selectExpr(f"{key} AS group", "rank", "coef"))


def test_district_models_and_predictions(spark, extreme, warehouse):
    expected = fit_exact_models(answers(extreme), "district_id", "earns", WORK_FEATURES)
    scored = fetch(districts.district_scoring(spark, extreme.dir, warehouse.root))
    assert_same_rows(
        fetch_stored_models(warehouse.read("district_linregr"), "district_id"),
        expected,
        1e-9,
    )
    coef = {model["group"]: model["coef"] for model in expected}
    for row in scored:
        assert row["predict"] == pytest.approx(
            bf.score(row, WORK_FEATURES, coef.get(row["district_id"])), abs=0.02
        )


def test_upserted_district_models(spark, extreme, warehouse):
    districts.district_model_upsert(spark, extreme.dir, warehouse.root)
    actual = fetch_stored_models(
        warehouse.read("district_linregr_current"), "district_id"
    )
    assert_same_rows(
        actual,
        fit_exact_models(answers(extreme), "district_id", "earns", WORK_FEATURES),
        1e-9,
    )


def test_streamed_monthly_models(spark, extreme, warehouse):
    streams.stream_monthly_regressions(spark, extreme.dir, warehouse.root)
    dated_rows = [row for row in answers(extreme) if row["surveyed_at"]]
    expected = fit_exact_models(
        dated_rows,
        lambda row: row["surveyed_at"].date().replace(day=1),
        "earns",
        WORK_FEATURES,
    )
    assert_same_rows(
        fetch_stored_models(warehouse.read("monthly_linregr"), "survey_month"),
        expected,
        1e-9,
    )


def test_bedroom_models_with_fractional_feature(spark, extreme, warehouse):
    prices.bedroom_regression_job(spark, extreme.dir, warehouse.root)
    expected = fit_exact_models(
        bf.usable(extreme.rows("houses"), "price", *HOUSE_FEATURES),
        "bedroom",
        "price",
        HOUSE_FEATURES,
    )
    assert_same_rows(
        fetch_stored_models(warehouse.read("houses_linregr_bedroom"), "bedroom"),
        expected,
        1e-9,
    )


def test_cross_validation_fold_models(spark, extreme):
    sort_cols = ["person_id", "earns", *WORK_FEATURES]
    sorted_rows = sorted(
        answers(extreme),
        key=lambda row: bf.nulls_last_key(*(row[name] for name in sort_cols)),
    )
    train_sets = [
        [row for i, row in enumerate(sorted_rows, 1) if i % 10 != fold]
        for fold in range(10)
    ]
    expected = [
        {"fold": i, "coef": bf.fit_least_squares(rows, "earns", WORK_FEATURES).coef}
        for i, rows in enumerate(train_sets)
    ]
    actual = fetch(earnings.regression_cross_validation(spark, extreme.dir))
    assert_same_rows(pick(actual, "fold", "coef"), expected, 1e-9)


def test_unpenalised_elastic_net_rmse_matches_least_squares(spark, extreme):
    rows = bf.usable(
        bf.filter_valid_vectors(extreme.rows("feature_rows"), "x", 24), "y"
    )
    rows.sort(key=lambda row: (bf.nulls_last_key(row["id"], row["y"]), row["x"]))
    x, y = np.array(column(rows, "x")), np.array(column(rows, "y"))
    # Subtracting the first feature from the rest preserves the column space and confines sentinels to one column.
    x = np.linalg.qr(np.column_stack([np.ones(len(x)), x[:, 0], x[:, 1:] - x[:, :1]])).Q
    fold_masks = [np.arange(1, len(x) + 1) % 5 == fold for fold in range(5)]
    errors = np.concatenate(
        [
            y[mask] - x[mask] @ np.linalg.lstsq(x[~mask], y[~mask])[0]
            for mask in fold_masks
        ]
    )
    [actual] = fetch(
        wide_models.elastic_net_cross_validation(spark, extreme.dir, lambdas=[0.0])
    )
    assert actual["rmse"] == pytest.approx(np.sqrt(np.mean(errors**2)), rel=1e-6)


def test_risk_model_converges_to_same_fit_as_without_sentinels(
    spark, extreme, awkward, warehouse
):
    actual = fetch(risk.patients_logistic_job(spark, extreme.dir, warehouse.root))
    assert column(actual, "coefficient") == pytest.approx(
        fit_risk_model(get_labelled_patients(awkward)).coef, rel=1e-8
    )
    assert warehouse.read("patients_logregr").first().converged
