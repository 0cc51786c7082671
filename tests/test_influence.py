import numpy as np
import pytest

from fitloom.operators.formula import Formula
from fitloom.operators.influence import diagnose_linear
from fitloom.plans.prices import influential_sales_job
from fitloom.runtime import create_local_dataframe
from tests.support.awkward import INT_MAX
from tests.support.compare import assert_same_rows, column, fetch, pick
from tests.support.plans import get_executed_plan, find_shuffles
from tests.support.tables import Tables

REPORT_COLUMNS = ("id", "tax", "bath", "size", "price")


def expected_report(houses):
    matrix = np.array([[1, *map(row.get, REPORT_COLUMNS[1:])] for row in houses], float)
    is_valid = np.isfinite(matrix).all(axis=1)
    x, y = matrix[is_valid, :4], matrix[is_valid, 4]
    n, rank = len(y), np.linalg.matrix_rank(x)
    residuals = y - x @ np.linalg.lstsq(x, y)[0]
    leverages = np.square(np.linalg.svd(x, full_matrices=False).U[:, :rank]).sum(axis=1)
    is_defined = (leverages <= 0.999) & (residuals @ residuals > 1e-12 * y @ y)
    cooks_distances = [
        (
            float(
                e**2 * h * (n - rank) / (rank * (residuals @ residuals) * (1 - h) ** 2)
            )
            if defined
            else None
        )
        for e, h, defined in zip(residuals, leverages, is_defined)
    ]
    influential = (leverages > 0.999) | (np.array(cooks_distances, float) > 4 / n)
    y_refit = (
        [None] * n
        if influential.all()
        else (x @ np.linalg.lstsq(x[~influential], y[~influential])[0]).tolist()
    )
    names = "residual", "leverage", "cooks_distance", "influential", "refit_predict"
    diagnostics = zip(
        residuals.tolist(),
        leverages.tolist(),
        cooks_distances,
        influential.tolist(),
        y_refit,
    )
    valid_rows = [
        row for row, valid in zip(pick(houses, *REPORT_COLUMNS), is_valid) if valid
    ]
    return [
        row | dict(zip(names, values)) for row, values in zip(valid_rows, diagnostics)
    ]


def test_quarantines_influential_sales_and_refits_without_them(
    spark, tables, warehouse
):
    report = influential_sales_job(spark, tables.dir, warehouse.root)
    expected = expected_report(tables.rows("houses"))
    assert not find_shuffles(report) and "Python" not in get_executed_plan(report)
    assert_same_rows(fetch(report), expected, 1e-6)
    quarantine_df = warehouse.read("influential_sales_quarantine")
    influential_rows = [row for row in expected if row["influential"]]
    assert_same_rows(
        fetch(quarantine_df), pick(influential_rows, *quarantine_df.columns), 1e-6
    )
    counts = [
        warehouse.read(f"houses_linregr{suffix}", "summary").first().num_rows_used
        for suffix in ("", "_refit")
    ]
    assert (
        counts == [len(expected), len(expected) - len(influential_rows)]
        and influential_rows
    )


@pytest.mark.parametrize("bedroom", [10, 11, 12, 13, 14, 15])
def test_handles_single_row_collinear_and_perfect_fit_inputs(
    spark, awkward, tmp_path, bedroom
):
    houses = [row for row in awkward.rows("houses") if row["bedroom"] == bedroom]
    actual = fetch(
        influential_sales_job(spark, Tables.write(tmp_path, houses=houses).dir)
    )
    assert_same_rows(actual, expected_report(houses), 1e-6)


def test_sentinel_row_is_flagged_by_leverage(spark, awkward, tmp_path):
    houses = [
        *awkward.rows("houses"),
        dict(id=-1, tax=INT_MAX, bedroom=1, bath=1.0, price=1, size=INT_MAX, lot=1),
    ]
    actual = fetch(
        influential_sales_job(spark, Tables.write(tmp_path, houses=houses).dir)
    )
    assert [
        (row["cooks_distance"], row["influential"]) for row in actual if row["id"] == -1
    ] == [(None, True)]
    assert sum(column(actual, "leverage")) == pytest.approx(4, 1e-9)


@pytest.mark.parametrize("intercept", [True, False])
def test_cooks_distance_matches_leave_one_out_definition(spark, intercept):
    values = np.random.default_rng(0).standard_normal((20, 3))
    df = create_local_dataframe(
        spark, values.tolist(), "a double, b double, y double"
    ).coalesce(1)
    x = np.column_stack([np.ones((20, int(intercept))), values[:, :2]])
    y = values[:, 2]
    coef, [rss], rank, _ = np.linalg.lstsq(x, y)
    prediction_deltas = [
        x @ (coef - np.linalg.lstsq(np.delete(x, i, 0), np.delete(y, i))[0])
        for i in range(20)
    ]
    actual = fetch(
        diagnose_linear(df, Formula("y", ["a", "b"], intercept=intercept)).rows
    )
    expected = np.square(prediction_deltas).sum(axis=1) * (20 - rank) / (rank * rss)
    assert column(actual, "cooks_distance") == pytest.approx(expected)
