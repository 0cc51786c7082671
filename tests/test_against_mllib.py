"""Compare fitted models with their MLlib equivalents. MLlib lists the intercept last."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from fitloom import Formula, fit_linear, fit_logistic


@pytest.mark.parametrize(
    "family, label, fit",
    [("gaussian", "y", fit_linear), ("binomial", "flag", fit_logistic)],
)
def test_coefficients_std_errors_and_p_values_match_mllib(spark, family, label, fit):
    df = spark.range(0, 60, 1, 3).selectExpr(
        "hash(id) % 50 AS a",
        "hash(id, 1) % 9 AS b",
        "a / 2 + hash(id, 2) % 70 AS y",
        "int(y > 0) AS flag",
    )
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(df)
    mllib_model = GeneralizedLinearRegression(
        family=family, labelCol=label, tol=1e-12
    ).fit(assembled_df)
    [model] = fit(df, Formula(label, ["a", "b"])).collect()
    assert model.coef == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients]
    )
    assert model.std_err == pytest.approx(
        np.roll(mllib_model.summary.coefficientStandardErrors, 1)
    )
    assert model.p_values == pytest.approx(np.roll(mllib_model.summary.pValues, 1))
