"""Logistic regression for the risk of a second heart attack: training, prediction and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fitloom.functions.sql_functions import register_sql_functions
from fitloom.operators import bagging, evaluation, logistic
from fitloom.operators.formula import Formula
from fitloom.operators.models import term_report
from fitloom.operators.numbering import number_any
from fitloom.operators.resampling import Bags, with_draw_counts
from fitloom.operators.splitting import IS_TRAINING, split_by_key
from fitloom.runtime import ScratchSpace, create_local_dataframe
from fitloom.sources.tables import load
from fitloom.sources.warehouse import Warehouse

RISK_FORMULA = Formula("second_attack", ("treatment", "trait_anxiety"))
RISK_MODEL_TABLE = "patients_logregr"
RISK_RESULTS_TABLE = "patients_logregr_results"

_SCORE_SQL = """
    SELECT id,
           int(logistic_predict((SELECT coef FROM patients_logregr), array(1, {features}))) AS logr_predict,
           second_attack
    FROM {{patients}}"""
_REPORT_SQL = """
    SELECT (SELECT coef FROM patients_logregr) AS coef,
           num_rows_used,
           num_rows_skipped,
           (SELECT avg(int(logr_predict = second_attack)) FROM patients_logregr_results) AS accuracy
    FROM patients_logregr_summary"""


def train_risk_model(
    patients: DataFrame, warehouse: Warehouse, name: str = RISK_MODEL_TABLE
) -> DataFrame:
    """Train the risk model on all valid patient rows and overwrite the model and summary tables."""
    return logistic.train_logistic(
        patients, warehouse, name, RISK_FORMULA, discrete=True
    )


def classify_patients(patients: DataFrame, model: DataFrame) -> DataFrame:
    """Classify patients, adding the predicted class (0 or 1) as `logr_predict` and a `correct` flag."""
    predictions = logistic.classify(patients, model, RISK_FORMULA)
    is_correct = evaluation.is_correct("predicted", RISK_FORMULA.label)
    return predictions.select("*", expr("int(predicted) AS logr_predict"), is_correct)


def store_predictions(patients: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Classify every patient with the saved model and overwrite the results table."""
    predictions = classify_patients(patients, warehouse.read(RISK_MODEL_TABLE))
    return warehouse.replace(
        RISK_RESULTS_TABLE, predictions.select("id", "logr_predict", RISK_FORMULA.label)
    )


def patients_logistic_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the risk model, and report each term's significance and odds ratio."""
    model = train_risk_model(
        load(spark, data_dir, "patients"), Warehouse(spark, output_dir)
    )
    columns = {
        "attribute": "features",
        "coefficient": "coef",
        "standard_error": "std_err",
        "z_stat": "z_stats",
        "pvalue": "p_values",
        "odds_ratio": "odds_ratios",
    }
    return term_report(model, columns)


def patients_prediction_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each patient's predicted class and return the predictions with a `correct` flag."""
    patients = load(spark, data_dir, "patients")
    warehouse = Warehouse(spark, output_dir)
    train_risk_model(patients, warehouse)
    return store_predictions(patients, warehouse).select(
        "id",
        expr("logr_predict = 1 AS predicted"),
        "logr_predict",
        RISK_FORMULA.label,
        evaluation.is_correct("logr_predict", RISK_FORMULA.label),
    )


def patients_accuracy_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the prediction job and return the accuracy of the saved predictions."""
    metrics = evaluation.accuracy(patients_prediction_job(spark, data_dir, output_dir))
    return metrics.selectExpr("accuracy", "num_judged AS num_rows")


def sql_named_tables_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the risk model twice under the same table name, scoring and reporting each run through SQL views."""
    patients = load(spark, data_dir, "patients")
    warehouse = Warehouse(spark, output_dir, views=True)
    register_sql_functions(spark, ["logistic_predict"])
    reports = []
    for run_no, formula in enumerate(
        [RISK_FORMULA.without(["treatment"]), RISK_FORMULA], 1
    ):
        logistic.train_logistic(
            patients, warehouse, RISK_MODEL_TABLE, formula, discrete=True
        )
        scoring_query = _SCORE_SQL.format(features=", ".join(formula.features))
        warehouse.replace(
            RISK_RESULTS_TABLE, spark.sql(scoring_query, patients=patients)
        )
        reports.append((run_no, *spark.sql(_REPORT_SQL).first()))
    schema = "run_no int, coef array<double>, num_rows_used bigint, num_rows_skipped bigint, accuracy double"
    return create_local_dataframe(spark, reports, schema)


def logistic_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix at thresholds from 5% to 95%, for choosing a decision threshold."""
    return evaluation.confusion_by_threshold(
        _fitted(spark, data_dir), RISK_FORMULA.label, range(5, 100, 5)
    )


def logistic_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model's ranking performance and the quality of its predicted probabilities."""
    return evaluation.ranking_quality(_fitted(spark, data_dir), RISK_FORMULA.label)


def holdout_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Fit the risk model on the training set, classify the training and test sets, and save the accuracy of each."""
    warehouse = Warehouse(spark, output_dir)
    valid_df = load(spark, data_dir, "patients").filter(RISK_FORMULA.usable_binary())
    split_df = warehouse.replace(
        "patients_holdout", split_by_key(valid_df, "id", seed).drop("random")
    )
    model = train_risk_model(
        split_df.filter(IS_TRAINING), warehouse, "patients_holdout_logregr"
    )
    predictions = classify_patients(split_df, model)
    warehouse.replace(
        "patients_holdout_accuracy", evaluation.accuracy(predictions, ["train_test"])
    )
    return predictions.drop("log_odds", "predicted")


def bagged_logistic_out_of_bag(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_bags: int = 15,
    seed: int = 0,
) -> DataFrame:
    """Classify patients by majority vote of bagged models and save the out-of-bag accuracy.

    A row's out-of-bag votes come from models that were not trained on it, so the accuracy of their
    majority estimates the accuracy on new patients. Ties resolve to class 0.
    """
    warehouse = Warehouse(spark, output_dir)
    patients = load(spark, data_dir, "patients")
    with ScratchSpace(spark) as scratch:
        numbered_patients = number_any(
            patients.filter(RISK_FORMULA.usable_binary()), scratch=scratch
        )
        draw_counts_df = with_draw_counts(
            numbered_patients.rows, Bags.full_size(numbered_patients, num_bags, seed)
        )
        fitted_models = bagging.fit_logistic_bags(
            draw_counts_df, num_bags, RISK_FORMULA
        )
        saved_models = warehouse.replace("patients_bagged_logregr", fitted_models)
        votes = bagging.count_votes(draw_counts_df, saved_models, RISK_FORMULA).drop(
            "rownum", "draw_counts"
        )
        saved_votes = warehouse.replace("patients_bagged_votes", votes)
    is_oob_correct = evaluation.is_correct(
        "if(oob_bags > 0, 2 * oob_votes > oob_bags, NULL)", RISK_FORMULA.label
    )
    warehouse.replace(
        "patients_out_of_bag_accuracy",
        evaluation.accuracy(saved_votes.select(is_oob_correct)),
    )
    return saved_votes


def _fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = load(spark, data_dir, "patients").filter(RISK_FORMULA.usable_binary())
    return logistic.classify(
        valid_df,
        logistic.fit_logistic(valid_df, RISK_FORMULA, discrete=True),
        RISK_FORMULA,
    )
