"""Models trained on high-dimensional sparse features, with one feature per district or word."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fitloom.functions.text import tokenize_words
from fitloom.operators.context_tagger import with_neighbours
from fitloom.operators.evaluation import accuracy, is_correct
from fitloom.operators.sparse import SparseFormula
from fitloom.operators.sparse_models import (
    SparseModel,
    classify_sparse,
    fit_sparse_elastic_net,
    fit_sparse_logistic,
    fit_sparse_path,
)
from fitloom.runtime import ScratchSpace, spread
from fitloom.solvers.descent import Optimiser
from fitloom.solvers.penalised import Penalty
from fitloom.sources.tables import load
from fitloom.sources.warehouse import Warehouse

DISTRICT_EARNINGS_FORMULA = SparseFormula(
    "earns / 1000",
    """map(
        struct('hours' AS attribute, bigint(NULL) AS district_id), hours,
        struct('bachelor' AS attribute, bigint(NULL) AS district_id), bachelor,
        struct('married' AS attribute, bigint(NULL) AS district_id), married,
        struct('district' AS attribute, district_id), 1)""",
)
IS_VERB_FORMULA = SparseFormula(
    "startswith(pos, 'VB')",
    """map_filter(map(
        struct('previous' AS attribute, word_before AS word), 1,
        struct('current' AS attribute, word), 1,
        struct('next' AS attribute, word_after AS word), 1), (feature, value) -> feature.word IS NOT NULL)""",
)
SENTENCE_LENGTH_FORMULA = SparseFormula(
    "size(words) / num_sentences",
    """transform(
        concat(words, array_compact(zip_with(words, slice(words, 2, size(words)), (a, b) -> a || ' ' || b))),
        phrase -> struct(phrase, 1 / size(words)))""",
)


def sparse_elastic_net_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    formula: SparseFormula = DISTRICT_EARNINGS_FORMULA,
    alpha: float = 0.5,
    lambda_value: float = 0.1,
    optimiser: str = "fista",
) -> DataFrame:
    """Estimate district effects on earnings with an elastic net, controlling for hours, degree and marital status."""
    # A tiny district's coefficient is divided by a tiny standard deviation, so use a tighter tolerance than usual.
    census = load(spark, data_dir, "census")
    solver = Optimiser(optimiser, tolerance=1e-12)
    model = fit_sparse_elastic_net(
        census, formula, Penalty(lambda_value, alpha), solver
    )
    return _flatten_feature_names(
        model.store(Warehouse(spark, output_dir), "census_district_en")
    ).drop("num_cases")


def sparse_elastic_net_path(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = 0.5,
    last_lambda: float = 0.1,
    num_steps: int = 4,
) -> DataFrame:
    """Return the terms selected as lambda halves along a regularisation path, showing which districts enter first."""
    penalties = [
        Penalty(last_lambda * 2**step, alpha) for step in reversed(range(num_steps))
    ]
    census = load(spark, data_dir, "census")
    solver = Optimiser("lbfgs", tolerance=1e-12)
    terms, summaries = zip(
        *fit_sparse_path(census, DISTRICT_EARNINGS_FORMULA, penalties, solver)
    )
    selected_terms = [
        _flatten_feature_names(
            step_terms.filter("is_intercept OR coef != 0")
        ).withColumn("lambda_value", lit(penalty.lambda_value))
        for penalty, step_terms in zip(penalties, terms)
    ]
    path_model = SparseModel(
        reduce(DataFrame.union, selected_terms), reduce(DataFrame.union, summaries)
    )
    return path_model.store(Warehouse(spark, output_dir), "census_district_path")


def sparse_logistic_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    formula: SparseFormula = IS_VERB_FORMULA,
    optimiser: str = "lbfgs",
    max_rounds: int = 1_000,
) -> DataFrame:
    """Train a verb classifier on each token and its neighbours, then score all tokens with the saved model."""
    warehouse = Warehouse(spark, output_dir)
    ridge_penalty = Penalty(0.0001, alpha=0.0, standardize=False)
    with ScratchSpace(spark) as scratch:
        tokens = scratch.stage(
            with_neighbours(
                load(spark, data_dir, "tagged_words").distinct(), "sentence_id"
            )
        )
        model = fit_sparse_logistic(
            tokens, formula, ridge_penalty, Optimiser(optimiser, max_rounds)
        )
        terms = model.store(warehouse, "verb_logregr")
        correctness_df = classify_sparse(tokens, terms, formula).select(
            is_correct("predicted", formula.label)
        )
        warehouse.replace("verb_accuracy", accuracy(correctness_df))
    return _flatten_feature_names(terms)


def phrase_elastic_net_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = 0.5,
    lambda_value: float = 0.5,
) -> DataFrame:
    """Use an elastic net to select the unigrams and bigrams that predict a passage's mean sentence length."""
    tokens = spread(load(spark, data_dir, "texts")).select(
        tokenize_words("words").alias("tokens")
    )
    passages = tokens.selectExpr(
        r"transform(filter(tokens, token -> token RLIKE '^[\\p{L}\\p{N}]'), word -> lower(word)) AS words",
        "greatest(1, size(filter(tokens, token -> token IN ('.', '!', '?')))) AS num_sentences",
    )
    with ScratchSpace(spark) as scratch:
        non_empty_passages = scratch.stage(passages).filter("size(words) > 0")
        model = fit_sparse_elastic_net(
            non_empty_passages,
            SENTENCE_LENGTH_FORMULA,
            Penalty(lambda_value, alpha),
            Optimiser("lbfgs"),
        )
        terms = model.store(Warehouse(spark, output_dir), "sentence_length_en")
    return terms.filter("is_intercept OR coef != 0").selectExpr(
        "feature AS phrase", "coef", "num_cases"
    )


def _flatten_feature_names(terms: DataFrame) -> DataFrame:
    """Flatten the `feature` struct into columns. The first holds the attribute name, or "intercept" for that term."""
    attribute_field, *other_fields = terms.schema["feature"].dataType.names
    attribute_col = when(col("is_intercept"), "intercept").otherwise(
        col("feature")[attribute_field]
    )
    return terms.select(
        attribute_col.alias(attribute_field),
        *[f"feature.`{name}`" for name in other_fields],
        "coef",
        "num_cases",
    )
