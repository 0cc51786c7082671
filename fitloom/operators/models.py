"""Model tables: store models with a training summary, read coefficients and build per-term reports.

A regression model has one row per group, with its group columns, `features` (term names, with any
intercept first), `coef` and other statistics as arrays in the same order, and `num_rows`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fitloom.functions.sql_text import quoted, string_sql, string_array_sql
from fitloom.operators.formula import INTERCEPT, Formula
from fitloom.operators.joins import join_lookup_table
from fitloom.operators.packing import unnest
from fitloom.sources.catalog import coalesce_if_local
from fitloom.sources.warehouse import Warehouse


def training_summary(
    source: DataFrame,
    model: DataFrame,
    method: str,
    formula: Formula | None = None,
    by: Sequence[str] = (),
    rows_used: str = "num_rows",
    num_source_rows: int | None = None,
) -> DataFrame:
    """Return a single-row summary of a training run, with counts of groups and of rows read, used and skipped.

    The used row count comes from the model, so `source` is only counted. Pass `num_source_rows` to skip that count.
    """
    counts = coalesce_if_local(model).selectExpr(
        "count(*) AS groups",
        f"coalesce(sum({quoted(rows_used)}), 0) AS used",
        f"{num_source_rows or 0}L AS seen",
    )
    if num_source_rows is None:
        counts = counts.union(source.selectExpr("0L", "0L", "count(*)"))
    return counts.selectExpr(
        f"{string_sql(method)} AS method",
        f"{string_sql(formula.label) if formula else 'string(NULL)'} AS label",
        f"{string_array_sql(formula.terms if formula else ())} AS features",
        f"{string_array_sql(by)} AS group_cols",
        f"{'coalesce(sum(groups), 0)' if by else '1L'} AS num_groups",
        "coalesce(sum(seen), 0) AS num_rows",
        "coalesce(sum(used), 0) AS num_rows_used",
        "coalesce(sum(seen - used), 0) AS num_rows_skipped",
    )


def store_model(
    warehouse: Warehouse,
    table_name: str,
    model: DataFrame,
    source: DataFrame,
    method: str,
    formula: Formula,
    by: Sequence[str] = (),
    num_source_rows: int | None = None,
) -> DataFrame:
    """Atomically replace a model table and its summary, and return the stored model."""
    summarise = partial(
        training_summary,
        source,
        method=method,
        formula=formula,
        by=by,
        num_source_rows=num_source_rows,
    )
    # Summarise a lazily evaluated model from its stored rows to avoid fitting it twice.
    return warehouse.replace(
        table_name, model, summary=summarise(model) if model.isLocal() else summarise
    )


def coefficients(model: DataFrame) -> list[float] | None:
    """Return the coefficients of an ungrouped model, or None if it had no usable training rows."""
    model_rows = model.select("coef").take(2)
    if len(model_rows) > 1:
        raise ValueError("the model has several rows; name its group columns")
    return model_rows[0].coef if model_rows else None


def with_score(
    df: DataFrame,
    model: DataFrame,
    formula: Formula,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each row's linear score as `output_col`, using the model for its group.

    An ungrouped model's coefficients are inlined as literals, so scoring needs no join and works on streams.
    """
    if not by:
        return df.withColumn(output_col, formula.score(coefficients(model)))
    joined_df = join_lookup_table(df, model.select(*by, col("coef").alias("_coef")), by)
    return joined_df.withColumn(output_col, formula.score("_coef")).drop("_coef")


def term_report(
    model: DataFrame,
    column_mapping: Mapping[str, str],
    *,
    by: Sequence[str] = (),
    intercept: str = INTERCEPT,
    drop_incomplete: bool = False,
) -> DataFrame:
    """Explode a model into one row per group and term.

    `column_mapping` maps output names to the model's array columns, or to "term_no", the zero-based term
    index. A group with a missing statistic gets nulls for it, or is dropped if `drop_incomplete` is set.
    """
    array_cols = list(
        dict.fromkeys(
            ["features", *[c for c in column_mapping.values() if c != "term_no"]]
        )
    )
    terms_df = unnest(
        model,
        array_cols,
        keep=by,
        position="_term",
        pad_null_arrays=not drop_incomplete,
    )
    is_intercept = f"_term = 1 AND features = {string_sql(INTERCEPT)}"
    derived_exprs = {
        "term_no": "_term - 1",
        "features": f"if({is_intercept}, {string_sql(intercept)}, features)",
    }
    select_exprs = [
        f"{derived_exprs.get(source, source)} AS {quoted(name)}"
        for name, source in column_mapping.items()
    ]
    return terms_df.selectExpr(*map(quoted, by), *select_exprs)
