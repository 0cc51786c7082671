"""Per-group logistic regression for large numbers of groups with heavily skewed sizes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fitloom.functions.sql_text import quoted
from fitloom.operators.formula import Formula
from fitloom.operators.joins import join_lookup_table
from fitloom.operators.logistic import (
    MAX_ITERATIONS,
    STATISTICS_SCHEMA,
    fit_distributed,
    max_local_cases,
    build_model_columns,
    num_sums_per_group,
)
from fitloom.operators.numbering import NumberedRows, number_any
from fitloom.runtime import stage
from fitloom.solvers.columnar import owners, with_columns
from fitloom.solvers.newton import LogisticFit, likelihood_sums, maximise_likelihood
from fitloom.sources.layout import sort_rows

# Maximum number of values collected per pass over the large groups. Beyond this, groups are fitted in batches.
_MAX_VALUES_PER_PASS = 500_000
# Batch size for small groups: large enough to amortise NumPy call overhead, small enough to fit in the CPU cache.
_GROUPS_PER_FIT = 500


@dataclass(frozen=True)
class GroupedLogistic:
    """Fits `formula` for each `by` group. `weight` is a SQL expression for each row's frequency weight.

    With `require_overlap`, a group is fitted only if both labels occur and no single feature separates
    them. This is necessary for a finite, unique maximum, and sufficient when there is only one feature.
    """

    formula: Formula
    by: Sequence[str]
    weight: str = "1"
    require_overlap: bool = False
    max_iterations: int = MAX_ITERATIONS

    def fit(self, df: DataFrame) -> DataFrame:
        """Return one model row per group with usable data. Statistics are null if the group was not fitted.

        Group sizes are computed first. Small groups are shuffled once and each fitted within a single
        task. Large groups stay distributed and are fitted together in shared passes over the data.
        """
        columns, _ = self.formula.evaluated()
        usable_df = df.filter(self.formula.usable_binary())
        cases_df = usable_df.selectExpr(
            *map(quoted, self.by), f"double({self.weight}) AS _weight", *columns
        )
        oversized_df = self._grouped(cases_df, "count(*) AS _size").filter(
            f"_size > {max_local_cases(self.formula)}"
        )
        large_groups = number_any(oversized_df.drop("_size"))
        if not large_groups.size:
            return self._fit_in_tasks(cases_df)

        joined_df = join_lookup_table(
            cases_df, large_groups.rows.drop("num_rows"), self.by
        )
        small_group_models = self._fit_in_tasks(
            joined_df.filter("rownum IS NULL").select(*cases_df.columns)
        )
        return small_group_models.unionByName(
            self._fit_by_passes(joined_df.filter("_fitted"), large_groups)
        )

    def _fit_in_tasks(self, cases_df: DataFrame) -> DataFrame:
        formula = self.formula
        passthrough_cols = [*self.by, "num_rows"]
        max_iterations = self.max_iterations

        def fit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _GROUPS_PER_FIT):
                    groups = batch.slice(start, _GROUPS_PER_FIT)
                    fit = _fit_collected_groups(
                        groups["_cases"], formula, max_iterations
                    )
                    yield with_columns(
                        groups.select(passthrough_cols),
                        **build_model_columns(fit, formula),
                    )

        case_fields = ", ".join(cases_df.columns[len(self.by) :])
        grouped_df = self._grouped(
            cases_df, f"collect_list(struct({case_fields})) AS _cases"
        )
        schema = f"{grouped_df.select(*passthrough_cols).schema.toDDL()}, {STATISTICS_SCHEMA}"
        return grouped_df.withColumn(
            "_cases", expr("if(_fitted, _cases, NULL)")
        ).mapInArrow(fit_batches, schema)

    def _fit_by_passes(
        self, cases_df: DataFrame, large_groups: NumberedRows
    ) -> DataFrame:
        """Fit `large_groups` with distributed passes. The `rownum` column of `cases_df` identifies the group."""
        groups_per_batch = max(
            1, _MAX_VALUES_PER_PASS // num_sums_per_group(self.formula)
        )
        if large_groups.size > groups_per_batch:
            # Stage the cases sorted by group so that each batch reads only its own rows.
            cases_df = stage(sort_rows(cases_df, ["rownum"]))
        batch_results = []
        for first_id in range(1, large_groups.size + 1, groups_per_batch):
            group_ids = np.arange(
                first_id, min(first_id + groups_per_batch, large_groups.size + 1)
            )
            fit = fit_distributed(
                cases_df.filter(f"rownum >= {first_id} AND rownum <= {group_ids[-1]}"),
                self.formula.evaluated().formula,
                group=f"rownum - {first_id}",
                num_groups=len(group_ids),
                weight="_weight",
                max_iterations=self.max_iterations,
            )
            model_table = pa.table(
                {"rownum": group_ids, **build_model_columns(fit, self.formula)}
            )
            batch_results.append(
                stage(
                    cases_df.sparkSession.createDataFrame(
                        model_table, f"rownum bigint, {STATISTICS_SCHEMA}"
                    )
                )
            )
        return large_groups.rows.join(
            reduce(DataFrame.union, batch_results), "rownum"
        ).drop("rownum", "_fitted")

    def _grouped(self, cases_df: DataFrame, agg_expr: str) -> DataFrame:
        """Aggregate each group into `num_rows`, `_fitted` (whether to fit the group) and `agg_expr`."""
        aliased_formula = self.formula.evaluated().formula
        overlap_conditions = [
            f"max(if({aliased_formula.label} = {label}, {feature}, NULL)) > min(if({aliased_formula.label} != {label}, {feature}, NULL))"
            for feature in aliased_formula.features
            for label in (0, 1)
        ]
        should_fit = (
            f"coalesce({' AND '.join(overlap_conditions)}, false)"
            if self.require_overlap
            else "true"
        )
        return cases_df.groupBy(*self.by).agg(
            expr("bigint(sum(_weight)) AS num_rows"),
            expr(f"{should_fit} AS _fitted"),
            expr(agg_expr),
        )


def _fit_collected_groups(
    groups: pa.Array, formula: Formula, max_iterations: int
) -> LogisticFit:
    """Fit one model per element of `groups`, each a list of (weight, label, features...) structs."""
    fields = [field.to_numpy() for field in groups.flatten().flatten()]
    evaluate = partial(likelihood_sums, np.array([owners(groups), *fields]).T)
    return maximise_likelihood(
        evaluate,
        len(groups),
        formula.width,
        max_iterations,
        intercept=formula.intercept,
    )
