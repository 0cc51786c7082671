"""Persisted per-group least-squares models, updated incrementally without rereading historical rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from fitloom.operators.formula import Formula
from fitloom.operators.joins import null_safe_join
from fitloom.operators.linear import solve_moments
from fitloom.operators.moments import MOMENT_COLUMNS, merge_moments, compute_moments
from fitloom.runtime import ScratchSpace, create_local_dataframe
from fitloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class IncrementalModels:
    """Table `name`, holding each group's model, its moments and its `status` in the latest load.

    Applied load IDs are committed atomically with the models, so each load is applied exactly once
    even if a job is interrupted.
    """

    warehouse: Warehouse
    name: str
    formula: Formula
    by: Sequence[str]

    def rebuild(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with models fitted on `rows` and reset the load history."""
        models = solve_moments(
            compute_moments(rows, self.formula, self.by), self.formula
        )
        inserted = models.withColumn("status", lit("inserted"))
        return self.warehouse.replace(self.name, inserted, loads=self._load_ids())

    def apply_load(self, rows: DataFrame, load_id: str) -> DataFrame:
        """Upsert the models for the groups in `rows` as 'inserted' or 'updated', and mark the rest as 'kept'."""
        models = self.warehouse.read(self.name)
        applied_loads = self.warehouse.read(self.name, "loads")
        if not applied_loads.filter(col("load_id") == load_id).isEmpty():
            return models

        with ScratchSpace(self.warehouse.spark) as scratch:
            updated = self._merge(
                models, scratch.stage(compute_moments(rows, self.formula, self.by))
            )
            return self.warehouse.replace(
                self.name, updated, loads=applied_loads.union(self._load_ids(load_id))
            )

    def _merge(self, models: DataFrame, new_moments: DataFrame) -> DataFrame:
        changed_keys = new_moments.select(*self.by)
        existing_moments = null_safe_join(
            models.select(*self.by, *MOMENT_COLUMNS), changed_keys, self.by, "semi"
        )
        status = expr("if(count(*) = 1, 'inserted', 'updated') AS status")
        refitted = solve_moments(
            merge_moments(existing_moments.union(new_moments), self.by, status),
            self.formula,
        )
        return (
            null_safe_join(models, changed_keys, self.by, "anti")
            .withColumn("status", lit("kept"))
            .unionByName(refitted)
        )

    def _load_ids(self, *ids: str) -> DataFrame:
        return create_local_dataframe(self.warehouse.spark, zip(ids), "load_id string")
