"""Load rows into a table with constraints, routing invalid rows to a quarantine table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from fitloom.functions.sql_text import quoted
from fitloom.runtime import ScratchSpace
from fitloom.sources.catalog import ROWS
from fitloom.sources.integrity import PRIMARY_KEY, Constraints
from fitloom.sources.layout import Buckets
from fitloom.sources.warehouse import Warehouse

QUARANTINE = "quarantine"
REASON_COLUMN = "broken_constraint"


class ValidationResult(NamedTuple):
    """Input rows split into valid and invalid sets. `refused` also includes `REASON_COLUMN`."""

    accepted: DataFrame
    refused: DataFrame


def validate_rows(
    rows: DataFrame,
    constraints: Constraints,
    scratch: ScratchSpace,
    existing: DataFrame | None = None,
    order: Sequence[str] = (),
) -> ValidationResult:
    """Split `rows` into those that can be appended to `existing` and those that violate a constraint.

    Row-level constraints are checked first, so an invalid row never reserves a key. Valid rows with a new key
    are deduplicated by keeping the first by `order` and then by all columns, nulls first. The rest are rejected,
    including exact duplicates. Deduplication uses an aggregate, so hot keys are reduced before the shuffle.
    Map columns are not supported when there is a primary key.
    """
    flagged = rows.withColumn(REASON_COLUMN, constraints.first_broken())
    valid = flagged.filter(isnull(REASON_COLUMN)).drop(REASON_COLUMN)
    invalid = flagged.filter(isnotnull(REASON_COLUMN))
    if not constraints.primary_key:
        return ValidationResult(valid, invalid)

    key_columns = [*map(quoted, constraints.primary_key)]
    columns = [*map(quoted, rows.columns)]
    sort_key = struct(*dict.fromkeys([*map(quoted, order), *columns]))
    deduped = (
        valid.groupBy(*key_columns)
        .agg(F.min(sort_key).alias("_winner"))
        .select("_winner.*")
    )
    if existing is not None:
        deduped = deduped.join(
            existing.select(*key_columns), list(constraints.primary_key), "anti"
        )
    deduped = scratch.stage(deduped.select(*columns))
    return ValidationResult(
        deduped,
        invalid.union(
            valid.exceptAll(deduped).withColumn(REASON_COLUMN, lit(PRIMARY_KEY))
        ),
    )


@dataclass(frozen=True)
class GuardedTable:
    """Table `name` with a companion `QUARANTINE` table. Both are committed atomically, so no input row is lost."""

    warehouse: Warehouse
    name: str

    def create(
        self,
        rows: DataFrame,
        constraints: Constraints,
        buckets: Buckets | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Create or replace the table with the rows that pass `validate_rows`, and quarantine the rest."""
        with ScratchSpace(self.warehouse.spark) as scratch:
            accepted, rejected = validate_rows(rows, constraints, scratch, order=order)
            self.warehouse.replace(
                self.name,
                accepted,
                buckets=buckets,
                constraints=constraints,
                quarantine=rejected,
            )

    def insert(self, rows: DataFrame, order: Sequence[str] = ()) -> None:
        """Validate `rows` against the table's constraints and append them.

        Columns are matched by name. The `order` columns do not have to be in the table schema.
        """
        definition = self.warehouse.definition(self.name)
        schema = definition.schemas[ROWS]
        constraints = definition.constraints or Constraints()
        # Cast to the table schema before validating, since distinct input keys may be equal after the cast.
        cast_columns = [
            col(quoted(field.name)).cast(field.dataType).alias(field.name)
            for field in schema
        ]
        extra_columns = [column for column in order if column not in schema.names]
        with ScratchSpace(self.warehouse.spark) as scratch:
            incoming = rows.select(*cast_columns, *map(quoted, extra_columns))
            accepted, rejected = validate_rows(
                incoming, constraints, scratch, self.warehouse.read(self.name), order
            )
            self.warehouse.append(
                self.name,
                accepted.drop(*extra_columns),
                quarantine=rejected.drop(*extra_columns),
            )

    def outcomes(self) -> DataFrame:
        """Return all accepted and quarantined rows. `REASON_COLUMN` holds the violated constraint, or null."""
        rejected = self.warehouse.read(self.name, QUARANTINE)
        return self.warehouse.read(self.name).unionByName(
            rejected, allowMissingColumns=True
        )
