"""NOT NULL, CHECK and PRIMARY KEY constraints, stored with a table and enforced on all subsequent writes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, isnull, lit, when

from fitloom.functions.sql_text import quoted

PRIMARY_KEY = "primary_key"


class ConstraintViolation(ValueError):
    """Raised when an entire write is rejected. `counts` holds the number of rows violating each constraint."""

    def __init__(self, table: str, counts: Mapping[str, int]):
        super().__init__(
            f"{table}: "
            + ", ".join(f"{count} rows break {name}" for name, count in counts.items())
        )
        self.counts = dict(counts)


@dataclass(frozen=True)
class Constraints:
    """A table's NOT NULL columns, primary key columns and named SQL CHECK conditions.

    As in SQL, primary key columns are implicitly NOT NULL, and a check fails only when it is false, not null.
    """

    not_null: Sequence[str] = ()
    primary_key: Sequence[str] = ()
    checks: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        for name in ("not_null", "primary_key"):
            columns = getattr(self, name)
            object.__setattr__(
                self, name, (columns,) if isinstance(columns, str) else tuple(columns)
            )
        if any(
            name == PRIMARY_KEY or name.endswith("_not_null") for name in self.checks
        ):
            raise ValueError(
                f"the names {PRIMARY_KEY} and <column>_not_null are not free for checks"
            )

    def first_broken(self) -> Column:
        """Return a column naming the first violated row-level constraint, or null. NOT NULL precedes CHECK."""
        names = [
            when(is_violated, name) for name, is_violated in self._row_rules().items()
        ]
        return coalesce(*names, lit(None).cast("string"))

    def violations(
        self, df: DataFrame, existing_df: DataFrame | None = None
    ) -> dict[str, int]:
        """Count the rows that would violate each constraint if `df` were appended to an already valid `existing_df`.

        Rows are partially aggregated by key before the shuffle, so hot keys add no extra cost. Only the key
        columns of `existing_df` are read, and tables bucketed by the key are validated without a shuffle.
        """
        rules = self._row_rules()
        counts = [
            count_if(is_violated).alias(f"_rule_{i}")
            for i, is_violated in enumerate(rules.values())
        ]
        if self.primary_key:
            key_cols = [*map(quoted, self.primary_key)]
            existing_keys = (
                df.filter("false") if existing_df is None else existing_df
            ).select(*key_cols, lit(1).alias("_stored"))
            key_counts = df.groupBy(*key_cols).agg(
                F.count("*").alias("_copies"), *counts
            )
            duplicate_count = F.sum(col("_copies") + coalesce("_stored", lit(0)) - 1)
            sums = [F.sum(f"_rule_{i}") for i in range(len(rules))]
            totals = (
                key_counts.join(existing_keys, list(self.primary_key), "left")
                .agg(*sums, duplicate_count)
                .first()
            )
        else:
            totals = df.agg(*counts).first() if counts else ()
        return {
            name: count for name, count in zip([*rules, PRIMARY_KEY], totals) if count
        }

    def enforce(
        self, table: str, df: DataFrame, existing_df: DataFrame | None = None
    ) -> None:
        """Raise `ConstraintViolation` if there are any `violations`."""
        if counts := self.violations(df, existing_df):
            raise ConstraintViolation(table, counts)

    def _row_rules(self) -> dict[str, Column]:
        not_null_rules = {
            f"{column}_not_null": isnull(quoted(column))
            for column in (*self.primary_key, *self.not_null)
        }
        return not_null_rules | {
            name: ~expr(condition) for name, condition in self.checks.items()
        }
