"""Model formulas that specify a label and its features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

from fitloom.functions.arrays import is_complete_vector
from fitloom.functions.sql_text import double_array_sql

INTERCEPT = "intercept"
# Longer sums use an array aggregate, since their unrolled generated code is too large to compile efficiently.
_MAX_UNROLLED_TERMS = 32


class EvaluatedFormula(NamedTuple):
    """SQL projections for the label and features, in that order, and a formula over the projected columns."""

    columns: list[str]
    formula: Formula


@dataclass(frozen=True)
class Formula:
    """A label and its features as SQL expressions. The `intercept`, if enabled, is the first term.

    For example `Formula("price", ("tax", "ln(size)"))`, or `Formula.of_array("y", "x", 24)`.
    A row is usable if its label and features are all non-null and finite.
    """

    label: str
    features: Sequence[str]
    array: str | None = None
    intercept: bool = True

    def __post_init__(self):
        if not self.features or isinstance(self.features, str):
            raise ValueError("features must be a sequence of at least one expression")

    @classmethod
    def of_array(cls, label: str, array: str, width: int) -> Formula:
        """Create a formula with one feature per array element. Arrays whose length is not `width` are unusable."""
        return cls(label, tuple(f"{array}[{i}]" for i in range(width)), array)

    def without(self, excluded: Sequence[str]) -> Formula:
        """Return the formula without the `excluded` features, so their values and nulls are ignored."""
        if unknown := set(excluded) - set(self.features):
            raise ValueError(
                f"cannot exclude {sorted(unknown)}: the features are {list(self.features)}"
            )
        if not excluded:
            return self
        # Use get() so that an out-of-bounds index returns null instead of raising an error.
        features = (
            [f"get({self.array}, {i})" for i in range(self.width)]
            if self.array
            else self.features
        )
        remaining_features = [
            x for x, name in zip(features, self.features) if name not in excluded
        ]
        return replace(self, features=remaining_features, array=None)

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.features)

    @property
    def terms(self) -> list[str]:
        """The term names, in coefficient order."""
        return [INTERCEPT, *self.features] if self.intercept else list(self.features)

    def has_features(self) -> Column:
        """Return a predicate that is true for rows that can be scored, and false or null otherwise."""
        if self.array:
            return is_complete_vector(expr(self.vector_sql()), self.width)
        return expr(" AND ".join(map(_is_finite_sql, self.features)))

    def usable(self) -> Column:
        """Return a predicate that is true for valid training rows, and false or null otherwise."""
        return self.has_features() & expr(_is_finite_sql(self.label))

    def usable_binary(self) -> Column:
        """Like `usable`, but require the label to be 0, 1 or a boolean."""
        return self.has_features() & expr(f"double({self.label}) IN (0, 1)")

    def evaluated(self) -> EvaluatedFormula:
        """Project the label and features to named double columns so that later steps need not recompute them."""
        projected = Formula(
            "_label", [f"_x{i}" for i in range(self.width)], intercept=self.intercept
        )
        pairs = zip(
            [self.label, *self.features], [projected.label, *projected.features]
        )
        return EvaluatedFormula(
            [f"double({expression}) AS {name}" for expression, name in pairs], projected
        )

    def vector_sql(self, before: Sequence[str] = (), after: Sequence[str] = ()) -> str:
        """Build SQL for the features as an array of doubles, with `before` prepended and `after` appended."""
        if not self.array:
            return _array_sql([*before, *self.features, *after])
        parts = [
            _array_sql(before),
            f"CAST({self.array} AS array<double>)",
            _array_sql(after),
        ]
        return f"concat({', '.join(parts)})" if before or after else parts[1]

    def score(self, coef: Sequence[float] | str | None) -> Column:
        """Return the dot product of the terms and `coef`, or null if features are incomplete or `coef` is None.

        `coef` is a sequence of numbers or a SQL array expression.
        """
        if coef is None:
            return lit(None).cast("double")
        return when(self.has_features(), expr(self.score_sql(coef)))

    def score_sql(self, coef: Sequence[float] | str) -> str:
        """Build the SQL for `score`, assuming that every row has complete features."""
        weights = coef if isinstance(coef, str) else double_array_sql(coef)
        intercept_term = ["1"] if self.intercept else []
        if self.width > _MAX_UNROLLED_TERMS:
            products = f"zip_with({self.vector_sql(intercept_term)}, {weights}, (a, b) -> a * b)"
            return f"aggregate({products}, 0D, (total, product) -> total + product)"
        products = [
            f"{weights}[{i}] * double({x})"
            for i, x in enumerate([*intercept_term, *self.features])
        ]
        return f"({' + '.join(products)})"


def _array_sql(expressions: Sequence[str]) -> str:
    return f"array({', '.join(f'double({expression})' for expression in expressions)})"


def _is_finite_sql(expression: str) -> str:
    return f"abs(double({expression})) < double('inf')"
