"""Statistics and arithmetic on numeric arrays, as JVM expressions.

Statistics ignore null elements and return null when too few remain. Element-wise operations return null
on a length mismatch instead of padding or raising, so a malformed row never fails a job.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_size,
    coalesce,
    col,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from fitloom.functions.sql_text import quoted

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, or return an existing `Column` unchanged."""
    return col(column) if isinstance(column, str) else column


def feature_vector(*columns: ColumnOrName, intercept: bool = True) -> Column:
    """Assemble the columns into an array of doubles, prepending 1 if `intercept` is true."""
    values = [as_column(column).cast("double") for column in columns]
    return F.array(lit(1.0), *values) if intercept else F.array(*values)


def array_sum(array: ColumnOrName) -> Column:
    """Return the sum of the elements as a double, or 0 if there are none."""
    return aggregate(array, lit(0.0), _add_if_not_null)


def array_total(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the sum of all elements of two arrays, which may differ in length."""
    return array_sum(first) + array_sum(second)


def array_mean(array: ColumnOrName) -> Column:
    """Return the mean of the elements, or null if there are none."""
    return _from_sum_and_count(array, try_divide)


def array_stddev(array: ColumnOrName, ddof: int = 1) -> Column:
    """Return the standard deviation with divisor n - `ddof`.

    Uses the two-pass algorithm, which is numerically stable for large values with a small
    variance.
    """

    def compute_stddev(total: Column, count: Column) -> Column:
        sum_squares = aggregate(
            array,
            lit(0.0),
            lambda acc, x: _add_if_not_null(acc, (x - total / count) ** 2),
        )
        return when(count > ddof, sqrt(sum_squares / (count - ddof)))

    return _from_sum_and_count(array, compute_stddev)


def array_add(
    first: ColumnOrName, second: ColumnOrName, element_type: str = "double"
) -> Column:
    """Return `first + second` element-wise, computed in `element_type`."""
    return _elementwise(first, second, element_type, operator.add)


def array_sub(
    first: ColumnOrName, second: ColumnOrName, element_type: str = "double"
) -> Column:
    """Return `first - second` element-wise, computed in `element_type`."""
    return _elementwise(first, second, element_type, operator.sub)


def squared_distance(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the squared Euclidean distance, or null if any element is null."""
    return aggregate(
        array_sub(first, second), lit(0.0), lambda acc, diff: acc + diff * diff
    )


def is_complete_vector(array: ColumnOrName, width: int) -> Column:
    """Return true for arrays of exactly `width` finite numbers, otherwise false or null."""
    # NaN sorts above infinity, and array_contains returns null if there is no match and the array contains a null.
    return (
        (array_size(array) == width)
        & (array_max(array) < float("inf"))
        & ~array_contains(array, float("-inf"))
    )


def vector_mean(array: str, width: int) -> Column:
    """Aggregate complete vectors of length `width` into their element-wise mean."""
    # Sums with a shared count need half the aggregation state of averages, so codegen handles wider vectors.
    means = [
        f"sum({quoted(array)}[{i}]) / count({quoted(array)})" for i in range(width)
    ]
    return expr(f"array({', '.join(means)})")


def _add_if_not_null(total: Column, value: Column) -> Column:
    return coalesce(total + value, total)


def _from_sum_and_count(
    array: ColumnOrName, result: Callable[[Column, Column], Column]
) -> Column:
    """Apply `result` to the sum and count of the non-null elements, evaluating each only once."""

    def finish_with_count(total: Column) -> Column:
        return aggregate(
            array,
            lit(0),
            lambda n, x: n + x.isNotNull().cast("int"),
            lambda n: result(total, n),
        )

    return aggregate(array, lit(0.0), _add_if_not_null, finish_with_count)


def _elementwise(
    first: ColumnOrName,
    second: ColumnOrName,
    element_type: str,
    binary_op: Callable[[Column, Column], Column],
) -> Column:
    combined = zip_with(first, second, lambda a, b: binary_op(a.cast(element_type), b))
    return when(array_size(first) == array_size(second), combined)
