"""Helpers for order-insensitive row comparison and uniformity checks on random samples."""

import math
from collections import defaultdict

import numpy as np


def fetch(df):
    return df.toArrow().to_pylist()


def pick(rows, *columns):
    return [{column: row[column] for column in columns} for row in rows]


def column(rows, name):
    return [row[name] for row in rows]


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def unpack_chunks(chunks, array_cols, passthrough_cols=()):
    return [
        {
            **{name: chunk[name] for name in passthrough_cols},
            **dict(zip(array_cols, values)),
        }
        for chunk in chunks
        for values in zip(*(chunk[name] for name in array_cols), strict=True)
    ]


def assert_same_rows(actual, expected, tolerance=1e-7):
    """Assert that rows match in any order. The float `tolerance` is relative, or absolute for magnitudes below 1."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} != {expected_row}"


def assert_uniform(values):
    """Assert that the values are consistent with independent samples from Uniform(0, 1)."""
    ordered = np.sort(values)
    assert 0 <= ordered[0] and ordered[-1] <= 1
    assert np.max(
        np.abs(ordered - np.arange(len(ordered)) / len(ordered))
    ) < 2.5 / math.sqrt(len(ordered))


def assert_full_chunks(chunks, total_rows, chunk_size=1_000):
    """Assert that chunks are numbered consecutively from 0 and all but the last are full."""
    expected = [
        (i, min(chunk_size, total_rows - i * chunk_size))
        for i in range(math.ceil(total_rows / chunk_size))
    ]
    assert (
        sorted((chunk["chunk_no"], chunk["num_rows"]) for chunk in chunks) == expected
    )


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


def _sort_key(row):
    """Build a sort key with exact values first, so floating-point noise only affects otherwise equal rows."""
    values = [
        x
        for name in sorted(row)
        for x in (row[name] if isinstance(row[name], list) else [row[name]])
    ]
    inexact_mask = [isinstance(x, float) and math.isfinite(x) for x in values]
    return (
        ["" if is_inexact else repr(x) for x, is_inexact in zip(values, inexact_mask)],
        [x for x, is_inexact in zip(values, inexact_mask) if is_inexact],
    )
