"""Helpers for inspecting a DataFrame's physical plan."""

import re


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_shuffles(df):
    return re.findall(r"- Exchange (\w+)", get_executed_plan(df))


def count_scanned_rows(df):
    """Return the file scan's output row count. `df` must be already collected, with one scan and no shuffle."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )
