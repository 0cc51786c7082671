import math

import numpy as np
import pytest

from fitloom.operators import splitting
from fitloom.operators.numbering import NumberedRows
from fitloom.plans import splits
from fitloom.sources.tables import series
from tests.support.compare import (
    assert_same_rows,
    assert_uniform,
    column,
    fetch,
    grouped,
    pick,
)
from tests.support.tables import Tables

PATIENT_COLUMNS = ["id", "second_attack", "treatment", "trait_anxiety"]


def assert_uncorrelated(x, y):
    assert abs(np.corrcoef(x, y)[0, 1]) < 4 / math.sqrt(len(x))


def test_seeded_split_assigns_one_random_value_per_id(spark, tables):
    actual = fetch(splits.seeded_split_job(spark, tables.dir))
    assert_same_rows(pick(actual, *PATIENT_COLUMNS), tables.rows("patients"))
    assert all(
        row["train_test"] == ("train" if row["random"] < 0.8 else "test")
        for row in actual
    )
    ids, random_values = zip(*sorted({(row["id"], row["random"]) for row in actual}))
    assert len(ids) == len(set(ids))
    assert_uniform(random_values)
    assert_uncorrelated(random_values, range(len(ids)))


def test_seeded_split_depends_on_seed_but_not_file_layout(spark, awkward, tmp_path):
    rows = awkward.rows("patients")
    reordered_tables = Tables(tmp_path)
    for part in range(3):
        reordered_tables.deliver("patients", rows[::-1][part::3])
    baseline = fetch(splits.seeded_split_job(spark, awkward.dir))
    assert_same_rows(
        fetch(splits.seeded_split_job(spark, reordered_tables.dir)), baseline, 0
    )
    reseeded = fetch(splits.seeded_split_job(spark, awkward.dir, seed=1))
    assert not set(column(reseeded, "random")) & set(column(baseline, "random"))


def test_unseeded_split_materialises_one_assignment_per_row(spark, awkward):
    split_df = splits.unseeded_split_job(spark, awkward.dir)
    training, test = (
        fetch(split_df.filter(split_df.train_test == name))
        for name in ("train", "test")
    )
    assert_same_rows(pick(training + test, *PATIENT_COLUMNS), awkward.rows("patients"))
    assert len(training) == pytest.approx(
        0.8 * len(training + test), abs=3 * math.sqrt(len(training + test))
    )
    assert 0 in column(training, "id") and 0 in column(test, "id")


def test_exact_split_assigns_lowest_random_values_to_training_set(spark, tables):
    actual = sorted(
        fetch(splits.exact_split_job(spark, tables.dir)), key=lambda row: row["id"]
    )
    assert_same_rows(pick(actual, *PATIENT_COLUMNS), tables.rows("patients"))
    rows_by_split = grouped(actual, "train_test")
    assert len(rows_by_split["train"]) == 4 * len(actual) // 5
    assert max(column(rows_by_split["train"], "random")) <= min(
        column(rows_by_split["test"], "random")
    )
    assert_uniform(column(actual, "random"))
    assert_uncorrelated(column(actual, "random"), range(len(actual)))


@pytest.mark.parametrize(
    "size, share, expected",
    [(1, 0.8, 0), (100, 0.29, 29), (100, 1.0, 100), (50_000, 0.8, 40_000)],
)
def test_exact_split_finds_threshold_with_small_sort_limit(
    spark, monkeypatch, size, share, expected
):
    monkeypatch.setattr(splitting, "_MAX_SORTED", 10)
    split_df = splitting.split_exactly(
        NumberedRows(series(spark, 1, size, "rownum"), size), 3, share
    )
    assert split_df.filter(splitting.IS_TRAINING).count() == expected


def test_random_vector_is_reproducible_with_same_seed(spark, given):
    baseline, rerun, reseeded = (
        fetch(
            splits.seeded_random_vector(spark, given.dir, seed=seed).orderBy("row_id")
        )
        for seed in (0, 0, 1)
    )
    random_values = column(baseline, "random")
    assert baseline == rerun and column(baseline, "row_id") == list(
        range(1, len(given.rows("patients")) + 1)
    )
    assert_uniform(random_values)
    assert_uncorrelated(random_values[1:], random_values[:-1])
    assert_uncorrelated(random_values, column(reseeded, "random"))


def test_random_vector_split_assigns_values_by_row_position(spark, awkward):
    actual = fetch(splits.random_vector_split_job(spark, awkward.dir).orderBy("row_id"))
    assert pick(actual, *PATIENT_COLUMNS) == awkward.rows("patients")
    assert_same_rows(
        pick(actual, "row_id", "random"),
        fetch(splits.seeded_random_vector(spark, awkward.dir)),
        0,
    )
    assert all(
        row["train_test"] == ("train" if row["random"] < 0.8 else "test")
        for row in actual
    )
