"""Check that bootstrap jobs return exact sizes and values, and that sampling is uniform and independent."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from fitloom.plans import bootstrap, earnings, prices, risk
from tests.support import brute_force as bf
from tests.support.compare import (
    assert_full_chunks,
    assert_same_rows,
    assert_uniform,
    column,
    fetch,
    grouped,
    pick,
    unpack_chunks,
)

HOUSE_FEATURES = ["tax", "bath", "size"]


def check_bootstrap_samples(bags, num_rows, bag_size):
    """Assert that each bag is an independent, uniform sample of `bag_size` row numbers."""
    inclusion_prob = 1 - (1 - 1 / num_rows) ** bag_size
    for rownums in bags:
        assert len(rownums) == bag_size
        assert_uniform((np.array(rownums) - 0.5) / num_rows)
        assert len(set(rownums)) == pytest.approx(
            num_rows * inclusion_prob, abs=2 * math.sqrt(num_rows)
        )
    for first, second in combinations(map(set, bags), 2):
        assert len(first & second) == pytest.approx(
            num_rows * inclusion_prob**2, abs=3 * math.sqrt(num_rows)
        )


def check_full_size_bags(bags, pairs):
    check_bootstrap_samples(
        [column(bag, "rownum") for bag in bags], len(pairs), len(pairs)
    )
    numbered_rows = {(row["rownum"], row["x"], row["y"]) for bag in bags for row in bag}
    assert len(numbered_rows) == len({rownum for rownum, *_ in numbered_rows})
    assert Counter(row[1:] for row in numbered_rows) <= Counter(
        (row["x"], row["y"]) for row in pairs
    )


def fit_with_robust_covariance(rows, label, features):
    rows = bf.usable(rows, label, *features)
    return len(rows), *bf.robust_covariance(
        bf.build_design_matrix(rows, features), np.array(column(rows, label), float)
    )


def test_bootstrap_sample_matches_packed_copy(spark, tables, warehouse):
    sample = fetch(bootstrap.bootstrap_sample_job(spark, tables.dir, warehouse.root))
    check_full_size_bags([sample], tables.rows("xy_pairs"))
    chunks = fetch(warehouse.read("xy_sample", "packed"))
    assert_full_chunks(chunks, len(sample))
    assert_same_rows(unpack_chunks(chunks, ["rownum", "x", "y"]), sample)


def test_long_format_bags_match_stored_rows_and_indices(spark, tables, warehouse):
    sampled_df = bootstrap.bootstrap_bags_job(spark, tables.dir, warehouse.root)
    bags = grouped(fetch(sampled_df), "groupnum")
    assert sorted(bags) == list(range(15))
    check_full_size_bags(bags.values(), tables.rows("xy_pairs"))
    joined_df = (
        warehouse.read("xy_bag_indices")
        .join(warehouse.read("xy_numbered"), "rownum")
        .select(sampled_df.columns)
    )
    assert (
        joined_df.count() == sampled_df.count()
        and joined_df.exceptAll(sampled_df).isEmpty()
    )


def test_full_size_bags_are_packed_into_chunks(spark, tables):
    bags = grouped(
        fetch(bootstrap.full_size_packed_bags_job(spark, tables.dir)), "groupnum"
    )
    pairs = tables.rows("xy_pairs")
    assert sorted(bags) == list(range(15))
    for chunks in bags.values():
        assert_full_chunks(chunks, len(pairs))
    check_full_size_bags(
        [unpack_chunks(chunks, ["rownum", "x", "y"]) for chunks in bags.values()], pairs
    )


def test_bag_indices_support_oversampling(spark, tables):
    bags = grouped(fetch(bootstrap.bag_indices(spark, tables.dir)), "groupnum")
    num_rows = len(tables.rows("xy_pairs"))
    assert sorted(bags) == list(range(10))
    check_bootstrap_samples(
        [column(bag, "rownum") for bag in bags.values()],
        num_rows,
        math.ceil(1.5 * num_rows),
    )


def test_small_packed_bags_match_source_distribution(spark, tables):
    bags = fetch(bootstrap.packed_bags_job(spark, tables.dir))
    pairs = tables.rows("xy_pairs")
    assert sorted(column(bags, "groupnum")) == list(range(500))
    assert {pair for bag in bags for pair in zip(bag["x"], bag["y"])} <= {
        (row["x"], row["y"]) for row in pairs
    }
    for name in ("x", "y"):
        sampled = np.array(column(bags, name), float)
        source = np.array(column(pairs, name), float)
        assert sampled.shape == (500, 750)
        for quantile in np.nanquantile(source, [0.1, 0.5, 0.9]):
            bag_cdfs = np.mean(sampled <= quantile, axis=1)
            source_cdf = np.mean(source <= quantile)
            assert bag_cdfs.mean() == pytest.approx(source_cdf, abs=0.004)
            assert bag_cdfs.std() == pytest.approx(
                math.sqrt(source_cdf * (1 - source_cdf) / 750), rel=0.15
            )


def test_bag_coefficients_match_theoretical_sampling_distribution(spark, tables):
    num_rows, coef, covariance = fit_with_robust_covariance(
        tables.rows("xy_pairs"), "y", ["x"]
    )
    models = fetch(bootstrap.bag_regressions(spark, tables.dir))
    assert sorted(column(models, "groupnum")) == list(range(500)) and set(
        column(models, "num_rows")
    ) == {750}
    for name, value, std_err in zip(
        ["intercept", "slope"], coef, np.sqrt(np.diag(covariance) * num_rows / 750)
    ):
        assert np.mean(column(models, name)) == pytest.approx(value, abs=0.3 * std_err)
        assert np.std(column(models, name)) == pytest.approx(std_err, rel=0.2)


def test_sampled_regression_approximates_full_fit(spark, given):
    features = ["hours", "bachelor", "married"]
    num_rows, coef, covariance = fit_with_robust_covariance(
        given.rows("census"), "earns", features
    )
    terms = fetch(earnings.sampled_regression(spark, given.dir))
    assert column(terms, "attribute") == ["1", *features]
    assert {(term["num_rows"], term["num_sampled"]) for term in terms} == {
        (num_rows, 100_000)
    }
    assert (
        np.abs(column(terms, "coef") - coef)
        < 5 * np.sqrt(np.diag(covariance) * num_rows / 100_000)
    ).all()


def test_bagged_prediction_matches_mean_and_stddev_across_stored_models(
    spark, tables, warehouse
):
    actual = fetch(prices.bagged_price_prediction(spark, tables.dir, warehouse.root))
    models = fetch(warehouse.read("houses_bagged_linregr"))
    houses = bf.usable(tables.rows("houses"), *HOUSE_FEATURES)
    num_rows, coef, covariance = fit_with_robust_covariance(
        houses, "price", HOUSE_FEATURES
    )
    assert column(models, "num_rows") == [num_rows] * 15
    x = bf.build_design_matrix(houses, HOUSE_FEATURES)
    predictions = x @ np.array(column(models, "coef")).T
    expected = [
        {**house, "predict": values.mean(), "spread": values.std(ddof=1)}
        for house, values in zip(pick(houses, "id", *HOUSE_FEATURES), predictions)
    ]
    assert_same_rows(actual, expected)
    assert (
        np.abs(predictions.mean(axis=1) - x @ coef)
        < 2 * np.sqrt(np.sum(x @ covariance * x, axis=1))
    ).all()


def test_coefficient_intervals_match_robust_standard_errors(spark, tables, warehouse):
    _, coef, covariance = fit_with_robust_covariance(
        tables.rows("houses"), "price", HOUSE_FEATURES
    )
    actual = fetch(
        prices.bootstrap_coefficient_intervals(spark, tables.dir, warehouse.root)
    )
    bootstrap_coefs = np.sort(
        column(fetch(warehouse.read("houses_bootstrap_linregr")), "coef"), axis=0
    )
    assert len(bootstrap_coefs) == 200
    assert bootstrap_coefs.std(axis=0) == pytest.approx(
        np.sqrt(np.diag(covariance)), rel=0.25
    )
    expected = [
        {
            "attribute": name,
            "coefficient": value,
            "boot_std_err": v.std(ddof=1),
            "ci_low": v[4],
            "ci_high": v[-5],
        }
        for name, value, v in zip(
            ["intercept", *HOUSE_FEATURES], coef, bootstrap_coefs.T
        )
    ]
    assert_same_rows(actual, expected)


def test_bootstrap_means_and_medians(spark, tables):
    values = np.array(column(bf.usable(tables.rows("houses"), "price"), "price"))
    bags = fetch(prices.bootstrap_price_statistics(spark, tables.dir))
    assert sorted(column(bags, "groupnum")) == list(range(100)) and set(
        column(bags, "num_rows")
    ) == {len(values)}
    std_err = values.std() / math.sqrt(len(values))
    margin = 2.5 / math.sqrt(len(values))
    assert np.mean(column(bags, "mean_price")) == pytest.approx(
        values.mean(), abs=0.5 * std_err
    )
    assert np.std(column(bags, "mean_price")) == pytest.approx(std_err, rel=0.3)
    low, high = np.quantile(values, [0.5 - margin, 0.5 + margin])
    assert set(column(bags, "median_price")) <= set(
        values[(low <= values) & (values <= high)]
    )


def test_out_of_bag_votes(spark, tables, warehouse):
    features = ["treatment", "trait_anxiety"]
    valid_rows = [
        row
        for row in bf.usable(tables.rows("patients"), *features)
        if row["second_attack"] in (0, 1)
    ]
    actual = fetch(risk.bagged_logistic_out_of_bag(spark, tables.dir, warehouse.root))
    assert_same_rows(pick(actual, "id", "second_attack", *features), valid_rows)
    models = fetch(warehouse.read("patients_bagged_logregr"))
    assert column(models, "num_rows") == [len(valid_rows)] * 15

    x = bf.build_design_matrix(actual, features)
    labels = np.array(column(actual, "second_attack"))
    full_fit = bf.fit_logistic(x, labels)
    coef = np.array(column(models, "coef"))
    assert (np.abs(coef - full_fit.coef) < 5 * np.array(full_fit.std_err)).all()
    votes, oob_bags, oob_votes = (
        np.array(column(actual, c)) for c in ("votes", "oob_bags", "oob_votes")
    )
    assert (votes == np.sum(x @ coef.T > 0, axis=1)).all()
    assert (oob_votes <= np.minimum(votes, oob_bags)).all() and (
        oob_votes >= votes + oob_bags - 15
    ).all()
    oob_prob = (1 - 1 / len(valid_rows)) ** len(valid_rows)
    pmf = [
        math.comb(15, count) * oob_prob**count * (1 - oob_prob) ** (15 - count)
        for count in range(16)
    ]
    assert np.bincount(oob_bags, minlength=16) / len(valid_rows) == pytest.approx(
        pmf, abs=2 / len(valid_rows) ** 0.5
    )

    [metrics] = fetch(warehouse.read("patients_out_of_bag_accuracy"))
    assert metrics["accuracy"] == pytest.approx(
        np.mean(((2 * oob_votes > oob_bags) == labels)[oob_bags > 0])
    )
