"""Tests for column expressions, distributions and hash-based sampling."""

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct
from pytest import approx

from ratecraft.functions import distributions, draws
from ratecraft.functions.columns import (
    band,
    clip,
    correlation,
    flag,
    map_levels,
    all_finite_positive,
)
from ratecraft.functions.deviance import unit_deviance
from ratecraft.session import create_local_df
from tests import brute


def evaluate(spark, values, expression, dtype="double"):
    return [
        result
        for (result,) in create_local_df(spark, zip(values), f"x {dtype}")
        .select(expression)
        .collect()
    ]


def test_band_assigns_boundary_values_to_closed_side(spark):
    values = [None, -1.0, 10.0, 15.0, 20.0, 99.0]
    assert evaluate(spark, values, band("x", [10, 20], "abc")) == [
        None,
        "a",
        "b",
        "b",
        "c",
        "c",
    ]
    assert evaluate(spark, values, band("x", [10, 20], closed="right")) == [
        None,
        0,
        0,
        1,
        1,
        2,
    ]
    with pytest.raises(ValueError):
        band("x", [10, 20], "ab")


def test_column_expressions_handle_null_and_non_finite_values(spark):
    values = [None, math.nan, math.inf, 0.0, 2.0]
    assert evaluate(spark, values, all_finite_positive("x")) == [
        None,
        False,
        False,
        False,
        True,
    ]
    assert evaluate(spark, [None, -1.0, 2.0], clip("x", 0.0, 1.0)) == [None, 0.0, 1.0]
    assert evaluate(spark, [None, 1.0], flag(lit(False), col("x") > 0)) == [None, 0]
    assert evaluate(spark, [None, "a", "A"], map_levels("x", {"a": 1}), "string") == [
        None,
        1,
        None,
    ]
    assert evaluate(spark, [0.1, 0.2, 0.3], correlation("x", lit(0.1))) == [None]


@pytest.mark.parametrize("power", [1, 1.3, 1.5, 2])
def test_unit_deviance(spark, power):
    outcomes = [0.5, 3.0, 40.0] + ([0.0] if power < 2 else [])
    result = evaluate(spark, outcomes, unit_deviance("x", lit(3.0), power))
    assert result == approx(brute.deviances(outcomes, 3.0, power).tolist())


def test_chi_square_tail(spark):
    cases = [
        (dof * multiplier, dof)
        for dof in (1, 2, 5, 10, 25, 301, 20_000)
        for multiplier in (0.01, 0.9, 1.02, 1.6, 9.0)
    ]
    df = create_local_df(
        spark, [*cases, (3.0, 0), (None, 1)], "statistic double, degrees int"
    )
    p_values = [
        p
        for (p,) in df.select(
            distributions.chi_square_tail("statistic", "degrees")
        ).collect()
    ]
    assert p_values[:-2] == approx(
        [max(brute.chi_square_tail(*case), 1e-12) for case in cases], rel=1e-9, abs=0
    )
    assert p_values[-2:] == [1.0, None]


def test_poisson_bounds_match_nominal_tail_probabilities(spark):
    counts = [0, 1, 2, 7, 216, 21_600]
    for count, (lower, upper) in zip(
        counts,
        evaluate(spark, counts, struct(*distributions.poisson_bounds("x")), "long"),
    ):
        assert brute.poisson_cdf(count, upper) == approx(0.025, rel=1e-8)
        assert (
            lower == 0
            if count == 0
            else brute.poisson_cdf(count - 1, lower) == approx(0.975, rel=1e-9)
        )


def test_gamma_quantile_is_continuous_at_approximation_threshold():
    below, above = distributions.gamma_quantile(np.array([1e6 - 1e-6, 1e6]), 0.975)
    assert above == approx(below, rel=1e-10)


def test_normal_functions(spark):
    assert evaluate(
        spark, [1.96, -1.96], distributions.two_sided_normal_tail("x")
    ) == approx([0.04999579] * 2)
    assert evaluate(spark, [0.0, 0.3, None], distributions.normal_quantile("x")) == [
        None,
        NormalDist().inv_cdf(0.3),
        None,
    ]


def test_bootstrap_weights_are_independent_poisson_counts():
    weights = draws.bootstrap_weights(np.arange(-5000, 5000), 50)
    assert (weights.mean(), weights.var(), (weights == 0).mean()) == approx(
        (1, 1, math.exp(-1)), abs=0.01
    )
    assert np.abs(np.corrcoef(weights.T) - np.eye(50)).max() < 0.05


@pytest.mark.parametrize("size", [1, 2, 5, 17, 300])
def test_shuffles_are_uniform_permutations(size):
    positions = draws.shuffled_positions(np.arange(size), size, np.arange(6000))
    assert (np.sort(positions, axis=0) == np.arange(size)[:, None]).all()
    assert np.abs(np.bincount(positions[0]) - 6000 / size).max() <= 5 * math.sqrt(
        6000 / size
    )
