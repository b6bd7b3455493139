"""Omitted-variable bias bounds and instrumental variable estimates on synthetic offers with a withheld confounder."""

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from ratecraft.operators.confounding import Omission
from ratecraft.plans.renewals.elasticity import dml_ate
from ratecraft.plans.renewals.robustness import (
    hidden_confounder_bounds,
    instrumented_price_effect,
)
from tests.support import write_tables
from tests.test_adjustment import make_synthetic_offers


def make_confounded_offers(n, instrument_strength):
    """Generate offers where loyalty increases both the price rise and retention.

    The instrument is a bulk rate change, more likely for older customers, that adds ``instrument_strength`` to the rise.
    """
    rng = np.random.default_rng(5)
    age = rng.integers(20, 70, n)
    loyalty = rng.normal(size=n)
    bulk = rng.random(n) < age / 100
    price_change = (
        0.05 * loyalty
        + instrument_strength * bulk
        + 0.001 * age
        + rng.normal(0, 0.05, n)
    )
    retention = 0.1 * loyalty - price_change + 0.004 * age + rng.normal(0, 0.2, n)
    observed = {
        "offer_id": range(n),
        "age": age,
        "bulk": bulk,
        "rise": price_change,
        "stays": retention,
    }
    return pd.DataFrame(observed | {"loyalty": loyalty})


def residuals(pdf, covariates, *targets):
    design_matrix = np.column_stack([np.ones(len(pdf)), pdf[covariates]])
    values = pdf[list(targets)].to_numpy(float)
    return (values - design_matrix @ np.linalg.lstsq(design_matrix, values)[0]).T


def test_bias_bound_is_tight_for_known_confounder_strength():
    offers = make_confounded_offers(5_000, 0)
    residual_pairs = (
        residuals(offers, covariates, "rise", "stays")
        for covariates in (["age"], ["age", "loyalty"])
    )
    restricted, full = (Omission(d @ d, d @ y, y @ y) for d, y in residual_pairs)
    assert restricted.bias_bound(*full.strength(restricted)) == approx(
        abs(restricted.effect - full.effect)
    )
    assert full.bias_bound(*[full.robustness_value()] * 2) == approx(abs(full.effect))
    assert full.bias_bound(1, 0.1) == math.inf and full.bias_bound(0, 1) == 0


def test_benchmarks_use_leave_one_covariate_out_estimates(spark, tmp_path):
    offers = make_synthetic_offers(8_000)
    offers["log_price_change"] += 0.1 * (offers.channel == "PCW")
    data_dir = write_tables(tmp_path, renewal_offers=offers)
    result = (
        hidden_confounder_bounds(spark, data_dir)
        .toPandas()
        .set_index(["benchmark", "multiple"])
    )
    effects = {
        row.confounder_set: row.ate for row in dml_ate(spark, data_dir).collect()
    }
    channel = result.loc["channel"]
    assert (channel.ate[1], channel.ate_without[1]) == approx(
        (effects["full"], effects["no_channel"])
    )
    assert channel.treatment_share.tolist() == approx([0.25, 0.5, 0.75], rel=0.1)
    assert (
        channel.bias_bound.is_monotonic_increasing
        and channel.sign_holds.tolist() == [True, True, False]
    )
    assert len(result) == 15 and result.drop("channel", level=0).bias_bound.max() < 0.02


def test_bounds_on_edge_case_offers_are_independent_of_partitioning(
    spark, odd, request
):
    expected = hidden_confounder_bounds(spark, odd).toPandas()
    request.getfixturevalue("as_if_large")
    pd.testing.assert_frame_equal(
        hidden_confounder_bounds(spark, odd).toPandas(), expected
    )
    assert len(expected) == 15


@pytest.mark.parametrize("n_offers", [0, 300])
def test_bounds_are_empty_when_risk_factors_determine_price(spark, tmp_path, n_offers):
    offers = make_synthetic_offers(n_offers).assign(
        log_price_change=lambda pdf: pdf.driver_age / 500
    )
    assert hidden_confounder_bounds(
        spark, write_tables(tmp_path, renewal_offers=offers)
    ).isEmpty()


def estimate_iv_effect(spark, offers):
    return instrumented_price_effect(
        spark.createDataFrame(offers), "bulk", [], ["age"], "rise", "stays"
    ).first()


def test_iv_recovers_effect_missed_by_covariate_adjustment(spark):
    offers = make_confounded_offers(20_000, 0.1)
    result = estimate_iv_effect(spark, pd.concat([offers, offers[:50]]))
    z, d, y = residuals(offers, ["age"], "bulk", "rise", "stays")
    assert (
        d @ y / (d @ d) > -0.5
        and result.lower_ci < -1 < result.upper_ci
        and not result.weak_instrument
    )
    assert (result.n_rows, result.effect) == (
        20_000,
        approx(z @ y / (z @ d), abs=0.003),
    )
    assert result.se == approx(
        np.linalg.norm(z * (y - result.effect * d)) / (z @ d), rel=0.01
    )
    assert result.first_stage_f == approx(
        (z @ d / np.linalg.norm(z * (d - z @ d / (z @ z) * z))) ** 2, rel=0.01
    )
    for bound in (result.lower_ci, result.upper_ci):
        scores = z * (y - bound * d)
        assert abs(scores.mean()) / scores.std() * math.sqrt(len(offers)) == approx(
            1.96, abs=0.1
        )


def test_irrelevant_instrument_gives_unbounded_ci_and_constant_instrument_gives_no_rows(
    spark,
):
    offers = make_confounded_offers(2_000, 0)
    result = estimate_iv_effect(spark, offers)
    assert (result.lower_ci, result.upper_ci, result.weak_instrument) == (
        -math.inf,
        math.inf,
        True,
    )
    assert estimate_iv_effect(spark, offers.assign(bulk=True)) is None
