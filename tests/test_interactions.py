"""Interaction tests match row-level GLM refits, and the neural networks detect injected interactions."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from ratecraft.operators.networks import NetworkSettings
from ratecraft.plans.interactions import detection, testing
from ratecraft.plans.interactions.testing import FACTORS, NUMBERS
from tests import brute
from tests.support import (
    assert_same_rows,
    read_pandas,
    write_tables,
    read_output_pandas,
)


@pytest.fixture(scope="module")
def banded(odd):
    input_cols = [
        "driver_age",
        "vehicle_group",
        "annual_mileage",
        "ncd_years",
        "conviction_points",
    ]
    policies = (
        read_pandas(odd, "motor_policies")
        .query("exposure_years > 0")
        .dropna(subset=input_cols)
    )
    policies = policies[policies.area_band.isin(list("ABCDEF"))]
    return policies.assign(
        age_band=np.digitize(policies.driver_age, [22, 26, 35, 50, 70]),
        vehicle_band=np.digitize(policies.vehicle_group, [11, 21, 31, 41]),
        mileage_band=np.digitize(policies.annual_mileage, [8000, 15000, 25000]),
        convicted=(policies.conviction_points > 0).astype(int),
    )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Synthetic policies where age interacts with vehicle group in frequency, and area with convictions in severity."""
    rng, n = np.random.default_rng(11), 20_000
    policies = pd.DataFrame(
        {
            "policy_id": map(str, range(n)),
            "accident_year": 2024,
            "exposure_years": 1.0,
            "area_band": rng.choice(list("ABCDEF"), n),
            "driver_age": rng.integers(17, 75, n),
            "vehicle_group": rng.integers(1, 51, n),
            "annual_mileage": rng.uniform(2000, 30_000, n),
            "ncd_years": rng.integers(0, 6, n),
            "conviction_points": rng.choice([0, 0, 3], n),
        }
    )
    policies["claim_count"] = rng.poisson(
        0.3
        * np.exp(
            (policies.driver_age < 35) * (policies.vehicle_group > 30)
            - 0.1 * policies.ncd_years
        )
    )
    policies["incurred"] = rng.gamma(
        2 * policies.claim_count,
        1000 + 2000 * (policies.area_band > "D") * (policies.conviction_points > 0),
    )
    splits = [
        {"feature": "driver_age", "threshold": 34.5},
        {"feature": "vehicle_group", "threshold": 30.5},
    ]
    tree = {
        "tree_id": 0,
        "splits": splits,
        "leaf_values": [0, 0, 1, 0],
        "leaf_weights": [1, 1, 1, 1],
    }
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        motor_policies=policies,
        boosted_trees=[tree],
    )


def test_pairwise_interaction_tests_match_row_level_refits(spark, odd, banded):
    base = brute.fit_poisson_glm(banded, FACTORS, NUMBERS)
    results = testing.interaction_tests(spark, odd).collect()
    assert len({row[:2] for row in results if row.feature_a < row.feature_b}) == 15
    for row in results:
        refit = brute.fit_poisson_glm(banded, FACTORS, NUMBERS, [row[:2]])
        drop = np.sum(
            brute.deviances(banded.claim_count, base.mean)
            - brute.deviances(banded.claim_count, refit.mean)
        )
        dof = len(refit.coefficients) - len(base.coefficients)
        p_value = brute.chi_square_tail(drop, dof)
        assert row[2:] == approx((dof, drop, p_value, p_value < 0.05 / 15))


def test_glm_with_interactions_matches_reference_train_and_test_metrics(
    spark, odd, banded
):
    results = {
        row.variant: row for row in testing.glm_with_interactions(spark, odd).collect()
    }
    y = banded.claim_count.to_numpy()
    exposure = banded.exposure_years.to_numpy()
    is_train = banded.accident_year.to_numpy() < 2024
    for variant, pairs in {"base": (), "enhanced": testing.CHOSEN_PAIRS}.items():
        matrix = brute.build_design_matrix(banded, FACTORS, NUMBERS, pairs)
        fit = brute.glm(
            matrix[is_train], y[is_train], 1, offset=np.log(exposure[is_train])
        )
        test_deviance = brute.deviances(
            y, np.maximum(np.exp(matrix @ fit.coefficients), 0.0001) * exposure
        )[~is_train].sum()
        k = np.linalg.matrix_rank(matrix[is_train])
        train_deviance = brute.deviances(y[is_train], fit.mean).sum()
        assert results[variant][1:] == approx(
            (
                k,
                train_deviance,
                test_deviance,
                train_deviance + 2 * k,
                train_deviance + k * math.log(is_train.sum()),
            )
        )


@pytest.mark.parametrize("absorb_main_effects", [False, True])
def test_injected_frequency_interaction_is_detected_and_fitted(
    spark, planted, tmp_path, absorb_main_effects
):
    settings = NetworkSettings(absorb_main_effects=absorb_main_effects)
    pairs = (
        detection.interaction_detection_run(
            spark, planted, str(tmp_path), settings=settings
        )
        .toPandas()
        .sort_values("strength_rank")
    )
    assert (
        list(pairs.strength_rank) == list(range(1, 16))
        and pairs.strength.is_monotonic_decreasing
    )
    assert list(pairs.suggested) == [True] + [False] * 14
    comparison = json.loads((tmp_path / "model_comparison.json").read_text())
    assert comparison["suggested"] == [["age_band", "vehicle_band"]]
    assert comparison["base"]["deviance"] - comparison["refitted"][
        "deviance"
    ] == approx(pairs.deviance_drop.iloc[0])
    expected = read_output_pandas(tmp_path / "expected_claims")[
        ["base_expected_claims", "refitted_expected_claims"]
    ]
    assert expected.sum().to_numpy() == approx(
        read_pandas(planted, "motor_policies").claim_count.sum()
    )
    for _, history in (
        read_output_pandas(tmp_path / "deviance_history")
        .set_index("epoch")
        .groupby("network_no")
    ):
        assert history.train_deviance[0] + history.held_out_deviance[0] == approx(
            comparison["base"]["deviance"]
        )
        assert history.index.max() == min(history.held_out_deviance.idxmin() + 30, 300)


def test_injected_severity_interaction_ranks_first(spark, planted):
    top_pair = (
        detection.severity_interaction_ranking(spark, planted)
        .where("strength_rank = 1")
        .first()
    )
    assert top_pair[:2] == ("area_band", "convicted") and top_pair.held_out_gain_pct > 1


def test_consensus_shortlists_injected_pair(spark, planted):
    pairs = (
        detection.consensus_interaction_shortlist(spark, planted)
        .toPandas()
        .sort_values("consensus_rank")
    )
    assert (
        list(pairs.consensus_rank) == list(range(1, 16))
        and pairs.mean_rank.is_monotonic_increasing
    )
    shortlist = pairs.loc[pairs.suggested, ["feature_a", "feature_b", "mean_rank"]]
    assert shortlist.values.tolist() == [["age_band", "vehicle_band", 1]]


@pytest.mark.parametrize("tables", ["odd", "planted"])
def test_ranking_is_independent_of_partitioning(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    baseline_df = detection.severity_interaction_ranking(spark, data_dir)
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        detection.severity_interaction_ranking(spark, data_dir), baseline_df
    )
    assert all(0 < row.strength < math.inf for row in baseline_df.collect())


def test_relativities_recover_injected_interaction(spark, planted):
    relativities = testing.interaction_relativities(spark, planted).toPandas()
    cells = relativities[relativities.feature == "age_band:vehicle_band"]
    is_injected = cells.factor_level.str.fullmatch(
        r"(under 22|22-25|26-34):(31-40|41\+)"
    )
    assert is_injected.sum() == 6 and (cells.lower_ci[is_injected] > 1).all()
    assert (abs(np.log(cells.relativity) - is_injected) < 3.5 * cells.se).all()


@pytest.mark.parametrize(
    "interaction, side_networks, raised",
    [(0, False, []), (0, True, []), (1, True, [["annual_mileage", "vehicle_group"]])],
    ids=[
        "a curve alone misleads a plain network",
        "side networks absorb it",
        "and leave a real pair",
    ],
)
def test_u_shaped_age_effect_is_not_flagged_as_interaction(
    spark, planted, tmp_path, interaction, side_networks, raised
):
    policies = read_pandas(planted, "motor_policies")[:12_000]
    interaction_mask = (policies.vehicle_group > 25) & (
        policies.annual_mileage > 16_000
    )
    rate = 0.25 * np.exp(
        ((policies.driver_age - 46) / 25) ** 2 + interaction * interaction_mask
    )
    data_dir = write_tables(
        tmp_path,
        motor_policies=policies.assign(
            claim_count=np.random.default_rng(0).poisson(rate)
        ),
    )
    settings = NetworkSettings(
        absorb_main_effects=side_networks, max_epochs=150, patience=15
    )
    pairs = detection.unbanded_interaction_screen(
        spark, data_dir, settings=settings
    ).toPandas()
    assert pairs.loc[pairs.raised, ["feature_a", "feature_b"]].values.tolist() == raised
    assert pairs.strength_rank[pairs.raised].tolist() == [1] * interaction
    assert (pairs.curve_gain[0] > 50) == side_networks
    assert (pairs.interaction_gain[0] < detection.MIN_GAIN) == (
        side_networks and not interaction
    )
