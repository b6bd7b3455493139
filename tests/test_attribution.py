"""Test attributions and downstream outputs against brute-force Shapley values over all coalitions."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from ratecraft.operators.metrics import correlations
from ratecraft.operators.trees import Split, Tree, TreeEnsemble
from ratecraft.plans.attribution import explanations, factors
from ratecraft.plans.inputs import RATING_FEATURES
from ratecraft.session import create_local_df
from tests import brute
from tests.support import read_pandas, write_tables

PHI_COLUMNS = [f"phi_{name}" for name in RATING_FEATURES]


@pytest.fixture(scope="module")
def worths(odd):
    trees = read_pandas(odd, "boosted_trees")
    policies = read_pandas(odd, "motor_policies")
    return {
        coalition: brute.coalition_value(trees, policies, coalition)
        for coalition in brute.subsets(RATING_FEATURES)
    }


@pytest.fixture(scope="module")
def explained(odd, worths):
    policies = read_pandas(odd, "motor_policies").join(
        brute.compute_shapley_values(worths, RATING_FEATURES)
    )
    age_bands = pd.cut(
        policies.driver_age,
        [-np.inf, *factors.AGE_CUTS, np.inf],
        right=False,
        labels=list(factors.AGE_MIDPOINTS),
    )
    return policies.assign(age_band=age_bands.astype(object))


@pytest.fixture(scope="module")
def exposed(explained):
    return explained[explained.exposure_years > 0]


def filter_by_level(pdf, feature, level):
    if feature == "conviction_points":
        return pdf[pdf[feature] > 0 if level == "1" else pdf[feature] <= 0]
    return pdf[
        pdf["age_band" if feature == "driver_age" else feature]
        == (int(level) if feature == "ncd_years" else level)
    ]


def mean_phi(pdf, feature):
    return np.average(pdf[f"phi_{feature}"], weights=pdf.exposure_years)


def test_path_dependent_shapley_values(spark, odd, as_if_large, worths, explained):
    actual = (
        explanations.shapley_values(spark, odd)
        .toPandas()
        .set_index("policy_id")
        .loc[explained.policy_id]
    )
    assert actual[PHI_COLUMNS].to_numpy() == approx(explained[PHI_COLUMNS].to_numpy())
    assert actual.base_value.to_numpy() == approx(worths[frozenset()])
    assert actual.freq_pred.to_numpy() == approx(
        np.exp(worths[frozenset(RATING_FEATURES)])
    )


def test_approved_model_shapley_values_sum_to_log_predictions(spark, small):
    actual = explanations.shapley_values(spark, small).toPandas()
    assert (actual.base_value + actual[PHI_COLUMNS].sum(axis=1)).to_numpy() == approx(
        np.log(actual.freq_pred)
    )


def test_interventional_shapley_values(spark, odd, tmp_path):
    trees = read_pandas(odd, "boosted_trees")
    policies = read_pandas(odd, "motor_policies")[:40]
    foreground = policies.loc[policies.index.repeat(40)].reset_index()
    background = pd.concat([policies] * 40).reset_index()
    coalition_values = {
        coalition: brute.coalition_value(
            trees,
            background.assign(**{n: foreground[n] for n in coalition}),
            RATING_FEATURES,
        )
        .reshape(40, 40)
        .mean(axis=1)
        for coalition in brute.subsets(RATING_FEATURES)
    }
    data_dir = write_tables(tmp_path, motor_policies=policies, boosted_trees=trees)
    actual = (
        explanations.shapley_values_interventional(spark, data_dir)
        .toPandas()
        .set_index("policy_id")
        .loc[policies.policy_id]
    )
    assert actual[PHI_COLUMNS].to_numpy() == approx(
        brute.compute_shapley_values(coalition_values, RATING_FEATURES).to_numpy()
    )
    assert actual.base_value.to_numpy() == approx(coalition_values[frozenset()])


def test_interaction_strengths(spark, odd, worths):
    interactions = explanations.shapley_interactions(spark, odd).toPandas()
    for a, b, strength, _ in interactions.itertuples(index=False):
        interaction_values = sum(
            math.factorial(len(s))
            * math.factorial(4 - len(s))
            / 240
            * (worths[s | {a, b}] - worths[s | {a}] - worths[s | {b}] + worths[s])
            for s in worths
            if not s & {a, b}
        )
        assert strength == approx(np.abs(interaction_values).mean())
    ordered = interactions.sort_values(
        ["strength", "feature_a", "feature_b"], ascending=[False, True, True]
    )
    assert list(ordered.strength_rank) == list(range(1, 16))


def test_importance_drift(spark, odd, explained):
    drift = (
        explanations.attribution_importance_drift(spark, odd)
        .toPandas()
        .set_index("feature")
        .loc[list(RATING_FEATURES)]
    )
    dated = explained.dropna(subset="policy_start")
    is_current = dated.policy_start > date(2023, 11, 30)
    for period, policies in {
        "reference": dated[~is_current],
        "current": dated[is_current],
    }.items():
        assert drift[f"{period}_importance"].to_numpy() == approx(
            policies[PHI_COLUMNS].abs().mean().to_numpy()
        )
        assert list(drift[f"{period}_rank"]) == list(
            policies[PHI_COLUMNS].abs().mean().rank(ascending=False)
        )
    assert math.isnan(drift.loc["conviction_points", "pct_change"])
    without_reference = explanations.attribution_importance_drift(
        spark, odd, reference_end=date(2000, 1, 1)
    ).toPandas()
    assert (
        without_reference[["reference_importance", "reference_rank", "pct_change"]]
        .isna()
        .all(axis=None)
    )


def test_proxy_correlation(spark, odd, as_if_large, explained):
    policies = explained.merge(
        read_pandas(odd, "sectors"), on="postcode_sector"
    ).dropna(subset="deprivation_score")
    for row in explanations.proxy_correlation(spark, odd).collect():
        pairs = policies[[f"phi_{row.feature}", "deprivation_score"]].round(9)
        expected = (
            (None, None)
            if row.feature == "conviction_points"
            else (pairs.corr().iat[0, 1], pairs.rank().corr().iat[0, 1])
        )
        assert row[1:] == approx((len(policies), *expected, False))


def test_proxy_correlation_aggregates_by_cell_before_ranking(
    spark, odd, explained, shuffles
):
    explanations.proxy_correlation(spark, odd)
    (cell_shuffle,) = (
        shuffle for shuffle in shuffles if len(shuffle.columns) > len(RATING_FEATURES)
    )
    assert cell_shuffle.rows < len(explained)
    assert {
        len(shuffle.columns) for shuffle in shuffles if "value" in shuffle.columns
    } == {4}


def test_cell_predictions_match_row_predictions_for_edge_cases(spark):
    splits = [
        *(Split("x", cut) for cut in (-math.inf, 0.0, 2.5, math.inf, math.nan)),
        Split("band", None, "A"),
    ]
    model = TreeEnsemble([Tree(splits, np.arange(64) / 64, np.ones(64))])
    edge_values = [None, math.nan, -math.inf, -3.0, -0.0, 0.0, 1.0, 2.5, 2.6, math.inf]
    rows = [
        (f"{x} {band}", x, band) for x in edge_values for band in ("A", "a", "", None)
    ]
    rows = create_local_df(spark, rows, "name string, x double, band string")
    cells = rows.select("name", *model.cell())
    assert dict(cells.select("name", model.predict()).collect()) == dict(
        rows.select("name", model.predict()).collect()
    )
    assert cells.drop("name").distinct().count() == 5 * 2


def test_correlations_handle_duplicate_rows_without_cells(spark):
    pdf = pd.DataFrame(
        {"x": [1.0, 1.0, 2.0, 9.0, 4.0], "y": [3.0, 3.0, 1.0, 8.0, 8.0], "flat": 0.1}
    )
    df = create_local_df(
        spark, pdf.to_numpy().tolist(), "x double, y double, flat double"
    )
    actual = {
        row[0]: row[1:]
        for row in correlations(df, {"x": df.x, "flat": df.flat}, "y").collect()
    }
    expected = pdf.x.corr(pdf.y), pdf.x.rank().corr(pdf.y.rank())
    assert actual == {"x": approx((5, *expected)), "flat": (5, None, None)}


@pytest.mark.parametrize(
    "score, n_trees, n_rows", [(None, 8, 0), (0.1, 8, 3), (0.7, 1, 3)]
)
def test_no_proxy_flagged_for_empty_or_constant_input(
    spark, odd, tmp_path, score, n_trees, n_rows
):
    policyholders = [("A", 20), ("A", 20), ("B", 70), (None, 30), ("unknown", None)]
    scores = {"A": score, "B": score and 0.1, None: 0.5}
    data_dir = write_tables(
        tmp_path,
        motor_policies=[
            {"postcode_sector": sector, "driver_age": age}
            for sector, age in policyholders
        ],
        sectors=[
            {"postcode_sector": sector, "deprivation_score": value}
            for sector, value in scores.items()
        ],
        boosted_trees=read_pandas(odd, "boosted_trees")[:n_trees],
    )
    actual = [
        row[1:] for row in explanations.proxy_correlation(spark, data_dir).collect()
    ]
    assert actual == [(n_rows, None, None, False)] * len(RATING_FEATURES)


def test_relativity_release(spark, odd, exposed, tmp_path):
    relativities = factors.attribution_relativity_release(
        spark, odd, str(tmp_path)
    ).collect()
    assert (
        len(relativities)
        == exposed[["area_band", "ncd_years", "age_band"]].nunique().sum() + 2
    )
    for row in relativities:
        level_pdf, base_pdf = (
            filter_by_level(exposed, row.feature, level)
            for level in (row.factor_level, factors.BASES[row.feature])
        )
        log_relativity = mean_phi(level_pdf, row.feature) - mean_phi(
            base_pdf, row.feature
        )
        margin = (
            0
            if level_pdf.equals(base_pdf)
            else 1.96
            * math.hypot(
                *(pdf[f"phi_{row.feature}"].sem() for pdf in (level_pdf, base_pdf))
            )
        )
        bounds = np.exp(
            [log_relativity, log_relativity - margin, log_relativity + margin]
        )
        assert row[2:] == approx(
            (
                len(level_pdf),
                level_pdf.exposure_years.sum(),
                mean_phi(level_pdf, row.feature),
                *bounds,
                len(level_pdf) < 30,
            )
        )


def test_loess_curve(spark, odd, as_if_large, exposed):
    policies = exposed.dropna(subset="driver_age")
    curve = (
        factors.attribution_curve_loess(spark, odd).toPandas().sort_values("point_no")
    )
    assert curve.feature_value.to_numpy() == approx(
        np.linspace(policies.driver_age.min(), policies.driver_age.max(), 100)
    )
    for point in curve.itertuples():
        offsets = policies.driver_age - point.feature_value
        bandwidth = np.sort(offsets.abs())[math.ceil(0.3 * len(policies)) - 1]
        weights = (
            policies.exposure_years
            * (1 - (offsets.abs() / bandwidth).clip(upper=1) ** 3) ** 3
        )
        smoothed = np.polyfit(offsets, policies.phi_driver_age, 1, w=np.sqrt(weights))[
            1
        ]
        assert (point.smoothed, point.relativity) == approx(
            (smoothed, math.exp(smoothed - mean_phi(policies, "driver_age")))
        )


def test_isotonic_curves(spark, odd, exposed):
    for feature, curve in (
        factors.attribution_curve_isotonic(spark, odd).toPandas().groupby("feature")
    ):
        policies = exposed.dropna(subset=feature)
        weighted = policies.assign(
            total=policies[f"phi_{feature}"] * policies.exposure_years
        )
        level_totals = weighted.groupby(feature)[["total", "exposure_years"]].sum()
        fitted = brute.fit_isotonic(level_totals.total, level_totals.exposure_years)
        expected = [
            level_totals.index,
            level_totals.exposure_years,
            level_totals.total / level_totals.exposure_years,
            fitted,
            np.exp(fitted - mean_phi(policies, feature)),
        ]
        assert curve.drop(columns="feature").sort_values(
            "feature_value"
        ).to_numpy().T == approx(np.array(expected))


def test_glm_and_gbm_factor_comparison(spark, odd, exposed):
    numeric_cols = ["ncd_years", "vehicle_group", "driver_age"]
    pdf = exposed[exposed.area_band.isin(list("ABCDEF"))].dropna(
        subset=["conviction_points", *numeric_cols]
    )
    coefficients = brute.fit_poisson_glm(
        pdf.assign(convicted=pdf.conviction_points > 0),
        ["area_band"],
        ["convicted", *numeric_cols],
    ).coefficients
    comparison = factors.compare_model_factors(spark, odd).collect()
    assert (
        len(comparison) == pdf[["area_band", "ncd_years", "age_band"]].nunique().sum()
    )
    for feature, level, glm_relativity, gbm_relativity in comparison:
        if feature == "area_band":
            effect = coefficients.get((feature, level), 0)
        else:
            effect = coefficients[feature, "continuous"] * (
                int(level)
                if feature == "ncd_years"
                else factors.AGE_MIDPOINTS[level] - 34
            )
        level_phi, base_phi = (
            mean_phi(filter_by_level(pdf, feature, x), feature)
            for x in (level, factors.BASES[feature])
        )
        assert (glm_relativity, gbm_relativity) == approx(
            (math.exp(effect), math.exp(level_phi - base_phi))
        )


def test_injected_severity_effect_multiplies_frequency_relativity(
    spark, odd, exposed, tmp_path
):
    policies = read_pandas(odd, "motor_policies")
    policies["incurred"] = policies.claim_count * np.where(
        policies.area_band == "D", 3000.0, 1000.0
    )
    data_dir = write_tables(
        tmp_path,
        motor_policies=policies,
        boosted_trees=read_pandas(odd, "boosted_trees"),
    )
    actual = (
        factors.boosted_premium_relativities(spark, data_dir)
        .where("factor_level = 'D'")
        .first()
    )
    level_phi, base_phi = (
        mean_phi(filter_by_level(exposed, "area_band", level), "area_band")
        for level in "DA"
    )
    assert actual[2:] == approx(
        (math.exp(level_phi - base_phi), 3, 3 * math.exp(level_phi - base_phi)),
        rel=1e-3,
    )
