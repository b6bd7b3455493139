"""Tests that causal estimates recover known price effects that the naive slope misses and yield compliant prices."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from ratecraft.operators import causal
from ratecraft.operators.design import Design
from ratecraft.plans.renewals import elasticity
from ratecraft.plans.renewals.interactions import elasticity_interactions
from ratecraft.plans.renewals.offers import get_complete_offers
from ratecraft.plans.renewals.retention import retention_model_release
from ratecraft.session import materialise
from ratecraft.sources.tables import read_table
from tests import brute
from tests.support import read_pandas, write_tables, read_output_pandas

REQUIRED_COLUMNS = [
    "renewed",
    "log_price_change",
    "driver_age",
    "ncd_years",
    "vehicle_band",
    "region_code",
    "channel",
]


def make_synthetic_offers(n, price_noise):
    """Generate offers where fewer no-claims years mean larger price rises, more lapses and higher price sensitivity."""
    rng = np.random.default_rng(5)
    ncd = rng.integers(0, 6, n)
    change = 0.1 - 0.03 * ncd + rng.uniform(-1, 1, n) * price_noise
    effect = -1.4 + 0.2 * ncd
    offers = {
        "offer_id": range(n),
        "renewal_date": date(2024, 1, 1),
        "driver_age": rng.integers(17, 80, n),
        "ncd_years": ncd,
        "vehicle_band": "A",
        "region_code": rng.choice(["North", "South"], n),
        "channel": rng.choice(["PCW", "direct"], n),
        "offer_price": 500.0,
        "log_price_change": change,
        "renewed": (rng.random(n) < 0.5 + 0.06 * ncd + effect * change).astype(int),
    }
    return pd.DataFrame(offers | {"effect": effect})


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        renewal_offers=make_synthetic_offers(40_000, 0.2),
    )


def test_cross_fitting_matches_separate_fits_per_fold(spark, odd, as_if_large):
    offers = get_complete_offers(read_table(spark, odd, "renewal_offers"))
    design = Design.learn(offers, ["channel"], ["driver_age"])
    experiment_df = materialise(
        causal.prepare_experiment(
            offers, "log_price_change", "renewed", "offer_id", design
        )
    )
    rows = experiment_df.toPandas()
    x = brute.build_design_matrix(rows, ["channel"], ["driver_age"]).to_numpy()
    residuals = rows[["treatment", "outcome"]].to_numpy(copy=True)
    for fold in range(5):
        held_out = rows.fold == fold
        residuals[held_out] -= (
            x[held_out]
            @ np.linalg.lstsq(x[~held_out], rows[["treatment", "outcome"]][~held_out])[
                0
            ]
        )
    d, y = residuals.T
    (fit,) = causal.cross_fit(experiment_df, [design])
    (ate,) = causal.estimate_effects(experiment_df, [(fit, causal.INTERCEPT_ONLY)])
    assert (fit.variation_fraction, fit.r_squared) == approx(
        (d.var() / np.var(rows.treatment), 1 - np.mean(d**2) / np.var(rows.treatment))
    )
    assert ate.coefficients.item() == approx(d @ y / (d @ d))
    assert ate.covariance.item() == approx(
        np.sum((d * (y - ate.coefficients * d)) ** 2) / (d @ d) ** 2
    )


def test_ate_is_biased_only_when_confounder_is_omitted(spark, planted):
    actual = {
        row.confounder_set: row for row in elasticity.dml_ate(spark, planted).collect()
    }
    for name in ("full", "no_channel"):
        assert actual[name].ate == approx(-0.9, abs=3 * actual[name].se)
    assert actual["no_channel_ncd"].ate == approx(actual["full"].naive_slope, abs=0.01)
    assert actual["no_channel_ncd"].upper_ci < -1


def test_cate_estimates_and_elasticity_surface(spark, planted):
    rows = (
        elasticity.dml_cate(spark, planted)
        .toPandas()
        .merge(make_synthetic_offers(40_000, 0.2))
    )
    assert (rows.cate - rows.effect).abs().mean() < 0.1
    assert rows.effect.between(rows.lower_ci, rows.upper_ci).mean() > 0.85
    assert (rows.significant == (rows.upper_ci < 0)).all()
    assert (
        rows.groupby(REQUIRED_COLUMNS[2:])[["cate", "lower_ci"]]
        .nunique()
        .max(axis=None)
        == 1
    )

    bands = pd.cut(rows.driver_age, [0, 25, 35, 50, 65, 200], right=False, labels=False)
    groups = rows.assign(width=rows.upper_ci - rows.lower_ci).groupby(
        ["ncd_years", "channel", bands]
    )
    surface = (
        elasticity.elasticity_surface(spark, planted)
        .toPandas()
        .sort_values(["ncd_years", "channel", "age_band"])
    )
    expected = [
        groups.size(),
        groups.renewed.mean(),
        groups.cate.mean(),
        groups.cate.mean() * math.log(1.1),
    ]
    actual = surface[["n_offers", "renewal_rate", "mean_effect", "effect_at_10pct"]]
    assert actual.to_numpy().T == approx(np.array(expected))
    assert (
        ((surface.upper_ci - surface.lower_ci) / groups.width.mean().to_numpy())
        .between(0.8, 1.0)
        .all()
    )


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_weak_treatment_variation_publishes_no_prices(spark, tmp_path, spread):
    offers = make_synthetic_offers(500, 0.01).eval(
        "log_price_change = 0.05 + log_price_change * @spread"
    )
    data_dir = write_tables(
        tmp_path, renewal_offers=offers.assign(tech_prem=400.0, enbp=600.0)
    )
    report = elasticity.treatment_variation(spark, data_dir).first()
    assert report.weak_treatment and (report.r_squared is None) == (spread == 0)
    assert (
        elasticity.renewal_pricing_run(spark, data_dir, str(tmp_path / "out")).count()
        == 0
    )
    assert not (tmp_path / "out/renewal_prices").exists()


def test_demand_curve(spark, odd):
    offers = (
        read_pandas(odd, "renewal_offers")
        .drop_duplicates()
        .dropna(subset=REQUIRED_COLUMNS)
        .query("offer_price > 0 and tech_prem > 0")
    )
    effect = elasticity.dml_ate(spark, odd).where("confounder_set = 'full'").first().ate
    change = np.linspace(-0.25, 0.25, 50)
    rate = np.clip(offers.renewed.mean() + effect * np.log1p(change), 0, 1)
    profit = (offers.offer_price.mean() * (1 + change) - offers.tech_prem.mean()) * rate
    curve = elasticity.demand_curve(spark, odd).toPandas().sort_values("point_no")
    actual = (
        curve[["price_change", "renewal_rate", "profit_per_policy", "is_best"]]
        .to_numpy(float)
        .T
    )
    assert actual == approx(np.array([change, rate, profit, profit == profit.max()]))


def test_each_renewal_gets_optimal_compliant_price(spark, odd, tmp_path):
    offers = (
        read_pandas(odd, "renewal_offers")
        .drop_duplicates()
        .dropna(subset=REQUIRED_COLUMNS)
    )
    for _ in range(2):
        priced = (
            elasticity.renewal_pricing_run(spark, odd, str(tmp_path))
            .toPandas()
            .merge(offers)
        )
    assert (
        len(priced)
        == len(offers.query("tech_prem > 0 and enbp > 0"))
        == len(read_output_pandas(tmp_path / "compliance_log"))
    )
    for row in priced.itertuples():
        prices = np.linspace(min(row.tech_prem, row.enbp), row.enbp, 50)
        renewal_probs = np.clip(
            0.8 * row.renewed
            + 0.2 * offers.renewed.mean()
            + row.cate * np.log(prices / row.offer_price),
            0,
            1,
        )
        profits = (prices - row.tech_prem) * renewal_probs
        best_idx = profits.argmax()
        assert (row.optimal_price, row.renewal_prob, row.expected_profit) == approx(
            (prices[best_idx], renewal_probs[best_idx], profits[best_idx])
        )
        assert row.enbp_headroom >= 0


def test_segment_effects_match_ground_truth(spark, planted):
    segments = elasticity.elasticity_by_segment(spark, planted).toPandas()
    assert set(segments.groupby("feature").n_offers.sum()) == {40_000}
    ncd_segments = segments.query("feature == 'ncd_years'").sort_values("factor_level")
    assert ncd_segments.mean_effect.to_numpy() == approx(
        -1.4 + 0.2 * np.arange(6), abs=0.15
    )


def test_retention_objective_offers_floor_price_to_price_sensitive_customers(
    spark, odd
):
    priced = (
        elasticity.renewal_pricing_run(
            spark, odd, objective="retention", floor_loading=1.05
        )
        .where("cate < 0")
        .toPandas()
    )
    priced = priced.merge(read_pandas(odd, "renewal_offers").drop_duplicates())
    assert (
        len(priced)
        and (
            priced.optimal_price == np.minimum(1.05 * priced.tech_prem, priced.enbp)
        ).all()
    )


def test_enbp_ceiling_report_summarises_published_prices(spark, odd):
    offers = read_pandas(odd, "renewal_offers").drop_duplicates()
    group_cols = ["ncd_years", "channel"]
    priced = elasticity.renewal_pricing_run(spark, odd).toPandas().merge(offers)
    expected = (
        priced.assign(bound=priced.enbp_headroom < 1)
        .groupby(group_cols)[["bound", "expected_profit"]]
        .mean()
    )
    actual = (
        elasticity.enbp_ceiling_binding(spark, odd).toPandas().sort_values(group_cols)
    )
    assert actual[["share_at_ceiling", "mean_profit"]].to_numpy() == approx(
        expected.to_numpy()
    )


def test_detects_two_way_elasticity_interaction(spark, tmp_path):
    offers = make_synthetic_offers(60_000, 0.2).assign(ncd_years=0)
    effect = -0.3 - 1.2 * ((offers.driver_age < 25) & (offers.channel == "PCW"))
    offers["renewed"] = np.random.default_rng(6).binomial(
        1, 0.5 + effect * offers.log_price_change
    )
    actual = elasticity_interactions(
        spark, write_tables(tmp_path, renewal_offers=offers)
    ).toPandas()
    assert (
        actual.groupby(["feature_a", "feature_b"]).n_offers.sum() == len(offers)
    ).tolist() == [True] * 10
    top = actual.loc[actual.interaction.idxmin()]
    assert top.tolist()[:4] == [
        "age_band",
        "channel",
        "17-24",
        "PCW",
    ] and top.effect == approx(-1.5, abs=3 * top.se)
    segment = offers[effect < -1]
    d = segment.log_price_change - offers.log_price_change.mean()
    scores = d * (segment.renewed - segment.renewed.mean() - top.effect * d)
    assert top.se == approx(math.sqrt(scores @ scores) / (d @ d), rel=0.02)
    for level in ("level_a", "level_b"):
        sums = (
            (actual.interaction * actual.n_offers)
            .groupby([actual.feature_a, actual.feature_b, actual[level]])
            .sum()
        )
        assert sums.abs().max() < 1e-6


def test_boosted_retention_model_beats_price_only_baseline_out_of_time(
    spark, large, tmp_path
):
    offers = read_pandas(large, "renewal_offers").drop_duplicates()
    scored = (
        retention_model_release(spark, large, str(tmp_path)).toPandas().merge(offers)
    )
    assert (
        len(scored) == len(offers)
        and scored.renewal_prob.between(0, 1, inclusive="neither").all()
    )
    assert ((scored.split == "undecided") == scored.renewed.isna()).all()
    assert scored.query("split == 'train'").eval(
        "renewal_prob - renewed"
    ).mean() == approx(0, abs=0.01)
    train, test = (
        scored[scored.split == name].dropna(subset="log_price_change")
        for name in ("train", "test")
    )
    assert train.renewal_date.max() < date(2024, 10, 1) <= test.renewal_date.min()
    baseline_coefs = brute.glm(
        brute.build_design_matrix(train, [], ["log_price_change"]), train.renewed, None
    ).coefficients
    baseline_prob = 1 / (
        1
        + np.exp(
            -brute.build_design_matrix(test, [], ["log_price_change"]) @ baseline_coefs
        )
    )
    loss, baseline_loss = (
        -np.log(np.where(test.renewed, p, 1 - p)).mean()
        for p in (test.renewal_prob, baseline_prob)
    )
    assert loss < baseline_loss and len(read_output_pandas(tmp_path / "model")) == 500


def test_retention_predictions_are_null_for_single_class_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, renewal_offers=make_synthetic_offers(20, 0.2).assign(renewed=1)
    )
    assert [
        row.renewal_prob for row in retention_model_release(spark, data_dir).collect()
    ] == [None] * 20
