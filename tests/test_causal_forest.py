"""Causal forest tests on synthetic offers: reference parity, interaction effects and confidence interval coverage."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, pmod
from pytest import approx

from ratecraft.functions.draws import key_hash
from ratecraft.operators.causal_forest import (
    N_BAGS,
    CausalForestConfig,
    grow_causal_forest,
)
from ratecraft.plans.renewals.adjustment import forest_elasticity_release
from ratecraft.plans.renewals.elasticity import (
    Study,
    dml_cate,
    elasticity_surface,
    renewal_pricing_run,
)
from ratecraft.session import materialise
from tests.support import write_tables, read_output_pandas
from tests.test_adjustment import SMALL_FOREST, make_synthetic_offers

FEATURES = ["age", "channel", "noise"]
TWO_TREE_SETTINGS = CausalForestConfig(
    n_trees=2,
    tree_depth=3,
    bag_share=1,
    feature_share=1,
    min_leaf_rows=60,
    min_z=0,
    max_cuts=64,
)


def make_synthetic_residuals(n, interaction):
    """Generate residuals where young comparison-site customers are more price-sensitive by ``interaction``."""
    rng = np.random.default_rng(n)
    pdf = pd.DataFrame(
        {
            "key": range(n),
            "age": rng.integers(20, 50, n),
            "noise": rng.integers(0, 9, n),
        }
    )
    pdf["channel"], pdf["d"] = rng.choice(["PCW", "direct", "broker"], n), rng.normal(
        0, 0.2, n
    )
    pdf["effect"] = -1 - interaction * ((pdf.age < 30) & (pdf.channel == "PCW"))
    return pdf.assign(y=pdf.effect * pdf.d + rng.normal(0, 0.3, n))


def reference_tree_effects(pdf, train_mask, depth, parent_slope=None):
    """Return per-row honest tree effects: search all splits on ``train_mask`` rows and estimate on the rest."""

    def explained_ss(node):
        return (node.d @ node.y) ** 2 / (node.d @ node.d)

    train = pdf[train_mask[pdf.index]]
    holdout = pdf[~train_mask[pdf.index]]
    slope = (
        holdout.d @ holdout.y / (holdout.d @ holdout.d)
        if len(holdout) >= 30
        else parent_slope
    )
    masks = [
        pdf[name] > threshold
        for name in ("age", "noise")
        for threshold in sorted(set(train[name]))
    ]
    masks += [pdf.channel == level for level in set(train.channel)]
    splits = [
        (mask, train[mask[train.index]], train[~mask[train.index]]) for mask in masks
    ]
    gains = [
        (explained_ss(a) + explained_ss(b), mask)
        for mask, a, b in splits
        if min(len(a), len(b)) >= 60
    ]
    if not depth or not gains:
        return pd.Series(slope, pdf.index)
    _, best = max(gains, key=lambda gain: gain[0])
    return pd.concat(
        reference_tree_effects(child, train_mask, depth - 1, slope)
        for child in (pdf[best], pdf[~best])
    )


def test_forest_from_cell_aggregates_matches_reference_trees(spark, as_if_large):
    df = materialise(
        spark.createDataFrame(make_synthetic_residuals(2_000, 2)).repartition(3)
    )
    forest = grow_causal_forest(df, FEATURES, "key", TWO_TREE_SETTINGS)
    result = forest.per_row(
        df.withColumn("bag", pmod(key_hash("key", "bag"), lit(N_BAGS))), "cate"
    ).toPandas()
    tree_effects = [
        reference_tree_effects(result, result.bag % 2 == half, 3).sort_index()
        for half in (0, 1)
    ]
    assert result.cate.to_numpy() == approx(sum(tree_effects).to_numpy() / 2)


def test_recovers_interaction_and_group_ci_reflects_correlated_errors(spark):
    df = materialise(spark.createDataFrame(make_synthetic_residuals(30_000, 1)))
    forest = grow_causal_forest(df, FEATURES, "key")
    result = forest.per_row(df, "cate").toPandas()
    assert result.groupby("effect").cate.mean().tolist() == approx([-2, -1], abs=0.1)
    assert result.effect.between(result.lower_ci, result.upper_ci).mean() > 0.85
    assert forest.importances()["noise"] < 10 and sum(
        forest.importances().values()
    ) == approx(100)

    overall = forest.per_group(df, [], "mean").first()
    assert (overall.n_rows, overall["mean"]) == (30_000, approx(result.cate.mean()))
    assert (overall.upper_ci - overall["mean"]) / 1.96 == approx(
        0.3 / 0.2 / np.sqrt(30_000), rel=0.3
    )
    unseen_df = df.limit(1).withColumns(
        {"age": lit(None).cast("long"), "channel": lit("new")}
    )
    assert forest.per_row(unseen_df, "cate").first().cate == approx(-1, abs=0.5)


def test_confidence_intervals_cover_homogeneous_effect(spark):
    df = materialise(spark.createDataFrame(make_synthetic_residuals(20_000, 0)))
    result = grow_causal_forest(df, FEATURES, "key").per_row(df, "cate").toPandas()
    assert (
        result.effect.between(result.lower_ci, result.upper_ci).mean() > 0.9
        and result.cate.std() < 0.04
    )


def test_degenerate_input_returns_none_or_forest_without_splits(spark):
    pdf = make_synthetic_residuals(500, 0).assign(age=30, channel="PCW", noise=1)
    df = materialise(spark.createDataFrame(pdf))
    assert grow_causal_forest(df.limit(0), FEATURES, "key") is None
    assert grow_causal_forest(df.withColumn("d", lit(0.0)), FEATURES, "key") is None
    stump = grow_causal_forest(df, ["age"], "key")
    assert stump.leaves.slopes.mean() == approx(
        pdf.d @ pdf.y / (pdf.d @ pdf.d), abs=0.02
    )
    assert stump.importances() == {"age": 0}
    with pytest.raises(ValueError, match="too large"):
        grow_causal_forest(df, FEATURES, "key", CausalForestConfig(tree_depth=20))


@pytest.fixture
def checkered(tmp_path):
    """Create offers whose price sensitivity has a strong age-channel interaction and weak main effects."""
    offers = make_synthetic_offers(30_000)
    rng = np.random.default_rng(3)
    offers["effect"] = np.where(
        (offers.driver_age < 35) == (offers.channel == "PCW"), -2.5, -0.5
    )
    offers["renewed"] = (
        rng.random(len(offers)) < 0.5 + offers.effect * offers.log_price_change
    ).astype(int)
    offers = offers.assign(tech_prem=300.0, enbp=900.0)
    return offers, write_tables(
        tmp_path, renewal_offers=pd.concat([offers, offers[:100]])
    )


def test_release_detects_interaction_missed_by_additive_model(
    spark, checkered, tmp_path
):
    offers, data_dir = checkered
    result = (
        forest_elasticity_release(
            spark, data_dir, str(tmp_path / "out"), forest=SMALL_FOREST
        )
        .toPandas()
        .merge(offers)
    )
    rmse = {
        name: np.sqrt(((result[name] - result.effect) ** 2).mean())
        for name in ("cate", "additive_cate")
    }
    assert (
        len(result) == len(offers)
        and rmse["cate"] < rmse["additive_cate"] / 2
        and result.departs.mean() > 0.7
    )
    segments = read_output_pandas(tmp_path / "out/segment_effects").set_index(
        ["feature_1", "level_1", "feature_2", "level_2"]
    )
    young, older = (
        segments.loc["channel", "PCW", "age_band", age_band]
        for age_band in ("25-34", "50-64")
    )
    assert (
        young.upper_ci < -1.5 < older.lower_ci
        and segments.n_offers.sum() == 10 * len(offers)
    )
    importances = json.loads((tmp_path / "out/forest.json").read_text())["importances"]
    assert importances["driver_age"] + importances["channel"] > 85


def test_weak_additive_effects_are_preserved_and_few_offers_are_flagged(
    spark, tmp_path
):
    offers = make_synthetic_offers(20_000, spread=0.35)
    rng = np.random.default_rng(1)
    offers["effect"] += (offers.driver_age - 40) / 100
    offers["renewed"] = (
        rng.random(len(offers)) < 0.5 + offers.effect * offers.log_price_change
    ).astype(int)
    data_dir = write_tables(tmp_path, renewal_offers=offers)
    result = (
        forest_elasticity_release(spark, data_dir, forest=SMALL_FOREST)
        .toPandas()
        .merge(offers)
    )
    assert (
        result.departs.mean() < 0.05
        and result.effect.between(result.lower_ci, result.upper_ci).mean() > 0.85
    )


def test_cate_surface_and_pricing_support_forest_estimates(
    spark, checkered, monkeypatch
):
    offers, data_dir = checkered
    residuals = Study.of(spark, data_dir).residuals(SMALL_FOREST)
    monkeypatch.setattr(Study, "residuals", lambda study: residuals)
    effects = (
        dml_cate(spark, data_dir, flexible=True)
        .toPandas()
        .set_index("offer_id")
        .sort_index()
    )
    prices = (
        renewal_pricing_run(spark, data_dir, flexible=True)
        .toPandas()
        .set_index("offer_id")
        .sort_index()
    )
    assert prices.cate.to_numpy() == approx(effects.cate.to_numpy())
    elastic_price, inelastic_price = prices.optimal_price.groupby(offers.effect).mean()
    assert elastic_price < inelastic_price - 50
    surface = elasticity_surface(spark, data_dir, flexible=True).toPandas()
    assert np.average(surface.mean_effect, weights=surface.n_offers) == approx(
        effects.cate.mean()
    )


@pytest.mark.parametrize("n_offers", [0, 200])
def test_constant_price_change_returns_zero_effects_and_no_prices(
    spark, tmp_path, n_offers
):
    data_dir = write_tables(
        tmp_path,
        renewal_offers=make_synthetic_offers(n_offers).assign(log_price_change=0.07),
    )
    result = (
        forest_elasticity_release(spark, data_dir, forest=SMALL_FOREST)
        .drop("offer_id")
        .collect()
    )
    assert result == [(0, 0, 0, False, 0, False)] * n_offers
    assert renewal_pricing_run(spark, data_dir, flexible=True).isEmpty()
