"""Tests for flexible versus additive confounder adjustment and for the price effect heterogeneity test."""

import json
import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr
from pytest import approx

from ratecraft.operators import causal
from ratecraft.operators.crossfitting import ForestConfig
from ratecraft.operators.heterogeneity import out_of_fold_effect
from ratecraft.plans.renewals.adjustment import (
    elasticity_heterogeneity_test,
    price_effect,
)
from ratecraft.plans.renewals.elasticity import Study, dml_ate
from tests.support import write_tables, read_output_pandas

SMALL_FOREST = ForestConfig(n_trees=3, tree_depth=2, min_leaf_rows=10)


def make_synthetic_offers(n, joint=0.0, spread=0.0):
    """Generate renewal offers with optional confounding by an age-channel interaction.

    Neither feature is predictive alone; ``joint`` scales how much their interaction raises price and renewal rate.
    """
    rng = np.random.default_rng(8)
    age = rng.integers(20, 60, n)
    ncd = rng.integers(0, 6, n)
    channel = rng.choice(["PCW", "direct"], n)
    segment = (age < 40) == (channel == "PCW")
    effect = -1 + spread * (ncd - 2.5)
    price_change = joint * 0.1 * segment + rng.uniform(-0.15, 0.15, n)
    renewed = rng.random(n) < 0.5 + joint * 0.3 * segment + effect * price_change
    constant_cols = {
        "renewal_date": date(2024, 1, 1),
        "vehicle_band": "A",
        "region_code": "North",
        "offer_price": 500.0,
    }
    random_cols = {
        "driver_age": age,
        "ncd_years": ncd,
        "channel": channel,
        "log_price_change": price_change,
    }
    return pd.DataFrame(
        {"offer_id": range(n), "renewed": renewed.astype(int), "effect": effect}
        | constant_cols
        | random_cols
    )


def test_joint_confounding_biases_only_additive_adjustment(spark):
    offers = make_synthetic_offers(30_000, joint=1).rename(
        columns={"log_price_change": "rise", "driver_age": "age"}
    )
    options = {
        "factors": ["channel"],
        "numbers": ["age", "ncd_years"],
        "adjustments": ["additive", "flexible"],
    }
    additive, flexible = price_effect(
        spark.createDataFrame(offers), price="rise", **options
    ).collect()
    assert additive.lower_ci > -0.5 and flexible.ate == approx(
        -1, abs=2.5 * flexible.se
    )
    assert (
        flexible.treatment_mse == approx(0.15**2 / 3, rel=0.03)
        and flexible.n_rows == 30_000
    )
    assert (flexible.lower_ci, flexible.upper_ci) == approx(
        flexible.ate + np.array([-1.96, 1.96]) * flexible.se
    )


def test_cross_fitting_does_not_leak_held_out_fold(spark, odd, request):
    study = Study.of(spark, odd)

    def predict_out_of_fold(outcome_expr):
        banded_df, unbanded_df = (
            df.withColumn("outcome", expr(outcome_expr))
            for df in (study.rows, study.unbanded_rows)
        )
        residuals = causal.residualise(
            unbanded_df, study.confounders, "flexible", SMALL_FOREST
        )
        effect = out_of_fold_effect(banded_df, study.design).alias("effect")
        predictions_df = residuals.select(
            "offer_id", "fold", expr("outcome - y as predicted"), effect
        )
        return predictions_df.toPandas().set_index(["fold", "offer_id"]).sort_index()

    original = predict_out_of_fold("outcome")
    request.getfixturevalue("as_if_large")
    perturbed = predict_out_of_fold(
        "if(fold = 3, 5 * treatment + driver_age / 50, outcome)"
    )
    assert perturbed.loc[3].to_numpy() == approx(original.loc[3].to_numpy())
    assert ((perturbed - original).drop(3).abs().mean() > 0.05).all()


@pytest.mark.parametrize("n_offers", [0, 1, 200])
def test_constant_price_change_returns_null_effect(spark, n_offers):
    offers = spark.createDataFrame(
        make_synthetic_offers(200).assign(log_price_change=0.07)
    ).limit(n_offers)
    effect = price_effect(offers, forest=SMALL_FOREST).first()
    assert (effect.n_rows, effect.ate, effect.se, effect.lower_ci) == (
        n_offers,
        None,
        None,
        None,
    )


def test_dml_ate_supports_flexible_adjustment(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, renewal_offers=make_synthetic_offers(6_000, joint=1)
    )
    estimates = {
        row.confounder_set: row
        for row in dml_ate(spark, data_dir, flexible=True).collect()
    }
    assert (
        estimates["full"].ate == approx(-1, abs=0.3)
        and estimates["no_channel"].ate > -0.3
    )


@pytest.mark.parametrize("spread", [0.0, 0.35])
def test_detects_heterogeneity_only_when_present(spark, tmp_path, spread):
    offers = make_synthetic_offers(15_003, spread=spread)
    data_dir = write_tables(tmp_path, renewal_offers=pd.concat([offers, offers[:500]]))
    output_dir = tmp_path / "out"
    result = (
        elasticity_heterogeneity_test(
            spark, data_dir, str(output_dir), forest=SMALL_FOREST
        )
        .toPandas()
        .merge(offers)
    )
    result = result.sort_values(["predicted_effect", "offer_id"])
    assert result.quintile.tolist() == [
        1 + 5 * position // len(offers) for position in range(len(offers))
    ]
    quintiles = result.groupby("quintile")[
        ["group_effect", "group_se", "effect", "ncd_years"]
    ].mean()
    assert (
        abs(quintiles.group_effect - quintiles.effect) < 3 * quintiles.group_se
    ).all()
    gap = quintiles.group_effect[5] - quintiles.group_effect[1]
    p_value = (
        math.erfc(gap / math.hypot(*quintiles.group_se[[1, 5]]) / math.sqrt(2)) / 2
    )
    assert result[["gap", "p_value"]].drop_duplicates().to_numpy().ravel() == approx(
        [gap, p_value]
    )
    assert (
        set(result.heterogeneous)
        == {json.loads((output_dir / "test.json").read_text())["heterogeneous"]}
        == {spread > 0}
    )

    assert read_output_pandas(output_dir / "quintile_effects").sort_values(
        "quintile"
    ).ate.tolist() == approx(quintiles.group_effect)
    profile = (
        read_output_pandas(output_dir / "customer_profile")
        .groupby(["segment", "feature"])
        .value.sum()
    )
    assert profile["most_sensitive", "ncd_years"] == approx(quintiles.ncd_years[1])
    assert profile["least_sensitive", "channel"] == approx(1)


@pytest.mark.parametrize("n_offers", [0, 3])
def test_heterogeneity_is_inconclusive_with_too_few_offers(spark, tmp_path, n_offers):
    data_dir = write_tables(tmp_path, renewal_offers=make_synthetic_offers(n_offers))
    rows = elasticity_heterogeneity_test(spark, data_dir, forest=SMALL_FOREST).collect()
    assert [
        (math.isfinite(row.predicted_effect), row.heterogeneous) for row in rows
    ] == [(True, None)] * n_offers
