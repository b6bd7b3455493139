"""Tests for evaluation metrics that need special functions, isotonic regression or resampling."""

import numpy as np
import pandas as pd
from pyspark.sql.functions import col
from pytest import approx

from ratecraft.functions.draws import bootstrap_weights, key_hash
from ratecraft.operators.bootstrap import gini_with_variance
from ratecraft.operators.metrics import decompose_deviance
from ratecraft.plans.evaluation import accuracy
from ratecraft.plans.evaluation.ranking import champion_challenger
from tests import brute
from tests.support import read_output_pandas


def test_actual_vs_expected(spark, odd):
    pdf = brute.scored(odd)
    age_bands = pd.cut(
        pdf.driver_age,
        [0, 25, 40, 60, 200],
        right=False,
        labels=["17-24", "25-39", "40-59", "60+"],
    )
    pdf = pdf.assign(
        age_band=age_bands.astype(object).fillna("Unknown"),
        area_band=pdf.area_band.fillna("Unknown"),
    )
    result = accuracy.actual_vs_expected(spark, odd).toPandas()
    for name, keys in accuracy.BREAKDOWNS.items():
        actual = (
            result[result.breakdown == name]
            .set_index(["model_name", *keys])
            .sort_index()
        )
        expected = pdf.groupby(["model_name", *keys])[
            ["exposure_years", "claim_count", "expected"]
        ].sum()
        assert list(actual.index) == list(expected.index)
        assert actual[["exposure", "actual", "expected"]].to_numpy() == approx(
            expected.to_numpy()
        )
    tail_probs = [
        brute.poisson_cdf(row.actual, row.ci_upper * row.expected)
        for row in result.itertuples()
    ]
    assert tail_probs == approx([0.025] * len(result))


def test_lift_table(spark, odd, as_if_large):
    result = (
        accuracy.lift_table(spark, odd)
        .toPandas()
        .set_index(["model_name", "decile"])
        .sort_index()
    )
    for model, pdf in brute.scored(odd).groupby("model_name"):
        edges = np.quantile(pdf.freq_pred, np.arange(1, 10) / 10).round(12)
        deciles = pdf.groupby(1 + edges.searchsorted(pdf.freq_pred, "right"))[
            ["exposure_years", "claim_count", "expected"]
        ].sum()
        chi2 = ((deciles.claim_count - deciles.expected) ** 2 / deciles.expected).sum()
        assert list(result.loc[model].index) == list(deciles.index)
        assert result.loc[model][
            ["exposure", "actual", "expected"]
        ].to_numpy() == approx(deciles.to_numpy())
        assert result.loc[model].p_value.to_numpy() == approx(
            max(brute.chi_square_tail(chi2, len(deciles)), 1e-12), abs=0, rel=1e-6
        )


def test_murphy_decomposition(spark, odd, as_if_large):
    result = (
        accuracy.murphy_decomposition(spark, odd)
        .toPandas()
        .set_index(["model_name", "accident_year"])
    )
    groups = {
        key: pdf
        for key, pdf in brute.scored(odd).groupby(["model_name", "accident_year"])
        if pdf.claim_count.any()
    }
    assert set(result.index) == set(groups)
    for key, pdf in groups.items():
        y, exposure, rate = pdf.claim_count, pdf.exposure_years, pdf.freq_pred
        totals = pdf.groupby("freq_pred")[["claim_count", "exposure_years"]].sum()
        isotonic_rate = rate.map(
            dict(
                zip(
                    totals.index,
                    brute.fit_isotonic(totals.claim_count, totals.exposure_years),
                )
            )
        )
        rates = (
            rate,
            y.sum() / exposure.sum(),
            rate * y.sum() / pdf.expected.sum(),
            isotonic_rate,
        )
        model, null, rescaled, isotonic = (
            brute.deviances(y, pred * exposure).sum() / exposure.sum() for pred in rates
        )
        assert list(result.loc[key])[:5] == approx(
            [model, null, null - isotonic, model - rescaled, rescaled - isotonic]
        )


def test_verdict_distinguishes_global_from_local_miscalibration(spark):
    true_rates = np.array([0.05, 0.1, 0.2, 0.4])
    predictions = {
        "OK": true_rates,
        "RECALIBRATE": 0.7 * true_rates,
        "REFIT": true_rates[::-1],
    }
    pdf = pd.concat(
        pd.DataFrame({"case": case, "rate": rate, "y": 1000 * true_rates, "w": 1000.0})
        for case, rate in predictions.items()
    )
    verdicts = decompose_deviance(
        spark.createDataFrame(pdf), "rate", "y", "w", ["case"]
    ).select("case", "verdict")
    assert dict(verdicts.collect()) == {case: case for case in predictions}


def test_balance_ci_matches_resampling_with_replacement(spark, odd, as_if_large):
    result = (
        accuracy.balance_test(spark, odd)
        .toPandas()
        .set_index(["model_name", "accident_year"])
    )
    for key, pdf in brute.scored(odd).groupby(["model_name", "accident_year"]):
        actual = result.loc[key]
        assert (actual.n_rows, actual.balance_ratio) == approx(
            (len(pdf), pdf.claim_count.sum() / pdf.expected.sum())
        )
        assert actual.balanced == (actual.lower_ci <= 1 <= actual.upper_ci)
        if pdf.claim_count.sum() >= 30:
            indices = np.random.default_rng(0).integers(
                len(pdf), size=(20_000, len(pdf))
            )
            ratios = pdf.claim_count.to_numpy()[indices].sum(
                axis=1
            ) / pdf.expected.to_numpy()[indices].sum(axis=1)
            assert [actual.lower_ci, actual.upper_ci] == approx(
                np.quantile(ratios, [0.025, 0.975]), abs=0.4 * ratios.std()
            )


def test_bootstrap_ginis_are_exact_when_ties_span_batches_and_partitions(
    spark, odd, as_if_large
):
    df = spark.createDataFrame(
        brute.scored(odd)[["policy_id", "freq_pred", "exposure_years", "claim_count"]]
    )
    pdf = df.withColumn("bits", key_hash("policy_id", "bootstrap")).toPandas()
    weights = [1, *bootstrap_weights(pdf.bits.to_numpy(), 20).T]
    ginis = [
        brute.lorenz_gini(pdf.freq_pred, w * pdf.exposure_years, w * pdf.claim_count)
        for w in weights
    ]
    result = gini_with_variance(
        df, *map(col, df.columns[1:]), "policy_id", replicates=20
    ).first()
    assert tuple(result) == approx((ginis[0], np.var(ginis[1:], ddof=1)))


def test_auc_of_written_roc_points_matches_reported_gini(spark, odd, tmp_path):
    reported = (
        champion_challenger(spark, odd, str(tmp_path))
        .where("model_name = 'core' and accident_year = 2024")
        .first()
    )
    points = read_output_pandas(tmp_path / "roc_points").query(
        "model_name == 'core' and accident_year == 2024 and model == 'champion'"
    )
    points = points.sort_values("threshold", ascending=False)
    auc = np.trapezoid(
        [0, *points.true_positive_rate], [0, *points.false_positive_rate]
    )
    assert reported.champion_gini == approx(2 * auc - 1)
