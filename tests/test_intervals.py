"""Conformal intervals use the expected order statistics and achieve nominal coverage."""

import json
import math

import numpy as np
import pytest
from pytest import approx

from ratecraft.catalogue import get_equivalent_sql
from ratecraft.operators.conformal import ErrorScore, calibrate, decile_coverage
from ratecraft.plans.inputs import load_exposed_policies
from ratecraft.plans.intervals.coverage import calibration_size_study, coverage_drift
from ratecraft.plans.intervals.release import conformal_interval_release
from ratecraft.session import create_local_df
from tests import brute
from tests.support import (
    assert_same_rows,
    read_pandas,
    run_sql,
    load_saved_model,
    read_output_pandas,
)


def test_quantile_is_infinite_when_calibration_set_is_too_small(spark):
    df = create_local_df(
        spark, [(float(n), 0.0) for n in range(1, 10)], "actual double, point double"
    )
    assert calibrate(df, ErrorScore("raw")).quantiles == {
        0.8: 8,
        0.9: 9,
        0.95: math.inf,
    }
    assert calibrate(df.limit(0)).quantiles[0.8] == math.inf


@pytest.mark.parametrize("power", [1.0, 1.2, 1.5, 2.0])
def test_deviance_score_at_bounds_equals_quantile(spark, power):
    bounds = (
        create_local_df(spark, [(40.0,)], "point double")
        .select(*ErrorScore("deviance", power).bounds(0.8))
        .first()
    )
    assert bounds[0] < 40 < bounds[1]
    assert brute.deviances(bounds, 40, power) == approx([0.64, 0.64])


@pytest.mark.parametrize(
    ("worst", "best", "passes"), [(17, 19, True), (17, 20, False), (16, 17, False)]
)
def test_coverage_gate_compares_exact_fractions(spark, worst, best, passes):
    df = spark.range(200).selectExpr(
        "double(id) as point", f"id % 20 < if(id < 20, {worst}, {best}) as hit"
    )
    assert {
        row.gate_passed for row in decile_coverage(df, {"score": df.hit}).collect()
    } == {passes}


def test_coverage_drift_matches_sql_when_monthly_rows_exceed_window(spark, odd):
    query = get_equivalent_sql(coverage_drift).replace("<= 2000", "<= 12")
    assert_same_rows(coverage_drift(spark, odd, recent_rows=12), run_sql(query, odd))


def test_calibration_size_study_matches_explicit_resampling(spark, odd):
    policies = (
        brute.scored(odd, "sev_pred")
        .query("incurred >= 0")
        .eval("point = freq_pred * sev_pred")
    )
    scores = (
        policies.incurred / policies.exposure_years - policies.point
    ).abs() / policies.point**0.75
    cal_scores = scores[policies.accident_year == 2023].to_numpy()
    test_scores = np.sort(scores[policies.accident_year == 2024])

    def compute_coverage(sample):
        return test_scores.searchsorted(
            np.sort(sample)[math.ceil(9 * (len(sample) + 1) / 10) - 1], "right"
        ) / len(test_scores)

    rng = np.random.default_rng(0)
    study = calibration_size_study(spark, odd).collect()
    assert sorted(row.sample_size for row in study) == [200, 500, 1000, 2000, 5000]
    for row in study:
        coverages = np.array(
            [
                compute_coverage(rng.choice(cal_scores, row.sample_size))
                for _ in range(500)
            ]
        )
        assert row.full_coverage == approx(compute_coverage(cal_scores))
        assert row.mean_coverage == approx(
            coverages.mean(), abs=4 * coverages.std() / math.sqrt(20)
        )
        assert 0.5 < row.sd_coverage / coverages.std() < 2


def test_interval_release(spark, odd, tmp_path):
    published = (
        conformal_interval_release(spark, odd, str(tmp_path))
        .toPandas()
        .set_index("policy_id")
    )
    model = load_saved_model(tmp_path / "model")
    predictions = (
        load_exposed_policies(spark, odd)
        .select("policy_id", model.predict().alias("point"))
        .toPandas()
    )
    policies = (
        read_pandas(odd, "motor_policies")
        .query("incurred >= 0")
        .merge(predictions)
        .eval("actual = incurred / exposure_years")
    )
    policies = policies.sort_values(["accident_year", "policy_id"])
    train_end = 6 * len(policies) // 10
    cal_end = 8 * len(policies) // 10
    train = policies[:train_end]
    calibration = policies[train_end:cal_end]
    test = policies[cal_end:]
    assert (
        brute.deviances(train.actual, train.point, 1.5).sum()
        < brute.deviances(train.actual, train.actual.mean(), 1.5).sum()
    )

    scores = np.sort(
        (calibration.actual - calibration.point).abs() / calibration.point**0.75
    )
    upper = {
        pct: test.point
        + scores[math.ceil((len(calibration) + 1) * pct / 100) - 1] * test.point**0.75
        for pct in (80, 90, 95)
    }
    lower = (2 * test.point - upper[90]).clip(lower=0)
    relative_width = (upper[90] - lower) / test.point
    floor = np.maximum(1.5 * test.point, upper[80])
    expected = [
        test.actual,
        test.point,
        lower,
        upper[90],
        upper[95],
        floor,
        relative_width > relative_width.quantile(0.9),
    ]
    assert len(published) == len(test)
    assert published.loc[test.policy_id].to_numpy(float).T == approx(np.array(expected))
    assert test.actual.between(lower, upper[90]).mean() == approx(0.9, abs=0.07)
    gate_result = json.loads((tmp_path / "coverage_gate.json").read_text())
    assert (
        gate_result["passed"]
        == read_output_pandas(tmp_path / "coverage_log").gate_passed.all()
    )


def test_released_interval_coverage_is_near_90_percent_on_large_portfolio(spark, large):
    published = conformal_interval_release(spark, large).toPandas()
    assert len(published) >= 10_000
    assert (
        0.82
        <= published.actual.between(published.lower_bound, published.upper_bound).mean()
        <= 0.95
    )
